"""Declarative table constraints and their validation, since Parquet does not enforce them.

Every check returns rows of (`rule`, `violations`), including rules with zero violations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    col,
    lit,
    when,
)

from fundlake.functions import built_once
from fundlake.operators.screening import Rules, sum_counts, any_null, count_matches
from fundlake.operators.selection import union_all
from fundlake.session import job_settings


class ConstraintError(ValueError):
    """Raised when rows violate constraints. `violations` maps each (table, rule) to its violation count."""

    def __init__(self, violations: Mapping[tuple[str, str], int]):
        self.violations = dict(sorted(violations.items()))
        details = [
            f"{table}: {rule} ({count} rows)"
            for (table, rule), count in self.violations.items()
        ]
        super().__init__("Constraints are broken in " + "; ".join(details))


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints. The first column is the primary key."""

    name: str
    columns: Mapping[str, str]
    nullable: Sequence[str] = ()
    unique: Sequence[str] = ()
    positive: Sequence[str] = ()
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The name of the primary key."""
        return next(iter(self.columns))

    @property
    @built_once
    def row_rules(self) -> dict[str, Column]:
        """Violation predicates for row-level constraints, which can be checked before a primary key is assigned."""
        required = [
            name
            for name in self.columns
            if name != self.key and name not in self.nullable
        ]
        return {
            **{f"not_null({name})": col(name).isNull() for name in required},
            **{f"positive({name})": col(name) <= 0 for name in self.positive},
            **{
                f"allowed({name})": ~col(name).isin(*values)
                for name, values in self.allowed.items()
            },
        }

    def conform(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast the table's columns, followed by `extra_cols`. Missing columns get their default or null."""
        input_types = dict(rows.dtypes)
        casts = {
            name: (
                col(name) if name in input_types else lit(self.defaults.get(name))
            ).cast(dtype)
            for name, dtype in self.columns.items()
            if input_types.get(name) != dtype
        }
        return rows.withColumns(casts).select(*self.columns, *extra_cols)


def count_rule_violations(
    rows: DataFrame,
    rules: Rules,
    unique: Sequence[str] = (),
    unique_rule: str = "unique",
) -> DataFrame:
    """Count violations of each rule and duplicates of a non-null `unique` key in a single pass."""
    if not unique:
        return rows.agg(*count_matches(rules)).unpivot([], None, "rule", "violations")
    duplicate_count = when(~any_null(unique), F.count("*") - 1).alias(unique_rule)
    per_key = rows.groupBy(*unique).agg(*count_matches(rules), duplicate_count)
    return per_key.agg(*sum_counts(*rules, unique_rule)).unpivot(
        [], None, "rule", "violations"
    )


def count_distinct_in_bucket(key: str) -> Column:
    """Return an aggregate for the exact distinct count of an integer key within one `bitmap_bucket_number` group."""
    return bitmap_count(bitmap_construct_agg(bitmap_bit_position(key)))


def check_primary_key(
    rows: DataFrame, key: str, rules: Rules | None = None
) -> DataFrame:
    """Count null or duplicate values of an integer key, violations of each of `rules`, and total rows.

    Only a bitmap and one set of counters per 32,768 keys are shuffled.
    """
    rules = rules or {}
    key_rule = f"primary_key({key})"
    row_count = F.count("*")
    distinct_count = count_distinct_in_bucket(key)
    counts = [
        row_count.alias("rows"),
        (row_count - distinct_count).alias(key_rule),
        *count_matches(rules),
    ]
    totals = (
        rows.groupBy(bitmap_bucket_number(key))
        .agg(*counts)
        .agg(*sum_counts("rows", key_rule, *rules))
    )
    return totals.unpivot("rows", None, "rule", "violations").select(
        "rule", "violations", "rows"
    )


def check_foreign_keys(rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Count, in a single pass, the rows whose non-null integer foreign keys are missing from their parent tables.

    Rows are pre-aggregated to one count per key and value before the join.
    """
    child_keys = (
        rows.select(*[col(key).cast("bigint") for key in parents])
        .unpivot([], None, "key", "value")
        .dropna()
    )
    parent_keys = union_all(
        parent.select(lit(key), key).toDF("key", "value")
        for key, parent in parents.items()
    )
    orphans = (
        child_keys.groupBy("key", "value")
        .count()
        .join(parent_keys, ["key", "value"], "left_anti")
    )
    counts = {
        f"foreign_key({key})": when(col("key") == key, col("count")) for key in parents
    }
    return (
        orphans.withColumns(counts)
        .agg(*sum_counts(*counts))
        .unpivot([], None, "rule", "violations")
    )


def _build_constraint_report(
    table: Table, rows: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    parents_by_key = {
        key: parents[name] for key, name in table.parents.items() if name in parents
    }
    reports = [
        check_primary_key(rows, table.key, table.row_rules),
        *(
            [
                count_rule_violations(
                    rows, {}, table.unique, f"unique({', '.join(table.unique)})"
                )
            ]
            if table.unique
            else []
        ),
        *([check_foreign_keys(rows, parents_by_key)] if parents_by_key else []),
    ]
    return union_all(reports).select(
        lit(table.name).alias("table_name"), "rule", "violations", "rows"
    )


def check_table(
    table: Table, rows: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Check all of a table's constraints, including foreign keys to the supplied `parents`, in three scans."""
    return _build_constraint_report(table, rows, parents).drop("rows")


def enforce_constraints(
    table: Table, rows: DataFrame, parents: Mapping[str, DataFrame]
) -> int:
    """Raise `ConstraintError` if `check_table` finds violations, otherwise return the row count."""
    return max(
        row.rows or 0
        for row in raise_on_violations(_build_constraint_report(table, rows, parents))
    )


def raise_on_violations(report: DataFrame) -> list[Row]:
    """Collect a report with one row per `table_name` and `rule`, and raise `ConstraintError` on any violation."""
    with job_settings(report.sparkSession):
        rows = report.collect()
    if violations := {
        (row.table_name, row.rule): row.violations for row in rows if row.violations > 0
    }:
        raise ConstraintError(violations)
    return rows


def assert_allowed_values(
    rows: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Add a lazy assertion that fails the consuming job if `column` is not in `values`. Needs no extra scan."""
    message = f"{column} holds a value other than {', '.join(values)}"
    return rows.filter(assert_true(col(column).isin(*values), message).isNull())


def reconcile_counts(
    table_name: str,
    source: DataFrame | int,
    loaded: DataFrame | int,
    quarantined: DataFrame | int,
) -> DataFrame:
    """Return one row comparing the loaded and source row counts, with `status` OK or MISMATCH.

    An input that has already been counted can be passed as its row count.
    """
    inputs = {
        "source_rows": source,
        "loaded_rows": loaded,
        "quarantined_rows": quarantined,
    }
    counted = {
        side: lit(rows).cast("bigint")
        for side, rows in inputs.items()
        if isinstance(rows, int)
    }
    tagged = union_all(
        rows.select(lit(side).alias("side"))
        for side, rows in inputs.items()
        if side not in counted
    )
    counts = tagged.agg(
        *count_matches({side: col("side") == side for side in inputs})
    ).withColumns(counted)
    status = when(col("source_rows") == col("loaded_rows"), "OK").otherwise("MISMATCH")
    return counts.select(
        lit(table_name).alias("table_name"), *inputs, status.alias("status")
    )
