"""Load job: rebuild the star schema and validate it before publishing it to readers (write-audit-publish).

*Staging* a table means writing and validating it without publishing it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from threading import Barrier

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitmap_bucket_number, col, count, lit

from fundlake.functions.dates import date_from_date_key
from fundlake.operators.constraints import (
    Table,
    check_table,
    count_distinct_in_bucket,
    enforce_constraints,
    raise_on_violations,
    reconcile_counts,
)
from fundlake.operators.ordered import build_range_predicates
from fundlake.operators.screening import REASON_COL, sum_counts, filter_rejected
from fundlake.operators.selection import union_all
from fundlake.plans.clean import Feeds
from fundlake.scratch import materialize, scratch_scope
from fundlake.session import run_concurrently
from fundlake.sources.store import Store
from fundlake.warehouse import star
from fundlake.warehouse.schema import DIM_DATE, DIM_FUND, FACTS, TABLES, Fact
from fundlake.warehouse.views import StoredWarehouse

# Maps each fact table to its cleaned source DataFrame.
FactSources = Mapping[Fact, DataFrame]

# Shuffle files are several times larger than Parquet, so facts above this row count are sorted one range at a time.
MAX_SINGLE_SORT_ROWS_SETTING = "spark.fundlake.maxSingleSortRows"
DEFAULT_MAX_SINGLE_SORT_ROWS = 2_000_000
# Each pass rescans the input, so the number of passes scales with the row count only within these bounds.
_MIN_SORT_PASSES, _MAX_SORT_PASSES = 4, 8


def get_fact_sources(clean_feeds: Feeds) -> FactSources:
    """Map each fact table to its full cleaned feed."""
    return {fact: clean_feeds[fact.source] for fact in FACTS}


def ledger_table_name(table: Table) -> str:
    """Return the name of the ledger that tracks the change messages applied to a table since it was loaded."""
    return f"{table.name}_ledger"


def _read_stored_tables(store: Store, tables: Sequence[Table]) -> dict[str, DataFrame]:
    return {
        table.name: store.read(table.name) for table in tables if table.name in store
    }


def _num_sort_passes(store: Store, size: int) -> int:
    max_rows = int(
        store.spark.conf.get(
            MAX_SINGLE_SORT_ROWS_SETTING, str(DEFAULT_MAX_SINGLE_SORT_ROWS)
        )
    )
    return (
        min(max(size // max(max_rows, 1), _MIN_SORT_PASSES), _MAX_SORT_PASSES)
        if size > max_rows
        else 1
    )


def _write_fact(store: Store, fact: Fact, rows: DataFrame, size: int) -> None:
    """Overwrite a fact table with about `size` rows. Large tables are written in batches of whole periods."""
    first_range, *other_ranges = build_range_predicates(
        rows, "date_key", size, _num_sort_passes(store, size), fact.period
    )
    store.replace(fact.name, rows.filter(first_range), layout=fact.layout)
    for in_range in other_ranges:
        store.append(fact.name, rows.filter(in_range))


def _finalize_table(store: Store, table: Table) -> int:
    """Drop an overwritten table's ledger and return the table's row count. Raises `ConstraintError` on a violation."""
    store.forget(ledger_table_name(table))
    parent_tables = (
        _read_stored_tables(store, [DIM_FUND, DIM_DATE]) if table.parents else {}
    )
    return enforce_constraints(table, store.read(table.name), parent_tables)


def _stage_table(store: Store, table: Table, rows: DataFrame) -> None:
    """Write a table without publishing it. Raises `ConstraintError` if the written data violates a constraint."""
    store.replace(
        table.name, rows, layout=table.layout if isinstance(table, Fact) else None
    )
    _finalize_table(store, table)


def stage_dim_fund(store: Store, master: DataFrame) -> None:
    """Stage `dim_fund`, preserving referential integrity with the existing fact tables.

    The fact tables are rewritten with the new keys only if a fund's surrogate key changes. Raises `ConstraintError`
    if `master` is missing a fund that a fact table references.
    """
    facts = [fact for fact in FACTS if fact.name in store]
    old_keys_df = (
        store.read(DIM_FUND.name).select("amfi_code", "fund_key") if facts else None
    )
    _stage_table(store, DIM_FUND, star.build_dim_fund(master))
    if not facts:
        return
    new_keys_df = store.read(DIM_FUND.name).select(
        "amfi_code", col("fund_key").alias("new_key")
    )
    key_mapping_df = old_keys_df.join(new_keys_df, "amfi_code", "left").drop(
        "amfi_code"
    )
    if not key_mapping_df.filter(~col("fund_key").eqNullSafe(col("new_key"))).isEmpty():
        run_concurrently(
            store.spark,
            [partial(_remap_fund_keys, store, fact, key_mapping_df) for fact in facts],
        )


def _remap_fund_keys(store: Store, fact: Fact, moves: DataFrame) -> None:
    """Restage a fact table and its ledger, replacing each `fund_key` with its `new_key` from `moves`."""

    def remap_keys(table_name: str) -> DataFrame:
        rows = store.read(table_name)
        return (
            rows.join(moves, "fund_key", "left")
            .withColumn("fund_key", col("new_key"))
            .select(*rows.columns)
        )

    ledger_df = (
        remap_keys(ledger_table_name(fact)).dropna(subset="fund_key")
        if ledger_table_name(fact) in store
        else None
    )
    _stage_table(store, fact, remap_keys(fact.name))
    if ledger_df is not None:
        store.replace(ledger_table_name(fact), ledger_df, layout=fact.layout)


def stage_dim_date(store: Store, sources: FactSources) -> None:
    """Stage `dim_date` from all source dates, including those of rows that are later quarantined."""
    _stage_table(
        store,
        DIM_DATE,
        star.build_dim_date(df.select(fact.date) for fact, df in sources.items()),
    )


def extend_dim_date(store: Store, fact_rows: DataFrame) -> None:
    """Append any dates in `fact_rows` that are missing from `dim_date`, if that table exists."""
    if DIM_DATE.name in store:
        missing_df = (
            fact_rows.select("date_key")
            .distinct()
            .join(store.read(DIM_DATE.name), "date_key", "left_anti")
        )
        new_dates_df = materialize(
            missing_df.select(date_from_date_key("date_key").alias("day"))
        )
        if not new_dates_df.isEmpty():
            store.append(DIM_DATE.name, star.build_dim_date([new_dates_df]))


def begin_load(store: Store, master: DataFrame) -> None:
    """Stage `dim_fund` for a full reload of the fact tables. Can run while their feeds are still being cleaned."""
    for fact in FACTS:
        store.forget(fact.name)
    stage_dim_fund(store, master)


def _prepare_fact_rows(
    store: Store, fact: Fact, clean: DataFrame, size: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Split `clean` into keyed fact rows and rows to quarantine. `size` is the row count of `clean`, if known."""
    validated_df = star.validate_for_load(fact, clean, store.read(DIM_FUND.name))
    start_key = 1
    fact_dfs, quarantine_dfs = [], []
    for in_range in build_range_predicates(
        clean, fact.key_order[0], size, _num_sort_passes(store, size)
    ):
        start_key += fact_dfs[-1].count() if fact_dfs else 0
        fact_df, quarantine_df = star.assign_keys_and_split(
            fact, validated_df.filter(in_range), start_key
        )
        fact_dfs.append(fact_df)
        quarantine_dfs.append(quarantine_df)
    return union_all(fact_dfs), union_all(quarantine_dfs)


def _write_with_quarantine(
    store: Store, fact: Fact, rows: DataFrame, quarantine_df: DataFrame, size: int
) -> None:
    writes = [
        partial(_write_fact, store, fact, rows, size),
        partial(store.replace, fact.quarantine, quarantine_df),
    ]
    run_concurrently(store.spark, writes)


def stage_fact(store: Store, fact: Fact, clean: DataFrame, size: int = 0) -> None:
    """Stage a fact table, add its new dates to `dim_date` and quarantine invalid rows. Requires `dim_fund`.

    If `size` (the row count of `clean`) is given, a large table is sorted in ranges, which scans `clean` several times.
    """
    with scratch_scope(store.spark):
        fact_df, quarantine_df = _prepare_fact_rows(store, fact, clean, size)
        extend_dim_date(store, fact_df)
        _write_with_quarantine(store, fact, fact_df, quarantine_df, size)
    _finalize_table(store, fact)


def check_stored_tables(store: Store) -> DataFrame:
    """Return the violation count for each constraint of each warehouse table in the store."""
    stored_dfs = {
        DIM_FUND.name: store.read(DIM_FUND.name),
        **_read_stored_tables(store, [DIM_DATE, *FACTS]),
    }
    return union_all(
        check_table(table, stored_dfs[table.name], stored_dfs)
        for table in TABLES
        if table.name in stored_dfs
    )


def load_star_schema(
    store: Store,
    master: DataFrame,
    sources: FactSources,
    strict: bool = False,
    release_sources: Callable[[], None] | None = None,
) -> DataFrame:
    """Overwrite all six tables, register them as views, and return the row count reconciliation.

    Rows with an unknown fund, a missing value or a non-positive measure are quarantined. In `strict` mode, any
    such row fails the load instead. An invalid fund master or a duplicate key always fails the load. On failure, a
    `ConstraintError` lists the affected tables and rules, and the warehouse is left unchanged.

    `release_sources` is called after the last read of `sources` and before any fact table is written.
    """
    begin_load(store, master)
    return finish_load(store, master, sources, strict, release_sources)


def finish_load(
    store: Store,
    master: DataFrame,
    sources: FactSources,
    strict: bool = False,
    release_sources: Callable[[], None] | None = None,
) -> DataFrame:
    """Run the steps of `load_star_schema` that follow `begin_load`."""
    read_barrier = Barrier(1 + len(FACTS), release_sources)

    def load_dim_date() -> None:
        try:
            stage_dim_date(store, sources)
        finally:
            read_barrier.wait()

    def load_fact(fact: Fact) -> tuple[int, int]:
        """Stage a fact table and return its source and loaded row counts.

        Keys are assigned while `dim_date` is being built, but constraint checks must wait until it is complete.
        """
        with scratch_scope(store.spark):
            try:
                source_count = sources[fact].count()
                fact_df, quarantine_df = _prepare_fact_rows(
                    store, fact, sources[fact], source_count
                )
            finally:
                read_barrier.wait()
            _write_with_quarantine(store, fact, fact_df, quarantine_df, source_count)
        return source_count, _finalize_table(store, fact)

    if strict:
        raise_on_violations(_count_bad_rows(sources, store.read(DIM_FUND.name)))
    _, *row_counts = run_concurrently(
        store.spark, [load_dim_date, *[partial(load_fact, fact) for fact in FACTS]]
    )
    source_counts, loaded_counts = (
        dict(zip(FACTS, counts)) for counts in zip(*row_counts)
    )
    store.publish()
    StoredWarehouse(store).register_views()
    return _reconcile_row_counts(store, master, source_counts, loaded_counts)


def _count_bad_rows(sources: FactSources, dim_fund: DataFrame) -> DataFrame:
    """Count the rows that would be quarantined, grouped by table and first violated rule."""
    return union_all(
        filter_rejected(star.validate_for_load(fact, df, dim_fund))
        .groupBy(lit(fact.name).alias("table_name"), col(REASON_COL).alias("rule"))
        .agg(count("*").alias("violations"))
        for fact, df in sources.items()
    )


def _reconcile_row_counts(
    store: Store,
    master: DataFrame,
    source_counts: Mapping[Fact, int],
    loaded_counts: Mapping[Fact, int],
) -> DataFrame:
    """Reconcile source and loaded row counts. `dim_date` is skipped because it has no source to compare with."""
    fund_report = reconcile_counts(DIM_FUND.name, master, store.read(DIM_FUND.name), 0)
    fact_reports = [
        reconcile_counts(
            fact.name,
            source_counts[fact],
            loaded_counts[fact],
            store.read(fact.quarantine),
        )
        for fact in FACTS
    ]
    return union_all([fund_report, *fact_reports])


def summarize_primary_keys(store: Store) -> DataFrame:
    """Return each table's row count, distinct primary key count and key range, to detect duplicate or missing rows.

    The distinct count is exact, but shuffles only one bitmap per 32,768 keys.
    """

    def summarize_table(table: Table) -> DataFrame:
        buckets_df = (
            store.read(table.name)
            .groupBy(bitmap_bucket_number(table.key))
            .agg(
                count("*").alias("row_count"),
                count_distinct_in_bucket(table.key).alias("distinct_keys"),
                F.min(table.key).alias("min_key"),
                F.max(table.key).alias("max_key"),
            )
        )
        return buckets_df.agg(
            lit(table.name).alias("table_name"),
            *sum_counts("row_count", "distinct_keys"),
            F.min("min_key").cast("bigint").alias("min_key"),
            F.max("max_key").cast("bigint").alias("max_key"),
        )

    return union_all(summarize_table(table) for table in TABLES)
