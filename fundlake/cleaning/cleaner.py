"""Base class with the cleaning steps shared by all feeds."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from fundlake.operators.joins import join_group_summary
from fundlake.operators.screening import (
    REASON_COL,
    Rules,
    filter_accepted,
    count_matches,
    filter_rejected,
    with_columns_once,
    with_reject_reason,
)
from fundlake.operators.selection import keep_first
from fundlake.sources.feeds import ARRIVAL_COL, POSITION_COL, Feed


class Cleaner(ABC):
    """Cleans a feed in three steps: validate each row, deduplicate by key, and repair the remaining rows."""

    feed: Feed
    keys: Sequence[str]
    columns: Sequence[str]

    @property
    def output(self) -> str:
        """The output table name of the clean feed."""
        return f"clean_{self.feed.name}"

    @property
    @abstractmethod
    def parsed(self) -> Mapping[str, Column]:
        """Typed expressions that replace the raw string columns, null where parsing fails."""

    @property
    @abstractmethod
    def derived(self) -> Mapping[str, Column]:
        """Cheap columns computed after parsing. Unlike parsed columns, they are pruned when not selected."""

    @property
    @abstractmethod
    def rules(self) -> Rules:
        """Validation rules: the conditions under which a parsed row is rejected."""

    @abstractmethod
    def count(self, traced: DataFrame) -> DataFrame:
        """Aggregate `trace` output into one row of audit counters. Each rule counts only the rows that reached it."""

    def screen(self, raw: DataFrame) -> DataFrame:
        """Parse and validate every raw row, setting `reason` to the first failed rule. Other columns pass through."""
        return with_reject_reason(
            with_columns_once(raw, self.parsed).withColumns(self.derived), self.rules
        )

    def first_copies(self, validated: DataFrame) -> DataFrame:
        """Deduplicate the accepted rows by key, keeping the first in feed order."""
        return keep_first(filter_accepted(validated), self.keys, [POSITION_COL])

    def repair(self, deduplicated: DataFrame) -> DataFrame:
        """Impute values from neighbouring rows, setting `reason` where that fails. By default, nothing is imputed."""
        return deduplicated.withColumn(REASON_COL, lit(None).cast("string"))

    def clean(self, raw: DataFrame) -> DataFrame:
        """Return the clean rows, each with the feed position of its source row."""
        return self._finish(self.first_copies(self.screen(raw)))

    def counters(self, raw: DataFrame) -> DataFrame:
        """Return the audit counters of a raw feed as a single row."""
        return self.count(self.trace(raw))

    def trace(self, raw: DataFrame) -> DataFrame:
        """Build the shared input of `for_export` and `audit`, so a job only needs to scan and parse the feed once."""
        return self.screen(raw.drop(ARRIVAL_COL))

    def for_export(self, traced: DataFrame) -> DataFrame:
        """Return the clean rows from `trace` output, ready to be written to files."""
        return self._finish(self.first_copies(traced))

    def audit(self, traced: DataFrame) -> DataFrame:
        """Return the audit counters for `trace` output, unpivoted to (`feed`, `metric`, `row_count`) rows."""
        counters = self.count(traced).withColumn("feed", lit(self.feed.name))
        return counters.unpivot("feed", None, "metric", "row_count")

    def rejected(self, raw: DataFrame) -> DataFrame:
        """Return the rows that `clean` drops, with their raw values, `reason` and (for duplicates) `duplicate_of`."""
        validated = self.screen(raw.withColumn("_raw", struct(*self.feed.content)))
        keys_with_rejects = (
            self.repair(
                keep_first(
                    filter_accepted(validated),
                    self.keys,
                    [POSITION_COL],
                    copies=F.count("*"),
                )
            )
            .filter((col("copies") > 1) | col(REASON_COL).isNotNull())
            .select(
                *self.keys,
                col(POSITION_COL).alias("_first"),
                col(REASON_COL).alias("_unmended"),
            )
        )
        is_duplicate = col(REASON_COL).isNull() & (col(POSITION_COL) > col("_first"))
        with_reasons = join_group_summary(
            validated, keys_with_rejects, self.keys, "left"
        ).select(
            POSITION_COL,
            coalesce(REASON_COL, when(is_duplicate, "duplicate"), "_unmended").alias(
                REASON_COL
            ),
            when(is_duplicate, col("_first")).alias("duplicate_of"),
            "_raw.*",
        )
        return filter_rejected(with_reasons)

    def _finish(self, deduplicated: DataFrame) -> DataFrame:
        return filter_accepted(self.repair(deduplicated)).select(
            *self.columns, POSITION_COL
        )

    def _count_screened(
        self, validated: DataFrame, conditions: Mapping[str, Column]
    ) -> DataFrame:
        """Compute audit counters for a feed with no repair step, where each accepted key yields one clean row."""
        is_accepted = col(REASON_COL).isNull()
        clean_row_count = count_distinct(when(is_accepted, struct(*self.keys)))
        return validated.agg(
            F.count("*").alias("raw_rows"),
            clean_row_count.alias("clean_rows"),
            *count_matches(conditions),
            (count_if(is_accepted) - clean_row_count).alias("duplicate"),
        )
