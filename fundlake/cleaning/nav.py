"""Cleaner for the NAV (price) feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from fundlake.cleaning.cleaner import Cleaner
from fundlake.functions import built_once
from fundlake.functions.dates import parse_date
from fundlake.functions.numbers import parse_number, round_nav
from fundlake.functions.text import null_if_missing
from fundlake.operators.screening import (
    Rules,
    filter_accepted,
    sum_counts,
    with_reject_reason,
)
from fundlake.operators.selection import keep_first
from fundlake.operators.series import fill_gaps
from fundlake.sources.feeds import NAV_HISTORY, POSITION_COL


class NavCleaner(Cleaner):
    """Produces one NAV per fund and date, rounded to four decimal places.

    Deduplication keeps the first row per fund and date, even if its NAV is invalid. A missing or non-positive NAV is
    forward-filled from the fund's previous valid NAV, or else back-filled from its first. No dates are added. Rows
    without a fund code, and funds without any valid NAV, are dropped as unfillable.
    """

    feed = NAV_HISTORY
    keys = ("amfi_code", "nav_date")
    columns = ("amfi_code", "scheme_name", "nav_date", "nav")

    @property
    @built_once
    def parsed(self) -> dict[str, Column]:
        return {"nav_date": parse_date("nav_date"), "nav": parse_number("nav")}

    @property
    @built_once
    def derived(self) -> dict[str, Column]:
        return {"scheme_name": null_if_missing("scheme_name")}

    @property
    @built_once
    def rules(self) -> Rules:
        return {"bad_date": col("nav_date").isNull()}

    @property
    @built_once
    def _fills(self) -> dict[str, Column]:
        window = Window.partitionBy("amfi_code").orderBy("nav_date")
        is_valid = col("amfi_code").isNotNull() & (col("nav") > 0)
        return {
            "sent_nav": col("nav"),
            "nav": fill_gaps(when(is_valid, round_nav("nav")), window),
            "priced_on": fill_gaps(when(is_valid, col("nav_date")), window),
        }

    def repair(self, deduplicated: DataFrame) -> DataFrame:
        """Fill `nav`, storing the original value in `sent_nav` and the source date of the result in `priced_on`."""
        return with_reject_reason(
            deduplicated.withColumns(self._fills), {"unfillable": col("nav").isNull()}
        )

    def trace(self, raw: DataFrame) -> DataFrame:
        """Deduplicate by key, with the row count in `copies`. Rows with a null date are kept as one key per fund."""
        return keep_first(
            super().trace(raw), self.keys, [POSITION_COL], copies=F.count("*")
        )

    def for_export(self, traced: DataFrame) -> DataFrame:
        """Return clean rows sorted by code and date. The fill reuses the range partitioning, saving a shuffle."""
        return self._finish(
            filter_accepted(traced).repartitionByRange("amfi_code")
        ).sortWithinPartitions(*self.keys)

    def count(self, traced: DataFrame) -> DataFrame:
        has_date = col("nav_date").isNotNull()
        row_count = col("copies")
        nav = col("nav")
        is_fillable = count_if(has_date & (nav > 0) & col("amfi_code").isNotNull()) > 0
        counts = {
            "raw_rows": F.sum(row_count),
            "clean_rows": when(is_fillable, count_if(has_date)),
            "bad_date": F.sum(when(~has_date, row_count)),
            "duplicate": F.sum(when(has_date, row_count - 1)),
            "non_positive": count_if(has_date & (nav <= 0)),
            "unfillable": when(~is_fillable, count_if(has_date)),
        }
        per_fund = traced.groupBy("amfi_code").agg(
            *[count.alias(name) for name, count in counts.items()]
        )
        return per_fund.agg(*sum_counts(*counts))
