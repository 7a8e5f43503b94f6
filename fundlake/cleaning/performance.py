"""Cleaner for the performance feed: returns, expense ratios and assets under management."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from fundlake.cleaning.cleaner import Cleaner
from fundlake.functions import built_once
from fundlake.functions.dates import parse_date
from fundlake.functions.numbers import any_out_of_range, parse_number
from fundlake.functions.text import is_missing
from fundlake.operators.screening import REASON_COL, Rules, any_null
from fundlake.sources.feeds import SCHEME_PERFORMANCE

RETURNS = {"1y": "returns_1y_pct", "3y": "returns_3y_pct", "5y": "returns_5y_pct"}
MEASURES = (*RETURNS.values(), "expense_ratio_pct", "aum_cr")

# Plausible ranges in percent, with inclusive bounds.
RETURN_RANGE = (-80.0, 150.0)
EXPENSE_RATIO_RANGE = (0.1, 2.5)


class PerformanceCleaner(Cleaner):
    """Keeps the first row per fund and reporting date that has a valid date and all three returns.

    Out-of-range returns and expense ratios are flagged, never clipped or dropped. Dates are not aligned to month ends.
    """

    feed = SCHEME_PERFORMANCE
    keys = ("amfi_code", "period_end_date")
    columns = (*keys, *MEASURES, "is_return_anomaly", "is_expense_ratio_out_of_range")

    @property
    @built_once
    def parsed(self) -> dict[str, Column]:
        return {
            "period_end_date": parse_date("period_end_date"),
            **{name: parse_number(name) for name in MEASURES},
        }

    @property
    @built_once
    def derived(self) -> dict[str, Column]:
        return {
            "is_return_anomaly": any_out_of_range(RETURNS.values(), *RETURN_RANGE),
            "is_expense_ratio_out_of_range": any_out_of_range(
                ["expense_ratio_pct"], *EXPENSE_RATIO_RANGE
            ),
        }

    @property
    @built_once
    def rules(self) -> Rules:
        return {
            "missing_return": any_null(RETURNS.values()),
            "bad_date": col("period_end_date").isNull(),
        }

    def trace(self, raw: DataFrame) -> DataFrame:
        """Extend the base `trace` with flags for non-numeric returns that were coerced to null."""
        coerced_flags = {
            f"coerced_{period}": col(name).isNull() & ~is_missing(col("_sent")[name])
            for period, name in RETURNS.items()
        }
        return (
            super()
            .trace(raw.withColumn("_sent", struct(*RETURNS.values())))
            .withColumns(coerced_flags)
            .drop("_sent")
        )

    def count(self, traced: DataFrame) -> DataFrame:
        has_returns = ~any_null(RETURNS.values())
        conditions = {
            **{f"coerced_{period}": col(f"coerced_{period}") for period in RETURNS},
            "missing_return": ~has_returns,
            "return_anomaly": has_returns & col("is_return_anomaly"),
            "expense_out_of_range": has_returns & col("is_expense_ratio_out_of_range"),
            "bad_date": col(REASON_COL) == "bad_date",
        }
        return self._count_screened(traced, conditions)
