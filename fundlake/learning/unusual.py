"""Anomaly scoring for transaction amounts, to catch errors such as extra zeros that pass validation.

Amounts are assumed to be log-normal. The mean and variance for each transaction are estimated by hierarchical
shrinkage: by transaction type, then fund, then investor, then investor and fund. Each level is weighted by its number
of *other* transactions (leave-one-out), so new investors fall back to the fund and an outlier cannot mask itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, ln, sqrt, struct

from fundlake.operators.joins import join_group_summary
from fundlake.scratch import materialize

_BASELINE_KEYS = ["transaction_type", "investor_id", "amfi_code"]
_PRIOR_LEVEL_KEYS = {
    "market": ["transaction_type"],
    "fund": ["transaction_type", "amfi_code"],
    "investor": ["transaction_type", "investor_id"],
}

# Weight of the previous level's mean and variance, as pseudo-counts of transactions.
_MEAN_PRIOR, _VARIANCE_PRIOR = 0.5, 2.0
# Keeps a relative change of this size from being flagged, even after years of identical instalments.
_MIN_STDDEV = 0.2


def _update_prior(df: DataFrame, level: str) -> DataFrame:
    """Update `mean` and `variance` with the leave-one-out statistics of the given level."""
    log_amount = col("log_amount")
    moments = col(level)
    loo_count = moments["count"] - 1
    loo_sum = moments["sum"] - log_amount
    loo_sum_sq = moments["squares"] - log_amount * log_amount
    squared_deviations = greatest(
        loo_sum_sq - loo_sum * loo_sum / greatest(loo_count, lit(1)), lit(0.0)
    )
    dof = greatest(loo_count - 1, lit(0))
    return df.withColumns(
        {
            "mean": (loo_sum + _MEAN_PRIOR * col("mean")) / (loo_count + _MEAN_PRIOR),
            "variance": (squared_deviations + _VARIANCE_PRIOR * col("variance"))
            / (dof + _VARIANCE_PRIOR),
        }
    )


def score_amounts(transactions: DataFrame, review_threshold: float = 4.0) -> DataFrame:
    """Return each transaction with its `expected_amount`, absolute z-score on the log scale, and a review flag."""
    columns = [
        "transaction_id",
        "investor_id",
        "amfi_code",
        "transaction_date",
        "transaction_type",
        "amount",
    ]
    amounts_df = materialize(transactions.select(*columns)).withColumn(
        "log_amount", ln("amount")
    )
    moments = {
        "count": lit(1),
        "sum": col("log_amount"),
        "squares": col("log_amount") * col("log_amount"),
    }
    baseline_moments = struct(
        *[F.sum(value).alias(name) for name, value in moments.items()]
    )
    pooled_moments = struct(*[F.sum(f"habit.{name}").alias(name) for name in moments])

    stats_df = baseline_df = materialize(
        amounts_df.groupBy(*_BASELINE_KEYS).agg(baseline_moments.alias("habit"))
    )
    for level, keys in _PRIOR_LEVEL_KEYS.items():
        stats_df = join_group_summary(
            stats_df, baseline_df.groupBy(*keys).agg(pooled_moments.alias(level)), keys
        )
    estimates_df = amounts_df.join(stats_df, _BASELINE_KEYS).withColumns(
        {"mean": col("market.sum") / col("market.count"), "variance": lit(1.0)}
    )
    for level in [*_PRIOR_LEVEL_KEYS, "habit"]:
        estimates_df = _update_prior(estimates_df, level)
    z_score = F.abs(col("log_amount") - col("mean")) / sqrt(
        col("variance") + _MIN_STDDEV**2
    )
    scored_df = estimates_df.select(
        *columns, exp("mean").alias("expected_amount"), z_score.alias("score")
    )
    return scored_df.withColumn("needs_review", col("score") >= review_threshold)
