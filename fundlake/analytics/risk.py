"""Fund risk metrics, both standalone and relative to a category benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    covar_samp,
    least,
    product,
    row_number,
    sqrt,
    stddev,
    struct,
    try_divide,
    variance,
    when,
)

from fundlake.analytics.returns import known_daily_returns
from fundlake.analytics.terms import (
    TRADING_DAYS_PER_YEAR,
    annualize_volatility,
    fund_window,
)
from fundlake.functions.numbers import nav_ticks, has_variation
from fundlake.operators.joins import broadcast_if_small, join_null_safe
from fundlake.operators.ordered import median_by_row_number, with_group_row_number

MIN_RETURN_DAYS = 20


def risk_metrics(prices: DataFrame, risk_free_rate: float = 0.06) -> DataFrame:
    """Compute each fund's annualized return, volatility and Sharpe ratio, and its daily 95% historical VaR and CVaR."""
    ranked = known_daily_returns(prices).withColumns(
        {
            "worst": row_number().over(fund_window("daily_return")),
            "return_days": count("*").over(Window.partitionBy("amfi_code")),
        }
    )
    tail_return = when(
        col("worst") <= ceil(col("return_days") / 20), col("daily_return")
    )
    annual_return = avg("daily_return") * TRADING_DAYS_PER_YEAR
    volatility = when(
        has_variation("daily_return"), annualize_volatility(stddev("daily_return"))
    ).otherwise(0.0)
    return (
        ranked.filter(col("return_days") >= MIN_RETURN_DAYS)
        .groupBy("amfi_code", "return_days")
        .agg(
            annual_return.alias("annual_return"),
            volatility.alias("volatility"),
            try_divide(annual_return - risk_free_rate, volatility).alias("sharpe"),
            F.max(tail_return).alias("var_95"),
            least(avg(tail_return), F.max(tail_return)).alias("cvar_95"),
        )
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each fund's maximum drawdown, with the earliest dates of its peak, trough and recovery.

    The dates are null for a fund with no drawdown.
    """
    cumulative_window = fund_window("nav_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Dividing integer ticks yields the same double for equal drawdowns from different peaks, so ties break by date.
    ratio_to_peak = nav_ticks("nav") / nav_ticks("peak")
    trough = F.min(struct(ratio_to_peak.alias("kept"), "nav_date", "peak")).over(
        Window.partitionBy("amfi_code")
    )
    date = col("nav_date")
    has_drawdown = col("trough.kept") < 1
    at_peak = col("nav") >= col("trough.peak")
    return (
        prices.withColumn("peak", F.max("nav").over(cumulative_window))
        .withColumn("trough", trough)
        .groupBy("amfi_code")
        .agg(
            (1 - F.min("trough.kept")).alias("max_drawdown"),
            F.min(when(has_drawdown & at_peak, date)).alias("peak_date"),
            F.min(when(has_drawdown, col("trough.nav_date"))).alias("trough_date"),
            F.min(
                when(has_drawdown & at_peak & (date > col("trough.nav_date")), date)
            ).alias("recovery_date"),
        )
    )


def _rank_returns_within_category(prices: DataFrame) -> DataFrame:
    """Assign row numbers to daily returns within each category and date. Scales to any number of funds per group."""
    returns = known_daily_returns(prices, "category")
    return with_group_row_number(
        returns,
        ["category", "nav_date"],
        ["daily_return", "amfi_code"],
        "place",
        "funds",
    )


def _median_returns(ranked: DataFrame) -> DataFrame:
    median = median_by_row_number("daily_return", "place", "funds")
    return ranked.groupBy("category", "nav_date", "funds").agg(
        median.alias("median_return")
    )


def category_index(prices: DataFrame) -> DataFrame:
    """Build a base-100 benchmark index per category by compounding the median daily return of its funds."""
    cumulative_window = (
        Window.partitionBy("category")
        .orderBy("nav_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    index_level = 100 * product(1 + col("median_return")).over(cumulative_window)
    return _median_returns(_rank_returns_within_category(prices)).withColumn(
        "index_level", index_level
    )


def beta_to_category(prices: DataFrame) -> DataFrame:
    """Compute each fund's beta, correlation, excess return and tracking error against its category benchmark.

    The benchmark includes the fund itself.
    """
    ranked = _rank_returns_within_category(prices)
    benchmark = broadcast_if_small(_median_returns(ranked).drop("funds"))
    fund_col = "daily_return"
    benchmark_col = "median_return"
    covariance = covar_samp(fund_col, benchmark_col)
    active_return = col(fund_col) - col(benchmark_col)
    correlation = try_divide(
        covariance, sqrt(variance(fund_col) * variance(benchmark_col))
    )
    return (
        join_null_safe(ranked, benchmark, ["category", "nav_date"])
        .groupBy("amfi_code", "category")
        .agg(
            count("*").alias("return_days"),
            when(
                has_variation(benchmark_col),
                try_divide(covariance, variance(benchmark_col)),
            ).alias("beta"),
            when(
                has_variation(benchmark_col) & has_variation(fund_col), correlation
            ).alias("correlation"),
            (avg(active_return) * TRADING_DAYS_PER_YEAR).alias("excess_return"),
            annualize_volatility(stddev(active_return)).alias("tracking_error"),
        )
        .filter(col("return_days") >= MIN_RETURN_DAYS)
    )
