"""NAV time series and return calculations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    exp,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    stddev,
    unix_date,
    when,
)

from fundlake.analytics.terms import annualize_volatility, fund_window
from fundlake.functions.dates import month_start
from fundlake.functions.numbers import nav_ticks
from fundlake.functions.rates import solve_log_irr, cash_flow
from fundlake.operators.joins import asof_join
from fundlake.operators.series import expand_to_daily, trailing_extremes

# Maximum price staleness in as-of joins, long enough to cover weekly pricing and long weekends.
MAX_PRICE_AGE_DAYS = 7


def forward_fill_daily_prices(prices: DataFrame) -> DataFrame:
    """Forward-fill each fund's NAV to every calendar day from its first date to its last, regardless of gap length."""
    quotes = prices.select("amfi_code", col("nav_date").alias("priced_on"), "nav")
    is_filled = col("priced_on") < col("calendar_date")
    daily_prices = expand_to_daily(quotes, ["amfi_code"], "priced_on", "calendar_date")
    return daily_prices.select(
        "amfi_code", "calendar_date", "nav", "priced_on", is_filled.alias("is_carried")
    )


def with_price_as_of(
    df: DataFrame, prices: DataFrame, date_col: str, price_col: str
) -> DataFrame:
    """Add `price_col` with the fund's latest NAV on or up to a week before `date_col`, or null if there is none."""
    quotes = prices.select("amfi_code", "nav_date", col("nav").alias(price_col))
    return asof_join(
        df, quotes, ["amfi_code"], date_col, "nav_date", MAX_PRICE_AGE_DAYS
    ).drop("nav_date")


def daily_returns(prices: DataFrame, max_gap_days: int = 5) -> DataFrame:
    """Add `prev_date`, `prev_nav` and `daily_return` per fund. The return is null if the gap exceeds `max_gap_days`."""
    window = fund_window("nav_date")
    lagged = prices.withColumns(
        {"prev_date": lag("nav_date").over(window), "prev_nav": lag("nav").over(window)}
    )
    is_recent = datediff("nav_date", "prev_date") <= max_gap_days
    return lagged.withColumn(
        "daily_return", when(is_recent, col("nav") / col("prev_nav") - 1)
    )


def known_daily_returns(prices: DataFrame, *fund_columns: str) -> DataFrame:
    """Select the non-null daily returns along with `fund_columns`, the fund code and the date."""
    returns = daily_returns(prices).filter(col("daily_return").isNotNull())
    return returns.select(*fund_columns, "amfi_code", "nav_date", "daily_return")


def monthly_returns(prices: DataFrame) -> DataFrame:
    """Compute open, high, low, close and mean NAV per fund and month, and the month-over-month return.

    The return is null if the fund has no prices in the previous calendar month.
    """
    monthly_ohlc = prices.groupBy(
        "amfi_code", month_start("nav_date").alias("month_start")
    ).agg(
        count("*").alias("nav_days"),
        min_by("nav", "nav_date").alias("open_nav"),
        F.max("nav").alias("high_nav"),
        F.min("nav").alias("low_nav"),
        max_by("nav", "nav_date").alias("close_nav"),
        avg("nav").alias("avg_nav"),
    )
    window = fund_window("month_start")
    is_consecutive_month = lag("month_start").over(window) == add_months(
        "month_start", -1
    )
    monthly_return = col("close_nav") / lag("close_nav").over(window) - 1
    return monthly_ohlc.withColumn(
        "monthly_return", when(is_consecutive_month, monthly_return)
    )


def rolling_stats(prices: DataFrame) -> DataFrame:
    """Compute mean NAV and volatility over the trailing 30 calendar days, and the trailing 365-day high and low."""
    window_30d = fund_window(unix_date("nav_date")).rangeBetween(-29, 0)
    stats_30d = daily_returns(prices).select(
        "amfi_code",
        "nav_date",
        "nav",
        avg("nav").over(window_30d).alias("avg_nav_30d"),
        annualize_volatility(stddev("daily_return").over(window_30d)).alias(
            "volatility_30d"
        ),
    )
    return trailing_extremes(
        stats_30d, ["amfi_code"], "nav_date", "nav", 365, "high_365d", "low_365d"
    ).drop("nav")


def price_spikes(prices: DataFrame, threshold_pct: int = 20) -> DataFrame:
    """Find prices more than `threshold_pct` above, or below, both adjacent prices. Level shifts are not flagged."""
    window = fund_window("nav_date")
    with_adjacent = prices.withColumns(
        {"prev_nav": lag("nav").over(window), "next_nav": lead("nav").over(window)}
    )
    curr = nav_ticks("nav") * 100
    prev = nav_ticks("prev_nav")
    nxt = nav_ticks("next_nav")
    upper = 100 + threshold_pct
    lower = 100 - threshold_pct
    is_up = (curr > prev * upper) & (curr > nxt * upper)
    is_down = (curr < prev * lower) & (curr < nxt * lower)
    return with_adjacent.filter(is_up | is_down).select(
        "amfi_code",
        "nav_date",
        "nav",
        "prev_nav",
        "next_nav",
        when(is_up, "up").otherwise("down").alias("direction"),
        (col("nav") / ((col("prev_nav") + col("next_nav")) / 2)).alias("ratio"),
    )


def compare_reported_and_implied_returns(
    performance: DataFrame, prices: DataFrame, tolerance_pct: str = "0.5"
) -> DataFrame:
    """Compare each reported one-year return with the NAV-implied return and flag mismatches."""
    reports = performance.select(
        "amfi_code",
        "period_end_date",
        add_months("period_end_date", -12).alias("period_start_date"),
        col("returns_1y_pct").alias("reported_pct"),
    )
    with_navs = with_price_as_of(reports, prices, "period_start_date", "start_nav")
    with_navs = with_price_as_of(with_navs, prices, "period_end_date", "end_nav")
    implied = 100 * (col("end_nav") / col("start_nav") - 1)

    # The tolerance is inclusive, so cross-multiply decimals to avoid rounding errors from division.
    start, end = (
        col(name).try_cast("decimal(14,4)") for name in ("start_nav", "end_nav")
    )
    reported = col("reported_pct").try_cast("decimal(21,10)")
    tolerance = Decimal(tolerance_pct)
    is_match = (end * 100).between(
        start * (reported + (100 - tolerance)), start * (reported + (100 + tolerance))
    )
    is_float_mismatch = F.abs(implied - col("reported_pct")) > float(tolerance)
    return with_navs.select(
        "amfi_code",
        "period_end_date",
        "reported_pct",
        "start_nav",
        "end_nav",
        implied.alias("implied_pct"),
        coalesce(~is_match, is_float_mismatch).alias("is_mismatch"),
    )


def sip_backtest(
    prices: DataFrame, instalment: float = 1000.0, min_instalments: int = 12
) -> DataFrame:
    """Compute the final value and annual growth factor of a SIP that buys on each fund's first NAV date every month."""
    window = Window.partitionBy("amfi_code")
    latest_cols = {
        "end_date": F.max("nav_date").over(window),
        "end_nav": max_by("nav", "nav_date").over(window),
    }
    purchases = (
        prices.withColumns(latest_cols)
        .groupBy("amfi_code", "end_date", "end_nav", month_start("nav_date"))
        .agg(
            F.min("nav_date").alias("bought_on"), min_by("nav", "nav_date").alias("nav")
        )
    )
    plans = purchases.groupBy("amfi_code", "end_date").agg(
        count("*").alias("instalments"),
        F.sum(instalment * (col("end_nav") / col("nav"))).alias("final_value"),
        collect_list(cash_flow(lit(-instalment), "bought_on", "end_date")).alias(
            "payments"
        ),
    )
    cash_flows = array_append(
        "payments", cash_flow("final_value", "end_date", "end_date")
    )
    # The solver's bracket covers the log of any ratio of two doubles, even when annualized from a single day.
    annual_factor = exp(solve_log_irr(cash_flows, -1e6, 1e6, tolerance=1e-15))
    return plans.filter(col("instalments") >= min_instalments).select(
        "amfi_code",
        "instalments",
        "end_date",
        "final_value",
        annual_factor.alias("annual_factor"),
    )
