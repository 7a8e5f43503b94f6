"""Column expressions shared by the analytics modules."""

from __future__ import annotations

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, count, when

from fundlake.functions import ColumnOrName
from fundlake.functions.exact import exact_sum_if

TRADING_DAYS_PER_YEAR = 252


def is_sip() -> Column:
    """Return whether a transaction is an instalment of a recurring purchase (SIP)."""
    return col("transaction_type") == "SIP"


def is_lumpsum() -> Column:
    """Return whether a transaction is a one-off purchase."""
    return col("transaction_type") == "Lumpsum"


def is_redemption() -> Column:
    """Return whether a transaction is a redemption (a fund outflow)."""
    return col("transaction_type") == "Redemption"


def is_purchase() -> Column:
    """Return whether a transaction is a purchase (a fund inflow)."""
    return ~is_redemption()


def is_verified() -> Column:
    """Return whether the investor was KYC-verified at the time of the transaction."""
    return col("kyc_status") == "Verified"


def inflow() -> Column:
    """Return the signed transaction amount: positive for purchases and negative for redemptions."""
    return when(is_redemption(), -col("amount")).otherwise(col("amount"))


def flow_aggregates() -> list[Column]:
    """Return aggregate expressions for the `transactions` count and the exact sums of `purchases` and `redemptions`."""
    return [
        count("*").alias("transactions"),
        exact_sum_if(is_purchase(), "amount").alias("purchases"),
        exact_sum_if(is_redemption(), "amount").alias("redemptions"),
    ]


def fund_window(order_by: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by fund and ordered by `order_by`."""
    return Window.partitionBy("amfi_code").orderBy(order_by)


def annualize_volatility(daily_stddev: Column) -> Column:
    """Annualize the standard deviation of daily returns."""
    return daily_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)
