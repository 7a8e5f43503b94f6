"""Numerical solver for the internal rate of return (IRR) of dated cash flows, which has no closed form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, datediff, sort_array, struct

from fundlake.functions import ColumnOrName, as_column
from fundlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

DAYS_PER_YEAR = 365


def _bisect(
    cash_flows: pa.Array, lower_bound: float, upper_bound: float, tolerance: float
) -> pa.Array:
    """Run vectorized bisection over a batch of non-empty cash flow lists."""
    entries = cash_flows.flatten()
    sizes = cash_flows.value_lengths().to_numpy()
    years = entries.field("years").to_numpy()
    amounts = entries.field("amount").to_numpy()
    row_indices = np.repeat(np.arange(len(cash_flows)), sizes)
    offsets = np.cumsum(sizes) - sizes

    def future_value_sign(log_rate: np.ndarray) -> np.ndarray:
        exponents = np.where(amounts != 0, log_rate[row_indices] * years, -1e300)
        # Dividing by each list's largest factor preserves the sign and avoids overflow over very long periods.
        factors = np.exp(
            exponents - np.maximum.reduceat(exponents, offsets)[row_indices]
        )
        return np.sign(np.add.reduceat(amounts * factors, offsets))

    low = np.full(len(cash_flows), lower_bound)
    high = np.full(len(cash_flows), upper_bound)
    sign_at_low = future_value_sign(low)
    bracketed = sign_at_low * future_value_sign(high) < 0
    for _ in range(int(np.ceil(np.log2((upper_bound - lower_bound) / tolerance)))):
        midpoint = (low + high) / 2
        relative_sign = future_value_sign(midpoint) * sign_at_low
        low = np.where(relative_sign >= 0, midpoint, low)
        high = np.where(relative_sign <= 0, midpoint, high)
    return pa.array((low + high) / 2, mask=~bracketed)


def cash_flow(
    amount: ColumnOrName, flow_date: ColumnOrName, valuation_date: ColumnOrName
) -> Column:
    """Build one cash flow struct for the arrays passed to `solve_log_irr`."""
    years = datediff(valuation_date, flow_date) / DAYS_PER_YEAR
    return struct(
        years.alias("years"), as_column(amount).cast("double").alias("amount")
    )


def solve_log_irr(
    cash_flows: ColumnOrName, lower_bound: float, upper_bound: float, tolerance: float
) -> Column:
    """Find an x = ln(1 + IRR) within the bounds at which the cash flows, compounded by exp(x) a year, sum to zero.

    Returns null unless the sum has strictly opposite signs at the two bounds.
    """

    @arrow_udf("double")
    def solve(batch: pa.Array) -> pa.Array:
        return _bisect(batch, lower_bound, upper_bound, tolerance)

    return solve(sort_array(cash_flows))
