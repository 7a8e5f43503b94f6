"""Next-quarter SIP inflow forecasts per fund, using an autoregressive model pooled across all funds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from fundlake.analytics.terms import is_sip
from fundlake.functions.dates import month_number
from fundlake.functions.exact import exact_sum
from fundlake.learning import WEIGHT_PLACES

BASELINE_MONTHS = 12
HORIZONS = (1, 2, 3)
LAGS = (0, 1, 2)


def monthly_inflows(transactions: DataFrame, last_month: date) -> DataFrame:
    """Return each fund's map of monthly `inflows` and its monthly mean for the year ending in `last_month`.

    Map keys are month offsets from `last_month`, so positive keys are the months to forecast. The mean
    is null for a fund with no SIP in that year.
    """
    month_offset = month_number("transaction_date") - month_number(lit(last_month))
    trailing_year_total = exact_sum(
        when(col("month").between(1 - BASELINE_MONTHS, 0), col("inflow"))
    )
    return (
        transactions.filter(is_sip() & (month_offset <= max(HORIZONS)))
        .groupBy("amfi_code", month_offset.alias("month"))
        .agg(exact_sum("amount").alias("inflow"))
        .groupBy("amfi_code")
        .agg(
            (trailing_year_total / BASELINE_MONTHS).alias("baseline_amount"),
            map_from_entries(collect_list(struct("month", "inflow"))).alias("inflows"),
        )
    )


def _inflow_at_offset(months_after_origin: Column | int) -> Column:
    return coalesce(
        try_element_at("inflows", col("origin") + months_after_origin), lit(0.0)
    )


def _build_forecast_examples(inflows: DataFrame, origins: Column) -> DataFrame:
    """Explode to one row per fund, forecast origin and horizon."""
    return inflows.withColumn("origin", explode(origins)).withColumn(
        "horizon", explode(lit(list(HORIZONS)))
    )


def _lag_features() -> list[Column]:
    """Build one lagged inflow feature per horizon and lag, so that each horizon gets its own weights."""
    return [
        when(col("horizon") == horizon, _inflow_at_offset(-lag)).otherwise(0.0)
        for horizon in HORIZONS
        for lag in LAGS
    ]


@dataclass(frozen=True)
class InflowModel:
    """Linear model of the change in inflow from the latest month. With no weights, that month is carried forward."""

    weights: list[float]

    @classmethod
    def fit(cls, inflows: DataFrame) -> InflowModel:
        """Fit on every historical origin and horizon. Noise grows with inflow, so large funds are down-weighted."""
        recent_inflow = sum(_inflow_at_offset(-lag) for lag in LAGS)
        months = map_keys("inflows")
        origins_with_inflow = flatten(
            transform(months, lambda month: sequence(month, month + max(LAGS)))
        )
        # Before the feed's first month, inflows are unknown rather than zero.
        first_origin = inflows.agg(F.min(array_min(months)) + max(LAGS)).scalar()
        examples = (
            _build_forecast_examples(inflows, array_distinct(origins_with_inflow))
            .filter(
                (col("origin") >= first_origin) & (col("origin") + col("horizon") <= 0)
            )
            .select(
                array_to_vector(array(*_lag_features())),
                _inflow_at_offset(col("horizon")) - _inflow_at_offset(0),
                1 / recent_inflow,
            )
            .toDF("features", "label", "weight")
        )
        if examples.filter(col("label") != 0).isEmpty():
            return cls([])
        model = LinearRegression(
            fitIntercept=False, weightCol="weight", solver="normal"
        ).fit(examples)
        return cls(model.coefficients.toArray().round(WEIGHT_PLACES).tolist())

    def forecast(self, inflows: DataFrame, last_month: date) -> DataFrame:
        """Return the actual, baseline and forecast inflow per fund and forecast month, for funds with a baseline."""
        prediction = sum(
            (
                weight * feature
                for weight, feature in zip(self.weights, _lag_features())
            ),
            _inflow_at_offset(0),
        )
        return _build_forecast_examples(
            inflows.dropna(subset="baseline_amount"), lit([0])
        ).select(
            "amfi_code",
            add_months(lit(last_month.replace(day=1)), "horizon").alias("month_start"),
            _inflow_at_offset(col("horizon")).alias("actual_amount"),
            "baseline_amount",
            greatest(prediction, lit(0.0)).alias("forecast_amount"),
        )


def absolute_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error of the forecast and of the baseline."""
    errors = [
        F.sum(F.abs(col(f"{method}_amount") - col("actual_amount"))).alias(
            f"{method}_error"
        )
        for method in ("forecast", "baseline")
    ]
    return forecasts.agg(*errors).first().asDict()
