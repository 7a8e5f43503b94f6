"""Next-quarter churn prediction for active SIPs, using logistic regression trained on earlier quarters."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    lead,
    least,
    lit,
    ln,
    sequence,
    when,
)

from fundlake.analytics.terms import is_redemption, is_sip, is_verified
from fundlake.functions.dates import month_number
from fundlake.learning import WEIGHT_PLACES
from fundlake.operators.joins import join_group_summary
from fundlake.scratch import scratch_table

MONTHS_PER_QUARTER = 3


def _holdings_at_cutoffs(monthly_activity: DataFrame) -> DataFrame:
    """Compute each holding's running totals at every quarterly cutoff since its first month, in one ordered pass.

    `recently_paid`, `unverified` and `stopped` are valid only if the holding has a trade in the cutoff month.
    """
    month = col("month")
    paid_month = when(col("paid"), col("month"))
    holding_window = Window.partitionBy("investor_id", "amfi_code").orderBy("month")
    cumulative_window = holding_window.rowsBetween(Window.unboundedPreceding, 0)
    totals = monthly_activity.filter(month <= MONTHS_PER_QUARTER).select(
        "investor_id",
        "amfi_code",
        count(paid_month).over(cumulative_window).alias("paid_months"),
        F.min(paid_month).over(cumulative_window).alias("first_paid"),
        F.max(paid_month).over(cumulative_window).alias("last_paid"),
        count(paid_month)
        .over(holding_window.rangeBetween(-MONTHS_PER_QUARTER, -1))
        .alias("recently_paid"),
        "unverified",
        F.sum("trades").over(cumulative_window).alias("trades"),
        F.sum("redemptions").over(cumulative_window).alias("redemptions"),
        (
            count(paid_month).over(holding_window.rangeBetween(1, MONTHS_PER_QUARTER))
            == 0
        ).alias("stopped"),
        "month",
        least(lead(month).over(holding_window) - 1, lit(0)).alias("until"),
    )
    # Forward-fill each month's totals to every cutoff before the holding's next active month.
    min_quarters_back = ceil(-col("until") / MONTHS_PER_QUARTER).cast("int")
    max_quarters_back = floor(-month / MONTHS_PER_QUARTER).cast("int")
    return (
        totals.filter(min_quarters_back <= max_quarters_back)
        .select(
            explode(sequence(min_quarters_back, max_quarters_back)).alias(
                "quarters_back"
            ),
            *totals.drop("month", "until").columns,
        )
        .withColumns(
            {
                name: col(name) + MONTHS_PER_QUARTER * col("quarters_back")
                for name in ("first_paid", "last_paid")
            }
        )
    )


def build_active_sip_snapshots(transactions: DataFrame, last_month: date) -> DataFrame:
    """Build one row per SIP and cutoff month in which it was paid, with `quarters_back` counted from `last_month`.

    The `stopped` label covers the quarter after the cutoff. All other columns use only data up to the cutoff.
    """
    monthly_activity = transactions.groupBy(
        "investor_id",
        "amfi_code",
        (month_number("transaction_date") - month_number(lit(last_month))).alias(
            "month"
        ),
    ).agg(
        bool_or(is_sip()).alias("paid"),
        bool_or(~is_verified()).alias("unverified"),
        count("*").alias("trades"),
        count_if(is_redemption()).alias("redemptions"),
    )
    holdings = scratch_table(_holdings_at_cutoffs(monthly_activity), "holdings")
    # Smooth with a prior of 0.5 stops in 12 months so that a short history does not give an extreme rate.
    investor_features = holdings.groupBy("quarters_back", "investor_id").agg(
        ((count_if(col("last_paid") < -1) + 0.5) / (F.sum("paid_months") + 12)).alias(
            "stops_per_month"
        ),
        (F.sum("redemptions") / F.sum("trades")).alias("redemption_share"),
    )
    return join_group_summary(
        holdings.filter(col("last_paid") == 0),
        investor_features,
        ["quarters_back", "investor_id"],
    )


def _churn_features() -> dict[str, Column]:
    return {
        "log_paid_months": ln("paid_months"),
        "regularity": col("paid_months") / (1 - col("first_paid")),
        "recently_paid": col("recently_paid").cast("double"),
        "unverified": col("unverified").cast("double"),
        "stops_per_month": col("stops_per_month"),
        "redemption_share": col("redemption_share"),
    }


@dataclass(frozen=True)
class SipChurnModel:
    """Logistic regression intercept and per-feature weights for the log-odds of SIP churn."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, snapshots: DataFrame) -> SipChurnModel:
        """Fit on the earlier quarters from `build_active_sip_snapshots`, whose labels were known by `last_month`."""
        training_snapshots = snapshots.filter(col("quarters_back") > 0)
        num_churned, num_retained = training_snapshots.agg(
            count_if("stopped"), count_if(~col("stopped"))
        ).first()
        if not (num_churned and num_retained):
            return cls(math.log((num_churned + 1) / (num_retained + 1)), {})
        features = _churn_features()
        examples = training_snapshots.select(
            array_to_vector(array(*features.values())), col("stopped").cast("double")
        )
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
            examples.toDF("features", "label")
        )
        weights = model.coefficients.toArray().round(WEIGHT_PLACES).tolist()
        return cls(round(model.intercept, WEIGHT_PLACES), dict(zip(features, weights)))

    def predict(self, snapshots: DataFrame) -> DataFrame:
        """Return the `stop_probability` and actual outcome for each SIP in the latest snapshot."""
        features = _churn_features()
        log_odds = sum(
            (weight * features[name] for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return snapshots.filter(col("quarters_back") == 0).select(
            "investor_id",
            "amfi_code",
            "paid_months",
            "stopped",
            (1 / (1 + exp(-log_odds))).alias("stop_probability"),
        )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of the churn predictions, or None unless both classes are present."""
    if not predictions.agg(bool_or("stopped") & ~bool_and("stopped")).first()[0]:
        return None
    labelled = predictions.withColumn("label", col("stopped").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="stop_probability").evaluate(
        labelled
    )
