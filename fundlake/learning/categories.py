"""Fund category prediction from prices: choose the category whose mean daily returns best explain the fund's returns.

This is a nearest-centroid classifier. It stores a sum and a count per category and day, from which a fund's own
contribution can be subtracted. This gives a leave-one-out prediction for every fund at the cost of a single fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    least,
    lit,
    rint,
    struct,
    when,
)

from fundlake.analytics.returns import known_daily_returns
from fundlake.operators.joins import broadcast_if_small
from fundlake.operators.selection import keep_last
from fundlake.scratch import materialize

# Daily returns are clipped to this magnitude, since larger ones are mostly misplaced decimal points.
_MAX_ABS_DAILY_RETURN = 0.1


def _leave_one_out_majority_class(funds: DataFrame) -> Column:
    """Return the fallback category for a fund that has no dates in common with a labelled fund.

    Leaving one fund out can only swap the two largest categories.
    """
    category_counts = (
        funds.filter(col("category").isNotNull()).groupBy("category").count()
    )
    top_two = category_counts.orderBy(desc("count"), desc("category")).limit(2)
    top_categories = top_two.agg(collect_list(struct("count", "category"))).scalar()

    def exclude_current_fund(entry: Column) -> Column:
        count = entry["count"] - entry["category"].eqNullSafe(col("category")).cast(
            "int"
        )
        return struct(count, when(count > 0, entry["category"]).alias("category"))

    return array_max(
        array(*[exclude_current_fund(get(top_categories, index)) for index in range(2)])
    )["category"]


def predict_categories(prices: DataFrame, min_return_days: int = 60) -> DataFrame:
    """Return the listed `category` and a leave-one-out prediction for each fund with enough daily returns."""
    # Scale returns to integer millionths so that subtracting a fund from a sum is exact.
    scaled_return = rint(
        greatest(
            least("daily_return", lit(_MAX_ABS_DAILY_RETURN)),
            lit(-_MAX_ABS_DAILY_RETURN),
        )
        * 1e6
    )
    fund_columns = ["amfi_code", "return_days", "category"]
    returns = materialize(
        known_daily_returns(prices, "category")
        .withColumn("return_days", F.count("*").over(Window.partitionBy("amfi_code")))
        .filter(col("return_days") >= min_return_days)
        .select(*fund_columns, "nav_date", scaled_return.alias("move"))
    )
    centroids = (
        returns.filter(col("category").isNotNull())
        .groupBy(col("category").alias("candidate"), "nav_date")
        .agg(F.sum("move").alias("total"), F.count("*").alias("members"))
    )
    actual = col("move")
    is_member = col("candidate").eqNullSafe(col("category")).cast("int")
    expected = (col("total") - is_member * actual) / (col("members") - is_member)
    scores = (
        returns.join(broadcast_if_small(centroids), "nav_date")
        .filter(col("members") > is_member)
        .groupBy("amfi_code", "candidate")
        .agg(
            F.sum(actual * actual - (actual - expected) * (actual - expected)).alias(
                "explained"
            )
        )
    )
    funds = materialize(returns.select(*fund_columns).distinct())
    return funds.join(
        keep_last(scores, ["amfi_code"], ["explained", "candidate"]),
        "amfi_code",
        "left",
    ).select(
        *fund_columns,
        coalesce("candidate", _leave_one_out_majority_class(funds)).alias(
            "predicted_category"
        ),
    )


def accuracy_per_category(predictions: DataFrame) -> DataFrame:
    """Return the fund count and prediction accuracy for each listed category."""
    is_correct = col("category").eqNullSafe(col("predicted_category"))
    labelled = predictions.filter(col("category").isNotNull())
    return labelled.groupBy("category").agg(
        F.count("*").alias("funds"), avg(is_correct.cast("int")).alias("accuracy")
    )
