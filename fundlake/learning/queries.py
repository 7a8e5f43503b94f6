"""Entry points that run each model on a directory containing either a stored warehouse or the raw feeds.

Results are written to `output_dir`, or to the shared scratch directory if none is given. The store properties
`<table>_model` and `<table>_quality` hold the fitted parameters and the evaluation metrics.
"""

from __future__ import annotations

import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundlake.learning import (
    categories,
    inflows,
    recommendations,
    segments,
    sip_stops,
    unusual,
)
from fundlake.scratch import materialize, scratch_scope, scratch_table
from fundlake.session import job_settings
from fundlake.sources.store import Store
from fundlake.warehouse.schema import FACT_TRANSACTIONS
from fundlake.warehouse.views import open_warehouse

logger = logging.getLogger(__name__)


def _publish_results(
    store: Store, table_name: str, model: object, **quality: float | None
) -> DataFrame:
    store.properties |= {
        f"{table_name}_model": asdict(model),
        f"{table_name}_quality": quality,
    }
    store.publish()
    logger.info("%s: %s %s", table_name, model, quality)
    return store.read(table_name)


def investor_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster investors into five segments by transaction frequency, amount and trading behavior."""
    store = Store.at(spark, output_dir)
    table_name = "investor_segments"
    profiles = materialize(
        segments.investor_profiles(open_warehouse(spark, data_dir).transactions)
    )
    model = segments.SegmentModel.fit(profiles)
    store.replace(table_name, model.assign(profiles))
    return _publish_results(store, table_name, model)


def sip_stop_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Return the predicted churn probability and actual outcome for each SIP paid in `last_month`.

    Data after `last_month` is excluded from training.
    """
    store = Store.at(spark, output_dir)
    table_name = "sip_stops"
    warehouse = open_warehouse(spark, data_dir)
    with job_settings(
        spark, input_bytes=warehouse.size_in_bytes(FACT_TRANSACTIONS)
    ), scratch_scope(spark):
        snapshots = scratch_table(
            sip_stops.build_active_sip_snapshots(warehouse.transactions, last_month),
            "sips",
        )
        model = sip_stops.SipChurnModel.fit(snapshots)
        predictions = store.replace(table_name, model.predict(snapshots))
        return _publish_results(
            store,
            table_name,
            model,
            area_under_roc=sip_stops.area_under_roc(predictions),
        )


def sip_inflow_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Forecast each fund's SIP inflow for the next three months as of `last_month`, alongside the actuals."""
    store = Store.at(spark, output_dir)
    table_name = "sip_inflows"
    monthly_inflows = materialize(
        inflows.monthly_inflows(
            open_warehouse(spark, data_dir).transactions, last_month
        )
    )
    model = inflows.InflowModel.fit(monthly_inflows)
    forecasts = store.replace(table_name, model.forecast(monthly_inflows, last_month))
    return _publish_results(
        store, table_name, model, **inflows.absolute_errors(forecasts)
    )


def fund_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 10, 1),
    k: int = 5,
) -> DataFrame:
    """Recommend the top `k` new funds for each investor based on purchases before `cutoff`.

    Hit rate is evaluated on later purchases and compared with a popularity baseline.
    """
    store = Store.at(spark, output_dir)
    table_name = "recommendations"
    history, holdout = recommendations.split_first_purchases(
        open_warehouse(spark, data_dir).transactions, cutoff
    )
    affinities = recommendations.house_affinities(history)
    model = recommendations.LoyaltyModel.fit(affinities)
    candidates = materialize(model.candidates(history, affinities, k))
    model_top_k = store.replace(
        table_name, recommendations.select_top_k_candidates(candidates, "score", k)
    )
    baseline_top_k = recommendations.select_top_k_candidates(
        candidates, "popularity", k
    )
    hit_rates = recommendations.hit_rates(
        history, holdout, model=model_top_k, most_bought=baseline_top_k
    )
    return _publish_results(store, table_name, model, **hit_rates)


def fund_category_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each fund's category from its prices, to fill in missing categories and detect mislabeled funds.

    Also stores the accuracy per category.
    """
    store = Store.at(spark, output_dir)
    predictions = store.replace(
        "categories",
        categories.predict_categories(open_warehouse(spark, data_dir).prices),
    )
    store.replace("category_accuracy", categories.accuracy_per_category(predictions))
    store.publish()
    return predictions


def unusual_transaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each transaction, relative to typical amounts for its investor and fund."""
    return unusual.score_amounts(open_warehouse(spark, data_dir).transactions)
