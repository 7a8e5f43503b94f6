"""Tests for model accuracy on held-out data and for the absence of data leakage."""

from __future__ import annotations

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_format, lit, pmod, when, xxhash64

from fundlake.learning import (
    categories,
    queries,
    recommendations,
    segments,
    sip_stops,
    unusual,
)
from fundlake.learning.inflows import InflowModel, monthly_inflows
from fundlake.sources.store import Store
from fundlake.warehouse.schema import FACT_NAV, FACT_TRANSACTIONS
from fundlake.warehouse.views import open_warehouse
from tests.awkward_feeds import generate_edge_case_feeds
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_df,
    to_sorted_tuples,
    to_tuples,
    write_feeds,
)


@pytest.fixture(scope="module")
def warehouse(spark, data_root, tmp_path_factory):
    """Build a warehouse from the largest sample dataset, cleaned once for the whole module."""
    feeds = open_warehouse(spark, str(data_root / "sf0.1"))
    store = Store(spark, str(tmp_path_factory.mktemp("facts")))
    store.replace("dim_fund", feeds.funds)
    for fact in (FACT_NAV, FACT_TRANSACTIONS):
        store.replace(fact.name, fact.conform(feeds.fact(fact)))
    store.publish()
    return store.root


@pytest.fixture(scope="module")
def transactions(spark, warehouse):
    month = date_format("transaction_date", "yyyy-MM").alias("month")
    df = open_warehouse(spark, warehouse).transactions
    return (
        df.select("investor_id", "amfi_code", "transaction_type", "amount", month)
        .toArrow()
        .to_pandas()
    )


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, warehouse, transactions, tmp_path
):
    result_df = queries.investor_segments(spark, warehouse, str(tmp_path))
    result_pdf = result_df.toArrow().to_pandas().set_index("investor_id").sort_index()
    flagged_pdf = transactions.assign(
        sip=transactions.transaction_type == "SIP",
        out=transactions.transaction_type == "Redemption",
    )
    profiles = flagged_pdf.groupby("investor_id").agg(
        {
            "month": "size",
            "amfi_code": "nunique",
            "amount": "mean",
            "sip": "mean",
            "out": "mean",
        }
    )
    np.testing.assert_allclose(result_pdf.drop(columns="segment"), profiles)

    features = np.hstack([np.log(profiles.values[:, :3]), profiles.values[:, 3:]])
    features, labels = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), result_pdf.segment.values
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            ((features - features[labels == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert np.choose(labels, distances).sum() <= 0.45 * (features**2).sum()
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.9

    saved_model = segments.SegmentModel(
        **Store(spark, str(tmp_path)).properties["investor_segments_model"]
    )
    assert_same_rows(
        saved_model.assign(result_df.drop("segment")).toArrow(), result_df.toArrow()
    )


def test_sip_stops_are_predicted_better_than_chance(
    spark, warehouse, transactions, tmp_path
):
    result = (
        queries.sip_stop_prediction(spark, warehouse, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    sip_months = (
        transactions[transactions.transaction_type == "SIP"]
        .groupby(["investor_id", "amfi_code"])
        .month.agg(set)
    )
    assert sorted(
        result.drop(columns="stop_probability").itertuples(index=False, name=None)
    ) == [
        (
            *holding,
            sum(month < "2026" for month in months),
            not months & {"2026-01", "2026-02", "2026-03"},
        )
        for holding, months in sip_months.items()
        if "2025-12" in months
    ]
    stop_count = result.stopped.sum()
    auc = (
        result.stop_probability.rank()[result.stopped].mean() - (stop_count + 1) / 2
    ) / (len(result) - stop_count)
    assert auc >= 0.62 and result.stop_probability.between(0, 1).all()
    metrics = Store(spark, str(tmp_path)).properties["sip_stops_quality"]
    assert metrics == {"area_under_roc": pytest.approx(auc, abs=1e-3)}


def test_inflow_forecast_beats_prior_year_mean(
    spark, warehouse, transactions, tmp_path
):
    result = (
        queries.sip_inflow_forecast(spark, warehouse, str(tmp_path))
        .orderBy("amfi_code", "month_start")
        .toPandas()
    )
    sips = transactions[transactions.transaction_type == "SIP"]
    inflows = sips.pivot_table(
        "amount", "amfi_code", "month", aggfunc="sum", fill_value=0
    )
    baseline = inflows.loc[:, "2025-01":"2025-12"].mean(axis=1)
    np.testing.assert_allclose(
        result.actual_amount,
        inflows.loc[baseline > 0, "2026-01":"2026-03"].values.ravel(),
    )
    np.testing.assert_allclose(result.baseline_amount, baseline[baseline > 0].repeat(3))
    errors = {
        f"{name}_error": (result[f"{name}_amount"] - result.actual_amount).abs().sum()
        for name in ("forecast", "baseline")
    }
    assert (
        errors["forecast_error"] < errors["baseline_error"]
        and (result.forecast_amount >= 0).all()
    )
    assert Store(spark, str(tmp_path)).properties[
        "sip_inflows_quality"
    ] == pytest.approx(errors)


def test_training_data_includes_oldest_history(spark):
    rows = [
        ("I1", 1, date(2020, month, 1), "SIP", "Verified", 100.0 * month**2)
        for month in range(1, 13)
    ]
    schema = "investor_id string, amfi_code bigint, transaction_date date, transaction_type string, kyc_status string"
    history_df = make_df(spark, f"{schema}, amount double", rows)
    last_month = date(2025, 12, 1)
    assert any(InflowModel.fit(monthly_inflows(history_df, last_month)).weights)
    labels = to_sorted_tuples(
        sip_stops.build_active_sip_snapshots(history_df, last_month),
        "quarters_back",
        "stopped",
    )
    assert labels == [(20, True), (21, False), (22, False), (23, False)]


def test_recommendations_beat_popularity_baseline(
    spark, warehouse, transactions, tmp_path
):
    result_df = queries.fund_recommendations(spark, warehouse, str(tmp_path))
    by_investor = (
        result_df.toArrow()
        .to_pandas()
        .sort_values("suggestion_rank")
        .groupby("investor_id")
    )
    purchases = transactions[transactions.transaction_type != "Redemption"]
    train_funds = (
        purchases[purchases.month < "2025-10"]
        .groupby("investor_id")
        .amfi_code.agg(set)
        .to_dict()
    )
    holdout_funds = (
        purchases[purchases.month >= "2025-10"]
        .groupby("investor_id")
        .amfi_code.agg(set)
        .to_dict()
    )
    buyer_counts = Counter(code for codes in train_funds.values() for code in codes)
    most_bought = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    recommended = by_investor.amfi_code.agg(set).to_dict()
    assert (
        recommended.keys() == train_funds.keys()
        and not (by_investor.score.diff() > 0).any()
    )

    hits = []
    for investor, codes in train_funds.items():
        assert len(recommended[investor] - codes) == 5
        if new_funds := {
            code
            for code in holdout_funds.get(investor, set()) - codes
            if code in buyer_counts
        }:
            popular_funds = [
                code for code in most_bought[: len(codes) + 5] if code not in codes
            ][:5]
            hits.append(
                (
                    bool(new_funds & recommended[investor]),
                    bool(new_funds.intersection(popular_funds)),
                )
            )
    model_hit_rate, baseline_hit_rate = np.mean(hits, axis=0)
    assert len(hits) >= 1000 and model_hit_rate > baseline_hit_rate
    assert Store(spark, str(tmp_path)).properties[
        "recommendations_quality"
    ] == pytest.approx(
        {
            "investors": len(hits),
            "model_hit_rate": model_hit_rate,
            "most_bought_hit_rate": baseline_hit_rate,
        }
    )


def test_candidate_pruning_matches_brute_force_top_k(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(recommendations, "PAGE_PLACES", 3)
    history, _ = recommendations.split_first_purchases(
        open_warehouse(spark, awkward_dir).transactions, date(2025, 2, 1)
    )
    candidates = recommendations.LoyaltyModel(0.5).candidates(
        history, recommendations.house_affinities(history), 2
    )
    actual = to_sorted_tuples(
        recommendations.select_top_k_candidates(candidates, "score", 2).drop(
            "amfi_code"
        )
    )

    holdings = to_tuples(history, "investor_id", "amfi_code", "fund_house")
    fund_counts = Counter(row[1:] for row in holdings)
    house_counts = Counter(row[2] for row in holdings)
    expected = []
    for investor in sorted({row[0] for row in holdings}):
        portfolio = {
            code: house for holder, code, house in holdings if holder == investor
        }
        scores = [
            count
            * (
                list(portfolio.values()).count(house)
                / len(portfolio)
                / house_counts[house]
                + 1 / len(holdings)
            )
            / 2
            for (code, house), count in fund_counts.items()
            if code not in portfolio
        ]
        top_scores = sorted(scores, reverse=True)[:2]
        expected += [
            (investor, rank, pytest.approx(score))
            for rank, score in enumerate(top_scores, start=1)
        ]
    assert actual == expected


def test_categories_are_predicted_from_prices(spark, warehouse, tmp_path):
    predictions = queries.fund_category_prediction(
        spark, warehouse, str(tmp_path)
    ).toPandas()
    labelled = predictions.dropna(subset="category")
    is_correct = labelled.category == labelled.predicted_category
    assert len(predictions) > len(labelled) >= 500 and is_correct.mean() >= 0.7
    assert set(predictions.predicted_category) <= set(labelled.category)
    reported_accuracy = dict(
        to_tuples(
            Store(spark, str(tmp_path)).read("category_accuracy"),
            "category",
            "accuracy",
        )
    )
    assert reported_accuracy == pytest.approx(
        is_correct.groupby(labelled.category).mean().to_dict()
    )


def test_category_prediction_has_no_label_leakage(spark, awkward_dir):
    prices = open_warehouse(spark, awkward_dir).prices
    is_relabelled = col("amfi_code") == 102
    relabelled = prices.withColumn(
        "category", when(is_relabelled, "One of a kind").otherwise(col("category"))
    )
    before, after = (
        categories.predict_categories(df).drop("category")
        for df in (prices, relabelled)
    )
    assert (
        to_tuples(before.where(is_relabelled))
        == to_tuples(after.where(is_relabelled))
        != []
    )
    day_counts = Counter(
        row["amfi_code"]
        for row in run_sql_definition(awkward_dir, "known_daily_returns")
    )
    assert dict(to_tuples(before, "amfi_code", "return_days")) == {
        code: n for code, n in day_counts.items() if n >= 60
    }


def test_funds_without_overlapping_dates_get_most_common_category_of_other_funds(spark):
    def predict(*labels):
        rows = [
            (n, label, date(2020 + n, 1, day), float(day))
            for n, label in enumerate(labels)
            for day in (1, 2)
        ]
        prices = make_df(
            spark, "amfi_code bigint, category string, nav_date date, nav double", rows
        )
        return [
            row[-1]
            for row in to_sorted_tuples(
                categories.predict_categories(prices, min_return_days=1)
            )
        ]

    assert predict("Debt", None) == [None, "Debt"]
    assert predict("Debt", "Debt", "Debt", "Equity") == ["Debt"] * 4


@pytest.mark.parametrize(
    ("query", "cutoff", "outcomes"),
    [
        (queries.sip_stop_prediction, date(2026, 1, 1), ["stopped"]),
        (queries.sip_inflow_forecast, date(2026, 1, 1), ["actual_amount"]),
        (queries.fund_recommendations, date(2025, 10, 1), []),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, cutoff, outcomes
):
    feeds = generate_edge_case_feeds()
    pre_cutoff_positions = {
        row["feed_pos"]
        for row in run_sql_definition(awkward_dir, "loaded_transactions")
        if row["transaction_date"] < cutoff
    }
    feeds["investor_transactions"] = [
        row
        for row in feeds["investor_transactions"]
        if row["feed_pos"] in pre_cutoff_positions
    ]
    data_dirs = (awkward_dir, write_feeds(tmp_path, **feeds))
    with_future, without_future = (
        query(spark, data_dir).drop(*outcomes).toArrow() for data_dir in data_dirs
    )
    assert len(with_future) > 0
    assert_same_rows(with_future, without_future)


def test_models_handle_single_transaction(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        fund_master=[{}],
        investor_transactions=[{"transaction_date": "2025-12-05"}],
    )
    assert to_tuples(queries.investor_segments(spark, data_dir)) == [
        ("I1", 1, 1, 100.0, 1.0, 0.0, 0)
    ]
    assert to_tuples(queries.sip_stop_prediction(spark, data_dir)) == [
        ("I1", 1, 1, True, 0.5)
    ]
    assert (
        to_tuples(queries.sip_inflow_forecast(spark, data_dir), "forecast_amount")
        == [(100.0,)] * 3
    )
    assert to_tuples(
        queries.unusual_transaction_scores(spark, data_dir), "score", "needs_review"
    ) == [(0.0, False)]


def test_amounts_inflated_100x_are_flagged_as_outliers(spark, warehouse):
    # Inject synthetic outliers into about 1 in 500 transactions.
    is_outlier = pmod(xxhash64("transaction_id"), lit(500)) == 0
    df = open_warehouse(spark, warehouse).transactions
    scored_df = unusual.score_amounts(
        df.withColumn("amount", when(is_outlier, 100).otherwise(1) * col("amount"))
    )
    summary_df = scored_df.groupBy(is_outlier).agg(
        avg(col("needs_review").cast("int")), F.count("*")
    )
    (_, false_positive_rate, normal_count), (_, recall, outlier_count) = (
        to_sorted_tuples(summary_df)
    )
    assert normal_count + outlier_count == df.count()
    assert recall >= 0.8 and false_positive_rate <= 0.01
