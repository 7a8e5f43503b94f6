"""Tests for analytics with no SQL definition, checked against brute-force results or their error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from fundlake.analytics import queries, sketches
from tests.support import run_sql_definition, group_rows_by, to_tuples


@pytest.fixture(params=["sample", "awkward"])
def setting(request, spark, wide_spark, data_root, awkward_dir):
    """Return the Spark session and feed directory for the sample or edge-case dataset."""
    return (
        (spark, str(data_root / "sf0.01"))
        if request.param == "sample"
        else (wide_spark, awkward_dir)
    )


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def transactions(sample):
    columns = "transaction_id, investor_id, category, transaction_type, transaction_date, amount, state, kyc_status"
    return run_sql_definition(
        sample, "loaded_transactions", f"{columns}, year(transaction_date) AS year"
    )


def test_sip_backtest_compounds_to_final_value(setting):
    prices_by_fund = group_rows_by(
        run_sql_definition(
            setting[1], "loaded_prices", "amfi_code, month_start, nav_date, nav"
        ),
        "amfi_code",
    )
    actual = {
        row.amfi_code: row for row in queries.fund_sip_returns(*setting).collect()
    }
    assert actual
    for (code,), prices in prices_by_fund.items():
        prices.sort(key=lambda row: row["nav_date"])
        purchases, latest = [
            month[0] for month in group_rows_by(prices, "month_start").values()
        ], prices[-1]
        assert (code in actual) == (len(purchases) >= 12)
        if code in actual:
            row, final_value = (
                actual[code],
                sum(1000 / price["nav"] for price in purchases) * latest["nav"],
            )
            compounded = sum(
                1000
                * row.annual_factor
                ** ((latest["nav_date"] - price["nav_date"]).days / 365)
                for price in purchases
            )
            assert (row.instalments, row.end_date) == (
                len(purchases),
                latest["nav_date"],
            )
            assert (row.final_value, compounded) == pytest.approx(
                (final_value, final_value), rel=1e-11
            )
            assert row.annual_factor == 1 or len({price["nav"] for price in prices}) > 1


def test_approx_similar_funds_recall_is_at_least_90_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    monthly_returns = sorted(
        run_sql_definition(data_dir, "fund_monthly_returns"),
        key=lambda row: row["month_start"],
    )
    returns_2025 = [
        row
        for row in monthly_returns
        if row["month_start"].year == 2025 and row["monthly_return"] is not None
    ]
    vectors = {
        code: np.array([row["monthly_return"] for row in rows])
        for (code,), rows in group_rows_by(returns_2025, "amfi_code").items()
        if len(rows) == 12
    }
    matrix = np.array(list(vectors.values()))
    radii = {
        code: np.sort(np.linalg.norm(matrix - vector, axis=1))[5]
        for code, vector in vectors.items()
    }
    actual = to_tuples(queries.approx_similar_funds(spark, data_dir))
    assert Counter(row[0] for row in actual) == dict.fromkeys(vectors, 5)
    assert [row[3] for row in actual] == pytest.approx(
        [np.linalg.norm(vectors[a] - vectors[b]) for a, b, _, _ in actual]
    )
    assert (
        np.mean([distance <= radii[code] + 1e-12 for code, _, _, distance in actual])
        >= 0.9
    )


def test_approx_active_investors_are_within_five_percent(spark, sample, transactions):
    exploded_rows = [
        {**row, "period": period}
        for row in transactions
        for period in (f"{row['transaction_date']:%Y-%m}", str(row["year"]), "all")
    ]
    expected = group_rows_by(exploded_rows, "category", "period")
    actual = to_tuples(queries.approx_active_investors(spark, sample))
    assert len(actual) == len(expected)
    for category, period, count, estimate in actual:
        num_investors = len({row["investor_id"] for row in expected[category, period]})
        assert count == len(expected[category, period]) and abs(
            estimate - num_investors
        ) <= max(0.05 * num_investors, 2)


def test_approx_quantiles_are_input_amounts_within_rank_error(
    spark, sample, transactions
):
    expected = group_rows_by(transactions, "transaction_type", "category", "year")
    actual = queries.approx_amount_quantiles(spark, sample).collect()
    assert len(actual) == len(expected)
    for row in actual:
        amounts = sorted(transaction["amount"] for transaction in expected[row[:3]])
        assert (row.transactions, row.max_amount) == (len(amounts), amounts[-1])
        for name, quantile in sketches.QUANTILES.items():
            ranks = range(
                bisect_left(amounts, row[name]) + 1,
                bisect_right(amounts, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(amounts)) <= 0.001 * len(amounts) + 1
                for rank in ranks
            )


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    reported_investors = {investor for investor, _, _ in actual}
    assert (
        reported_investors
        >= {
            investor
            for investor, count in exact_counts.items()
            if count > 0.001 * total
        }
        != set()
    )
    for investor, estimate, reported_total in actual:
        assert (
            exact_counts[investor] >= 0.0005 * total
            and abs(estimate - exact_counts[investor]) <= 0.0005 * total
        )
        assert reported_total == total


def test_heavy_hitters_on_sample_data(spark, sample, transactions):
    exact_counts = Counter(row["investor_id"] for row in transactions)
    assert_heavy_hitters(
        to_tuples(queries.approx_heavy_investors(spark, sample)), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(wide_spark):
    row_id = col("id")
    investor = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 601 == 0, -2)
        .when(row_id % 1499 == 0, -3)
        .otherwise(row_id)
    )
    df = wide_spark.range(300_000).select(investor.cast("string").alias("investor_id"))
    assert_heavy_hitters(
        to_tuples(sketches.find_heavy_hitter_investors(df)),
        Counter(df.toArrow()["investor_id"].to_pylist()),
    )


def test_audit_sample_is_representative_of_each_stratum(spark, sample, transactions):
    sampled = group_rows_by(
        [row.asDict() for row in queries.kyc_audit_sample(spark, sample).collect()],
        "state",
        "kyc_status",
    )
    strata = group_rows_by(transactions, "state", "kyc_status")
    assert sampled.keys() == strata.keys()
    for stratum, rows in strata.items():
        sampled_ids, quota = {
            row["transaction_id"] for row in sampled[stratum]
        }, math.ceil(len(rows) / 100)
        assert len(sampled_ids) == len(sampled[stratum]) == quota
        assert {(row["stratum_rows"], row["weight"]) for row in sampled[stratum]} == {
            (len(rows), len(rows) / quota)
        }
        for column in ("amount", "transaction_date"):
            population = sorted(row[column] for row in rows)
            sampled_values = sorted(
                row[column] for row in rows if row["transaction_id"] in sampled_ids
            )
            cdf_diffs = [
                abs(
                    bisect_right(sampled_values, value) / quota
                    - bisect_right(population, value) / len(rows)
                )
                for value in population
            ]
            assert max(cdf_diffs) <= 2.5 / math.sqrt(quota)
