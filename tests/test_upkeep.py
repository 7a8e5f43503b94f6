"""Tests that appends and merges are idempotent and independent of batch order."""

from __future__ import annotations

from datetime import date

import pytest

from fundlake.definitions import build_definition_sql
from fundlake.operators.constraints import ConstraintError
from fundlake.plans import appends, load, merges, queries
from fundlake.sources.feeds import FUND_CHANGES, NAV_CORRECTIONS, read_feed
from fundlake.sources.store import Store
from fundlake.warehouse.schema import DIM_FUND, FACT_PERFORMANCE
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    to_sorted_tuples,
    to_tuples,
    write_feeds,
)


def test_append_applies_defaults_and_enforces_constraints(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path / "feeds",
        fund_master=[{}],
        scheme_performance=[{"returns_1y_pct": "999"}],
    )
    queries.load_fact_performance(spark, data_dir, str(tmp_path / "warehouse"))

    def append(schema, *rows):
        return appends.append_rows(
            Store(spark, str(tmp_path / "warehouse")),
            FACT_PERFORMANCE,
            make_df(spark, schema, rows),
        )

    key_schema = "date_key int, fund_key bigint, performance_key bigint"
    with pytest.raises(ConstraintError) as exc_info:
        append(
            f"{key_schema}, is_return_anomaly int",
            (20240131, 1, 2, 0),
            (20240229, 1, 3, None),
            (20240229, 8, 1, 0),
        )
    assert {rule for _, rule in exc_info.value.violations} == {
        "not_null(is_return_anomaly)",
        "not_stored_yet(fund_key, date_key)",
        "not_stored_yet(performance_key)",
        "foreign_key(fund_key)",
    }
    assert to_sorted_tuples(
        append(f"returns_1y_pct double, {key_schema}", (999.0, 20240229, 1, 2))
    ) == [
        (1, 1, 20240131, 999.0, 3.0, 5.0, 1.0, 1, 0),
        (2, 1, 20240229, 999.0, None, None, None, 0, 0),
    ]


def test_merge_corrections_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    keys_before = set(
        to_tuples(queries.load_fact_nav(spark, awkward_dir, str(tmp_path)).drop("nav"))
    )
    corrections = read_feed(spark, awkward_dir, NAV_CORRECTIONS)
    for batch_df in (
        corrections.filter("correction_id >= 120"),
        corrections.filter("correction_id < 120"),
        corrections,
    ):
        store = Store(spark, str(tmp_path))
        merges.merge_corrections(store, batch_df)
    expected = run_sql(awkward_dir, build_definition_sql("merge_nav_corrections"))
    assert_same_rows(merges.read_prices_with_lineage(store).toArrow(), expected)
    assert set(to_tuples(load.check_stored_tables(store), "violations")) == {(0,)}
    preserved_keys = keys_before & set(to_tuples(store.read("fact_nav").drop("nav")))
    assert len(preserved_keys) > expected["origin"].to_pylist().count("feed")


def test_upsert_funds_is_idempotent_and_ignores_stale_changes(
    spark, awkward_dir, tmp_path
):
    current_funds = to_sorted_tuples(
        queries.upsert_dim_fund(spark, awkward_dir, str(tmp_path)), *DIM_FUND.columns
    )
    changes = read_feed(spark, awkward_dir, FUND_CHANGES)
    for batch_df in (changes, changes.filter("effective_date < DATE '2025-03-01'")):
        result_df = merges.upsert_funds(Store(spark, str(tmp_path)), batch_df)
        assert to_sorted_tuples(result_df) == [
            (*fund, "unchanged") for fund in current_funds
        ]
