"""Tests for warehouse loads, constraint failures, reruns and reporting, through the CLI and the load functions."""

from __future__ import annotations

import csv
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when
from fundlake.cli import main
from fundlake.operators.constraints import ConstraintError
from fundlake.plans import clean, load
from fundlake.plans import queries as plans
from fundlake.plans.merges import read_prices_with_lineage
from fundlake.sources.feeds import FACT_FEEDS, FUND_MASTER, read_feed
from fundlake.sources.store import Store
from fundlake.warehouse.schema import FACT_NAV, FACT_TRANSACTIONS
from tests.support import to_sorted_tuples, to_tuples, write_feeds

VALID_FEEDS = {
    "fund_master": [{}],
    "nav_history": [{}],
    "investor_transactions": [{}, {}],
    "scheme_performance": [{}],
}


def load_inputs(spark, data_dir):
    cleaned = {
        cleaner: cleaner.clean(raw_df)
        for cleaner, raw_df in clean.read_raw_feeds(spark, data_dir).items()
    }
    return read_feed(spark, data_dir, FUND_MASTER), load.get_fact_sources(cleaned)


def test_cli_runs_clean_load_and_append_as_separate_commands(spark, tmp_path, capsys):
    raw_dir = write_feeds(
        tmp_path / "raw", **VALID_FEEDS | {"nav_history": [{"amfi_code": 404}]}
    )
    batch_dir = write_feeds(
        tmp_path / "delivery", investor_transactions=[{}, {"transaction_id": "fresh"}]
    )
    clean_dir = str(tmp_path / "clean")
    warehouse_dir = str(tmp_path / "warehouse")
    assert main(["clean", raw_dir, clean_dir]) == 0
    assert main(["load", raw_dir, clean_dir, warehouse_dir, "--strict"]) == 1
    assert "fact_nav: known_fund" in capsys.readouterr().err
    assert main(["load", raw_dir, clean_dir, warehouse_dir]) == 0
    assert "MISMATCH" in capsys.readouterr().out
    assert main(["append", batch_dir, warehouse_dir, "1"]) == 0
    stored_df = Store(spark, warehouse_dir).read(FACT_TRANSACTIONS.name)
    assert to_sorted_tuples(stored_df, "transaction_key", "transaction_id") == [
        (1, "T1"),
        (2, "T2"),
        (3, "fresh"),
    ]


def test_rejected_load_leaves_warehouse_unchanged(spark, tmp_path):
    root = str(tmp_path / "warehouse")

    def run_load(name, strict, **feed_overrides):
        data_dir = write_feeds(tmp_path / name, **VALID_FEEDS | feed_overrides)
        return load.load_star_schema(
            Store(spark, root), *load_inputs(spark, data_dir), strict
        )

    assert set(to_tuples(run_load("sound", strict=True), "status")) == {("OK",)}
    folders_before = Store(spark, root).folders()

    invalid_feeds = {
        "nav_history": [{"amfi_code": 2}, {"nav": "0.00001"}],
        "investor_transactions": [{"investor_id": "N/A"}],
        "scheme_performance": [{"aum_cr": "0"}],
    }
    with pytest.raises(ConstraintError, match="fact_aum: positive") as exc_info:
        run_load("bad rows", strict=True, **invalid_feeds)
    assert exc_info.value.violations == {
        ("fact_nav", "known_fund"): 1,
        ("fact_nav", "positive(nav)"): 1,
        ("fact_transactions", "not_null(investor_id)"): 1,
        ("fact_aum", "positive(aum_cr)"): 1,
    }
    with pytest.raises(ConstraintError, match=r"dim_fund: unique\(amfi_code\)"):
        run_load("repeated fund", strict=False, fund_master=[{}, {}])
    assert Store(spark, root).folders() == folders_before
    assert spark.table("fact_transactions").count() == 2


def test_load_can_be_rerun_after_partial_failure(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    fund_master_df, sources = load_inputs(
        spark, write_feeds(tmp_path / "feeds", **VALID_FEEDS)
    )
    failing_expr = when(
        col("feed_pos") == 2, raise_error("made-up disk failure")
    ).otherwise(col("state"))
    failing_sources = {
        **sources,
        FACT_TRANSACTIONS: sources[FACT_TRANSACTIONS].withColumn("state", failing_expr),
    }
    with pytest.raises(Exception, match="made-up disk failure"):
        load.load_star_schema(Store(spark, root), fund_master_df, failing_sources)
    assert any(Path(root, FACT_NAV.name).iterdir()) and not Store(spark, root).folders()

    load.load_star_schema(Store(spark, root), fund_master_df, sources)
    assert to_sorted_tuples(load.summarize_primary_keys(Store(spark, root))) == [
        ("dim_date", 2, 2, 20240102, 20240131),
        ("dim_fund", 1, 1, 1, 1),
        ("fact_aum", 1, 1, 1, 1),
        ("fact_nav", 1, 1, 1, 1),
        ("fact_performance", 1, 1, 1, 1),
        ("fact_transactions", 2, 2, 1, 2),
    ]


def test_reloading_one_fact_keeps_other_facts_valid(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    initial_dir = write_feeds(tmp_path / "first", **VALID_FEEDS)
    plans.load_dim_date(spark, initial_dir, root)
    plans.load_fact_aum(spark, initial_dir, root)
    updated_feeds = {
        "fund_master": [{"amfi_code": 2}, {"amfi_code": 1}],
        "nav_history": [{"nav_date": "2030-01-01"}],
    }
    updated_dir = write_feeds(tmp_path / "second", **updated_feeds)
    assert to_tuples(plans.load_fact_nav(spark, updated_dir, root)) == [
        (1, 1, 20300101, 10.0)
    ]
    assert set(
        to_tuples(load.check_stored_tables(Store(spark, root)), "violations")
    ) == {(0,)}
