"""Tests for job disk usage and per-task data volume."""

from __future__ import annotations

import gzip
import re
from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from fundlake.analytics import queries as analytics
from fundlake.cleaning import TRANSACTIONS
from fundlake.definitions import build_definition_sql
from fundlake.learning.queries import sip_stop_prediction
from fundlake.learning.sip_stops import _holdings_at_cutoffs
from fundlake.operators.constraints import Table, check_table
from fundlake.operators.ordered import number_rows, build_range_predicates
from fundlake.operators.running import (
    MAX_GROUP_ROWS_SETTING,
    WindowedGroups,
    SlicedGroups,
)
from fundlake.plans import load
from fundlake.plans import queries as jobs
from fundlake.plans.appends import append_delivery
from fundlake.plans.load import MAX_SINGLE_SORT_ROWS_SETTING
from fundlake.quality.queries import missing_value_profile
from fundlake.scratch import scratch_scope, scratch_table, shared_dir
from fundlake.session import RUNTIME_DEFAULTS, job_settings, run_concurrently
from fundlake.sources.feeds import FUND_MASTER, INVESTOR_TRANSACTIONS, read_feed
from fundlake.sources.store import GZIP_CSV, Store
from fundlake.streaming.transactions import _with_unverified_totals
from fundlake.warehouse import star
from fundlake.warehouse.schema import FACT_NAV, TABLES
from tests.support import (
    assert_same_rows,
    make_feed_df,
    make_df,
    run_sql,
    to_sorted_tuples,
    write_feeds,
)

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def feeds_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("feeds")
    return write_feeds(
        directory,
        fund_master=[{}],
        nav_history=[{}],
        investor_transactions=[{}] * NUM_ROWS,
    )


@pytest.fixture
def scratch_bytes(spark):
    """Return a function that sums the sizes of part files added to the shared directory since the test began."""
    scratch_dir = Path(urlparse(shared_dir(spark)).path)
    existing = set(scratch_dir.iterdir())
    return lambda: sum(
        file.stat().st_size
        for path in set(scratch_dir.iterdir()) - existing
        for file in path.rglob("part-*")
    )


def test_scratch_scope_removes_only_its_own_tables_on_failure(spark, scratch_bytes):
    outer_df = scratch_table(spark.range(5), "kept")
    initial_bytes = scratch_bytes()
    with pytest.raises(KeyError), scratch_scope(spark):
        run_concurrently(spark, [partial(scratch_table, outer_df, "passing")] * 2)
        assert scratch_bytes() > initial_bytes
        raise KeyError
    assert scratch_bytes() == initial_bytes and outer_df.count() == 5


def test_input_partitions_scale_with_data_size_regardless_of_core_count(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.range(0, 5_000_000, 1, 4).select(xxhash64("id")).write.parquet(
        str(tmp_path / "rows")
    )
    with job_settings(session):
        assert session.read.parquet(str(tmp_path / "rows")).rdd.getNumPartitions() == 4


def test_cluster_job_is_not_capped_by_low_shuffle_partition_setting(spark, monkeypatch):
    monkeypatch.setattr("fundlake.session.is_single_process", lambda _: False)
    monkeypatch.setitem(
        RUNTIME_DEFAULTS, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    df = session.range(500_000).select(xxhash64("id").alias("key")).distinct()
    assert len(scratch_table(df, "keys").inputFiles()) > 2


@pytest.fixture
def runs_in_small_tasks(spark, feeds_dir, monkeypatch, request):
    """Return a function that checks whether a query applies the default job split size in an unconfigured session."""
    assert "spark.sql.files.maxPartitionBytes" in RUNTIME_DEFAULTS
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def check_task_count(query, feed: str = "investor_transactions") -> bool:
        num_splits = 20
        split_bytes = Path(feeds_dir, f"{feed}.parquet").stat().st_size // num_splits
        monkeypatch.setitem(
            RUNTIME_DEFAULTS, "spark.sql.files.maxPartitionBytes", str(split_bytes)
        )
        sc.setLocalProperty("spark.jobGroup.id", request.node.name)
        try:
            query(spark.newSession(), feeds_dir).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        job_infos = [
            tracker.getJobInfo(job_id)
            for job_id in tracker.getJobIdsForGroup(request.node.name)
        ]
        stages = [
            tracker.getStageInfo(stage_id)
            for job in job_infos
            for stage_id in job.stageIds
        ]
        return any(stage.numTasks >= num_splits for stage in stages if stage)

    return check_task_count


def test_fund_rolling_stats_uses_job_split_size(runs_in_small_tasks):
    assert runs_in_small_tasks(analytics.fund_rolling_stats, "nav_history")


def test_sip_stop_prediction_uses_job_split_size(runs_in_small_tasks):
    assert runs_in_small_tasks(sip_stop_prediction)


def test_kyc_status_changes_uses_job_split_size(runs_in_small_tasks):
    assert runs_in_small_tasks(analytics.kyc_status_changes)


def test_approx_active_investors_uses_job_split_size(runs_in_small_tasks):
    assert runs_in_small_tasks(analytics.approx_active_investors)


def test_clean_investor_transactions_uses_job_split_size(runs_in_small_tasks):
    assert runs_in_small_tasks(jobs.clean_investor_transactions)


def test_load_fact_transactions_uses_job_split_size(runs_in_small_tasks):
    assert runs_in_small_tasks(jobs.load_fact_transactions)


def test_approx_heavy_investors_uses_job_split_size(runs_in_small_tasks):
    assert runs_in_small_tasks(analytics.approx_heavy_investors)


def test_approx_amount_quantiles_uses_job_split_size(runs_in_small_tasks):
    assert runs_in_small_tasks(analytics.approx_amount_quantiles)


def test_missing_value_profile_uses_job_split_size(runs_in_small_tasks):
    assert runs_in_small_tasks(missing_value_profile)


@pytest.mark.parametrize("groups", [WindowedGroups, SlicedGroups])
def test_unverified_totals_collapse_consecutive_verified_transactions(spark, groups):
    amounts = [None, None, 5.0, 6.0, None, None, None, 7.0]
    rows = [
        ("I1", n, amount is None, amount, int(amount is not None))
        for n, amount in enumerate(amounts)
    ]
    events_df = make_df(
        spark,
        "investor_id string, feed_pos bigint, resets boolean, total double, purchases bigint",
        rows,
    )
    totals_df = _with_unverified_totals(
        events_df.withColumns({"transaction_id": lit(""), "transaction_date": lit("")}),
        groups,
    )
    assert to_sorted_tuples(totals_df, "feed_pos", "total") == [
        (0, 0.0),
        (2, 5.0),
        (3, 11.0),
        (4, 0.0),
        (7, 7.0),
    ]


def test_unskewed_monthly_statements_have_no_shuffle_after_explode(
    spark, feeds_dir, capsys
):
    analytics.investor_monthly_statements(spark, feeds_dir).explain()
    downstream_plan, generate_node, _ = capsys.readouterr().out.partition("Generate")
    assert generate_node and "Exchange" not in downstream_plan


def test_skewed_monthly_statements_match_sql_definition(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "3")
    expected = run_sql(awkward_dir, build_definition_sql("investor_monthly_statements"))
    assert_same_rows(
        analytics.investor_monthly_statements(session, awkward_dir).toArrow(), expected
    )


def test_uniqueness_check_does_not_shuffle_other_rule_counters(spark, capsys):
    table = Table(
        "t",
        {"key": "bigint", "code": "int", "size": "int"},
        unique=("code",),
        positive=("size",),
    )
    report_df = check_table(
        table,
        make_df(spark, "key bigint, code int, size int", [(1, 5, 0), (None, 5, None)]),
        {},
    )
    report_df.explain()
    partial_aggregates = re.findall(
        r"keys=\[code#.*functions=\[(partial.*)\]", capsys.readouterr().out
    )
    assert partial_aggregates == ["partial_count(1)"]
    violations = {
        row.rule: row.violations for row in report_df.collect() if row.violations
    }
    assert violations == {
        "primary_key(key)": 1,
        "unique(code)": 1,
        "positive(size)": 1,
        "not_null(size)": 1,
    }


def test_overlapping_deliveries_leave_no_intermediate_copies(
    spark, feeds_dir, tmp_path, scratch_bytes
):
    jobs.load_dim_fund(spark, feeds_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    raw_df = read_feed(spark, feeds_dir, INVESTOR_TRANSACTIONS)
    append_delivery(store, raw_df.filter(col("feed_pos") <= NUM_ROWS - 10), 1)
    stored_df = append_delivery(
        store, raw_df.filter(col("feed_pos") > NUM_ROWS - 20), 2
    )
    assert scratch_bytes() < 10 * NUM_ROWS
    assert to_sorted_tuples(stored_df.groupBy("delivery").count()) == [
        (1, NUM_ROWS - 10),
        (2, 10),
    ]


@pytest.fixture
def scratch_labels(spark):
    """Return a function that lists the labels of subdirectories added to the shared directory since the test began."""
    scratch_dir = Path(urlparse(shared_dir(spark)).path)
    existing = set(scratch_dir.iterdir())
    return lambda: {
        path.name.rpartition("-")[0] for path in set(scratch_dir.iterdir()) - existing
    } - {"rdd"}


def test_csv_read_leaves_no_raw_lines_in_scratch(spark, tmp_path, scratch_labels):
    header = ",".join(INVESTOR_TRANSACTIONS.content)
    (tmp_path / "investor_transactions.csv").write_text(
        f"{header}\nT1,I1,1,SIP,5,2024-01-02,Verified,\n"
    )
    df = read_feed(spark, str(tmp_path), INVESTOR_TRANSACTIONS)
    assert "lines" not in scratch_labels()
    assert to_sorted_tuples(df, "feed_pos", "transaction_id", "amount") == [
        (1, "T1", "5")
    ]


@pytest.mark.parametrize(
    "values", [[None], [7] * 9, [None, -(2**63), *range(40), 2**63 - 1]]
)
def test_range_predicates_cover_every_value_once_in_order(spark, values):
    df = make_df(spark, "value bigint", [(value,) for value in values])
    ranges = [
        to_sorted_tuples(df.filter(predicate))
        for predicate in build_range_predicates(df, "value", len(values), 4)
    ]
    assert [value for rows in ranges for (value,) in rows] == values
    assert max(len(set(rows)) for rows in ranges) <= 12


def test_primary_key_counts_are_exact_without_shuffling_by_key(spark, tmp_path, capsys):
    store = Store(spark, str(tmp_path))
    keys = [None, -32768, -1, 0, 1, 1, 32768, 32769, 32769]
    for table in TABLES:
        store.replace(
            table.name,
            make_df(
                spark,
                f"{table.key} {table.columns[table.key]}",
                [(key,) for key in keys],
            ),
        )
    summary_df = load.summarize_primary_keys(store)
    summary_df.explain()
    assert not re.search(r"hashpartitioning\(\w+_key#", capsys.readouterr().out)
    assert to_sorted_tuples(summary_df) == sorted(
        (table.name, 9, 6, -32768, 32769) for table in TABLES
    )


def test_number_rows_uses_little_disk_for_increasing_values(spark, scratch_bytes):
    numbered_df = number_rows(spark.range(200_000), ["id"], "number", start=0)
    assert (
        numbered_df.filter("id = number").count() == 200_000
        and scratch_bytes() < 50_000
    )


def make_clean_nav_df(spark, num_days: int):
    """Build cleaned daily NAV rows for fund 1 with pseudo-random feed positions."""
    date_expr = "date_add(date '2024-01-01', cast(id as int)) as nav_date"
    return spark.range(num_days).selectExpr(
        "1L as amfi_code",
        date_expr,
        "cast(id > 0 as double) as nav",
        "hash(id) as feed_pos",
    )


def test_sort_retains_feed_position_only_for_quarantined_prices(spark, scratch_bytes):
    prices_df = make_clean_nav_df(spark, 100_000)
    funds_df = make_df(spark, "amfi_code bigint, fund_key bigint", [(1, 1)])
    valid_df, quarantine_df = star.assign_keys_and_split(
        FACT_NAV, star.validate_for_load(FACT_NAV, prices_df, funds_df)
    )
    assert valid_df.count() == 99_999 and scratch_bytes() < 100_000
    assert to_sorted_tuples(quarantine_df, *prices_df.columns) == to_sorted_tuples(
        prices_df.filter("nav = 0")
    )


@pytest.fixture
def store_with_a_fund(spark, tmp_path):
    store = Store(spark.newSession(), str(tmp_path))
    with scratch_scope(store.spark):
        load.begin_load(store, make_feed_df(store.spark, FUND_MASTER, [{}]))
    return store


def test_large_fact_table_is_staged_in_more_ranges(store_with_a_fund):
    store = store_with_a_fund
    store.spark.conf.set(MAX_SINGLE_SORT_ROWS_SETTING, "10")
    load.stage_fact(store, FACT_NAV, make_clean_nav_df(store.spark, 730), 730)
    keys = [
        key
        for _, key in to_sorted_tuples(store.read(FACT_NAV.name), "date_key", "nav_key")
    ]
    assert len(store.folders()[FACT_NAV.name]) == 8 and keys == [*range(1, 730)]


def test_stage_fact_removes_scratch_tables_before_enforcing_constraints(
    store_with_a_fund, scratch_labels, monkeypatch
):
    observed_labels = []
    original_enforce = load.enforce_constraints

    def enforce_spy(*args):
        observed_labels.append(scratch_labels())
        return original_enforce(*args)

    monkeypatch.setattr(load, "enforce_constraints", enforce_spy)
    load.stage_fact(
        store_with_a_fund, FACT_NAV, make_clean_nav_df(store_with_a_fund.spark, 3)
    )
    assert observed_labels == [set()]


def test_csv_compression_ratio_matches_default_gzip_level(spark, tmp_path):
    Store(spark, str(tmp_path)).replace(
        "prices", make_clean_nav_df(spark, 20_000).coalesce(1), GZIP_CSV
    )
    (compressed,) = [file.read_bytes() for file in tmp_path.rglob("part-*")]
    assert len(compressed) <= 1.02 * len(gzip.compress(gzip.decompress(compressed), 6))


@pytest.fixture
def tasks_follow_the_feed(spark, feeds_dir, monkeypatch, request):
    """Return a function that checks whether a query's task count scales with feed size despite a large split size."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    session = spark.newSession()
    min_tasks = 4 * sc.defaultParallelism
    feed_bytes = Path(feeds_dir, "investor_transactions.parquet").stat().st_size
    session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    monkeypatch.setattr("fundlake.session._TASK_INPUT_BYTES", feed_bytes // min_tasks)

    def check_task_count(query) -> bool:
        sc.setLocalProperty("spark.jobGroup.id", request.node.name)
        try:
            query(session, feeds_dir).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        job_infos = [
            tracker.getJobInfo(job_id)
            for job_id in tracker.getJobIdsForGroup(request.node.name)
        ]
        stages = [
            tracker.getStageInfo(stage_id)
            for job in job_infos
            for stage_id in job.stageIds
        ]
        return any(stage.numTasks >= min_tasks for stage in stages if stage)

    return check_task_count


def test_shuffle_partitions_scale_with_input_despite_custom_advisory_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    with job_settings(session, input_bytes=8 << 30):
        assert (
            session.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
            )
            == "2048"
        )


def test_load_fact_transactions_scales_tasks_with_input(tasks_follow_the_feed):
    assert tasks_follow_the_feed(jobs.load_fact_transactions)


def test_transaction_export_sorts_only_candidate_duplicates(spark, monkeypatch):
    duplicates = [
        {"transaction_id": transaction_id}
        for transaction_id in ("T1", "T2", None, "N/A")
    ]
    raw_df = make_feed_df(
        spark, INVESTOR_TRANSACTIONS, [{"amount": "0"}, *[{}] * 499, *duplicates]
    )
    candidate_positions = []
    original_first_copies = type(TRANSACTIONS).first_copies

    def first_copies_spy(cleaner, candidates_df):
        candidate_positions.extend(to_sorted_tuples(candidates_df, "feed_pos"))
        return original_first_copies(cleaner, candidates_df)

    monkeypatch.setattr(type(TRANSACTIONS), "first_copies", first_copies_spy)
    clean_df = TRANSACTIONS.for_export(TRANSACTIONS.trace(raw_df))
    assert to_sorted_tuples(clean_df, "feed_pos") == [
        (position,) for position in (*range(2, 501), 501, 503)
    ]
    assert candidate_positions == [(2,), (502,), (503,), (504,)]


def test_clean_investor_transactions_scales_tasks_with_input(tasks_follow_the_feed):
    assert tasks_follow_the_feed(jobs.clean_investor_transactions)


def test_holdings_at_cutoffs_has_no_shuffle_or_aggregate_after_explode(spark, capsys):
    columns = (
        "month int, paid boolean, unverified boolean, trades bigint, redemptions bigint"
    )
    rows = [("I1", 1, month, month != -1, False, 2, 0) for month in (-10, -3, -1, 0, 4)]
    holdings_df = _holdings_at_cutoffs(
        make_df(spark, f"investor_id string, amfi_code bigint, {columns}", rows)
    )
    holdings_df.explain()
    downstream_plan, generate_node, _ = capsys.readouterr().out.partition("Generate")
    assert generate_node and not re.search("Exchange|Aggregate", downstream_plan)
    totals = to_sorted_tuples(
        holdings_df, "quarters_back", "paid_months", "first_paid", "last_paid", "trades"
    )
    assert totals == [
        (0, 3, -10, 0, 8),
        (1, 2, -7, 0, 4),
        (2, 1, -4, -4, 2),
        (3, 1, -1, -1, 2),
    ]
    active_df = holdings_df.filter(col("last_paid") == 0)
    assert to_sorted_tuples(active_df, "quarters_back", "recently_paid", "stopped") == [
        (0, 1, True),
        (1, 0, False),
    ]


def test_sip_stop_prediction_scales_tasks_with_input(tasks_follow_the_feed):
    assert tasks_follow_the_feed(sip_stop_prediction)


def test_kyc_status_changes_scales_tasks_with_input(tasks_follow_the_feed):
    assert tasks_follow_the_feed(analytics.kyc_status_changes)


def test_kyc_status_changes_is_materialized_with_no_pending_shuffle(
    spark, feeds_dir, capsys, scratch_labels
):
    analytics.kyc_status_changes(spark, feeds_dir).explain()
    assert "Exchange" not in capsys.readouterr().out and scratch_labels() == {"changes"}


def test_approx_active_investors_scales_tasks_with_input(tasks_follow_the_feed):
    assert tasks_follow_the_feed(analytics.approx_active_investors)
