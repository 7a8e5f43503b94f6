"""Tests for physical plan properties that affect performance at scale but not query results."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, md5, rand, when

from fundlake.analytics.queries import plan_cost_comparison
from fundlake.cleaning import CLEANERS
from fundlake.operators.constraints import check_table
from fundlake.operators.joins import MAX_BROADCAST_ROWS_SETTING, broadcast_if_small
from fundlake.operators.selection import first_k_per_key
from fundlake.plans.merges import merge_corrections
from fundlake.plans.queries import load_fact_nav
from fundlake.scratch import materialize, shared_dir
from fundlake.session import RUNTIME_DEFAULTS, configure
from fundlake.sources.csv_lines import parse_csv_lines
from fundlake.sources.feeds import INVESTOR_TRANSACTIONS, NAV_CORRECTIONS, read_feed
from fundlake.sources.store import Store
from fundlake.streaming.transactions import DailyFundFlows, KycAlerts
from fundlake.warehouse.schema import DIM_FUND, FACT_TRANSACTIONS
from fundlake.warehouse.views import open_warehouse
from tests.support import make_feed_df, write_feeds


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled and a 64 kB skewed partition threshold."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    return session


@pytest.fixture(scope="module")
def hot_fund_warehouse(spark, tmp_path_factory):
    """Build a synthetic, skewed warehouse in which one of 1,000 funds has a third of the transactions."""
    store = Store(spark, str(tmp_path_factory.mktemp("hot")))
    row_id = col("id")
    store.replace(
        DIM_FUND.name,
        DIM_FUND.conform(
            spark.range(1000).select(
                row_id.alias("fund_key"), row_id.alias("amfi_code")
            )
        ),
    )
    columns = {
        "fund_key": when(row_id % 3 == 0, 0).otherwise(row_id % 1000),
        "amount": rand(1),
        "date_key": lit(20240102),
    }
    store.replace(
        FACT_TRANSACTIONS.name,
        FACT_TRANSACTIONS.conform(spark.range(0, 200_000, 1, 8).withColumns(columns)),
    )
    store.publish()
    return store.root


@pytest.mark.parametrize("cleaner", CLEANERS, ids=lambda cleaner: cleaner.feed.name)
def test_cleaners_deduplicate_before_shuffle_and_do_not_parse_in_filters(
    spark, awkward_dir, cleaner
):
    plan = get_executed_plan(cleaner.clean(read_feed(spark, awkward_dir, cleaner.feed)))
    assert re.search(
        "partial_min_by|WindowGroupLimit .*, 1, Partial", plan.rpartition("Exchange")[2]
    )
    assert not re.search("Filter .*RLIKE", plan)


def test_fees_and_aum_share_one_raw_feed_scan(spark, awkward_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_executed_plan(plan_cost_comparison(spark, awkward_dir)),
    )
    assert sum("period_end_date" in scan for scan in scans) == 1


def test_hot_fund_uses_skew_join_when_dim_fund_is_not_broadcast(
    shuffling_spark, hot_fund_warehouse
):
    totals_df = (
        open_warehouse(shuffling_spark, hot_fund_warehouse)
        .transactions.groupBy("fund_key")
        .agg(F.sum("amount"))
    )
    assert len(totals_df.collect()) == 1000
    assert "SortMergeJoin(skew=true)" in get_executed_plan(totals_df)


def test_parsing_large_upload_uses_skew_join(shuffling_spark):
    row_id = col("id")
    lines_df = shuffling_spark.range(0, 100_000, 1, 8).select(
        when(row_id % 3 == 0, 0)
        .otherwise(row_id % 1000)
        .cast("string")
        .alias("file_name"),
        row_id.alias("line_no"),
        md5(row_id.cast("string")).alias("line_text"),
    )
    valid_count_df = parse_csv_lines(lines_df, ["amount"]).agg(
        count_if(~col("is_malformed"))
    )
    assert valid_count_df.collect()[0][0] == 99_000
    assert "SortMergeJoin(skew=true)" in get_executed_plan(valid_count_df)


def test_broadcasts_only_within_row_limit(wide_spark):
    large_df = wide_spark.range(1000)
    limit = int(wide_spark.conf.get(MAX_BROADCAST_ROWS_SETTING))
    assert "Broadcast" in get_executed_plan(
        large_df.join(broadcast_if_small(wide_spark.range(limit)), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        large_df.join(broadcast_if_small(wide_spark.range(limit + 1)), "id")
    )


def test_top_k_per_key_is_limited_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert (
        "WindowGroupLimit"
        in get_executed_plan(
            first_k_per_key(df, ["key"], ["id"], 5, "rank")
        ).rpartition("Exchange")[2]
    )


def test_configure_preserves_session_overrides(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "8m")
    settings = {key: configure(session).conf.get(key) for key in RUNTIME_DEFAULTS}
    assert settings == RUNTIME_DEFAULTS | {"spark.sql.files.openCostInBytes": "8m"}


@pytest.fixture
def stored_reads(monkeypatch):
    """Record the table name and partition filters of every Store.read call."""
    reads, original_read = [], Store.read

    def record_read(store, name, *partitions):
        df = original_read(store, name, *partitions)
        reads.append(
            (
                name,
                set(
                    re.findall(
                        r"PartitionFilters: \[[^]]*= (\d+)", get_executed_plan(df)
                    )
                ),
            )
        )
        return df

    monkeypatch.setattr(Store, "read", record_read)
    return reads


def test_corrections_read_only_affected_month_partitions(spark, tmp_path, stored_reads):
    data_dir = write_feeds(
        tmp_path, fund_master=[{}], nav_history=[{}, {"nav_date": "2024-03-01"}]
    )
    load_fact_nav(spark, data_dir, f"{tmp_path}/warehouse")
    stored_reads.clear()
    corrections_df = make_feed_df(
        spark, NAV_CORRECTIONS, [{"correction_id": 1, "nav_date": "2024-03-01"}]
    )
    merge_corrections(Store(spark, f"{tmp_path}/warehouse"), corrections_df)
    assert [filters for name, filters in stored_reads if name == "fact_nav"] == [
        {"202403"}
    ]


@pytest.mark.parametrize("table", [DailyFundFlows.table, KycAlerts.totals])
def test_micro_batch_reads_only_affected_partition(
    spark, tmp_path, stored_reads, table
):
    dirs = (f"{tmp_path}/inbox", f"{tmp_path}/tables")
    funds_df = spark.sql("SELECT 1L fund_key, 1L amfi_code")
    job = (
        DailyFundFlows(spark, *dirs, funds_df)
        if table == DailyFundFlows.table
        else KycAlerts(spark, *dirs)
    )
    history = [
        {"investor_id": f"I{month}", "transaction_date": f"2024-{month}-1"}
        for month in range(1, 13)
    ]
    for rows in (history, [{"feed_pos": 99, "transaction_id": "late"}]):
        stored_reads.clear()
        make_feed_df(spark, INVESTOR_TRANSACTIONS, rows).write.mode("append").parquet(
            job.inbox(INVESTOR_TRANSACTIONS)
        )
        job.catch_up()
    assert [len(filters) for name, filters in stored_reads if name == table] == [1]


def test_fact_constraint_checks_use_three_scans(spark, hot_fund_warehouse):
    parent_tables = {
        "dim_fund": spark.range(1).toDF("fund_key"),
        "dim_date": spark.range(1).toDF("date_key"),
    }
    report = check_table(
        FACT_TRANSACTIONS,
        Store(spark, hot_fund_warehouse).read(FACT_TRANSACTIONS.name),
        parent_tables,
    )
    assert get_executed_plan(report).count("FileScan") == 3


def test_materialize_checkpoints_to_shared_dir(spark):
    checkpoint_dir = Path(urlparse(shared_dir(spark)).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    df = materialize(spark.range(10))
    assert set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints and df.count() == 10


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(stub_session)
