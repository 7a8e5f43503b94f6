"""Tests for exactly-once stream processing across micro-batches, crashes and restarts."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fundlake.sources.feeds import INVESTOR_TRANSACTIONS
from fundlake.sources.store import Store
from fundlake.streaming.transactions import CleanTransactions, KycAlerts
from tests.support import make_feed_df, records, to_sorted_tuples


def append_to_inbox(job, feed, rows):
    make_feed_df(job.spark, feed, rows).write.mode("append").parquet(job.inbox(feed))


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, published
):
    job = CleanTransactions(spark, str(tmp_path / "inbox"), str(tmp_path / "tables"))
    columns = "feed_pos transaction_id amount"
    append_to_inbox(
        job,
        INVESTOR_TRANSACTIONS,
        records(columns, (2, "A", "2"), (1, "A", "1"), (3, "B", "-3"), (4, None, "4")),
    )
    job.catch_up()
    append_to_inbox(
        job,
        INVESTOR_TRANSACTIONS,
        records(columns, (5, "A", "5"), (6, "B", "6"), (7, "NA", "7"), (8, "C", "tbd")),
    )
    original_publish = Store.publish

    def simulate_crash(store):
        if published:
            original_publish(store)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patched.setattr(Store, "publish", simulate_crash)
        job.catch_up()
    assert not Path(job.output_dir, "_stream", "commits", "1").exists()
    job.catch_up()
    assert to_sorted_tuples(job.result(), *columns.split()) == [
        (1, "A", 1.0),
        (4, None, 4.0),
        (6, "B", 6.0),
    ]
    quarantined = to_sorted_tuples(
        job.store().read(job.quarantine), "feed_pos", "reason", "amount"
    )
    assert quarantined == [(3, "non_positive", "-3"), (8, "no_amount", "tbd")]


def test_unverified_total_is_recovered_after_crash_and_alerts_once(
    spark, tmp_path, monkeypatch
):
    job = KycAlerts(spark, str(tmp_path / "inbox"), str(tmp_path / "tables"))
    columns = "feed_pos transaction_id kyc_status amount"
    first_row, second_row = records(
        columns, (1, "A", "Pending", "5e4"), (2, "B", "Pending", "1")
    )
    append_to_inbox(job, INVESTOR_TRANSACTIONS, [first_row])
    job.catch_up()
    assert job.result().isEmpty()
    append_to_inbox(job, INVESTOR_TRANSACTIONS, [second_row])
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="publish"
    ):
        patched.delattr(Store, "publish")
        job.catch_up()
    job.catch_up()
    assert to_sorted_tuples(job.result()) == [
        ("B", "I1", date(2024, 1, 2), 50_001.0, 2)
    ]


def test_micro_batch_writes_use_adaptive_execution(spark, tmp_path):
    """Spark disables AQE for stateful streams, but the joins used to write a batch need it to handle key skew."""
    plans = []

    class PlanCapturingJob(CleanTransactions):
        def apply(self, store, batch):
            plans.append(
                self.new_transactions(batch)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )

    job = PlanCapturingJob(spark, str(tmp_path / "inbox"), str(tmp_path / "tables"))
    append_to_inbox(job, INVESTOR_TRANSACTIONS, [{}])
    job.catch_up()
    assert plans[0].startswith("AdaptiveSparkPlan")
