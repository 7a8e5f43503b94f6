"""Streaming jobs for the transaction feed: cleaning, daily flows and compliance alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from fundlake.analytics.terms import flow_aggregates, is_purchase, is_verified
from fundlake.cleaning import TRANSACTIONS
from fundlake.functions.exact import exact_net, exact_sums
from fundlake.operators.running import (
    WindowedGroups,
    compute_running_aggregates,
    running_total_delta,
)
from fundlake.operators.screening import (
    REASON_COL,
    filter_accepted,
    sum_counts,
    any_null,
    filter_rejected,
)
from fundlake.operators.selection import keep_last
from fundlake.scratch import scratch_table
from fundlake.session import run_concurrently
from fundlake.sources.feeds import ARRIVAL_COL, INVESTOR_TRANSACTIONS, POSITION_COL
from fundlake.sources.store import Layout, Store
from fundlake.streaming.first_copies import new_first_copies, with_copy_counts
from fundlake.streaming.job import StreamJob
from fundlake.warehouse.schema import FACT_TRANSACTIONS
from fundlake.warehouse.star import validate_for_load


class TransactionJob(StreamJob):
    """Base class for jobs that deduplicate transactions, processing only the first valid occurrence of each."""

    feeds = (INVESTOR_TRANSACTIONS,)

    def transform(self, raw: DataFrame) -> DataFrame:
        return with_copy_counts(
            TRANSACTIONS.screen(raw.drop(ARRIVAL_COL)), TRANSACTIONS.keys
        )

    def new_transactions(self, batch: DataFrame) -> DataFrame:
        """Return the valid, deduplicated transactions first seen in this micro-batch."""
        return new_first_copies(batch, TRANSACTIONS.keys).select(
            *TRANSACTIONS.columns, POSITION_COL
        )


class CleanTransactions(TransactionJob):
    """Appends valid, deduplicated transactions and quarantines invalid rows with their raw values."""

    table, quarantine = "clean_transactions", "quarantine_transactions"

    def transform(self, raw: DataFrame) -> DataFrame:
        with_counts = super().transform(
            raw.withColumn("sent", struct(*INVESTOR_TRANSACTIONS.content))
        )
        return with_counts.withColumn(
            "sent", when(col(REASON_COL).isNotNull(), col("sent"))
        )

    def apply(self, store: Store, batch: DataFrame) -> None:
        writes = [
            partial(store.append, self.table, self.new_transactions(batch)),
            partial(
                store.append,
                self.quarantine,
                filter_rejected(batch).select(POSITION_COL, REASON_COL, "sent.*"),
            ),
        ]
        run_concurrently(self.spark, writes)


class DailyFundFlows(TransactionJob):
    """Aggregates purchases and redemptions per fund and day, using only rows that pass warehouse load validation.

    A late row updates the totals for its transaction date, however old. Each micro-batch reads only the affected
    monthly partitions and upserts only the changed rows.
    """

    table, keys = "daily_fund_flows", ("amfi_code", "transaction_date")
    layout = Layout("year(transaction_date) * 100 + month(transaction_date)", keys)

    def __init__(
        self, spark: SparkSession, inbox_dir: str, output_dir: str, funds: DataFrame
    ):
        super().__init__(spark, inbox_dir, output_dir)
        self.funds = funds

    def apply(self, store: Store, batch: DataFrame) -> None:
        valid_rows = filter_accepted(
            validate_for_load(
                FACT_TRANSACTIONS, self.new_transactions(batch), self.funds
            )
        )
        batch_totals = valid_rows.groupBy(*self.keys).agg(*flow_aggregates())
        combined = self.with_stored(store, self.table, batch_totals, self.keys)
        totals = combined.groupBy(*self.keys).agg(
            *sum_counts("transactions"), *exact_sums("purchases", "redemptions")
        )
        with_net_flow = totals.withColumn(
            "net_flow", exact_net(["purchases"], ["redemptions"])
        )
        store.upsert(self.table, with_net_flow, self.keys, self.layout)


def _with_unverified_totals(
    steps: DataFrame, groups: type[WindowedGroups]
) -> DataFrame:
    """Compute each investor's running `total` and `purchases` through the current row, resetting on verified rows.

    A verified row that directly follows another has no effect and is dropped.
    """
    by_investor = groups(steps, ["investor_id"], [POSITION_COL])
    lagged = by_investor.latest_before(by_investor.rows, was_reset=col("resets"))
    state_changes = lagged.filter(~(col("resets") & col("was_reset")).eqNullSafe(True))
    cumulative = by_investor.tally_before(
        state_changes, col("purchases"), "total", "tally"
    )
    with_last_reset = by_investor.latest_before(
        cumulative, reset=when(col("resets"), col("tally"))
    )
    purchases_before, total_before = running_total_delta(col("reset"), col("tally"))
    return with_last_reset.withColumn("total_before", total_before).select(
        "investor_id",
        "transaction_id",
        "transaction_date",
        POSITION_COL,
        "total_before",
        when(col("resets"), 0.0)
        .otherwise(exact_net(["total_before", "total"]))
        .alias("total"),
        when(col("resets"), 0)
        .otherwise(purchases_before + col("purchases"))
        .alias("purchases"),
    )


class KycAlerts(TransactionJob):
    """Appends an alert when an investor's purchase total since their last verified transaction exceeds `limit`.

    Transactions are processed in feed order, not by date, with at most one alert between two verified ones. Investor
    totals are hash-partitioned into `buckets`, fixed by the first batch. Each batch reads only its investors' buckets.
    """

    table, totals = "kyc_alerts", "unverified_totals"

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        output_dir: str,
        limit: int = 50_000,
        buckets: int = 16,
    ):
        super().__init__(spark, inbox_dir, output_dir)
        self.limit = limit
        self.layout = Layout(f"pmod(xxhash64(investor_id), {buckets})", ["investor_id"])

    def apply(self, store: Store, batch: DataFrame) -> None:
        transactions = self.new_transactions(batch).filter(
            ~any_null(["transaction_id", "investor_id"])
        )
        events = transactions.filter(is_verified() | is_purchase()).select(
            "investor_id",
            "transaction_id",
            "transaction_date",
            POSITION_COL,
            is_verified().alias("resets"),
            when(~is_verified(), col("amount")).alias("total"),
            (~is_verified()).cast("long").alias("purchases"),
        )
        # An investor's stored totals have a null position, so they sort first and seed the running sums.
        seeded_events = self.with_stored(store, self.totals, events, ["investor_id"])
        with_totals = compute_running_aggregates(
            seeded_events, ["investor_id"], _with_unverified_totals
        )
        running_totals = scratch_table(
            with_totals.dropna(subset=POSITION_COL), "running"
        )
        alerts = running_totals.filter(
            (col("total_before") <= self.limit) & (col("total") > self.limit)
        ).select(
            "transaction_id",
            "investor_id",
            "transaction_date",
            col("total").alias("unverified_total"),
            col("purchases").alias("unverified_purchases"),
        )
        latest = keep_last(running_totals, ["investor_id"], [POSITION_COL]).select(
            "investor_id", "total", "purchases"
        )
        writes = [
            partial(store.append, self.table, alerts),
            partial(store.upsert, self.totals, latest, ["investor_id"], self.layout),
        ]
        run_concurrently(self.spark, writes)
