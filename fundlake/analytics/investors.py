"""Investor behavior: SIP streaks, retention, KYC compliance and concentration. Amounts are summed exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    datediff,
    desc,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from fundlake.analytics.terms import is_purchase, is_sip
from fundlake.functions.dates import month_number, month_start
from fundlake.functions.exact import exact_sum, exact_sum_if, exact_sums
from fundlake.operators.joins import join_group_summary
from fundlake.operators.ordered import median_by_row_number, with_group_row_number
from fundlake.operators.running import (
    WindowedGroups,
    compute_running_aggregates,
    running_total_delta,
)
from fundlake.operators.sampling import stratified_sample
from fundlake.operators.screening import sum_counts
from fundlake.scratch import materialize


def sip_streaks(transactions: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive months with a SIP payment, for each investor and fund.

    The status is `resumed` if a later streak exists, `running` if the streak extends to the latest month with any
    SIP, and `stopped` otherwise.
    """
    holding_window = Window.partitionBy("investor_id", "amfi_code")
    # Gaps and islands: month number minus row number is constant within a streak, so it serves as the streak id.
    streaks = materialize(
        transactions.filter(is_sip())
        .groupBy(
            "investor_id", "amfi_code", month_start("transaction_date").alias("month")
        )
        .agg(count("*").alias("instalments"), exact_sum("amount").alias("total_amount"))
        .withColumn(
            "streak",
            month_number("month") - row_number().over(holding_window.orderBy("month")),
        )
        .withColumn(
            "is_last", lead("month").over(holding_window.orderBy("month")).isNull()
        )
        .groupBy("investor_id", "amfi_code", "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("months"),
            *sum_counts("instalments"),
            *exact_sums("total_amount"),
            bool_or("is_last").alias("is_last"),
        )
    )
    is_current = col("last_month") == streaks.agg(F.max("last_month")).scalar()
    status = (
        when(~col("is_last"), "resumed")
        .when(is_current, "running")
        .otherwise("stopped")
    )
    return streaks.withColumn("status", status).drop("streak", "is_last")


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly active investors, retention and purchase amounts for cohorts defined by first purchase month."""
    activity = materialize(
        transactions.filter(is_purchase())
        .groupBy("investor_id", month_start("transaction_date").alias("month"))
        .agg(exact_sum("amount").alias("purchases"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("investor_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_investors"), *exact_sums("purchases"))
    )
    cohort_age = month_number(activity.agg(F.max("month")).scalar()) - month_number(
        "cohort_month"
    )
    month_spine = (
        activity.filter(col("month") == col("cohort_month"))
        .select(
            "cohort_month",
            col("active_investors").alias("cohort_size"),
            cohort_age.alias("age"),
        )
        .withColumn("months_since", explode(sequence(lit(0), "age")))
        .withColumn("month", add_months("cohort_month", "months_since"))
    )
    retention = 100 * col("active_investors") / col("cohort_size")
    return (
        month_spine.join(activity, ["cohort_month", "month"], "left")
        .fillna(0, ["active_investors", "purchases"])
        .withColumn("retention_pct", retention)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_investors",
            "retention_pct",
            "purchases",
        )
    )


def _detect_status_changes(
    trades: DataFrame, groups: type[WindowedGroups]
) -> DataFrame:
    """Detect KYC status changes and summarize the preceding run of same-status transactions.

    A run's count and amount are the differences between the running totals at its start and at the next run's start.
    """
    by_investor = groups(
        trades, ["investor_id"], ["transaction_date", "transaction_key"]
    )
    with_totals = by_investor.tally_before(by_investor.rows, lit(1), "amount", "tally")
    with_prev_status = by_investor.latest_before(
        with_totals, from_status=col("kyc_status")
    )
    run_starts = with_prev_status.filter(
        ~col("kyc_status").eqNullSafe(col("from_status"))
    )
    changes = by_investor.latest_before(
        run_starts, run=struct("transaction_date", "tally")
    )
    prior_count, prior_amount = running_total_delta(col("run.tally"), col("tally"))
    return changes.filter(col("from_status").isNotNull()).select(
        "transaction_id",
        "investor_id",
        col("transaction_date").alias("changed_on"),
        "from_status",
        col("kyc_status").alias("to_status"),
        prior_count.alias("prior_transactions"),
        prior_amount.alias("prior_amount"),
        datediff("transaction_date", "run.transaction_date").alias("days_in_status"),
    )


def kyc_changes(transactions: DataFrame) -> DataFrame:
    """Return transactions where an investor's KYC status changed, with the previous status's totals and duration."""
    columns = [
        "investor_id",
        "transaction_date",
        "transaction_key",
        "transaction_id",
        "kyc_status",
        "amount",
    ]
    return compute_running_aggregates(
        transactions.select(*columns), ["investor_id"], _detect_status_changes
    )


def audit_sample(
    transactions: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a deterministic stratified sample with at least one transaction per state and KYC status."""
    population = transactions.select("transaction_id", "state", "kyc_status", "amount")
    return stratified_sample(
        population, ["state", "kyc_status"], "transaction_id", one_in, seed
    )


def investor_concentration(transactions: DataFrame) -> DataFrame:
    """Measure each fund's purchase concentration by investor: median stake, top-ten share and Herfindahl index."""
    purchases = transactions.filter(is_purchase())
    stakes = purchases.groupBy("amfi_code", "investor_id").agg(
        exact_sum("amount").alias("stake")
    )
    ranked = with_group_row_number(
        stakes, ["amfi_code"], [desc("stake"), "investor_id"], "place", "investors"
    )
    totals = ranked.groupBy("amfi_code").agg(exact_sum("stake").alias("purchases"))
    share = col("stake") / col("purchases")
    return (
        join_group_summary(ranked, totals, ["amfi_code"])
        .groupBy("amfi_code", "investors", "purchases")
        .agg(
            median_by_row_number("stake", "place", "investors").alias("median_stake"),
            (exact_sum_if(col("place") <= 10, "stake") / col("purchases")).alias(
                "top_ten_share"
            ),
            F.sum(share * share).alias("hhi"),
        )
    )
