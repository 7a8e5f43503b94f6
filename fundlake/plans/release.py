"""Reprocess quarantined rows into their fact tables, typically after missing funds are added to `dim_fund`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fundlake.operators.constraints import raise_on_violations, reconcile_counts
from fundlake.operators.screening import REASON_COL
from fundlake.operators.selection import union_all
from fundlake.plans.load import check_stored_tables, extend_dim_date
from fundlake.session import run_concurrently
from fundlake.sources.feeds import POSITION_COL
from fundlake.sources.store import Store
from fundlake.warehouse import star
from fundlake.warehouse.schema import DIM_FUND, FACTS, Fact

RELEASE_RECONCILIATION = "release_reconciliation"


def _stage_fact_release(store: Store, fact: Fact) -> tuple[DataFrame, DataFrame]:
    """Stage the quarantine release for one fact table, and return per-row outcomes and reconciliation counts."""
    existing_df = store.read(fact.name)
    pending_df = store.read(fact.quarantine)
    validated_df = star.validate_for_load(
        fact, pending_df.drop(REASON_COL), store.read(DIM_FUND.name)
    )
    keyed_df = star.assign_primary_keys(
        fact, validated_df, store.next_key(fact.name, fact.key)
    )
    released_df, rejected_df = star.split_fact_and_quarantine(fact, keyed_df)
    if not released_df.isEmpty():
        store.append(fact.name, released_df)
    quarantine_df = store.replace(fact.quarantine, rejected_df)
    is_valid = col(REASON_COL).isNull()
    outcomes_df = keyed_df.select(
        lit(fact.name).alias("table_name"),
        POSITION_COL,
        "amfi_code",
        col(fact.date).alias("record_date"),
        is_valid.alias("released"),
        when(is_valid, col("fund_key")).alias("fund_key"),
        when(is_valid, col(fact.key)).alias("fact_key"),
        "date_key",
    )
    source_df = existing_df.select(fact.key).union(pending_df.select(POSITION_COL))
    return outcomes_df, reconcile_counts(
        fact.name, source_df, store.read(fact.name), quarantine_df
    )


def release_quarantines(store: Store) -> DataFrame:
    """Append quarantined rows that now satisfy all constraints, and return the outcome of every reprocessed row.

    Released rows continue the surrogate key sequence, and existing rows are never modified. Invalid rows remain in
    quarantine with the rule they still violate. Nothing is published unless all constraints hold and row counts
    reconcile.
    """
    actions = [partial(_stage_fact_release, store, fact) for fact in FACTS]
    outcomes_df, counts_df = map(
        union_all, zip(*run_concurrently(store.spark, actions))
    )
    extend_dim_date(store, outcomes_df.filter("released"))
    count_diff = F.abs(
        col("source_rows") - col("loaded_rows") - col("quarantined_rows")
    )
    count_check_df = store.replace(RELEASE_RECONCILIATION, counts_df).select(
        "table_name", lit("accounted_for"), count_diff
    )
    raise_on_violations(check_stored_tables(store).union(count_check_df))
    store.publish()
    return outcomes_df.drop("date_key")
