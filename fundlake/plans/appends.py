"""Incremental appends to fact tables without a full rebuild. Each call is published atomically."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from fundlake.cleaning import TRANSACTIONS
from fundlake.operators.constraints import check_table, raise_on_violations
from fundlake.operators.joins import with_bloom_filter_flag
from fundlake.operators.screening import REASON_COL
from fundlake.operators.selection import union_all
from fundlake.plans.load import extend_dim_date
from fundlake.scratch import materialize, scratch_scope
from fundlake.session import run_concurrently
from fundlake.sources.feeds import POSITION_COL
from fundlake.sources.store import Store
from fundlake.warehouse import star
from fundlake.warehouse.schema import DIM_FUND, FACT_TRANSACTIONS, Fact

DELIVERY_QUARANTINE = "quarantine_deliveries"


def append_rows(store: Store, fact: Fact, batch_df: DataFrame) -> DataFrame:
    """Append rows that already have keys, matching columns by name, and return the updated fact table.

    Missing columns get their default values, but explicit nulls do not. Raises `ConstraintError` if the batch
    violates a constraint or duplicates an existing key.
    """
    new_df = materialize(fact.conform(batch_df))
    existing_df = store.read(fact.name)

    def count_conflicts(keys: list[str]) -> DataFrame:
        labels = [
            lit(fact.name).alias("table_name"),
            lit(f"not_stored_yet({', '.join(keys)})").alias("rule"),
        ]
        return existing_df.join(new_df, keys, "left_semi").agg(
            *labels, count("*").alias("violations")
        )

    batch_checks_df = check_table(
        fact, new_df, {DIM_FUND.name: store.read(DIM_FUND.name)}
    )
    raise_on_violations(
        union_all(
            [
                batch_checks_df,
                count_conflicts([fact.key]),
                count_conflicts([*fact.unique]),
            ]
        )
    )
    store.append(fact.name, new_df)
    extend_dim_date(store, new_df)
    store.publish()
    return store.read(fact.name)


def _stage_delivery(store: Store, raw_df: DataFrame, delivery_id: int) -> None:
    fact = FACT_TRANSACTIONS
    validated_df = star.validate_for_load(
        fact, TRANSACTIONS.clean(raw_df), store.read(DIM_FUND.name)
    )
    if fact.name in store:
        existing_df = with_bloom_filter_flag(
            store.read(fact.name), raw_df, ["transaction_id"], "may_recur"
        )
        existing_ids_df = existing_df.filter("may_recur").select(
            col("transaction_id").alias("stored_id")
        )
        is_duplicate = (col("transaction_id") == col("stored_id")) & col(
            REASON_COL
        ).isNull()
        validated_df = validated_df.join(existing_ids_df, is_duplicate, "left_anti")
    new_df, quarantine_df = (
        df.withColumn("delivery", lit(delivery_id))
        for df in star.assign_keys_and_split(
            fact, validated_df, store.next_key(fact.name, fact.key)
        )
    )
    writes = [
        partial(store.append, fact.name, new_df, fact.layout),
        partial(
            store.upsert, DELIVERY_QUARANTINE, quarantine_df, ["delivery", POSITION_COL]
        ),
        partial(extend_dim_date, store, new_df),
    ]
    run_concurrently(store.spark, writes)


def append_delivery(store: Store, raw_df: DataFrame, delivery_id: int) -> DataFrame:
    """Clean a delivery of raw transactions and insert only those with new IDs, so replays are idempotent.

    New rows get the next surrogate keys in feed order and are tagged with `delivery_id`. Existing rows are never
    modified. Returns the updated fact table.
    """
    with scratch_scope(store.spark):
        _stage_delivery(store, raw_df, delivery_id)
    store.publish()
    return store.read(FACT_TRANSACTIONS.name)
