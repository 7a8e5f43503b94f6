"""Incremental merges for late-arriving prices, price corrections and fund master changes.

Only changed rows are written. Each merge is atomic and idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, min_by, struct, when

from fundlake.cleaning import NAV
from fundlake.functions.dates import date_key, parse_date
from fundlake.functions.numbers import parse_number, round_nav
from fundlake.functions.text import normalize_text
from fundlake.operators.constraints import Table, check_table, raise_on_violations
from fundlake.operators.ordered import number_rows
from fundlake.operators.screening import (
    REASON_COL,
    filter_accepted,
    filter_rejected,
    with_columns_once,
    with_reject_reason,
)
from fundlake.operators.selection import keep_first, keep_last, union_all
from fundlake.plans.load import extend_dim_date, ledger_table_name
from fundlake.scratch import materialize
from fundlake.session import run_concurrently
from fundlake.sources.feeds import POSITION_COL
from fundlake.sources.store import DELETED_COL, Store
from fundlake.warehouse import star
from fundlake.warehouse.schema import DIM_FUND, FACT_NAV, FUND_DATE_KEYS
from fundlake.warehouse.views import StoredWarehouse

NAV_SERIES = "nav_series"
CORRECTION_QUARANTINE = "quarantine_nav_corrections"


def merge_raw_prices(store: Store, raw_df: DataFrame) -> DataFrame:
    """Merge raw prices into the stored series, and return the resulting changes to the cleaned prices.

    The series stores the source value alongside the cleaned one, even for funds that cannot be gap-filled yet. A
    late-arriving row can therefore supersede a duplicate or change previously filled values, and `read_stored_prices`
    always matches a full cleaning of all rows merged so far. Gap filling is rerun only for the funds in the batch.
    """
    incoming_df = (
        filter_accepted(NAV.screen(raw_df))
        .filter(col("amfi_code").isNotNull())
        .select(*NAV.columns, POSITION_COL)
    )
    df = incoming_df.withColumns(
        {"old_nav": lit(None).cast("double"), "old_pos": lit(None).cast("bigint")}
    )
    if NAV_SERIES in store:
        affected_df = store.read(NAV_SERIES).join(
            raw_df.select("amfi_code").distinct(), "amfi_code", "left_semi"
        )
        existing_df = affected_df.withColumnsRenamed(
            {"nav": "old_nav"}
        ).withColumnsRenamed({"sent_nav": "nav"})
        df = df.unionByName(existing_df.withColumn("old_pos", col(POSITION_COL)))
    merged_df = NAV.repair(
        keep_first(
            df,
            NAV.keys,
            [POSITION_COL],
            old_nav=F.max("old_nav"),
            old_pos=F.max("old_pos"),
        )
    )
    old_nav, new_nav = col("old_nav"), col("nav")
    changed_df = materialize(
        merged_df.filter(
            ~old_nav.eqNullSafe(new_nav) | ~col("old_pos").eqNullSafe(col(POSITION_COL))
        )
    )
    store.upsert(
        NAV_SERIES, changed_df.select(*NAV.columns, "sent_nav", POSITION_COL), NAV.keys
    )
    store.publish()
    change_type = (
        when(old_nav.isNull(), "insert")
        .when(new_nav.isNull(), "delete")
        .otherwise("update")
    )
    return changed_df.filter(~old_nav.eqNullSafe(new_nav)).select(
        *NAV.keys, change_type.alias("change_type"), old_nav, new_nav.alias("new_nav")
    )


def read_stored_prices(store: Store) -> DataFrame:
    """Read the cleaned prices maintained by `merge_raw_prices`."""
    return store.read(NAV_SERIES).filter(col("nav").isNotNull()).select(*NAV.columns)


def _filter_stale_messages(
    store: Store, table: Table, messages_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Keep only messages newer than the last one applied to their key, so out-of-order delivery is safe."""
    if ledger_table_name(table) not in store:
        return messages_df
    applied_df = store.read_near(ledger_table_name(table), messages_df).select(
        *table.unique, struct(*order_by).alias("_applied")
    )
    joined_df = messages_df.join(applied_df, [*table.unique], "left")
    return joined_df.filter(
        col("_applied").isNull() | (struct(*order_by) > col("_applied"))
    ).drop("_applied")


def _assign_surrogate_keys(
    store: Store, table: Table, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign the next surrogate keys to rows with a null primary key, sorted by `order_by`, and flag them `is_new`."""
    flagged_df = df.withColumn("is_new", col(table.key).isNull())
    numbered_df = number_rows(
        flagged_df,
        [desc("is_new"), *order_by],
        "_free_key",
        store.next_key(table.name, table.key),
    )
    return numbered_df.withColumn(table.key, coalesce(table.key, "_free_key")).drop(
        "_free_key"
    )


def _validate_corrections(corrections_df: DataFrame, dim_fund: DataFrame) -> DataFrame:
    parsed_cols = {
        "action": normalize_text("change_type"),
        "day": parse_date("nav_date"),
        "price": round_nav(parse_number("nav")),
    }
    keyed_df = with_columns_once(corrections_df, parsed_cols).join(
        dim_fund.select("amfi_code", "fund_key"), "amfi_code", "left"
    )
    action = col("action")
    rules = {
        "unknown_fund": col("fund_key").isNull(),
        "bad_date": col("day").isNull(),
        "unknown_change_type": action.isNull() | ~action.isin("upsert", "delete"),
        "bad_nav": (action == "upsert") & (col("price").isNull() | (col("price") <= 0)),
    }
    return with_reject_reason(
        keyed_df.withColumns(
            {"date_key": date_key("day"), DELETED_COL: action == "delete"}
        ),
        rules,
    )


def merge_corrections(store: Store, corrections_df: DataFrame) -> None:
    """Apply price upserts and deletes to `fact_nav`, and quarantine invalid messages.

    For each fund and date, the most recently issued message is applied, with ties broken by the highest ID. Updated
    rows keep their surrogate keys, and gap filling is not rerun for adjacent rows. Only the affected months are read.
    """
    order_by = ["issued_at", "correction_id"]
    ledger_name = ledger_table_name(FACT_NAV)
    validated_df = _validate_corrections(corrections_df, store.read(DIM_FUND.name))
    accepted_df = filter_accepted(validated_df).select(
        *FUND_DATE_KEYS, col("price").alias("nav"), DELETED_COL, *order_by
    )
    latest_df = materialize(keep_last(accepted_df, FUND_DATE_KEYS, order_by))
    pending_df = _filter_stale_messages(store, FACT_NAV, latest_df, order_by)
    joined_df = pending_df.join(
        store.read_near(FACT_NAV.name, latest_df).drop("nav"), [*FUND_DATE_KEYS], "left"
    )
    changes_df = _assign_surrogate_keys(
        store, FACT_NAV, joined_df, [DELETED_COL, *FUND_DATE_KEYS]
    )

    ledger_df = changes_df.select(
        *FUND_DATE_KEYS, *order_by, (~col("is_new")).alias("in_feed")
    )
    if ledger_name in store:
        # Preserve `in_feed` from the first applied message, which records whether the row came from the feed.
        existing_df = store.read_near(ledger_name, latest_df).join(
            ledger_df, [*FUND_DATE_KEYS], "left_semi"
        )
        original_in_feed = min_by("in_feed", struct(*order_by))
        ledger_df = keep_last(
            union_all([ledger_df, existing_df]),
            FUND_DATE_KEYS,
            order_by,
            in_feed=original_in_feed,
        )
    rejected_df = (
        filter_rejected(validated_df)
        .select(*corrections_df.columns, REASON_COL)
        .distinct()
    )
    writes = [
        partial(
            store.upsert,
            FACT_NAV.name,
            changes_df.select(*FACT_NAV.columns, DELETED_COL),
            FUND_DATE_KEYS,
        ),
        partial(store.upsert, ledger_name, ledger_df, FUND_DATE_KEYS, FACT_NAV.layout),
        partial(store.upsert, CORRECTION_QUARANTINE, rejected_df, ["correction_id"]),
        partial(extend_dim_date, store, changes_df.filter(~col(DELETED_COL))),
    ]
    run_concurrently(store.spark, writes)
    store.publish()


def read_prices_with_lineage(store: Store) -> DataFrame:
    """Read the corrected `fact_nav` by fund code and date, with each price's origin and correction ID, if any."""
    origin = (
        when(col("in_feed").isNull(), "feed")
        .when(col("in_feed"), "updated")
        .otherwise("inserted")
    )
    lineage_df = StoredWarehouse(store).prices.join(
        store.read(ledger_table_name(FACT_NAV)), [*FUND_DATE_KEYS], "left"
    )
    return lineage_df.select(
        "amfi_code", "nav_date", "nav", origin.alias("origin"), "correction_id"
    )


def upsert_funds(store: Store, fund_changes_df: DataFrame) -> DataFrame:
    """Upsert changes into `dim_fund`, and return it with each fund's `outcome`: inserted, updated or unchanged.

    For each fund, the change with the latest effective date is applied, with ties broken by the highest ID. Existing
    funds keep their surrogate keys, and new funds get the next keys in order of their first change ID. Funds are
    never deleted.
    """
    order_by = ["effective_date", "change_id"]
    attributes = struct(
        *[name for name in DIM_FUND.columns if name not in ("fund_key", "amfi_code")]
    )
    before_df = store.read(DIM_FUND.name).select(
        "amfi_code", "fund_key", attributes.alias("before")
    )
    latest_df = keep_last(
        fund_changes_df, ["amfi_code"], order_by, announced=F.min("change_id")
    )
    joined_df = _filter_stale_messages(store, DIM_FUND, latest_df, order_by).join(
        before_df.drop("before"), "amfi_code", "left"
    )
    changes_df = _assign_surrogate_keys(store, DIM_FUND, joined_df, ["announced"])
    writes = [
        partial(
            store.upsert,
            DIM_FUND.name,
            star.to_dim_fund_rows(changes_df),
            ["amfi_code"],
        ),
        partial(
            store.upsert,
            ledger_table_name(DIM_FUND),
            changes_df.select("amfi_code", *order_by),
            ["amfi_code"],
        ),
    ]
    run_concurrently(store.spark, writes)
    after_df = store.read(DIM_FUND.name)
    raise_on_violations(check_table(DIM_FUND, after_df, {}))
    store.publish()
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(col("before").eqNullSafe(attributes), "unchanged")
        .otherwise("updated")
    )
    return after_df.join(before_df.drop("fund_key"), "amfi_code", "left").select(
        *DIM_FUND.columns, outcome.alias("outcome")
    )
