"""Data dictionary with the definition and lineage of each warehouse column, validated against the stored schema."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    from_json,
    inline,
    lit,
)

from fundlake.operators.constraints import ConstraintError, Table
from fundlake.operators.selection import union_all
from fundlake.sources.store import Store
from fundlake.warehouse.schema import TABLES, Fact

DICTIONARY = "data_dictionary"
DICTIONARY_TEXT = "data_dictionary_text"

GRAINS = {
    "dim_fund": "a fund in the master list, whether or not it has facts",
    "dim_date": "a day that occurs in a clean feed",
    "fact_nav": "the price of one fund on one day",
    "fact_transactions": "one purchase or redemption by an investor",
    "fact_performance": "the returns and fee that one fund reported for one day",
    "fact_aum": "the size that one fund reported for one day",
}

# Column name -> (definition, source). For fact tables, {feed} and {date} expand to the raw feed and its date column.
_COLUMN_DESCRIPTIONS = {
    "fund_key": (
        "The fund's number in this warehouse",
        "Counts from 1 in the order of fund_master",
    ),
    "amfi_code": (
        "The code by which the industry knows the fund",
        "fund_master.amfi_code, unchanged",
    ),
    "scheme_name": (
        "The fund's name, which other funds may share",
        "fund_master.scheme_name, unchanged",
    ),
    "fund_house": (
        "The company that manages the fund",
        "fund_master.fund_house, unchanged",
    ),
    "category": (
        "The class of assets that the fund invests in",
        "fund_master.category, unchanged",
    ),
    "plan_type": (
        "Direct, or Regular if sold through a distributor",
        "fund_master.plan_type, unchanged",
    ),
    "launch_date": (
        "The day on which the fund opened",
        "fund_master.launch_date, null if it is no date",
    ),
    "date_key": ("The day as the number yyyyMMdd", "Derived from full_date"),
    "full_date": (
        "The calendar day",
        "Each nav_date, transaction_date and period_end_date left by cleaning",
    ),
    "year": ("The calendar year", "Derived from full_date"),
    "quarter": ("The calendar quarter, 1 to 4", "Derived from full_date"),
    "month": ("The month, 1 to 12", "Derived from full_date"),
    "month_name": (
        "The month in English, January to December",
        "Derived from full_date",
    ),
    "day": ("The day of the month, 1 to 31", "Derived from full_date"),
    "day_of_week": (
        "The weekday in English, Monday to Sunday",
        "Derived from full_date",
    ),
    "is_weekend": ("1 on a Saturday or Sunday, else 0", "Derived from full_date"),
    "is_month_end": (
        "1 on a month's last calendar day, else 0",
        "Derived from full_date",
    ),
    "nav_key": ("The row's number", "Counts from 1 by fund code and day"),
    "nav": (
        "The price of one unit in rupees, above 0, to four places",
        "{feed}.nav of the day's first copy; a bad value takes the fund's last valid one, or else its first",
    ),
    "transaction_key": ("The row's number", "Counts from 1 in the order of {feed}"),
    "transaction_id": (
        "The sender's id of the transaction",
        "{feed}.transaction_id; the first valid copy counts",
    ),
    "investor_id": (
        "The investor's account, compared exactly",
        "{feed}.investor_id, unchanged",
    ),
    "transaction_type": (
        "SIP, Lumpsum or Redemption",
        "{feed}.transaction_type, in its standard spelling",
    ),
    "amount": (
        "Rupees paid in or out, above 0 for redemptions too",
        "{feed}.amount, read as a number",
    ),
    "kyc_status": (
        "The identity check at the time: Verified, Pending or Rejected",
        "{feed}.kyc_status, in its standard spelling",
    ),
    "state": (
        "The investor's state at the time, as written",
        "{feed}.state, null if missing",
    ),
    "performance_key": ("The row's number", "Counts from 1 in the order of {feed}"),
    "returns_1y_pct": (
        "The trailing one-year return in percent",
        "{feed}.returns_1y_pct, read as a number",
    ),
    "returns_3y_pct": (
        "The trailing three-year return in percent",
        "{feed}.returns_3y_pct, read as a number",
    ),
    "returns_5y_pct": (
        "The trailing five-year return in percent",
        "{feed}.returns_5y_pct, read as a number",
    ),
    "expense_ratio_pct": (
        "The yearly fee in percent of assets",
        "{feed}.expense_ratio_pct, null if it is no number",
    ),
    "is_return_anomaly": (
        "1 if a return is below -80 or above 150, else 0",
        "Derived from the three returns",
    ),
    "is_expense_ratio_out_of_range": (
        "1 if the fee is below 0.1 or above 2.5, else 0",
        "Derived from the fee",
    ),
    "aum_key": ("The row's number", "Counts from 1 in the order of {feed}"),
    "aum_cr": (
        "The fund's assets in crores of rupees, above 0",
        "{feed}.aum_cr of rows with all returns, as a number",
    ),
}
_FOREIGN_KEY_SOURCES = {
    "fund_key": "{feed}.amfi_code, looked up in dim_fund",
    "date_key": "{feed}.{date}, read as a date",
}
_DICTIONARY_SCHEMA = (
    "table_name string, column_name string, position int, data_type string, is_nullable boolean, key_role string, "
    "references_table string, definition string, source string"
)


def _key_role(table: Table, column: str) -> str | None:
    roles = {
        "primary": column == table.key,
        "foreign": column in table.parents,
        "unique": [column] == [*table.unique],
    }
    return next((role for role, applies in roles.items() if applies), None)


def describe_columns(table: Table) -> list[dict]:
    """Return the declared metadata for each column of a table."""
    placeholders = (
        {"feed": table.source.feed.name, "date": table.date}
        if isinstance(table, Fact)
        else {}
    )
    return [
        {
            "table_name": table.name,
            "column_name": name,
            "position": position,
            "data_type": data_type,
            "is_nullable": name in table.nullable,
            "key_role": _key_role(table, name),
            "references_table": table.parents.get(name),
            "definition": _COLUMN_DESCRIPTIONS[name][0],
            "source": (
                _FOREIGN_KEY_SOURCES[name]
                if name in table.parents
                else _COLUMN_DESCRIPTIONS[name][1]
            ).format(**placeholders),
        }
        for position, (name, data_type) in enumerate(table.columns.items(), start=1)
    ]


def render_dictionary_markdown() -> str:
    """Render the data dictionary for all tables as Markdown."""
    lines = ["# Warehouse columns"]
    for table in TABLES:
        lines += ["", f"## `{table.name}`", "", f"One row is {GRAINS[table.name]}.", ""]
        lines += [
            "| Column | Type | Key | Meaning | Source |",
            "| --- | --- | --- | --- | --- |",
        ]
        for column in describe_columns(table):
            type_label = column["data_type"] + (
                " or null" if column["is_nullable"] else ""
            )
            cells = [
                f"`{column['column_name']}`",
                type_label,
                column["key_role"],
                column["definition"],
                column["source"],
            ]
            lines.append(f"| {' | '.join(cell or '' for cell in cells)} |")
    return "\n".join(lines)


def _with_null_counts(table: Table, stored_df: DataFrame) -> DataFrame:
    actual_types = dict(stored_df.dtypes)
    if violations := [
        f"stored_as({name}, {data_type})"
        for name, data_type in table.columns.items()
        if actual_types.get(name) != data_type
    ]:
        raise ConstraintError(
            {(table.name, rule): stored_df.count() for rule in violations}
        )
    null_counts_df = stored_df.agg(
        array(*[count_if(col(name).isNull()) for name in table.columns]).alias("nulls")
    )
    entries = from_json(
        lit(json.dumps(describe_columns(table))), f"array<struct<{_DICTIONARY_SCHEMA}>>"
    )
    metadata_df = null_counts_df.select("nulls", inline(entries))
    _, *schema_columns, definition, source = metadata_df.columns
    return metadata_df.select(
        *schema_columns,
        element_at("nulls", col("position")).alias("null_rows"),
        definition,
        source,
    )


def publish_dictionary(warehouse: Store, output: Store) -> DataFrame:
    """Publish the data dictionary as Markdown and as a table with per-column null counts, and return the table.

    Raises `ConstraintError` if a declared column is missing or stored with a different type.
    """
    dictionary_df = union_all(
        _with_null_counts(table, warehouse.read(table.name)) for table in TABLES
    )
    saved_df = output.replace(DICTIONARY, dictionary_df)
    output.replace(
        DICTIONARY_TEXT,
        output.spark.sql("SELECT ? AS value", [render_dictionary_markdown()]),
        "text",
    )
    output.publish()
    return saved_df
