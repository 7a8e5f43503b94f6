"""Star schema definition: two dimensions and four fact tables, their constraints and each fact's source feed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from fundlake.cleaning import NAV, PERFORMANCE, TRANSACTIONS
from fundlake.cleaning.cleaner import Cleaner
from fundlake.cleaning.transactions import KYC_STATUSES, TRANSACTION_TYPES
from fundlake.operators.constraints import Table
from fundlake.sources.feeds import POSITION_COL
from fundlake.sources.store import Layout

# Divisors that truncate a yyyyMMdd date key to yyyyMM or yyyy.
BY_MONTH, BY_YEAR = 100, 10_000


@dataclass(frozen=True, eq=False, kw_only=True)
class Fact(Table):
    """A fact table loaded from a cleaned feed, with sequential surrogate keys assigned in `key_order`."""

    source: Cleaner
    key_order: Sequence[str] = (POSITION_COL,)
    period: int = BY_MONTH
    stored_order: Sequence[str] = ("fund_key", "date_key")

    @property
    def layout(self) -> Layout:
        """The storage layout: partitioned by `period` and sorted by `stored_order`."""
        return Layout(f"date_key div {self.period}", self.stored_order, "zstd")

    @property
    def date(self) -> str:
        """The cleaned feed's date column, from which `date_key` is derived."""
        return self.source.feed.date

    @property
    def quarantine(self) -> str:
        """The name of the quarantine table for rows that violate a constraint."""
        return f"quarantine_{self.name}"


DIM_FUND = Table(
    "dim_fund",
    {
        "fund_key": "bigint",
        "amfi_code": "bigint",
        "scheme_name": "string",
        "fund_house": "string",
        "category": "string",
        "plan_type": "string",
        "launch_date": "date",
    },
    nullable=("fund_house", "category", "plan_type", "launch_date"),
    unique=("amfi_code",),
)
DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "day": "int",
        "day_of_week": "string",
        "is_weekend": "int",
        "is_month_end": "int",
    },
    unique=("full_date",),
)

FUND_DATE_KEYS = ("fund_key", "date_key")
_DIMENSION_FOREIGN_KEYS = {"fund_key": DIM_FUND.name, "date_key": DIM_DATE.name}

FACT_NAV = Fact(
    "fact_nav",
    {"nav_key": "bigint", "fund_key": "bigint", "date_key": "int", "nav": "double"},
    unique=FUND_DATE_KEYS,
    positive=("nav",),
    parents=_DIMENSION_FOREIGN_KEYS,
    source=NAV,
    key_order=("amfi_code", "nav_date"),
)
FACT_TRANSACTIONS = Fact(
    "fact_transactions",
    {
        "transaction_key": "bigint",
        "transaction_id": "string",
        "investor_id": "string",
        "fund_key": "bigint",
        "date_key": "int",
        "transaction_type": "string",
        "amount": "double",
        "kyc_status": "string",
        "state": "string",
    },
    nullable=("state",),
    unique=("transaction_id",),
    positive=("amount",),
    allowed={"transaction_type": TRANSACTION_TYPES, "kyc_status": KYC_STATUSES},
    parents=_DIMENSION_FOREIGN_KEYS,
    source=TRANSACTIONS,
    # Including the primary key lets a skewed (fund, date) group be split across tasks.
    stored_order=("transaction_type", *FUND_DATE_KEYS, "transaction_key"),
)
FACT_PERFORMANCE = Fact(
    "fact_performance",
    {
        "performance_key": "bigint",
        "fund_key": "bigint",
        "date_key": "int",
        "returns_1y_pct": "double",
        "returns_3y_pct": "double",
        "returns_5y_pct": "double",
        "expense_ratio_pct": "double",
        "is_return_anomaly": "int",
        "is_expense_ratio_out_of_range": "int",
    },
    nullable=(
        "returns_1y_pct",
        "returns_3y_pct",
        "returns_5y_pct",
        "expense_ratio_pct",
    ),
    unique=FUND_DATE_KEYS,
    parents=_DIMENSION_FOREIGN_KEYS,
    defaults={"is_return_anomaly": 0, "is_expense_ratio_out_of_range": 0},
    source=PERFORMANCE,
    period=BY_YEAR,
)
FACT_AUM = Fact(
    "fact_aum",
    {"aum_key": "bigint", "fund_key": "bigint", "date_key": "int", "aum_cr": "double"},
    unique=FUND_DATE_KEYS,
    positive=("aum_cr",),
    parents=_DIMENSION_FOREIGN_KEYS,
    source=PERFORMANCE,
    period=BY_YEAR,
)

FACTS = (FACT_NAV, FACT_TRANSACTIONS, FACT_PERFORMANCE, FACT_AUM)
TABLES = (DIM_FUND, DIM_DATE, *FACTS)
