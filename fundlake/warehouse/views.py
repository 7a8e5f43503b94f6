"""Query interface to the warehouse, backed by stored tables or derived from raw feeds on the fly."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fundlake.functions.dates import date_from_date_key
from fundlake.sources import files
from fundlake.sources.feeds import FUND_MASTER, POSITION_COL, feed_bytes, read_feed
from fundlake.sources.store import Store
from fundlake.warehouse import star
from fundlake.warehouse.schema import (
    DIM_FUND,
    FACT_AUM,
    FACT_NAV,
    FACT_PERFORMANCE,
    FACT_TRANSACTIONS,
    TABLES,
    Fact,
)


class Warehouse(ABC):
    """Read access to the fund dimension and the four fact tables."""

    @property
    @abstractmethod
    def funds(self) -> DataFrame:
        """The fund dimension."""

    @abstractmethod
    def fact(self, fact: Fact) -> DataFrame:
        """Return a fact table with at least its declared columns."""

    @abstractmethod
    def star_join(self, fact: Fact) -> DataFrame:
        """Return a fact table joined to the fund dimension, with its date column named as in the source feed."""

    @abstractmethod
    def size_in_bytes(self, fact: Fact) -> int:
        """Return the total size of the files that back a fact table."""

    @property
    def prices(self) -> DataFrame:
        """NAV prices, one row per fund and `nav_date`."""
        return self.star_join(FACT_NAV)

    @property
    def transactions(self) -> DataFrame:
        """One row per transaction, with its `transaction_date`."""
        return self.star_join(FACT_TRANSACTIONS)

    @property
    def performance(self) -> DataFrame:
        """Returns and expense ratios, one row per fund and `period_end_date`."""
        return self.star_join(FACT_PERFORMANCE)

    @property
    def assets(self) -> DataFrame:
        """Assets under management (AUM), one row per fund and `period_end_date`."""
        return self.star_join(FACT_AUM)

    @property
    def sized_performance(self) -> DataFrame:
        """`performance` inner-joined to `assets` to add `aum_cr`."""
        join_keys = ["amfi_code", "period_end_date"]
        return self.performance.join(
            self.assets.select(*join_keys, "aum_cr"), join_keys
        )


class StoredWarehouse(Warehouse):
    """A warehouse backed by the tables written by a load."""

    def __init__(self, store: Store):
        self.store = store

    @cached_property
    def funds(self) -> DataFrame:
        return self.store.read(DIM_FUND.name)

    def fact(self, fact: Fact) -> DataFrame:
        return self.store.read(fact.name)

    def star_join(self, fact: Fact) -> DataFrame:
        return (
            self.fact(fact)
            .join(self.funds, "fund_key")
            .withColumn(fact.date, date_from_date_key("date_key"))
        )

    def size_in_bytes(self, fact: Fact) -> int:
        return sum(
            files.size_in_bytes(self.store.spark, path)
            for path in self.store.folders().get(fact.name, [])
        )

    def register_views(self) -> None:
        """Register each of the six tables as a temporary view of the same name for `spark.sql`."""
        for table in TABLES:
            self.store.read(table.name).createOrReplaceTempView(table.name)


class FeedWarehouse(Warehouse):
    """A warehouse that lazily derives the rows a load would store from the raw feeds.

    Sequential keys require a global sort, and queries use keys only for joins and tie-breaking. Feed
    positions are therefore used as surrogate keys: they are also unique, but not contiguous.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    @cached_property
    def funds(self) -> DataFrame:
        master_df = read_feed(self.spark, self.data_dir, FUND_MASTER)
        return star.to_dim_fund_rows(
            master_df.withColumnRenamed(POSITION_COL, "fund_key")
        )

    def fact(self, fact: Fact) -> DataFrame:
        return self.star_join(fact)

    def star_join(self, fact: Fact) -> DataFrame:
        return self._loadable(fact)

    def size_in_bytes(self, fact: Fact) -> int:
        return feed_bytes(self.spark, self.data_dir, fact.source.feed)

    @property
    def sized_performance(self) -> DataFrame:
        """Performance with `aum_cr`. Both facts share a source feed, so it is cleaned once, with no self-join."""
        return self._loadable(FACT_PERFORMANCE, "aum_cr").filter(
            star.is_loadable(FACT_AUM)
        )

    def _loadable(self, fact: Fact, *extra_columns: str) -> DataFrame:
        clean_df = fact.source.clean(
            read_feed(self.spark, self.data_dir, fact.source.feed)
        )
        keyed_df = star.with_dimension_keys(
            fact, clean_df.withColumnRenamed(POSITION_COL, fact.key), self.funds
        )
        fund_columns = [name for name in DIM_FUND.columns if name not in fact.columns]
        return fact.conform(
            keyed_df.filter(star.is_loadable(fact)),
            *fund_columns,
            fact.date,
            *extra_columns,
        )


def open_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Open the warehouse stored in `data_dir`, falling back to one derived from the raw feeds in that directory."""
    store = Store(spark, data_dir)
    return (
        StoredWarehouse(store)
        if DIM_FUND.name in store
        else FeedWarehouse(spark, data_dir)
    )
