"""Streaming data quality metrics for incoming feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from fundlake.functions.dates import parse_date
from fundlake.functions.numbers import parse_number, positive_or_null
from fundlake.operators.selection import union_all
from fundlake.sources.feeds import ARRIVAL_COL, FACT_FEEDS, Feed
from fundlake.sources.store import Store
from fundlake.streaming.job import StreamJob

LATE_AFTER_DAYS = 7


def _extract_health_fields(feed: Feed, raw: DataFrame) -> DataFrame:
    received_on = col(ARRIVAL_COL).cast("date")
    return raw.select(
        lit(feed.name).alias("feed"),
        received_on.alias("received_on"),
        datediff(received_on, parse_date(feed.date)).alias("delay"),
        parse_number(feed.measure).alias("value"),
    )


class FeedHealth(StreamJob):
    """Counts rows, invalid dates, invalid values and late rows per feed and arrival date, including duplicates."""

    feeds, table, keys = FACT_FEEDS, "feed_health", ("feed", "received_on")

    def transform(self, *streams: DataFrame) -> DataFrame:
        return (
            union_all(map(_extract_health_fields, self.feeds, streams))
            .groupBy(*self.keys)
            .agg(
                count("*").alias("row_count"),
                count_if(col("delay").isNull()).alias("bad_date_rows"),
                count_if(positive_or_null("value").isNull()).alias("bad_value_rows"),
                count_if(col("delay") > LATE_AFTER_DAYS).alias("late_rows"),
                F.max("delay").alias("max_delay_days"),
            )
        )

    def apply(self, store: Store, batch: DataFrame) -> None:
        store.upsert(self.table, batch, self.keys)
