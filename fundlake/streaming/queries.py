"""Backfill the streaming jobs from a directory of raw feeds.

A job's `inbox` and `tables` directories are created in `output_dir`, which defaults to the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.scratch import scratch_dir
from fundlake.sources.feeds import ARRIVAL_COL
from fundlake.streaming.health import FeedHealth
from fundlake.streaming.transactions import CleanTransactions, DailyFundFlows, KycAlerts
from fundlake.warehouse.views import open_warehouse


def _get_stream_dirs(spark: SparkSession, output_dir: str | None) -> tuple[str, str]:
    root = output_dir or scratch_dir(spark, "stream")
    return f"{root}/inbox", f"{root}/tables"
