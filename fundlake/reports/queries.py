"""Standard report entry points that read from a directory containing a persisted warehouse or raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from fundlake.warehouse.views import open_warehouse
