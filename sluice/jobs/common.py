"""Shared job parameters and table readers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# Default parameters of the day-based jobs: a mid-span reference day and a fixed run time, so
# reruns give identical rows.
DEFAULT_DAY = dt.date(2025, 4, 15)
DEFAULT_RUN_TIME = dt.datetime(2025, 6, 25, 0, 0, 0, tzinfo=dt.timezone.utc)
SPAN_FIRST = dt.date(2025, 3, 26)
SPAN_LAST = dt.date(2025, 6, 24)
DEFAULT_MOMENT = dt.datetime(2025, 6, 25, 0, 0, 0)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, read with the session settings the jobs rely on (UTC session
    time, adaptive execution)."""
    from sluice.session import configure

    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_requests(spark, folder) -> DataFrame:
    return table(spark, folder, "raw_requests")


def bronze_requests(spark, folder) -> DataFrame:
    return table(spark, folder, "bronze_requests")


def silver_requests(spark, folder) -> DataFrame:
    return table(spark, folder, "silver_requests")
