"""Streaming jobs run over the tables of a folder until all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.plans.lake import Lake
from sluice.sinks import tables
from sluice.streaming import jobs as SJ
from sluice.streaming.gold import raw_to_gold


def _table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder as a stream, stored as one file or as a folder of files."""
    from sluice.session import configure

    configure(spark)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if tables.is_folder(spark, path):
        return SJ.file_stream(spark, path, "*")
    return SJ.file_stream(spark, folder, f"{name}.parquet")


def stream_raw_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, tables.new_workspace(spark, "stream_raw_to_bronze"))
    SJ.raw_to_bronze(lake, _table_stream(spark, folder, "raw_requests"), f"{lake.root}/_checkpoints")
    return lake.streamed_bronze()


def stream_silver_latest(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, tables.new_workspace(spark, "stream_silver_latest"))
    bronze = _table_stream(spark, folder, "bronze_requests")
    SJ.bronze_to_silver(lake, bronze, f"{lake.root}/_checkpoints")
    return lake.silver()


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = tables.new_workspace(spark, "stream_daily_counts")
    SJ.daily_counts(spark, _table_stream(spark, folder, "raw_requests"), root, f"{root}/_checkpoints")
    return SJ.read_counts(spark, root)


def stream_feed_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    root = tables.new_workspace(spark, "stream_feed_error_rates")
    SJ.run_feed_error_rates(_table_stream(spark, folder, "raw_requests"), f"{root}/rates",
                            f"{root}/_checkpoints")
    return spark.read.parquet(f"{root}/rates").select(
        "source_feed", "hour", "n_rows", "n_invalid", F.col("invalid_share").cast("double"))


def stream_raw_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, tables.new_workspace(spark, "stream_raw_to_gold"))
    raw_to_gold(lake, _table_stream(spark, folder, "raw_requests"), f"{lake.root}/_checkpoints")
    return lake.gold()
