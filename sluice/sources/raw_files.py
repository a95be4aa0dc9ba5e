"""Landed raw pages as JSON files, one folder per day.

Pages can be stored as pretty-printed JSON arrays (one file per page, the API's own form) or as
JSON lines. The layout is an explicit option: reading array files without ``multiLine`` would
silently give junk rows, so both layouts are read with the declared record schema and FAILFAST.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas as S

ARRAY, LINES = "array", "lines"


def read_json_pages(spark: SparkSession, paths, layout: str = ARRAY) -> DataFrame:
    """The records of JSON page files (a folder, a glob or a list), typed as the raw record
    schema: every leaf text, ``human_address`` as JSON text whether object or encoded string."""
    reader = spark.read.schema(S.RECORD_SCHEMA).option("mode", "FAILFAST")
    if layout == ARRAY:
        reader = reader.option("multiLine", True)
    elif layout != LINES:
        raise ValueError(f"unknown layout {layout!r}")
    return reader.json(paths)


def read_json_day(spark: SparkSession, root: str, day, layout: str = ARRAY) -> DataFrame:
    """All page files landed for one day (``<root>/<day>/``) as one table; a day with no
    folder is an empty typed table rather than an error."""
    from sluice.sinks.tables import exists

    d = day.isoformat() if hasattr(day, "isoformat") else str(day)
    path = f"{root.rstrip('/')}/{d}"
    if not exists(spark, path):
        return spark.createDataFrame([], S.RECORD_SCHEMA)
    return read_json_pages(spark, path, layout)


def land_json_day(records: DataFrame, root: str, day) -> None:
    """Writes one day's records as JSON lines under ``<root>/<day>/``, replacing that day."""
    d = day.isoformat() if hasattr(day, "isoformat") else str(day)
    records.select(*S.RECORD_SCHEMA.fieldNames()).write.mode("overwrite").json(f"{root.rstrip('/')}/{d}")


def with_landing(records: DataFrame, feed: str, day) -> DataFrame:
    """Adds the landing columns a scan of page files lacks (position is not kept in files)."""
    return records.select(F.lit(feed).alias("source_feed"), F.lit(day).cast("date").alias("load_day"), "*")
