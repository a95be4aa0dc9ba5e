"""Parquet tables partitioned by a day column.

A table is a directory of Hive-style partitions (``<col>=<value>``). ``commits`` replaces whole days.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and staging: the cluster's spark.checkpoint.dir."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run's tables."""
    return f"{work_root(spark)}/sluice/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and bool(fs.getFileStatus(p).isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Deletes a staging folder this process created in the same run."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small marker file atomically: a new name, then a rename."""
    p, fs = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p):
        fs.delete(p, False)
    fs.rename(tmp, p)


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Writes a small file that must not exist yet, whole or not at all; False if it exists."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        return False
    write_text(spark, path, text)
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """A small file's text."""
    p, fs = _fs(spark, path)
    source = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_table(spark: SparkSession, path: str, schema: T.StructType, part_col: str | None = None,
               part_type: T.DataType = T.DateType()) -> DataFrame:
    """Reads a table with its declared schema (the partition column, if any, last)."""
    full = schema
    if part_col:
        full = T.StructType(list(schema.fields) + [T.StructField(part_col, part_type)])
    if not exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def balanced(df: DataFrame, part_col: str | None) -> DataFrame:
    """Rows grouped by partition value into tasks of the advisory size: adaptive execution
    coalesces small days into one file and splits a hot day over several tasks."""
    return df.hint("rebalance", part_col) if part_col else df


def write_table(df: DataFrame, path: str, part_col: str | None = None) -> None:
    """Creates or replaces a whole table."""
    w = balanced(df, part_col).write.mode("overwrite")
    if part_col:
        w = w.partitionBy(part_col)
    w.parquet(path)


def append(df: DataFrame, path: str, part_col: str | None = None) -> None:
    """Appends rows without deduplication."""
    w = balanced(df, part_col).write.mode("append")
    if part_col:
        w = w.partitionBy(part_col)
    w.parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, part_col: str | None = None,
                 part_type: T.DataType = T.DateType()) -> None:
    """Creates an empty table with the declared schema when it is missing; else does nothing."""
    if exists(spark, path):
        return
    full = schema
    if part_col:
        full = T.StructType(list(schema.fields) + [T.StructField(part_col, part_type)])
    write_table(spark.createDataFrame([], full), path, part_col)
