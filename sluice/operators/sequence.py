"""Positions of rows within a key, in a given order, without a per-key window.

A window partitioned by key puts every row of a key in one task. Here rows are range-partitioned
on (key, order), so a key with very many rows spreads over several partitions, and sorted inside
each partition. A row's position is its rank among its key's rows in the same partition plus the
rows of that key in earlier partitions. Only a partition's first key can continue from earlier
partitions, so the offsets come from a table of two rows per partition (its first and last key
with their row counts), a size bounded by the number of partitions, not by the data.

With positions, "the previous version" and "the next version" become equi-joins on
(key, position), which have no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"


def positions(df: DataFrame, key: str, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` with ``_pos``: 1-based position of each row among the rows of its key in ``order``
    (ties broken arbitrarily but consistently)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.monotonically_increasing_id()
    ordered = (df.withColumn("_tie", tie).repartitionByRange(n, F.col(key), *order, F.col("_tie"))
               .withColumn("_pid", F.spark_partition_id()))
    # Materialise once: the range bounds and partition ids must be the same for every use below.
    ordered = ordered.checkpoint()
    local = ordered.withColumn(
        "_lpos", F.row_number().over(Window.partitionBy("_pid", key).orderBy(*order, F.col("_tie"))))
    per = ordered.groupBy("_pid").agg(
        F.min(key).alias("_first"), F.max(key).alias("_last"),
        F.count(F.lit(1)).alias("_rows"))
    first_n = ordered.join(per.select("_pid", "_first"), "_pid").where(F.col(key) == F.col("_first")).groupBy(
        "_pid").agg(F.count(F.lit(1)).alias("_first_n"))
    last_n = ordered.join(per.select("_pid", "_last"), "_pid").where(F.col(key) == F.col("_last")).groupBy(
        "_pid").agg(F.count(F.lit(1)).alias("_last_n"))
    bounds = per.join(first_n, "_pid").join(last_n, "_pid")
    # Offsets for each partition's first key: rows of that key in earlier partitions. Computed on
    # the boundary table only (one row per non-empty partition).
    w = Window.orderBy("_pid")
    b = bounds.withColumns({"_prev_last": F.lag("_last").over(w), "_prev_last_n": F.lag("_last_n").over(w),
                            "_prev_single": F.lag((F.col("_first") == F.col("_last")).cast("int")).over(w)})
    # A key can run through several whole partitions; carry the count across them.
    rows = b.collect()
    offsets, carry = [], 0
    for r in sorted(rows, key=lambda r: r["_pid"]):
        if r["_prev_last"] is not None and r["_prev_last"] == r["_first"]:
            carry = carry + r["_prev_last_n"] if r["_prev_single"] else r["_prev_last_n"]
        else:
            carry = 0
        offsets.append((r["_pid"], r["_first"], carry))
    off = spark.createDataFrame(offsets, f"_pid int, _okey {df.schema[key].dataType.simpleString()}, _off long")
    out = local.join(F.broadcast(off), (local["_pid"] == off["_pid"]) & (local[key] == off["_okey"]), "left")
    return out.select(*[local[c] for c in df.columns],
                      (local["_lpos"] + F.coalesce(off["_off"], F.lit(0))).alias(POS))
