"""What a day's merge would do to silver, computed as relations before (or without) writing it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.operators.gold import build_gold_days

ID = S.SILVER_KEY
_COMPARED = [c for c in S.SILVER_COLUMNS if c != "dt_process"]


def classify_batch(silver: DataFrame, batch: DataFrame) -> DataFrame:
    """Each batch row with kind 'insert', 'update' or 'unchanged' and the row it replaces
    (columns prefixed ``old_``). The batch is one day, so the join is planned as a broadcast of
    the batch side when it is small, or a shuffle join when it is not."""
    old = silver.where(F.col(ID).isNotNull()).select(*[F.col(c).alias(f"old_{c}") for c in S.SILVER_COLUMNS])
    j = batch.join(old, batch[ID] == old[f"old_{ID}"], "left")
    same = F.lit(True)
    for c in _COMPARED:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    kind = (F.when(F.col(ID).isNull() | F.col(f"old_{ID}").isNull(), F.lit("insert"))
            .when(same, F.lit("unchanged")).otherwise(F.lit("update")))
    return j.withColumn("kind", kind)


def merge_audit(silver: DataFrame, batch: DataFrame) -> DataFrame:
    """Counts of batch rows per kind, and of updates that move a request to another day."""
    c = classify_batch(silver, batch)
    moved = (F.col("kind") == "update") & (F.to_date("dt_created") != F.to_date("old_dt_created"))
    return c.groupBy("kind").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(moved.cast("long")).alias("n_moved"))


def change_log(silver: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows the merge inserts or changes, with old and new status, close and creation time."""
    c = classify_batch(silver, batch).where(F.col("kind") != "unchanged")
    return c.select(
        ID, F.col("kind").alias("change"),
        F.col("old_nm_status").alias("old_status"), F.col("nm_status").alias("new_status"),
        F.col("old_dt_closed").alias("old_closed"), F.col("dt_closed").alias("new_closed"),
        F.col("old_dt_created").alias("old_created"), F.col("dt_created").alias("new_created"))


def touched_days(silver: DataFrame, batch: DataFrame) -> list:
    """Creation dates of the batch rows and of the silver rows the batch replaces (a short list,
    bounded by the calendar)."""
    keys = batch.where(F.col(ID).isNotNull()).select(ID)
    old = silver.join(keys, ID, "left_semi").select(F.to_date("dt_created").alias("d"))
    new = batch.select(F.to_date("dt_created").alias("d"))
    return sorted(r[0] for r in old.union(new).distinct().collect() if r[0] is not None)


GRAIN = ["dt_reference"] + S.GOLD_DIMS


def gold_diff(g0: DataFrame, g1: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Grain rows added, removed or changed between two gold tables (NULL matches NULL)."""
    a = g0.select(*GRAIN, F.col("qt_service_requests").alias("old_count"),
                  F.col("vl_hours_difference_create_close_mean").alias("old_mean"), F.lit(True).alias("_a"))
    b = g1.select(*[F.col(c).alias(f"_{c}") for c in GRAIN], F.col("qt_service_requests").alias("new_count"),
                  F.col("vl_hours_difference_create_close_mean").alias("new_mean"), F.lit(True).alias("_b"))
    cond = F.lit(True)
    for c in GRAIN:
        cond = cond & a[c].eqNullSafe(b[f"_{c}"])
    j = a.join(b, cond, "full")
    mean_diff = (
        (F.col("old_mean").isNull() != F.col("new_mean").isNull())
        | (F.abs(F.col("old_mean") - F.col("new_mean"))
           > F.lit(rel_tol) * F.greatest(F.abs("old_mean"), F.abs("new_mean"))))
    change = (F.when(F.col("_a").isNull(), F.lit("added")).when(F.col("_b").isNull(), F.lit("removed"))
              .when((F.col("old_count") != F.col("new_count")) | F.coalesce(mean_diff, F.lit(False)),
                    F.lit("changed")))
    out = j.withColumn("change", change).where(F.col("change").isNotNull())
    return out.select(*[F.coalesce(F.col(c), F.col(f"_{c}")).alias(c) for c in GRAIN],
                      "change", "old_count", "new_count", "old_mean", "new_mean")


def gold_diff_for_merge(silver: DataFrame, batch: DataFrame, merged: DataFrame) -> DataFrame:
    """Gold before and after a merge differ only on touched days, so only those are aggregated."""
    days = touched_days(silver, batch)
    return gold_diff(build_gold_days(silver, days), build_gold_days(merged, days))
