"""Streaming jobs over arriving records.

Every job keeps its progress in a checkpoint folder and writes idempotently, so a stop and a
restart (any number of times) neither loses nor repeats rows:

* raw -> bronze: each batch is typed once and written under its batch id (valid rows and the
  quarantine), replacing an earlier attempt of the same batch.
* bronze -> silver: each batch is reduced to its best version per key, compared with the stored
  row, and upserted; replaying a batch upserts the same winners again.
* daily counts: each batch's distinct (day, agency, key, accepted) rows are written under the
  batch id (a replay overwrites its own files), and the counts of the touched days are recomputed.
* feed error rates: a complete-mode aggregation (one row per feed and hour) overwrites the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas as S
from sluice.functions.timeutil import within_silver_time_of_day
from sluice.operators import bronze as B
from sluice.operators.merge import days_of_ids, days_of_rows, upsert_silver
from sluice.operators.silver import PRIORITY, dedup_latest
from sluice.plans.lake import CREATED_DAY, Lake
from sluice.reports.quality import readable_time
from sluice.sinks import commits, tables


def file_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files: int = 1000) -> DataFrame:
    """Parquet files of a folder (those matching ``pattern``) read as a stream, at most ``max_files``
    per batch; files added later arrive in later batches."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    return (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", max_files).parquet(folder))


def load_batch(lake: Lake, batch: DataFrame, epoch: int) -> None:
    """Types a batch of raw rows once; valid rows go to the lake's streamed bronze, invalid ones (with their
    failing columns) to the streamed quarantine, each replacing what an earlier attempt of the batch wrote."""
    from pyspark import StorageLevel

    typed = B.type_records(batch.withColumn("_raw", F.struct(*[F.col(c) for c in batch.columns])), ["_raw"])
    typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = (typed.where(F.size(B.FAILURES) == 0).select(*S.BRONZE_COLUMNS)
                 .withColumn(CREATED_DAY, F.to_date("created_date")))
        tables.balanced(valid, CREATED_DAY).write.mode("overwrite").partitionBy(CREATED_DAY).parquet(
            f"{lake.stream_bronze_path}/epoch={epoch}")
        bad = typed.where(F.size(B.FAILURES) > 0).select(
            "_raw.*", F.transform(F.col(B.FAILURES), lambda f: f["column"]).alias("failed_columns"), B.FAILURES)
        bad.write.mode("overwrite").parquet(f"{lake.stream_quarantine_path}/epoch={epoch}")
    finally:
        typed.unpersist()


def raw_to_bronze(lake: Lake, raw: DataFrame, checkpoint: str) -> None:
    """Loads arriving raw rows into the streamed bronze, batch by batch, until the available input is processed.

    Each batch writes under its batch id (``epoch=N``), and the source replays a batch with the same
    rows, so every input row ends up exactly once however often the job is stopped and restarted."""
    q = (raw.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, epoch: load_batch(lake, batch, epoch))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _silver_order() -> list:
    names = [S.SILVER_RENAMES[c] for c in PRIORITY] + [
        S.SILVER_RENAMES[c] for c in S.BRONZE_COLUMNS if c not in PRIORITY]
    return [F.col(c).desc_nulls_last() for c in names]


def upsert_latest(lake: Lake, batch: DataFrame) -> None:
    """Upserts a batch of bronze rows: per key, the best of the stored row and the batch's rows
    by silver's order, whatever order the rows arrive in."""
    rows = batch.where(F.col("unique_key").isNotNull() & F.col("created_date").isNotNull()
                       & within_silver_time_of_day("created_date"))
    renamed = rows.select(*[F.col(b).alias(s) for b, s in S.SILVER_RENAMES.items()])
    renamed = renamed.withColumn("nm_facility_type", F.nullif("nm_facility_type", F.lit(S.FACILITY_NULL_SENTINEL)))
    incoming = renamed.withColumn("dt_process", F.current_timestamp())
    held = days_of_ids(lake, incoming)
    stored = lake.silver(days=held).join(incoming.select(S.SILVER_KEY), S.SILVER_KEY, "left_semi")
    # A stored row that is still the best keeps its own write time; the 'N/A' rule is idempotent.
    best = dedup_latest(stored.unionByName(incoming), [S.SILVER_KEY], _silver_order())
    upsert_silver(lake, best, known_days=held | days_of_rows(incoming))


def bronze_to_silver(lake: Lake, bronze: DataFrame, checkpoint: str) -> None:
    lake.create_tables()
    q = (bronze.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, epoch: upsert_latest(lake, df))
         .trigger(availableNow=True).start())
    q.awaitTermination()


LATE_AFTER = dt.timedelta(days=7)


def usable_keys(raw: DataFrame) -> DataFrame:
    """(day, agency, key, accepted) of raw rows with a key and a readable creation time. A row is
    accepted when fetched at most 7 days after the end of its day (wall clock read as UTC)."""
    t = readable_time("created_date")
    rows = raw.where(F.col("unique_key").isNotNull() & t.isNotNull())
    day = F.to_date(t)
    end = F.to_utc_timestamp(F.date_add(day, 1).cast("timestamp"), "UTC")
    accepted = F.col("fetched_at") <= end + F.expr("INTERVAL 7 DAYS")
    return rows.select(day.alias("day"), "agency", F.col("unique_key").alias("key"),
                       accepted.cast("int").alias("accepted"))


def counts_from_keys(keys: DataFrame) -> DataFrame:
    per_key = keys.groupBy("day", "agency", "key").agg(F.max("accepted").alias("accepted"))
    return per_key.groupBy("day", "agency").agg(
        F.sum("accepted").cast("bigint").alias("n_requests"),
        F.sum(1 - F.col("accepted")).cast("bigint").alias("n_too_late"))


def daily_counts(spark: SparkSession, raw: DataFrame, root: str, checkpoint: str) -> None:
    """Maintains per (day, agency) counts under ``root/counts`` from a raw stream.

    The stream's progress is the largest fetch time seen so far (kept under ``root/progress``).
    With records arriving in fetch order, a day's counts are final once that progress passes the
    day's end plus 7 days; such days are recorded under ``root/final``."""
    keys_path, counts_path, log = f"{root}/keys", f"{root}/counts", f"{root}/commits"

    def apply(batch: DataFrame, epoch: int) -> None:
        _advance_progress(spark, root, batch, epoch)
        k = usable_keys(batch).distinct().withColumn("epoch", F.lit(epoch))
        k.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "epoch").parquet(keys_path)
        days = sorted(r[0] for r in k.select("day").distinct().collect())
        if days:
            all_keys = spark.read.parquet(keys_path).where(F.col("day").isin(days))
            commits.replace_days(spark, log, counts_from_keys(all_keys), counts_path, "day", days)

    q = (raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _advance_progress(spark: SparkSession, root: str, batch: DataFrame, epoch: int) -> None:
    """Records the batch's largest fetch time (one file per batch, so a replay rewrites its own)
    and marks the days that can no longer change as final."""
    top = batch.agg(F.max("fetched_at")).first()[0]
    if top is None:
        return
    tables.write_text(spark, f"{root}/progress/epoch={epoch}", top.isoformat())
    progress = max(dt.datetime.fromisoformat(r[0]) for r in spark.read.text(f"{root}/progress").collect())
    if progress.tzinfo is None:
        progress = progress.replace(tzinfo=dt.timezone.utc)
    # Day d is final when its end plus the lateness allowance, (d + 1 day) + 7 days, lies strictly
    # before the progress: the largest such d is the last midnight strictly before progress - 8 days.
    edge = progress - LATE_AFTER - dt.timedelta(days=1)
    last_final = edge.date() if edge.time() != dt.time(0) else edge.date() - dt.timedelta(days=1)
    tables.write_text(spark, f"{root}/final/through", last_final.isoformat())


def final_through(spark: SparkSession, root: str):
    """The last day whose counts are final, or None before any day is."""
    path = f"{root}/final/through"
    if not tables.exists(spark, path):
        return None
    return dt.date.fromisoformat(spark.read.text(path).first()[0])


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType.fromDDL("agency string, n_requests bigint, n_too_late bigint")
    counts = commits.read_days(spark, f"{root}/commits", f"{root}/counts", schema, "day")
    return counts.select("day", "agency", "n_requests", "n_too_late")


def feed_error_rates(raw: DataFrame) -> DataFrame:
    """Rows and invalid rows per feed and UTC hour of fetch."""
    typed = B.type_records(raw, ["source_feed", "fetched_at"])
    return (typed.groupBy("source_feed", F.date_trunc("hour", "fetched_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum((F.size(B.FAILURES) > 0).cast("long")).alias("n_invalid"))
            .withColumn("invalid_share", F.col("n_invalid") / F.col("n_rows")))


def run_feed_error_rates(raw: DataFrame, out: str, checkpoint: str) -> None:
    q = (feed_error_rates(raw).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, epoch: df.write.mode("overwrite").parquet(out))
         .trigger(availableNow=True).start())
    q.awaitTermination()
