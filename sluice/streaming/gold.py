"""Gold that follows the raw records as they arrive.

The stream keeps the winning version of every request, whatever order versions arrive in. When a newer one takes
over, the request leaves its old group: the days that lost or gained a version are aggregated again, and
the versions and gold of these days change in one commit. A batch that is repeated after a stop finds
its own versions in place and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.operators.gold import build_gold_all
from sluice.operators.silver import dedup_latest, latest_first, rename_to_silver
from sluice.plans.lake import CREATED_DAY, Lake, with_created_day
from sluice.sinks import commits
from sluice.streaming.jobs import load_batch


def request_key() -> Column:
    """What versions of one request share: its key, or for records without one their creation day."""
    return F.coalesce(F.col("unique_key").cast("string"), F.to_date("created_date").cast("string"))


def winning_versions(lake: Lake, days=None) -> DataFrame:
    """The stored version of every request, as bronze rows with their day."""
    return commits.read_days(lake.spark, lake.commit_log, f"{lake.root}/versions", S.BRONZE_SCHEMA, CREATED_DAY, days)


def take_over(lake: Lake, arrived: DataFrame) -> None:
    """Compares arrived bronze rows with the stored versions; where one wins, replaces the version and
    the gold of the days concerned."""
    rows = arrived.where(F.col("created_date").isNotNull()).withColumn("_key", request_key())
    rows = dedup_latest(rows, ["_key"], latest_first()).checkpoint()
    keys = rows.select("_key")
    # First only the keys of all versions are read, then only the days that hold one of them.
    held = {r[0] for r in winning_versions(lake).withColumn("_key", request_key()).join(keys, "_key", "left_semi")
            .select(CREATED_DAY).distinct().collect()}
    stored = winning_versions(lake, held).withColumn("_key", request_key())
    rivals = stored.join(keys, "_key", "left_semi").withColumn("_new", F.lit(False)).unionByName(
        with_created_day(rows, "created_date").withColumn("_new", F.lit(True)))
    # Of equal versions the stored one stays, so copies and unchanged refetches touch no day.
    winners = dedup_latest(rivals, ["_key"], [*latest_first(), F.asc("_new")]).where("_new").drop("_new").checkpoint()
    left = stored.join(winners.select("_key"), "_key", "left_semi").select(CREATED_DAY)
    touched = {r[0] for r in left.union(winners.select(CREATED_DAY)).distinct().collect()}
    if not touched:
        return
    kept = winning_versions(lake, touched).withColumn("_key", request_key()).join(winners.select("_key"), "_key", "left_anti")
    versions = commits.write_days(kept.unionByName(winners).drop("_key"), f"{lake.root}/versions", CREATED_DAY, touched)
    gold = build_gold_all(rename_to_silver(commits.read_written(lake.spark, versions, S.BRONZE_SCHEMA)))
    commits.commit(lake.spark, lake.commit_log, [versions, lake.write_gold(gold, touched)])


def raw_to_gold(lake: Lake, raw: DataFrame, checkpoint: str) -> None:
    """Loads arriving raw records into bronze (or the quarantine) and keeps gold current, batch by batch, until
    the available input is processed."""
    def apply(batch: DataFrame, epoch: int) -> None:
        load_batch(lake, batch, epoch)
        take_over(lake, lake.streamed_bronze(after=epoch - 1, through=epoch))

    q = (raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
         .trigger(availableNow=True).start())
    q.awaitTermination()
