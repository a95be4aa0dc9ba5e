"""Incremental writes: upsert a silver batch by key, replace whole gold days."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.functions.timeutil import as_date, as_instant
from sluice.operators import checks
from sluice.operators.gold import build_gold_all, build_gold_days
from sluice.plans.lake import CREATED_DAY, Lake
from sluice.sinks import commits, tables


class DuplicateKeyBatch(ValueError):
    """A merge batch holds a non-NULL key more than once."""


@dataclass
class MergeResult:
    touched_days: list  # days whose stored silver rows changed (gained or lost rows)


def merge_rows(current: DataFrame, batch: DataFrame, key: str = S.SILVER_KEY) -> DataFrame:
    """The merge as a relation: every current row whose key is not in the batch, plus the batch.
    NULL keys never match, so current NULL-key rows are always kept and batch NULL-key rows are
    added, unless an identical row (every column, run time included) is already there; that
    keeps a rerun of the same batch from adding it twice."""
    keys = batch.where(F.col(key).isNotNull()).select(key)
    kept = current.join(keys, key, "left_anti").select(*batch.columns)
    return kept.unionByName(batch.where(F.col(key).isNotNull())).unionByName(
        new_null_key_rows(current, batch, key))


def new_null_key_rows(current: DataFrame, batch: DataFrame, key: str = S.SILVER_KEY) -> DataFrame:
    """Batch rows with a NULL key that are not already present as identical rows."""
    cols = batch.columns
    return batch.where(F.col(key).isNull()).select(*cols).subtract(
        current.where(F.col(key).isNull()).select(*cols))


def days_of_ids(lake: Lake, ids: DataFrame) -> set:
    """The days of the stored silver rows that have one of the ids (reads the id and day columns only)."""
    ids = ids.where(F.col(S.SILVER_KEY).isNotNull()).select(S.SILVER_KEY)
    held = lake.silver_stored().join(ids, S.SILVER_KEY, "left_semi")
    return {r[0] for r in held.select(CREATED_DAY).distinct().collect()}


def days_of_rows(silver_rows: DataFrame) -> set:
    """The creation days of silver rows."""
    return {r[0] for r in silver_rows.select(F.to_date("dt_created")).distinct().collect()}


def without_earlier_runs(silver: DataFrame, earlier: dict) -> DataFrame:
    """Silver without the NULL-id rows that earlier runs of a day added (``earlier``: each day's run
    times). NULL ids never match in a merge, so a rerun of the day would add such rows once more."""
    for day, run_times in earlier.items():
        of_run = (F.col(S.SILVER_KEY).isNull() & (F.to_date("dt_created") == F.lit(day))
                  & F.col("dt_process").isin([as_instant(t) for t in run_times]))
        silver = silver.where(~F.coalesce(of_run, F.lit(False)))
    return silver


def upsert_silver(lake: Lake, batch: DataFrame, key: str = S.SILVER_KEY, known_days=None,
                  run: dict | None = None, with_gold: bool = False) -> MergeResult:
    """Merges a batch into the stored silver table, rewriting only the days that change.

    Touched days are the batch's creation days and the days of the stored rows the batch
    replaces; a key can move between days, so the old day is found by a semi-join on the key.
    The batch is staged once, so its upstream (a bronze scan and a ranking) runs once.
    ``known_days``, when the caller already knows every day holding the batch's ids and rows,
    replaces that search. ``run`` maps the day that the batch is the run of to its run time; it is
    recorded, and the NULL-id rows of the day's earlier runs are replaced too. ``with_gold`` replaces gold on
    the touched days in the same step.
    """
    spark = lake.spark
    staging = f"{lake.root}/_staging/batch-{uuid.uuid4().hex[:12]}"
    batch.select(*S.SILVER_COLUMNS).write.parquet(staging)
    staged = spark.read.schema(S.SILVER_SCHEMA).parquet(staging)
    dup = checks.unique(staged, key).take(1)
    if dup:
        tables.remove_own(spark, staging)
        raise DuplicateKeyBatch(f"batch repeats key {dup[0][key]}")

    earlier = {d: times for d, times in merged_runs(lake).items() if d in run} if run else {}
    touched = set(known_days) if known_days is not None else days_of_ids(lake, staged) | days_of_rows(staged)
    touched = sorted(touched | set(earlier), key=lambda d: (d is None, d))
    if touched:
        current = without_earlier_runs(lake.silver(days=touched), earlier)
        note = {"merged": {d.isoformat(): as_instant(t).isoformat() for d, t in run.items()}} if run else None
        written = [lake.write_silver(merge_rows(current, staged, key), touched)]
        if with_gold:
            gold = build_gold_all(commits.read_written(spark, written[0], S.SILVER_SCHEMA))
            written.append(lake.write_gold(gold, [d for d in touched if d is not None]))
        commits.commit(spark, lake.commit_log, written, note)
    tables.remove_own(spark, staging)
    return MergeResult(touched)


def merged_runs(lake: Lake) -> dict:
    """The run times with which each day has been merged into silver."""
    runs: dict = {}
    for note in commits.notes(lake.spark, lake.commit_log):
        for day, run_time in note.get("merged", {}).items():
            runs.setdefault(as_date(day), set()).add(run_time)
    return runs


def finished_days(lake: Lake) -> set:
    """Days whose run has ended: silver merged, gold replaced and, in a daily run, the checks passed."""
    return {as_date(d) for note in commits.notes(lake.spark, lake.commit_log) for d in note.get("finished", [])}


def replace_gold_days(lake: Lake, silver: DataFrame, days) -> None:
    """Replaces whole gold days with fresh aggregates; a day without rows ends empty."""
    days = sorted(set(days))
    commits.commit(lake.spark, lake.commit_log, [lake.write_gold(build_gold_days(silver, days), days)])
