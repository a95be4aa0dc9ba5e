"""Jobs of the bronze, silver and gold layers and the silver data tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.functions.timeutil import as_date
from sluice.jobs.common import (DEFAULT_DAY, DEFAULT_RUN_TIME, bronze_requests, raw_requests,
                                silver_requests)
from sluice.operators import checks
from sluice.operators.gold import build_gold_all, build_gold_day
from sluice.operators.labels import build_clean_gold
from sluice.operators.merge import replace_gold_days, upsert_silver
from sluice.operators.silver import build_silver_day, rebuild_silver
from sluice.jobs.common import SPAN_FIRST, SPAN_LAST, table
from sluice.plans import backfill as BF
from sluice.plans import daily, repair
from sluice.plans.lake import Lake
from sluice.sinks import tables


def bronze_load_day(spark: SparkSession, folder: str, day=DEFAULT_DAY, strict: bool = False) -> DataFrame:
    """Types one landed day of raw records (all feeds) into a fresh bronze table; invalid rows go
    to the quarantine. Returns the appended bronze rows."""
    lake = Lake(spark, tables.new_workspace(spark, "bronze_load_day"))
    raw_day = raw_requests(spark, folder).where(F.col("load_day") == F.lit(as_date(day)))
    daily.load_bronze_day(lake, raw_day, strict)
    return lake.bronze()


def silver_build_day(spark: SparkSession, folder: str, day=DEFAULT_DAY, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """One day's silver batch from bronze_requests."""
    return build_silver_day(bronze_requests(spark, folder), day, run_time)


def silver_upsert(spark: SparkSession, folder: str, day=DEFAULT_DAY, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Merges one day's batch from bronze_requests into a copy of silver_requests; returns the
    silver table after the merge."""
    lake = Lake(spark, tables.new_workspace(spark, "silver_upsert"))
    lake.seed_silver(silver_requests(spark, folder))
    batch = build_silver_day(bronze_requests(spark, folder), day, run_time)
    upsert_silver(lake, batch)
    return lake.silver()


def silver_full_rebuild(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Replaces silver with one built from all of bronze_requests."""
    lake = Lake(spark, tables.new_workspace(spark, "silver_full_rebuild"))
    lake.seed_silver(rebuild_silver(bronze_requests(spark, folder), run_time))
    return lake.silver()


def gold_build_day(spark: SparkSession, folder: str, day=DEFAULT_DAY) -> DataFrame:
    """Gold rows of one calendar day of silver_requests."""
    return build_gold_day(silver_requests(spark, folder), day)


def gold_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """Materialises gold for every day of silver_requests as a new table stored by day."""
    lake = Lake(spark, tables.new_workspace(spark, "gold_all_days"))
    lake.seed_gold(build_gold_all(silver_requests(spark, folder)))
    return lake.gold()


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The silver key tests as rows: repeated ids ('unique') and NULL ids ('not_null')."""
    return checks.key_checks(silver_requests(spark, folder), S.SILVER_KEY)


def parse_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Types raw JSON record bodies as bronze rows; rejected bodies go to a quarantine with their
    reason. Returns the valid rows with their landing columns."""
    lake = Lake(spark, tables.new_workspace(spark, "parse_json_records"))
    return repair.type_export(lake, table(spark, folder, "raw_json_records"))


def gold_refresh_touched_days(spark: SparkSession, folder: str, day=DEFAULT_DAY,
                              run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Merges a day's batch into silver and recomputes gold for exactly the days whose silver
    rows changed (the batch's days and the days replaced rows left). Returns those days' gold."""
    lake = Lake(spark, tables.new_workspace(spark, "gold_refresh_touched_days"))
    silver0 = silver_requests(spark, folder)
    lake.seed_silver(silver0)
    lake.seed_gold(build_gold_all(lake.silver()))
    batch = build_silver_day(bronze_requests(spark, folder), day, run_time)
    touched = [d for d in upsert_silver(lake, batch).touched_days if d is not None]
    replace_gold_days(lake, lake.silver(days=touched), touched)
    return lake.gold().where(F.col("dt_reference").isin(touched))


def bronze_remove_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrites bronze with each distinct row once; the table switches to the new copy in one step."""
    from sluice.reports.history import remove_exact_copies
    lake = Lake(spark, tables.new_workspace(spark, "bronze_remove_exact_copies"),
                bronze_base=f"{folder}/bronze_requests.parquet")
    lake.rewrite_bronze(remove_exact_copies)
    return lake.bronze()


def backfill_range(spark: SparkSession, folder: str, first=SPAN_FIRST, last=SPAN_LAST,
                   run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Every day of [first, last] as daily silver merges and gold replacements in date order would
    produce it, starting from silver_requests and an empty gold. Returns the range's gold rows."""
    lake = Lake(spark, tables.new_workspace(spark, "backfill_range"), bronze_base=f"{folder}/bronze_requests.parquet")
    lake.seed_silver(silver_requests(spark, folder))
    return BF.backfill(lake, first, last, run_time)


BRONZE_TABLE = "bronze_service_requests"


def export_bronze_day(spark: SparkSession, bronze: DataFrame, day, db, table: str = BRONZE_TABLE,
                      batch_size: int = 100, declare_text: bool = True) -> None:
    """Appends the bronze rows created on calendar day D to a database table in batches, creating
    it with the bronze column types when missing (a second run of a day appends the rows again)."""
    from sluice.functions.timeutil import whole_day
    from sluice.sources.database import append_rows, column_types
    lengths = {c: lim for c, _, _, lim in S.BRONZE_SPEC}
    types = column_types(S.BRONZE_SCHEMA, lengths, {"unique_key": "INTEGER"}, declare_text=declare_text)
    rows = bronze.where(whole_day("created_date", day)).select(*S.BRONZE_COLUMNS)
    append_rows(rows, db, table, batch_size, types)


def gold_silver_consistency(spark: SparkSession, folder: str, day=DEFAULT_DAY,
                            run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """After a day's merge and the gold refresh of its touched days, the days where gold's counts
    no longer sum to silver's distinct ids. Repeated silver ids (which the key checks report) make
    their days disagree; otherwise the result is empty."""
    lake = Lake(spark, tables.new_workspace(spark, "gold_silver_consistency"))
    lake.seed_silver(silver_requests(spark, folder))
    lake.seed_gold(build_gold_all(lake.silver()))
    batch = build_silver_day(bronze_requests(spark, folder), day, run_time)
    touched = [d for d in upsert_silver(lake, batch).touched_days if d is not None]
    replace_gold_days(lake, lake.silver(days=touched), touched)
    return checks.gold_matches_silver(lake.gold(), lake.silver())


REFRESH_TIME = dt.datetime(2025, 7, 15, tzinfo=dt.timezone.utc)


def rebuild_from_raw(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Rebuilds bronze, silver and gold from all landed records; returns the new gold table."""
    lake = Lake(spark, tables.new_workspace(spark, "rebuild_from_raw"))
    repair.rebuild(lake, raw_requests(spark, folder), run_time)
    return lake.gold()


def refresh_silver_from_refetch(spark: SparkSession, folder: str, run_time=REFRESH_TIME) -> DataFrame:
    """Brings a copy of silver_requests up to date with the landed records; returns the silver table."""
    lake = Lake(spark, tables.new_workspace(spark, "refresh_silver"))
    lake.seed_silver(silver_requests(spark, folder))
    repair.refresh_silver(lake, raw_requests(spark, folder), run_time)
    return lake.silver()


def recover_missed_from_export(spark: SparkSession, folder: str) -> DataFrame:
    """Appends the requests of the JSON export that bronze lacks; returns the new rows."""
    lake = Lake(spark, tables.new_workspace(spark, "recover_missed"), bronze_base=f"{folder}/bronze_requests.parquet")
    return repair.recover_missed(lake, table(spark, folder, "raw_json_records"))


def gold_clean_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Gold of all days of silver_requests, with one spelling for each label."""
    return build_clean_gold(silver_requests(spark, folder))


def repair_quarantined_rows(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Quarantines the landed records that fail typing, then brings back those with minor faults; returns the rows
    added to bronze."""
    lake = Lake(spark, tables.new_workspace(spark, "repair_quarantined"), bronze_base=f"{folder}/bronze_requests.parquet")
    lake.seed_silver(silver_requests(spark, folder))
    staging = f"{lake.root}/typed"
    repair.type_once(raw_requests(spark, folder), staging)
    tables.append(repair.rejected_records(lake, staging), lake.quarantine_path, "load_day")
    return repair.repair_quarantined(lake, run_time)


def undo_bad_fetch(spark: SparkSession, folder: str, start="2025-05-05", end="2025-05-08", run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Builds all tables from the landed records, then takes back those of a period of fetches; returns the gold table."""
    lake, raw = Lake(spark, tables.new_workspace(spark, "undo_bad_fetch")), raw_requests(spark, folder)
    repair.rebuild(lake, raw, run_time)
    repair.take_back_fetches(lake, raw, start, end, run_time)
    return lake.gold()
