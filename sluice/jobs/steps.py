"""Each building block of the flow run on its own over the tables of a folder, for inspection and
for checking it in isolation: filters, projections, typing, renames, ranking, aggregates, checks,
and table writes read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.functions.timeutil import elapsed_hours, silver_day, source_day, whole_day
from sluice.jobs.common import DEFAULT_DAY, bronze_requests, raw_requests, silver_requests
from sluice.operators import bronze as B
from sluice.operators import checks
from sluice.operators.gold import mean_hours
from sluice.operators.silver import dedup_latest as rank_latest
from sluice.operators.silver import latest_first, null_facility_sentinel, rename_to_silver
from sluice.plans import daily
from sluice.plans.lake import Lake
from sluice.reports.quality import readable_time
from sluice.sinks import tables
from sluice.sources.raw_files import LINES, land_json_day, read_json_day

TEXT_BRONZE = [c for c, _, _, _ in S.BRONZE_SPEC]


def raw_landing_sink(spark: SparkSession, folder: str, day=DEFAULT_DAY) -> DataFrame:
    """Lands a day's raw rows twice (the second replaces the first) and reads the day back."""
    lake = Lake(spark, tables.new_workspace(spark, "raw_landing_sink"))
    rows = raw_requests(spark, folder).where(F.col("load_day") == F.lit(day))
    daily.land_raw_day(lake, rows, day)
    daily.land_raw_day(lake, rows, day)
    return lake.raw()


def json_day_scan(spark: SparkSession, folder: str, day=DEFAULT_DAY) -> DataFrame:
    """Writes a day's raw records as JSON pages and scans the day's folder back as one table."""
    root = tables.new_workspace(spark, "json_day_scan")
    land_json_day(raw_requests(spark, folder).where(F.col("load_day") == F.lit(day)), root, day)
    return read_json_day(spark, root, day, LINES)


def ensure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ensuring an existing table leaves it as it is: bronze is stored, ensured, and read back."""
    lake = Lake(spark, tables.new_workspace(spark, "ensure_table"))
    lake.seed_bronze(bronze_requests(spark, folder))
    lake.create_tables()
    return lake.bronze()


def append_sink(spark: SparkSession, folder: str, day=DEFAULT_DAY) -> DataFrame:
    """Appends a creation day of bronze rows twice to a new table: appends never deduplicate."""
    lake = Lake(spark, tables.new_workspace(spark, "append_sink"))
    lake.create_tables()
    rows = bronze_requests(spark, folder).where(whole_day("created_date", day))
    lake.append_bronze(rows)
    lake.append_bronze(rows)
    return lake.bronze()


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Silver stored as a day-partitioned table and scanned back with its declared schema."""
    lake = Lake(spark, tables.new_workspace(spark, "table_scan"))
    lake.seed_silver(silver_requests(spark, folder))
    return lake.silver()


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The 44 bronze columns of every raw row as text, before typing: 38 fields kept, location
    replaced by its six paths."""
    flat = B.with_address_fields(raw_requests(spark, folder))
    return flat.select(*[B.raw_source(src).alias(c) for c, src, _, _ in S.BRONZE_SPEC])


def enforce_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row whose values all type correctly, typed as bronze."""
    return B.to_bronze(raw_requests(spark, folder))


def flatten_json_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The six location paths of every raw row: coordinates typed, address members as text."""
    typed = B.type_records(raw_requests(spark, folder), S.LANDING_KEY)
    return typed.select(*S.LANDING_KEY, "latitude", "longitude", "address", "addr_city", "addr_state", "addr_zip")


def standardize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows under their silver names."""
    return rename_to_silver(bronze_requests(spark, folder))


def source_day_filter(spark: SparkSession, folder: str, day=DEFAULT_DAY) -> DataFrame:
    """Raw rows the API serves for day D: created after midnight, up to the last millisecond."""
    raw = raw_requests(spark, folder)
    return raw.where(source_day(readable_time("created_date"), day))


def day_range_filter(spark: SparkSession, folder: str, day=DEFAULT_DAY) -> DataFrame:
    """Bronze rows created from D 00:00:00 to D 23:59:59."""
    return bronze_requests(spark, folder).where(silver_day("created_date", day))


def date_equals_filter(spark: SparkSession, folder: str, day=DEFAULT_DAY) -> DataFrame:
    """Silver rows created on calendar day D."""
    return silver_requests(spark, folder).where(whole_day("dt_created", day))


def avg_resolution_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours to close per creation day and the six gold dimensions."""
    s = silver_requests(spark, folder).where(F.col("dt_created").isNotNull())
    return s.groupBy(F.to_date("dt_created").alias("dt_reference"), *S.GOLD_DIMS).agg(
        mean_hours("dt_created", "dt_closed").alias("vl_hours_difference_create_close_mean"))


def count_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-NULL ids per creation day and the six gold dimensions."""
    s = silver_requests(spark, folder).where(F.col("dt_created").isNotNull())
    return s.groupBy(F.to_date("dt_created").alias("dt_reference"), *S.GOLD_DIMS).agg(
        F.countDistinct(S.SILVER_KEY).alias("qt_service_requests"))


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every bronze key over all days (NULL keys one group)."""
    return rank_latest(bronze_requests(spark, folder), ["unique_key"], latest_first())


def null_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows under silver names with exactly 'N/A' facility types set to NULL."""
    return null_facility_sentinel(rename_to_silver(bronze_requests(spark, folder)))


def date_and_elapsed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Per silver row: its creation date and the hours from creation to close."""
    s = silver_requests(spark, folder)
    return s.select(S.SILVER_KEY, F.to_date("dt_created").alias("dt_reference"),
                    elapsed_hours("dt_created", "dt_closed").alias("hours"))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL silver ids occurring more than once, with their row counts."""
    return checks.unique(silver_requests(spark, folder), S.SILVER_KEY)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows without an id."""
    return checks.not_null(silver_requests(spark, folder), S.SILVER_KEY)
