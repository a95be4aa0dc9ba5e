"""Bronze to silver: day filter, latest version per key, silver names, facility sentinel, run stamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.functions.timeutil import as_instant, silver_day, whole_day, within_silver_time_of_day

# Which version of a request wins: latest creation, then latest action update, then latest
# close (NULLs last), then the greatest remaining columns in table order.
PRIORITY = ["created_date", "resolution_action_updated_date", "closed_date"]


def latest_first(columns: list[str] | None = None) -> list[Column]:
    """Sort order that puts the winning version of a key first (descending, NULLs last)."""
    columns = columns or S.BRONZE_COLUMNS
    rest = [c for c in columns if c not in PRIORITY]
    return [F.col(c).desc_nulls_last() for c in PRIORITY + rest]


def winner_struct(columns: list[str] | None = None) -> Column:
    """A struct whose maximum is the winning version: NULL sorts lowest in struct comparison,
    so ``max`` realises "descending, NULLs last" field by field."""
    columns = columns or S.BRONZE_COLUMNS
    rest = [c for c in columns if c not in PRIORITY]
    return F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(PRIORITY + rest)])


def dedup_latest(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keeps the first row of each key group under ``order`` (NULL keys form one group).

    row_number() = 1 is planned with a partial group limit before the shuffle, so each map
    task forwards at most one row per key: a hot key costs no more shuffle than a cold one.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rename_to_silver(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(b).alias(s) for b, s in S.SILVER_RENAMES.items()])


def null_facility_sentinel(df: DataFrame, column: str = "nm_facility_type") -> DataFrame:
    """Exactly 'N/A' becomes NULL: case-sensitive, no trimming."""
    return df.withColumn(column, F.nullif(F.col(column), F.lit(S.FACILITY_NULL_SENTINEL)))


def stamp(df: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Adds dt_process: the given run time (UTC instant), or the current time."""
    value = F.current_timestamp() if at is None else F.lit(as_instant(at)).cast("timestamp")
    return df.withColumn("dt_process", value)


def to_silver_rows(bronze_latest: DataFrame, run_time) -> DataFrame:
    out = null_facility_sentinel(rename_to_silver(bronze_latest))
    return stamp(out, run_time).select(*S.SILVER_COLUMNS)


def build_silver_day(bronze: DataFrame, day, run_time, bounds: str = "reference") -> DataFrame:
    """One day's silver batch: bronze rows of the day, the latest version of each unique_key (all
    NULL keys one group), silver names, 'N/A' facility nulled, dt_process = P.

    ``bounds='reference'`` takes D 00:00:00 to D 23:59:59 (the last fraction of a second of the day
    belongs to no day, as in the established daily flow); ``bounds='full_day'`` takes [D, D+1)."""
    if bounds == "full_day":
        rows = bronze.where(whole_day("created_date", day))
    elif bounds == "reference":
        rows = bronze.where(silver_day("created_date", day))
    else:
        raise ValueError(f"unknown bounds {bounds!r}")
    return to_silver_rows(dedup_latest(rows, ["unique_key"], latest_first()), run_time)


def within_bounds(bounds: str) -> Column:
    """Which bronze rows belong to the day they were created on: see ``build_silver_day``."""
    if bounds == "full_day":
        return F.col("created_date").isNotNull()
    if bounds == "reference":
        return within_silver_time_of_day("created_date")
    raise ValueError(f"unknown bounds {bounds!r}")


def rebuild_silver(bronze: DataFrame, run_time, bounds: str = "reference") -> DataFrame:
    """Silver from all of bronze, as merging every day in date order into an empty table would:
    one row per non-NULL key over all days (the latest creation wins), and for NULL keys one row
    per creation day, since NULL keys never match in a merge."""
    rows = bronze.where(F.col("created_date").isNotNull() & within_bounds(bounds))
    null_day = F.when(F.col("unique_key").isNull(), F.col("created_date").cast("date"))
    rows = rows.withColumn("_null_day", null_day)
    latest = dedup_latest(rows, ["unique_key", "_null_day"], latest_first())
    return to_silver_rows(latest.drop("_null_day"), run_time)
