"""Operational analytics over silver: volume, backlog, timeliness, hot spots and trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.functions.timeutil import (as_date, as_moment, elapsed_hours, elapsed_micros, ntz,
                                       week_monday)
from sluice.operators.gold import resolution_summary

SPAN_FIRST = dt.date(2025, 3, 26)
SPAN_LAST = dt.date(2025, 6, 24)
DEFAULT_MOMENT = dt.datetime(2025, 6, 25, 0, 0, 0)
ID = S.SILVER_KEY


def _with_id(silver: DataFrame) -> DataFrame:
    return silver.where(F.col(ID).isNotNull())


def request_durations(silver: DataFrame) -> DataFrame:
    """Per silver row: hours to close and to the last recorded action, and whether it closed by
    its due time (NULL without a due time; open counts as not on time)."""
    on_time = F.when(F.col("dt_due").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("dt_closed") <= F.col("dt_due"), F.lit(False)))
    return silver.select(
        ID, "cd_agency", "dt_created",
        elapsed_hours("dt_created", "dt_closed").alias("hours_to_close"),
        elapsed_hours("dt_created", "dt_resolution_action_updated").alias("hours_to_update"),
        on_time.alias("on_time"))


def agency_daily_volume(silver: DataFrame) -> DataFrame:
    """Requests created and closed per calendar day and agency code (closes before creation left out)."""
    s = _with_id(silver)
    created = s.select(F.to_date("dt_created").alias("day"), "cd_agency",
                       F.lit(1).alias("c"), F.lit(0).alias("x"))
    closed = s.where(F.col("dt_closed").isNotNull() & (F.col("dt_closed") >= F.col("dt_created"))).select(
        F.to_date("dt_closed").alias("day"), "cd_agency", F.lit(0).alias("c"), F.lit(1).alias("x"))
    return (created.unionByName(closed).where(F.col("day").isNotNull()).groupBy("day", "cd_agency")
            .agg(F.sum("c").cast("bigint").alias("n_created"), F.sum("x").cast("bigint").alias("n_closed")))


def open_backlog_daily(silver: DataFrame, first=SPAN_FIRST, last=SPAN_LAST) -> DataFrame:
    """Requests still open at the end of each day of the span, and that day's new requests, per agency.

    A request is open over the days [creation date, close date - 1]. Each contributes +1 on its
    creation date and -1 on its close date; a running sum over the (small) per-agency day table
    gives the backlog, and each change is spread over the days until the next one with
    ``sequence``, so no calendar is joined against the requests."""
    a, b = as_date(first), as_date(last)
    s = _with_id(silver).where(F.col("dt_created").isNotNull())
    start = F.to_date("dt_created")
    end = F.to_date("dt_closed")
    opens = F.col("dt_closed").isNull() | (end > start)
    plus = s.select("cd_agency", start.alias("day"), opens.cast("int").alias("delta"), F.lit(1).alias("new"))
    minus = s.where(F.col("dt_closed").isNotNull() & (end > start)).select(
        "cd_agency", end.alias("day"), F.lit(-1).alias("delta"), F.lit(0).alias("new"))
    events = plus.unionByName(minus).groupBy("cd_agency", "day").agg(
        F.sum("delta").alias("delta"), F.sum("new").alias("new"))
    w = Window.partitionBy("cd_agency").orderBy("day")
    events = events.withColumns({
        "n_open": F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_next": F.lead("day").over(w),
    })
    until = F.least(F.coalesce(F.date_sub("_next", 1), F.lit(b)), F.lit(b))
    begin = F.greatest(F.col("day"), F.lit(a))
    spread = events.where(begin <= until).select(
        "cd_agency", "n_open", "day", "new", F.explode(F.sequence(begin, until)).alias("d"))
    out = spread.select(
        F.col("d").alias("day"), "cd_agency", F.col("n_open").cast("bigint").alias("n_open"),
        F.when(F.col("d") == F.col("day"), F.col("new")).otherwise(0).cast("bigint").alias("n_created"))
    return out.where((F.col("n_open") > 0) | (F.col("n_created") > 0))


def backlog_aging_buckets(silver: DataFrame, moment=DEFAULT_MOMENT) -> DataFrame:
    """Requests open at a moment, per agency and age bucket (whole days since creation)."""
    t = ntz(as_moment(moment))
    s = _with_id(silver).where((F.col("dt_created") <= t) & (F.col("dt_closed").isNull() | (F.col("dt_closed") > t)))
    age = F.floor(F.timestamp_diff("SECOND", F.col("dt_created"), t) / F.lit(86400))
    bucket = (F.when(age <= 1, "0-1").when(age <= 7, "2-7").when(age <= 30, "8-30").otherwise("31+"))
    return s.groupBy("cd_agency", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_open"), F.min("dt_created").alias("oldest_created"))


def resolution_hours_by_agency(silver: DataFrame) -> DataFrame:
    """Hours to close per agency code: count, mean, median, 90th percentile, min and max.
    Percentiles interpolate linearly at position 1 + p(n - 1); they are found by distributed rank
    refinement, so a hot agency is never held in one task."""
    from sluice.operators.quantiles import exact_percentiles

    s = silver.where(F.col("dt_created").isNotNull() & F.col("dt_closed").isNotNull()).withColumn(
        "h", elapsed_hours("dt_created", "dt_closed"))
    micros = elapsed_micros("dt_created", "dt_closed")
    basic = s.groupBy("cd_agency").agg(
        F.count(F.lit(1)).alias("n_closed"),
        (F.sum(micros.cast("decimal(38,0)")).cast("double") / F.count(F.lit(1)) / F.lit(3.6e9)).alias("mean_hours"),
        F.min("h").alias("min_hours"), F.max("h").alias("max_hours"))
    q = exact_percentiles(s, ["cd_agency"], "h", {"median_hours": 0.5, "p90_hours": 0.9})
    j = basic.join(q, basic["cd_agency"].eqNullSafe(q["cd_agency"]))
    return j.select(basic["cd_agency"], "n_closed", "mean_hours", "median_hours", "p90_hours", "min_hours", "max_hours")


def overdue_open_requests(silver: DataFrame, moment=DEFAULT_MOMENT) -> DataFrame:
    """Requests open at a moment whose due time has passed, with hours overdue."""
    t = ntz(as_moment(moment))
    s = silver.where(F.col("dt_due").isNotNull() & (F.col("dt_due") < t) & (F.col("dt_created") <= t)
                     & (F.col("dt_closed").isNull() | (F.col("dt_closed") > t)))
    return s.select(ID, "cd_agency", "nm_complaint_type", "dt_created", "dt_due",
                    elapsed_hours(F.col("dt_due"), t).alias("hours_overdue"))


def due_date_compliance_weekly(silver: DataFrame) -> DataFrame:
    """Per creation week (Monday) and agency: requests with a due time closed on time, late, or open."""
    s = silver.where(F.col("dt_due").isNotNull() & F.col("dt_created").isNotNull())
    out = s.groupBy(week_monday("dt_created").alias("week"), "cd_agency").agg(
        F.count(F.lit(1)).alias("n_due"),
        F.sum((F.col("dt_closed") <= F.col("dt_due")).cast("long")).alias("n_on_time"),
        F.sum((F.col("dt_closed") > F.col("dt_due")).cast("long")).alias("n_late"),
        F.sum(F.col("dt_closed").isNull().cast("long")).alias("n_open"))
    out = out.fillna(0, ["n_on_time", "n_late"])
    return out.withColumn("on_time_share", F.col("n_on_time") / F.col("n_due"))


def complaint_mix_by_borough(silver: DataFrame) -> DataFrame:
    """Requests per borough and complaint type, each type's share of its borough and its rank there."""
    c = silver.groupBy("cd_borough", "nm_complaint_type").agg(F.count(F.lit(1)).alias("n_requests"))
    w = Window.partitionBy("cd_borough")
    return c.select("cd_borough", "nm_complaint_type", "n_requests",
                    (F.col("n_requests") / F.sum("n_requests").over(w)).alias("share"),
                    F.rank().over(w.orderBy(F.desc("n_requests"))).cast("int").alias("rank_in_borough"))


def hourly_intake_profile(silver: DataFrame, days_per_weekday: int = 13) -> DataFrame:
    """Intake by channel, weekday (1 = Monday) and hour of creation: total and average per day."""
    s = silver.where(F.col("dt_created").isNotNull())
    return (s.groupBy("nm_open_data_channel_type",
                      (F.weekday("dt_created") + 1).cast("int").alias("weekday"),
                      F.hour("dt_created").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.countDistinct(F.to_date("dt_created")).alias("n_days"))
            .withColumn("avg_per_day", F.col("n_requests") / F.lit(float(days_per_weekday))))


def channel_share_daily(silver: DataFrame) -> DataFrame:
    """Per creation day and channel: requests and their share of the day."""
    c = (silver.where(F.col("dt_created").isNotNull())
         .groupBy(F.to_date("dt_created").alias("day"), "nm_open_data_channel_type")
         .agg(F.count(F.lit(1)).alias("n_requests")))
    return c.withColumn("share", F.col("n_requests") / F.sum("n_requests").over(Window.partitionBy("day")))


def top_complaint_types_per_day(silver: DataFrame, k: int = 5) -> DataFrame:
    """The k complaint types with the most distinct requests on each creation day."""
    c = (_with_id(silver).where(F.col("dt_created").isNotNull())
         .groupBy(F.to_date("dt_created").alias("day"), "nm_complaint_type")
         .agg(F.countDistinct(ID).alias("n_requests")))
    w = Window.partitionBy("day").orderBy(F.desc("n_requests"), F.col("nm_complaint_type").asc_nulls_last())
    return (c.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("day", "rank", "nm_complaint_type", "n_requests"))


def top_incident_addresses(silver: DataFrame, k: int = 20) -> DataFrame:
    """The k addresses with the most distinct requests in each borough."""
    s = _with_id(silver).where(F.col("nm_incident_address").isNotNull())
    c = s.groupBy("cd_borough", "nm_incident_address").agg(
        F.countDistinct(ID).alias("n_requests"),
        F.countDistinct("nm_complaint_type").alias("n_complaint_types"))
    w = Window.partitionBy("cd_borough").orderBy(F.desc("n_requests"), F.asc("nm_incident_address"))
    return (c.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("cd_borough", "rank", "nm_incident_address", "n_requests", "n_complaint_types"))


WEEK_MICROS = 7 * 24 * 3_600_000_000


def repeat_complaints_same_address(silver: DataFrame) -> DataFrame:
    """Requests repeating an earlier one of the same type at the same address within 7 days.

    Within (address, type) rows are ordered by creation then id. Each (address, type) is split
    into 7-day time buckets, and every bucket also receives a copy of the bucket before it as
    context, so a window never holds more than two weeks of one address: a busy address is spread
    over many tasks. In a bucket, a range frame over creation time finds the first row at most 168
    hours earlier, and the position difference counts the earlier rows in that window."""
    s = silver.where(F.col(ID).isNotNull() & F.col("dt_created").isNotNull()
                     & F.col("nm_incident_address").isNotNull() & F.col("nm_complaint_type").isNotNull())
    t = elapsed_micros(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("dt_created"))
    s = s.select(ID, "dt_created", "nm_incident_address", "nm_complaint_type", t.alias("_t"))
    s = s.withColumn("_b", F.floor(F.col("_t") / F.lit(WEEK_MICROS)))
    both = s.withColumn("_native", F.lit(True)).unionByName(
        s.withColumn("_b", F.col("_b") + 1).withColumn("_native", F.lit(False)))
    part = Window.partitionBy("nm_incident_address", "nm_complaint_type", "_b")
    ordered = part.orderBy("_t", ID)
    both = both.withColumn("_pos", F.row_number().over(ordered))
    both = both.withColumns({
        "_first": F.min("_pos").over(part.orderBy("_t").rangeBetween(-WEEK_MICROS, 0)),
        "previous_id": F.lag(ID).over(ordered),
        "_prev_t": F.lag("dt_created").over(ordered),
    })
    return (both.where(F.col("_native")).withColumn("n_prior_7d", (F.col("_pos") - F.col("_first")).cast("bigint"))
            .where(F.col("n_prior_7d") >= 1)
            .select(ID, "previous_id", elapsed_hours("_prev_t", "dt_created").alias("gap_hours"), "n_prior_7d"))


def geo_grid_counts(silver: DataFrame) -> DataFrame:
    """Requests per 0.01-degree cell (coordinates floored exactly in decimal) and complaint type."""
    s = silver.where(F.col("vl_latitude").isNotNull() & F.col("vl_longitude").isNotNull())
    def cell(c):
        return (F.floor(F.col(c) * 100) / 100).cast("decimal(10,2)")

    return s.groupBy(cell("vl_latitude").alias("cell_lat"), cell("vl_longitude").alias("cell_lon"),
                     "nm_complaint_type").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(F.col("dt_closed").isNull().cast("long")).alias("n_open"))


def weekly_gold_rollup(silver: DataFrame) -> DataFrame:
    """Gold's measures per creation week and the six dimensions, computed from rows."""
    s = silver.where(F.col("dt_created").isNotNull())
    return resolution_summary(s, week_monday("dt_created"), "week")


def daily_counts_by_type(silver: DataFrame, first=SPAN_FIRST, last=SPAN_LAST) -> DataFrame:
    """n_day per complaint type and every day of the span, zero days included. Each type's days
    are generated with ``sequence`` (a bounded calendar per type), then matched to the counts."""
    a, b = as_date(first), as_date(last)
    s = _with_id(silver).where(F.col("dt_created").isNotNull())
    counts = s.groupBy(F.col("nm_complaint_type").alias("_type"), F.to_date("dt_created").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"))
    types = counts.select(F.col("_type").alias("nm_complaint_type")).distinct()
    grid = types.select("nm_complaint_type", F.explode(F.sequence(F.lit(a), F.lit(b))).alias("day"))
    j = grid.join(counts, (F.col("day") == F.col("_day"))
                  & F.col("nm_complaint_type").eqNullSafe(F.col("_type")), "left")
    return j.select("nm_complaint_type", "day", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_day"))


def rolling_7day_volume(silver: DataFrame, first=SPAN_FIRST, last=SPAN_LAST) -> DataFrame:
    """Per type and day of the span: requests that day and in the 7 days ending that day."""
    d = daily_counts_by_type(silver, first, last)
    w = Window.partitionBy("nm_complaint_type").orderBy("day")
    n7 = F.sum("n_day").over(w.rowsBetween(-6, 0))
    days = F.least(F.lit(7), F.datediff(F.col("day"), F.lit(as_date(first))) + 1)
    return d.select("nm_complaint_type", "day", "n_day", n7.cast("bigint").alias("n_7d"),
                    (n7 / days).alias("avg_7d"))


SPIKE_FIRST = dt.date(2025, 4, 23)


def volume_spike_flags(silver: DataFrame, first=SPAN_FIRST, last=SPAN_LAST, flag_from=SPIKE_FIRST,
                       window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose count for a type is far above the mean of the preceding 28 days (z >= 3)."""
    d = daily_counts_by_type(silver, first, last)
    w = Window.partitionBy("nm_complaint_type").orderBy("day").rowsBetween(-window_days, -1)
    d = d.withColumns({"baseline_mean": F.avg("n_day").over(w), "baseline_sd": F.stddev_pop("n_day").over(w)})
    z = F.when(F.col("baseline_sd") != 0, (F.col("n_day") - F.col("baseline_mean")) / F.col("baseline_sd"))
    return (d.withColumn("z", z).where(F.col("day") >= F.lit(as_date(flag_from)))
            .select("nm_complaint_type", "day", "n_day", "baseline_mean", "baseline_sd", "z",
                    F.coalesce(F.col("z") >= threshold, F.lit(False)).alias("spike")))
