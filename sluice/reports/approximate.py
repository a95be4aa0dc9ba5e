"""Fast estimates with bounded error and bounded memory per group, all single aggregations with
map-side partial aggregation (sketches merge across tasks)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.timeutil import elapsed_hours
from sluice.reports.quality import readable_time

# HyperLogLog++ relative standard deviation; a 5% error bound is five deviations away.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_requests_daily(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct request keys per creation day and agency, from raw rows (refetches and
    copies collapse); one HyperLogLog sketch per group."""
    t = readable_time("created_date")
    rows = raw.where(t.isNotNull() & F.col("unique_key").isNotNull())
    return (rows.groupBy(F.to_date(t).alias("day"), "agency")
            .agg(F.approx_count_distinct("unique_key", rsd).cast("double").alias("n_requests_est")))


def approx_resolution_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of hours to close per agency and complaint type; each estimate
    is one of the group's values within n / accuracy ranks of the exact one."""
    s = silver.where(F.col("dt_created").isNotNull() & F.col("dt_closed").isNotNull()).withColumn(
        "h", elapsed_hours("dt_created", "dt_closed"))
    q = F.percentile_approx("h", [0.5, 0.9], accuracy)
    return (s.groupBy("cd_agency", "nm_complaint_type")
            .agg(F.count(F.lit(1)).alias("n_closed"), q.alias("_q"))
            .select("cd_agency", "nm_complaint_type", "n_closed",
                    F.col("_q")[0].alias("median_hours_est"), F.col("_q")[1].alias("p90_hours_est")))


def approx_top_complaints(raw: DataFrame, share: float = 0.02) -> DataFrame:
    """Complaint types holding at least ``share`` of raw rows, with their row counts.

    One scan: counts per type are combined map-side and the grand total comes out of the same
    aggregation as a rollup row, so the threshold needs no second pass over the data."""
    rows = raw.where(F.col("complaint_type").isNotNull())
    counts = rows.rollup("complaint_type").agg(F.count(F.lit(1)).alias("n"),
                                               F.grouping("complaint_type").alias("_total"))
    counts = counts.checkpoint()
    total = counts.where(F.col("_total") == 1).select("n").first()
    n_all = total[0] if total else 0
    return (counts.where((F.col("_total") == 0) & (F.col("n") >= F.lit(share * n_all)))
            .select("complaint_type", F.col("n").cast("double").alias("n_rows_est")))
