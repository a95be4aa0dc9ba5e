"""How long requests wait, counting those that still do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.timeutil import MICROS_PER_HOUR, as_moment, elapsed_micros, ntz

MICROS_PER_DAY = 86_400_000_000


def time_to_close_curve(silver: DataFrame, moment) -> DataFrame:
    """The share of each agency's requests that is still open after each number of days (Kaplan and Meier's estimate).

    A mean over closed requests looks too good, since the slow ones are still open. Here a request that is open
    at ``moment`` counts for as long as it has waited. Requests are first counted by agency and age, so
    the running sums see one row for each day of age."""
    t = ntz(as_moment(moment))
    closed = F.coalesce(F.col("dt_closed") <= t, F.lit(False))
    age = F.floor(elapsed_micros("dt_created", F.when(closed, F.col("dt_closed")).otherwise(t)) / F.lit(MICROS_PER_DAY))
    rows = silver.where((F.col("dt_created") < t) & F.coalesce(F.col("dt_closed") >= F.col("dt_created"), F.lit(True)))
    ages = rows.groupBy("cd_agency", age.cast("int").alias("age_days")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(closed).alias("n_closed"))
    by_agency = Window.partitionBy("cd_agency")
    at_risk = ages.withColumn("n_at_risk", F.sum("n").over(by_agency.orderBy(F.desc("age_days"))))
    still_open = F.product(1 - F.col("n_closed") / F.col("n_at_risk")).over(by_agency.orderBy("age_days"))
    return at_risk.withColumn("share_open", still_open).where(F.col("n_closed") > 0).select(
        "cd_agency", "age_days", "n_at_risk", "n_closed", "share_open")


def borough_wait_adjusted(silver: DataFrame) -> DataFrame:
    """Mean hours to close by borough, beside the hours that its mix of agencies and complaint types lets expect.

    A borough with many slow kinds of request waits longer without being served worse. ``ratio`` is above 1 where
    requests take longer than the same kinds do in the whole city. Rows are summed by borough and kind first, so
    the expected hours are joined to a few sums, not to requests."""
    kind = ["cd_agency", "nm_complaint_type"]
    micros = elapsed_micros("dt_created", "dt_closed").cast("decimal(38,0)")
    sums = silver.where(F.col("dt_closed") >= F.col("dt_created")).groupBy("cd_borough", *kind).agg(
        F.count(F.lit(1)).alias("n"), F.sum(micros).alias("micros"))
    of_kind = Window.partitionBy(*kind)
    expected = F.col("n") * (F.sum("micros").over(of_kind).cast("double") / F.sum("n").over(of_kind))
    hours = lambda total: F.sum(total).cast("double") / F.sum("n") / F.lit(MICROS_PER_HOUR)
    found = sums.withColumn("expected", expected).groupBy("cd_borough").agg(
        F.sum("n").alias("n_closed"), hours("micros").alias("mean_hours"), hours("expected").alias("expected_hours"))
    return found.withColumn("ratio", F.when(F.col("expected_hours") != 0, F.col("mean_hours") / F.col("expected_hours")))
