"""Silver to gold: request counts and mean hours to close per day and six dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.functions.timeutil import MICROS_PER_HOUR, elapsed_micros, whole_day


def mean_hours(start: str, end: str) -> Column:
    """Mean of end - start in hours over rows where both are set; NULL when none is.

    Microseconds are summed exactly as decimals and divided once, so the result does not depend
    on the order rows are summed in."""
    micros = elapsed_micros(start, end)
    total = F.sum(micros.cast("decimal(38,0)"))
    return (total.cast("double") / F.count(micros)) / F.lit(MICROS_PER_HOUR)


def resolution_summary(silver: DataFrame, period: Column, period_name: str = "dt_reference") -> DataFrame:
    """Groups silver rows by ``period`` and the six gold dimensions (NULL a value of its own)."""
    return (
        silver.groupBy(period.alias(period_name), *S.GOLD_DIMS)
        .agg(
            mean_hours("dt_created", "dt_closed").alias("vl_hours_difference_create_close_mean"),
            F.countDistinct(S.SILVER_KEY).alias("qt_service_requests"),
        )
    )


def build_gold_day(silver: DataFrame, day) -> DataFrame:
    """Gold rows of calendar day D (the whole day) over silver."""
    rows = silver.where(whole_day("dt_created", day))
    return resolution_summary(rows, F.col("dt_created").cast("date")).select(*S.GOLD_COLUMNS)


def build_gold_all(silver: DataFrame) -> DataFrame:
    """Gold rows of every day with a non-NULL dt_created."""
    rows = silver.where(F.col("dt_created").isNotNull())
    return resolution_summary(rows, F.col("dt_created").cast("date")).select(*S.GOLD_COLUMNS)


def build_gold_days(silver: DataFrame, days) -> DataFrame:
    """Gold rows of a set of days, in one aggregation."""
    days = sorted(set(days))
    if not days:
        return build_gold_all(silver.limit(0))
    cond = None
    for d in days:
        c = whole_day("dt_created", d)
        cond = c if cond is None else cond | c
    return build_gold_all(silver.where(cond))
