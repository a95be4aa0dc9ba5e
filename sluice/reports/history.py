"""Request version history from bronze: every distinct row of a key is one version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.functions.timeutil import as_moment, ntz
from sluice.operators.sequence import POS, positions
from sluice.operators.silver import PRIORITY, winner_struct

KEY = "unique_key"


def versions(bronze: DataFrame) -> DataFrame:
    """Distinct bronze rows of non-NULL keys (exact copies count once), with their copy count."""
    return (bronze.where(F.col(KEY).isNotNull()).groupBy(*S.BRONZE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("_copies")))


def action_time() -> Column:
    """A version's action time: its last recorded action, else its creation."""
    return F.coalesce(F.col("resolution_action_updated_date"), F.col("created_date"))


def _rest(exclude: list[str]) -> list[str]:
    return [c for c in S.BRONZE_COLUMNS if c not in exclude]


def bronze_version_history(bronze: DataFrame) -> DataFrame:
    """Per non-NULL key: rows, distinct versions, distinct creation times, first and last creation,
    last update and the status of the version silver's order would keep."""
    v = versions(bronze)
    return v.groupBy(KEY).agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.countDistinct("created_date").alias("n_created"),
        F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"),
        F.max("resolution_action_updated_date").alias("last_updated"),
        F.max_by("status", winner_struct()).alias("latest_status"),
    )


def reopened_requests(bronze: DataFrame) -> DataFrame:
    """Keys whose versions, ordered by update, creation and close time (NULLs first), show a
    closed version followed later by one without a close time.

    Versions get their position within the key from a range-partitioned sort; the rest is grouped
    aggregation and joins, so a key with very many versions is never held in one task."""
    order = [F.col(c).asc_nulls_first() for c in
             ["resolution_action_updated_date", "created_date", "closed_date"]]
    p = positions(versions(bronze), KEY, order)
    is_open = F.col("closed_date").isNull()
    per_key = p.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_versions"),
                                 F.max(F.when(is_open, F.col(POS))).alias("_last_open"))
    closed = p.where(~is_open).join(per_key.where(F.col("_last_open").isNotNull()), KEY).where(
        F.col(POS) < F.col("_last_open"))
    first = closed.groupBy(KEY, "n_versions").agg(
        F.min(F.struct(F.col(POS).alias("p"), F.col("closed_date").alias("c"))).alias("_fc"))
    opens = p.where(is_open).select(KEY, POS, "resolution_action_updated_date")
    j = first.join(opens, KEY).where(F.col(POS) > F.col("_fc.p"))
    return j.groupBy(KEY, "n_versions", F.col("_fc.c").alias("first_closed")).agg(
        F.min_by("resolution_action_updated_date", POS).alias("reopened_updated"))


def _neighbour(p: DataFrame, step: int, cols: dict) -> DataFrame:
    """Columns of the version ``step`` places away, keyed by (key, position) of the current one."""
    return p.select(KEY, (F.col(POS) - step).alias(POS), *[F.col(c).alias(a) for c, a in cols.items()])


def status_transition_counts(bronze: DataFrame) -> DataFrame:
    """Counts of (status, next status) between consecutive versions of each key."""
    first = ["resolution_action_updated_date", "created_date", "closed_date", "status"]
    order = [F.col(c).asc_nulls_first() for c in first + _rest(first)]
    p = positions(versions(bronze), KEY, order)
    prev = _neighbour(p, -1, {"status": "from_status"})
    pairs = p.join(prev, [KEY, POS]).select(KEY, "from_status", F.col("status").alias("to_status"))
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("n_transitions"), F.countDistinct(KEY).alias("n_keys"))


def request_version_timeline(bronze: DataFrame) -> DataFrame:
    """Per key, its versions in action-time order with when each became current and was superseded.
    Ties are ordered so that the version silver would keep comes last."""
    tie = PRIORITY + _rest(PRIORITY)
    v = versions(bronze).withColumn("_action", action_time())
    order = [F.col("_action").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tie]
    p = positions(v, KEY, order)
    nxt = _neighbour(p, 1, {"_action": "valid_to"}).withColumn("_has_next", F.lit(True))
    j = p.join(nxt, [KEY, POS], "left")
    return j.select(KEY, F.col(POS).cast("int").alias("version"), F.col("_action").alias("valid_from"),
                    "valid_to", "status", "closed_date", F.col("_has_next").isNull().alias("is_current"))


DEFAULT_AS_OF = dt.datetime(2025, 5, 15, 0, 0, 0)


def as_of_snapshot(bronze: DataFrame, moment=DEFAULT_AS_OF) -> DataFrame:
    """Each key's state as known at a past moment: its version with the latest action time at or
    before it, ties broken by silver's order. A grouped max, so each key is reduced map-side."""
    t = ntz(as_moment(moment))
    eligible = bronze.where(F.col(KEY).isNotNull()).withColumn("_action", action_time()).where(
        F.col("_action") <= t)
    rank = F.struct(F.col("_action"), *[F.col(c) for c in PRIORITY + _rest(PRIORITY)])
    picked = eligible.groupBy(KEY).agg(
        F.max_by(F.struct("created_date", "status", "closed_date", "_action"), rank).alias("_v"))
    return picked.select(KEY, "_v.created_date", "_v.status", "_v.closed_date",
                         F.col("_v._action").alias("as_of"))


def remove_exact_copies(bronze: DataFrame) -> DataFrame:
    """Each distinct bronze row once; every version stays."""
    return bronze.select(*S.BRONZE_COLUMNS).distinct()
