"""Repairs of whole tables: rebuilt, refreshed and completed, in one step and with nothing to do the second time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.jobs import layers
from sluice.jobs import sql_layers as Q
from sluice.jobs.common import raw_requests, silver_requests, table
from sluice.operators.labels import build_clean_gold
from sluice.sinks import tables
from tests import made_up
from tests.oracle import assert_same, duck, rows

JOBS = {
    "rebuild": (layers.rebuild_from_raw, Q.GOLD_REBUILT_FROM_RAW_SQL, S.GOLD_COLUMNS),
    "refetch": (layers.refresh_silver_from_refetch, Q.SILVER_AFTER_REFETCH_SQL, S.SILVER_COLUMNS),
    "export": (layers.recover_missed_from_export, Q.MISSED_IN_BRONZE_SQL, S.BRONZE_COLUMNS),
    "quarantine": (layers.repair_quarantined_rows, Q.REPAIRED_ROWS_SQL, S.BRONZE_COLUMNS),
    "bad fetch": (layers.undo_bad_fetch, Q.GOLD_WITHOUT_BAD_FETCH_SQL, S.GOLD_COLUMNS),
    "labels": (layers.gold_clean_labels, Q.GOLD_CLEAN_LABELS_SQL, S.GOLD_COLUMNS),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf, odd, name):
    job, sql, columns = JOBS[name]
    assert_same(job(spark, sf), sql, sf, columns)
    assert_same(job(spark, odd), sql, odd, columns)


def gold_of(lake):
    return {(str(r["dt_reference"]), r["nm_status"], r["qt_service_requests"]) for r in lake.gold().collect()}


RECORDS = [("1", "2025-04-15T00:00:00.000", "Open", 1), ("1", "2025-04-15T00:00:00.000", "Open", 1), ("2", "2025-04-15T23:59:59.500", "Open", 1),
           ("1", "2025-04-16T08:00:00.000", "Closed", 2), (None, "2025-04-15T09:00:00.000", "New", 1), (None, "2025-04-16T09:00:00.000", "New", 1),
           ("x", "2025-04-15T09:00:00.000", "Bad", 1), ("3", None, "Undated", 1)]


def test_clean_labels_take_the_usual_spelling(spark):
    cities = ["Lyon ", "LYON", "lyon", "lyon", "LYON", " ", "", None, "New  York", "New York", "ÉZE", "Éze", " Éze"]
    silver = made_up.silver(spark, *[{"id_service_request": i, "dt_created": dt.datetime(2025, 4, 15), "nm_city": c} for i, c in enumerate(cities)])
    found = {r["nm_city"]: r["qt_service_requests"] for r in build_clean_gold(silver).collect()}
    assert found == {"LYON": 5, "": 2, None: 1, "New  York": 1, "New York": 1, "Éze": 3}


def test_no_clean_groups_differ_only_in_case(spark, odd):
    gold = layers.gold_clean_labels(spark, odd)
    keys = ["dt_reference", *[F.lower(F.trim(c)) for c in S.GOLD_DIMS]]
    assert gold.groupBy(*keys).count().where("count > 1").isEmpty()


def contents(lake):
    """All tables but for the time of the run."""
    return [rows(t.collect()) for t in (lake.bronze(), lake.silver().drop("dt_process"), lake.gold(), lake.quarantine())]


def with_zip(raw, key, value):
    return raw.withColumn("incident_zip", F.when(F.col("unique_key") == key, value).otherwise(F.col("incident_zip")))


# Fetched on the 2nd: an older version's successor, a request of its own, a copy of another fetch's record, one without a key, a bad one.
FETCHES = [("1", "2025-04-15T10:00:00.000", "Open", 1), ("1", "2025-04-16T10:00:00.000", "Wrong", 2), ("2", "2025-04-17T10:00:00.000", "Only", 2),
           ("3", "2025-04-15T11:00:00.000", "Same", 1), ("3", "2025-04-15T11:00:00.000", "Same", 2), (None, "2025-04-15T12:00:00.000", "New", 1),
           (None, "2025-04-15T13:00:00.000", "Newer", 2), ("x", "2025-04-15T09:00:00.000", "Bad", 2), ("y", "2025-04-15T09:00:00.000", "Bad", 3),
           ("5", "2025-04-18T10:00:00.000", "Zip", 2), ("6", "2025-04-18T10:00:00.000", "Zip", 3)]
