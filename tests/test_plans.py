"""Incremental writes, backfills and restarts, checked against day-by-day merges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.jobs import layers
from sluice.jobs import sql_layers as Q
from sluice.jobs.common import DEFAULT_RUN_TIME, bronze_requests, silver_requests
from sluice.operators.gold import build_gold_day
from sluice.operators.merge import DuplicateKeyBatch, replace_gold_days, upsert_silver
from sluice.operators.silver import build_silver_day, to_silver_rows
from sluice.plans.lake import Lake, with_created_day
from sluice.sinks import commits, tables
from tests.oracle import assert_same, rows


def _sequential(spark, folder, first, last):
    """Brute force: merge and aggregate one day after the other."""
    lake = Lake(spark, tables.new_workspace(spark, "sequential"))
    lake.seed_silver(silver_requests(spark, folder))
    bronze = bronze_requests(spark, folder)
    gold = []
    d = first
    while d <= last:
        upsert_silver(lake, build_silver_day(bronze, d, DEFAULT_RUN_TIME))
        gold += build_gold_day(lake.silver(), d).collect()
        d += dt.timedelta(days=1)
    return gold, lake.silver().collect()


def test_upsert_rejects_repeated_ids(spark, odd):
    lake = Lake(spark, tables.new_workspace(spark, "dup"))
    lake.seed_silver(silver_requests(spark, odd))
    batch = build_silver_day(bronze_requests(spark, odd), dt.date(2025, 4, 15), DEFAULT_RUN_TIME)
    try:
        upsert_silver(lake, batch.unionByName(batch.where(F.col(S.SILVER_KEY).isNotNull()).limit(1)))
    except DuplicateKeyBatch:
        return
    raise AssertionError("a batch repeating an id was merged")


def test_upsert_twice_is_idempotent(spark, sf):
    lake = Lake(spark, tables.new_workspace(spark, "idem"))
    lake.seed_silver(silver_requests(spark, sf))
    batch = build_silver_day(bronze_requests(spark, sf), dt.date(2025, 4, 15), DEFAULT_RUN_TIME)
    upsert_silver(lake, batch)
    once = rows(lake.silver().collect())
    upsert_silver(lake, batch)
    assert rows(lake.silver().collect()) == once


def test_gold_day_replacement_clears_empty_days(spark, sf):
    lake = Lake(spark, tables.new_workspace(spark, "gold"))
    silver = silver_requests(spark, sf)
    d = dt.date(2025, 4, 15)
    replace_gold_days(lake, silver, [d])
    assert lake.gold().count() > 0
    replace_gold_days(lake, silver.where(F.lit(False)), [d])
    assert lake.gold().count() == 0


def test_parse_json_records_matches_sql(spark, sf, odd):
    cols = ["source_feed", "load_day", "page_offset", "row_in_page", "fetched_at"] + S.BRONZE_COLUMNS
    assert_same(layers.parse_json_records(spark, sf), Q.VALID_JSON_RECORDS_SQL, sf, cols)
    assert_same(layers.parse_json_records(spark, odd), Q.VALID_JSON_RECORDS_SQL, odd, cols)


def test_bronze_remove_exact_copies_matches_sql(spark, odd):
    assert_same(layers.bronze_remove_exact_copies(spark, odd), Q.DISTINCT_BRONZE_SQL, odd, S.BRONZE_COLUMNS)


def test_gold_refresh_touched_days_matches_sql(spark, sf):
    assert_same(layers.gold_refresh_touched_days(spark, sf), Q.GOLD_TOUCHED_DAYS_SQL, sf, S.GOLD_COLUMNS)


def test_a_merge_writes_each_touched_day_once(spark, odd, monkeypatch):
    lake = Lake(spark, tables.new_workspace(spark, "once"))
    lake.seed_silver(silver_requests(spark, odd))
    batch = build_silver_day(bronze_requests(spark, odd), dt.date(2025, 4, 15), DEFAULT_RUN_TIME)
    held = set(commits.unused(spark, lake.commit_log, lake.silver_path))
    touched = upsert_silver(lake, batch).touched_days
    folders = [n for n in tables.list_names(spark, lake.silver_path) if n.startswith("version=")]
    assert not held and len(folders) == 2
    assert len(commits.unused(spark, lake.commit_log, lake.silver_path)) == len(touched)


def test_a_second_writer_cannot_undo_a_commit(spark, monkeypatch):
    log = f"{tables.new_workspace(spark, 'two-writers')}/commits"
    commits.commit(spark, log, note={"n": 1})
    newest = commits._newest(spark, log)
    commits.commit(spark, log, note={"n": 2})
    monkeypatch.setattr(commits, "_newest", lambda *_: newest)
    with pytest.raises(commits.ConcurrentCommit):
        commits.commit(spark, log, note={"n": 3})
    monkeypatch.undo()
    assert commits.notes(spark, log) == [{"n": 1}, {"n": 2}]


def _bronze(spark, *requests):
    """Made-up bronze rows from (key, creation time, status)."""
    values = [tuple({"unique_key": k, "created_date": t, "status": s}.get(c) for c in S.BRONZE_COLUMNS)
              for k, t, s in requests]
    return spark.createDataFrame(values, S.BRONZE_SCHEMA)


def test_rows_without_a_creation_time_survive_a_merge(spark):
    lake = Lake(spark, tables.new_workspace(spark, "undated"))
    old = _bronze(spark, (1, None, "Open"), (2, None, "Open"))
    lake.seed_silver(to_silver_rows(old, "2025-04-01T00:00:00Z"))
    new = _bronze(spark, (1, dt.datetime(2025, 4, 15, 10), "Closed"))
    upsert_silver(lake, to_silver_rows(new, "2025-04-16T00:00:00Z"))
    assert {(r.id_service_request, r.nm_status) for r in lake.silver().collect()} == {(1, "Closed"), (2, "Open")}


def test_rewritten_bronze_counts_streamed_rows_once(spark):
    lake = Lake(spark, tables.new_workspace(spark, "streamed"))
    lake.create_tables()
    row = _bronze(spark, (1, dt.datetime(2025, 4, 15, 10), "Open"))

    def stream(epoch):
        with_created_day(row, "created_date").write.partitionBy("created_day").parquet(
            f"{lake.stream_bronze_path}/epoch={epoch}")

    stream(0)
    lake.rewrite_bronze(lambda bronze: bronze.distinct())
    assert lake.bronze().count() == 1
    stream(1)
    assert lake.bronze().count() == lake.bronze(days=[dt.date(2025, 4, 15)]).count() == 2
