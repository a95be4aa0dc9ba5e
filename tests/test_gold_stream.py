"""Gold kept by the stream equals a full rebuild, whatever the order, the batches and the stops."""

import pytest
from pyspark.sql import functions as F

from sluice.jobs import sql_layers as Q
from sluice.jobs import streams
from sluice.jobs.common import raw_requests
from sluice.plans.lake import Lake
from sluice.sinks import commits, tables
from sluice.streaming import gold
from sluice.streaming.jobs import file_stream
from tests import made_up
from tests.oracle import assert_same, duck, rows


def run(spark, root, batch=None):
    if batch is not None:
        batch.coalesce(1).write.mode("append").parquet(f"{root}/in")
    lake = Lake(spark, f"{root}/lake")
    gold.raw_to_gold(lake, file_stream(spark, f"{root}/in", max_files=1), f"{root}/progress")
    return lake


def groups(lake):
    return {(str(r["dt_reference"])[8:], r["nm_status"]): (r["qt_service_requests"], r["vl_hours_difference_create_close_mean"])
            for r in lake.gold().collect()}


def test_stream_matches_sql(spark, sf):
    assert_same(streams.stream_raw_to_gold(spark, sf), Q.GOLD_REBUILT_FROM_RAW_SQL, sf)


def test_requests_leave_their_old_group(spark):
    root = tables.new_workspace(spark, "gold-stream")
    at = lambda key, day, status: (key, f"2025-04-{day}T10:00:00.000", status, 1)
    lake = run(spark, root, made_up.raw(spark, at("1", 15, "Open"), at("2", 15, "Open"), at(None, 15, "Open"), at("x", 15, "Bad")))
    assert groups(lake) == {("15", "Open"): (2, None)}
    # 1 changes its status, 2 moves to another day; an older version and a copy change nothing.
    run(spark, root, made_up.raw(spark, at("1", 15, "Started"), at("2", 16, "Open"), at("2", 14, "Older"), at("1", 15, "Open")))
    assert groups(lake) == {("15", "Started"): (1, None), ("15", "Open"): (0, None), ("16", "Open"): (1, None)}
    run(spark, root, made_up.raw(spark, at(None, 15, "Zoned"), at("1", 17, "Open")))
    assert groups(lake) == {("15", "Zoned"): (0, None), ("16", "Open"): (1, None), ("17", "Open"): (1, None)}


def test_unchanged_refetches_write_nothing(spark):
    root = tables.new_workspace(spark, "gold-stream")
    batch = made_up.raw(spark, ("1", "2025-04-15T10:00:00.000", "Open", 1), (None, "2025-04-15T10:00:00.000", "Open", 1))
    lake = run(spark, root, batch)
    states = tables.list_names(spark, lake.commit_log)
    run(spark, root, batch.withColumn("fetched_at", F.current_timestamp()))
    assert tables.list_names(spark, lake.commit_log) == states


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_with_stops_gives_the_rebuilt_gold(spark, odd, monkeypatch, seed):
    root = tables.new_workspace(spark, "gold-stream")
    parts = raw_requests(spark, odd).withColumn("_part", F.floor(F.rand(seed) * 3)).checkpoint()
    write_new = tables.write_new

    def stop(*args):
        if seed == 1:  # the new state was written, but the batch was not recorded as done
            write_new(*args)
        raise InterruptedError

    for i in range(3):
        batch = parts.where(F.col("_part") == i).drop("_part")
        if i == 1:
            with monkeypatch.context() as m, pytest.raises(Exception, match="InterruptedError"):
                m.setattr(tables, "write_new", stop)
                run(spark, root, batch)
            batch = None
        lake = run(spark, root, batch)
    assert rows(lake.gold().collect()) == rows(duck(odd).sql(Q.GOLD_REBUILT_FROM_RAW_SQL).fetchall())
    assert lake.bronze().count() + lake.streamed_quarantine().count() == raw_requests(spark, odd).count()
    assert commits.unused(spark, lake.commit_log, f"{lake.root}/versions")
