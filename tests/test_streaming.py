"""Streaming jobs: final results equal the batch definitions, across stops and restarts."""

from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.jobs import layers, streams
from sluice.jobs import sql_layers as Q
from sluice.jobs.common import bronze_requests, raw_requests
from sluice.plans.lake import Lake
from sluice.sinks import tables
from sluice.streaming import jobs as SJ
from tests.oracle import assert_same, duck, rows


def _split(df, order_col, parts, path):
    """Writes ``df`` as ``parts`` files ordered by ``order_col`` (one file per arrival batch)."""
    w = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        w.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{path}/part{i}")


def _in_folders(spark, folder, name):
    """A folder whose table ``name`` is stored as a folder of several files."""
    root = tables.new_workspace(spark, "in-folders")
    spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_stream_daily_counts_reads_a_table_of_several_files(spark, odd):
    got = streams.stream_daily_counts(spark, _in_folders(spark, odd, "raw_requests"))
    assert_same(got, Q.STREAM_DAILY_COUNTS_SQL, odd)


def test_stream_feed_error_rates_reads_a_table_of_several_files(spark, odd):
    got = streams.stream_feed_error_rates(spark, _in_folders(spark, odd, "raw_requests"))
    assert_same(got, Q.FEED_ERROR_RATES_SQL, odd)


def test_stream_raw_to_bronze_reads_a_table_of_several_files(spark, odd):
    got = streams.stream_raw_to_bronze(spark, _in_folders(spark, odd, "raw_requests"))
    assert_same(got, Q.VALID_RAW_ROWS_SQL, odd, S.BRONZE_COLUMNS)


def test_stream_raw_to_gold_reads_a_table_of_several_files(spark, odd):
    got = streams.stream_raw_to_gold(spark, _in_folders(spark, odd, "raw_requests"))
    assert_same(got, Q.GOLD_REBUILT_FROM_RAW_SQL, odd)


def test_stream_silver_latest_reads_a_table_of_several_files(spark, odd):
    cols = [c for c in S.SILVER_COLUMNS if c != "dt_process"]
    got = streams.stream_silver_latest(spark, _in_folders(spark, odd, "bronze_requests")).select(*cols)
    assert_same(got, f"SELECT {', '.join(cols)} FROM ({Q.LATEST_PER_KEY_SQL})", odd)


def test_stream_raw_to_bronze_matches_sql(spark, sf):
    assert_same(streams.stream_raw_to_bronze(spark, sf), Q.VALID_RAW_ROWS_SQL, sf, S.BRONZE_COLUMNS)


def test_bronze_load_day_matches_sql(spark, sf):
    assert_same(layers.bronze_load_day(spark, sf), Q.BRONZE_LOAD_DAY_SQL, sf, S.BRONZE_COLUMNS)


def test_stream_raw_to_bronze_survives_restarts(spark, odd):
    root = tables.new_workspace(spark, "restart-stream")
    src = f"{root}/in"
    raw = raw_requests(spark, odd)
    _split(raw, "fetched_at", 3, f"{root}/parts")
    lake = Lake(spark, f"{root}/lake")
    ckpt = f"{root}/ckpt"
    for i in range(1, 4):
        spark.read.parquet(f"{root}/parts/part{i}").write.mode("append").parquet(src)
        SJ.raw_to_bronze(lake, SJ.file_stream(spark, src), ckpt)
    # A restart with no new input changes nothing.
    SJ.raw_to_bronze(lake, SJ.file_stream(spark, src), ckpt)
    got = lake.streamed_bronze()
    want = duck(odd).sql(Q.VALID_RAW_ROWS_SQL).fetchall()
    assert rows(got.collect()) == rows(want)
    assert got.count() + lake.streamed_quarantine().count() == raw.count()
    assert rows(lake.bronze().collect()) == rows(want)


def test_stream_silver_latest_ignores_arrival_order(spark, odd):
    root = tables.new_workspace(spark, "silver-stream")
    bronze = bronze_requests(spark, odd)
    _split(bronze, F.col("closed_date").desc_nulls_first(), 3, f"{root}/parts")
    lake = Lake(spark, f"{root}/lake")
    src = f"{root}/in"
    for i in range(1, 4):
        spark.read.parquet(f"{root}/parts/part{i}").write.mode("append").parquet(src)
        SJ.bronze_to_silver(lake, SJ.file_stream(spark, src), f"{root}/ckpt")
    cols = [c for c in S.SILVER_COLUMNS if c != "dt_process"]
    got = lake.silver().select(*cols)
    want = duck(odd).sql(f"SELECT {', '.join(cols)} FROM ({Q.LATEST_PER_KEY_SQL})").fetchall()
    assert rows(got.collect()) == rows(want)


def test_stream_daily_counts_matches_sql(spark, sf, odd):
    assert_same(streams.stream_daily_counts(spark, sf), Q.STREAM_DAILY_COUNTS_SQL, sf)
    assert_same(streams.stream_daily_counts(spark, odd), Q.STREAM_DAILY_COUNTS_SQL, odd)


def test_stream_feed_error_rates_matches_sql(spark, sf):
    assert_same(streams.stream_feed_error_rates(spark, sf), Q.FEED_ERROR_RATES_SQL, sf)


def test_daily_counts_mark_final_days(spark, sf):
    import datetime as dt

    root = tables.new_workspace(spark, "final-days")
    SJ.daily_counts(spark, SJ.file_stream(spark, sf, "raw_requests.parquet"), root, f"{root}/ckpt")
    top = raw_requests(spark, sf).agg(F.max("fetched_at")).first()[0].replace(tzinfo=dt.timezone.utc)
    through = SJ.final_through(spark, root)
    # The last final day ends (plus 7 days) before the latest fetch; the next one does not.
    end = lambda d: dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), dt.timezone.utc) + dt.timedelta(days=7)
    assert end(through) < top <= end(through + dt.timedelta(days=1))
