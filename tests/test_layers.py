from sluice import schemas as S
from sluice.jobs import layers
from sluice.jobs import sql_layers as Q
from tests.oracle import assert_same


def test_silver_build_day_matches_sql(spark, sf):
    n = assert_same(layers.silver_build_day(spark, sf), Q.SILVER_DAY_BATCH_SQL, sf, S.SILVER_COLUMNS)
    assert n > 0


def test_silver_build_day_on_odd_rows(spark, odd):
    assert_same(layers.silver_build_day(spark, odd), Q.SILVER_DAY_BATCH_SQL, odd)


def test_gold_build_day_matches_sql(spark, sf):
    assert assert_same(layers.gold_build_day(spark, sf), Q.GOLD_DAY_SQL, sf, S.GOLD_COLUMNS) > 0


def test_gold_all_days_matches_sql(spark, sf):
    assert_same(layers.gold_all_days(spark, sf), Q.GOLD_ALL_DAYS_SQL, sf, S.GOLD_COLUMNS)


def test_quality_checks_matches_sql(spark, sf, odd):
    assert_same(layers.quality_checks(spark, sf), Q.SILVER_KEY_CHECKS_SQL, sf)
    assert_same(layers.quality_checks(spark, odd), Q.SILVER_KEY_CHECKS_SQL, odd)


def test_silver_upsert_matches_sql(spark, sf):
    assert_same(layers.silver_upsert(spark, sf), Q.SILVER_AFTER_UPSERT_SQL, sf, S.SILVER_COLUMNS)


def test_silver_full_rebuild_matches_sql(spark, sf, odd):
    assert_same(layers.silver_full_rebuild(spark, sf), Q.SILVER_REBUILD_SQL, sf, S.SILVER_COLUMNS)
    assert_same(layers.silver_full_rebuild(spark, odd), Q.SILVER_REBUILD_SQL, odd, S.SILVER_COLUMNS)


def test_gold_silver_consistency_matches_sql(spark, sf, odd):
    assert_same(layers.gold_silver_consistency(spark, sf), Q.GOLD_SILVER_CONSISTENCY_SQL, sf)
    assert layers.gold_silver_consistency(spark, sf).count() == 0
    assert_same(layers.gold_silver_consistency(spark, odd), Q.GOLD_SILVER_CONSISTENCY_SQL, odd)


def test_results_ignore_input_order_and_partitioning(spark, odd):
    from pyspark.sql import functions as F

    from sluice.jobs.common import bronze_requests
    from sluice.operators.gold import build_gold_all
    from sluice.operators.silver import build_silver_day, rebuild_silver
    from tests.oracle import rows

    bronze = bronze_requests(spark, odd)
    shuffled = bronze.orderBy(F.rand(11)).repartition(5)
    for d in ["2025-04-15", "2025-05-02"]:
        assert rows(build_silver_day(bronze, d, "2025-06-25T00:00:00Z").collect()) == \
            rows(build_silver_day(shuffled, d, "2025-06-25T00:00:00Z").collect())
    a = rebuild_silver(bronze, "2025-06-25T00:00:00Z")
    b = rebuild_silver(shuffled.unionByName(shuffled), "2025-06-25T00:00:00Z")
    assert rows(a.collect()) == rows(b.collect())
    assert rows(build_gold_all(a).collect()) == rows(build_gold_all(b.repartition(3)).collect())
