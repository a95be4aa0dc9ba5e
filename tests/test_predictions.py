"""Learned estimates judged on held-out rows against their baselines."""

import datetime as dt

from pyspark.sql import functions as F

from sluice.jobs import reports as R
from sluice.jobs.common import silver_requests
from sluice.functions.timeutil import elapsed_hours
from sluice.reports import predictions as P


def _held_out_resolution(silver):
    rows = P.with_features(silver.where(F.col("dt_created") >= F.lit("2025-06-01").cast("timestamp_ntz")))
    return rows.withColumn("label", elapsed_hours("dt_created", "dt_closed")).where(
        (F.col("label") >= 0) & (F.col("label") <= P.MAX_HOURS))


def test_resolution_model_not_worse_than_grouped_median(spark, sf):
    silver = silver_requests(spark, sf)
    model = P.fit_resolution_model(silver)
    baseline = P.MedianModel(P.resolution_training_rows(silver))
    test = _held_out_resolution(silver)
    assert P._mae(model, test) <= P._mae(baseline, test) + 1e-9


def test_resolution_predictions_cover_open_rows(spark, sf):
    silver = silver_requests(spark, sf)
    out = R.predict_resolution_hours(spark, sf)
    assert out.columns == ["id_service_request", "dt_created", "predicted_hours"]
    assert out.count() == silver.where(F.col("dt_closed").isNull()).count()
    assert out.where(F.col("predicted_hours") < 0).count() == 0


def test_overdue_model_not_worse_than_agency_rate(spark, sf):
    silver = silver_requests(spark, sf)
    model = P.fit_overdue_model(silver)
    baseline = P.RateModel(P.overdue_training_rows(silver))
    test = P.with_features(silver.where(F.col("dt_due").isNotNull() & F.col("dt_closed").isNotNull()
                                        & (F.col("dt_created") >= F.lit("2025-06-01").cast("timestamp_ntz")))
                           ).withColumn("label", (F.col("dt_closed") > F.col("dt_due")).cast("double"))
    assert P._log_loss(model, test) <= P._log_loss(baseline, test) + 1e-9


def test_overdue_scores_are_probabilities(spark, sf):
    silver = silver_requests(spark, sf)
    out = R.predict_overdue(spark, sf)
    assert out.count() == silver.where(F.col("dt_due").isNotNull() & F.col("dt_closed").isNull()).count()
    assert out.where((F.col("p_late") < 0) | (F.col("p_late") > 1) | F.col("p_late").isNull()).count() == 0


def test_forecast_covers_fourteen_days_and_beats_last_week(spark, sf):
    silver = silver_requests(spark, sf)
    out = R.forecast_daily_volume(spark, sf)
    days = sorted(r[0] for r in out.select("day").distinct().collect())
    assert len(days) == 14 and days[0] == dt.date(2025, 6, 25)
    fc, naive = P.backtest_rmse(silver)
    assert fc <= naive


def test_an_attribute_may_have_any_number_of_values(spark, sf):
    silver = silver_requests(spark, sf).withColumn("nm_descriptor", F.pmod(F.xxhash64("id_service_request"), F.lit(1000)).cast("string"))
    train = P.resolution_training_rows(silver)
    assert train.select("nm_descriptor").distinct().count() > 500
    model = P.BoostedModel(train, iterations=2)
    assert model.predict(P.with_features(silver)).where(F.col("prediction").isNull()).count() == 0


def test_one_wrong_year_does_not_widen_the_forecast(spark, sf):
    silver = silver_requests(spark, sf)
    typo = silver.where(F.col("id_service_request").isNotNull()).limit(1).withColumn("dt_created", F.lit("1025-06-01").cast("timestamp_ntz"))
    series, first, last = P.daily_series(silver.unionByName(typo))
    assert (last - first).days == P.HISTORY_DAYS - 1
    assert series.select("day").distinct().count() == P.HISTORY_DAYS


def test_forecast_totals_are_realistic_whatever_dates_are_wrong(spark, sf):
    silver = silver_requests(spark, sf)
    day = F.to_date("dt_created")
    recent = silver.where(F.col("id_service_request").isNotNull() & day.between("2025-05-28", "2025-06-24")).count()
    typo = silver.where(F.col("id_service_request").isNotNull()).limit(1).withColumn("dt_created", F.lit("2099-06-01").cast("timestamp_ntz"))
    out = P.forecast_daily_volume(silver.unionByName(typo))
    first, last, total = out.agg(F.min("day"), F.max("day"), F.sum("forecast_requests")).first()
    assert (first, last) == (dt.date(2025, 6, 25), dt.date(2025, 7, 8)) and abs(total - recent / 2) < 1e-6 * recent
