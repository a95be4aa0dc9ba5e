"""Report jobs over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice import schemas as S
from sluice.jobs.common import (DEFAULT_DAY, DEFAULT_RUN_TIME, bronze_requests, raw_requests,
                                silver_requests, table)
from sluice.operators import checks
from sluice.operators import merge_audit as MA
from sluice.operators.merge import merge_rows
from sluice.operators.silver import build_silver_day
from sluice.reports import history as H
from sluice.reports import operations as O
from sluice.reports import places, waiting
from sluice.reports import quality as Q


# Raw and bronze quality ----------------------------------------------------------------
def invalid_value_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.invalid_value_report(raw_requests(spark, folder))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.schema_drift_report(table(spark, folder, "raw_json_records"))


def repeated_load_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.repeated_load_report(bronze_requests(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_arrival_report(raw_requests(spark, folder))


def page_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return Q.page_completeness(raw_requests(spark, folder))


def day_boundary_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return Q.day_boundary_gaps(bronze_requests(spark, folder))


def cross_feed_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return Q.cross_feed_key_collisions(raw_requests(spark, folder))


def bronze_silver_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.bronze_silver_reconcile(bronze_requests(spark, folder), silver_requests(spark, folder))


def moved_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.moved_keys(bronze_requests(spark, folder), silver_requests(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.column_null_profile(silver_requests(spark, folder))


def near_duplicate_labels(spark: SparkSession, folder: str) -> DataFrame:
    return Q.near_duplicate_labels(silver_requests(spark, folder))


def agency_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return Q.agency_name_variants(silver_requests(spark, folder), table(spark, folder, "agencies"))


def unknown_agency_codes(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unknown_agency_codes(silver_requests(spark, folder), table(spark, folder, "agencies"))


def negative_duration_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.negative_duration_report(silver_requests(spark, folder))


# Version history -----------------------------------------------------------------------
def bronze_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.bronze_version_history(bronze_requests(spark, folder))


def reopened_requests(spark: SparkSession, folder: str) -> DataFrame:
    return H.reopened_requests(bronze_requests(spark, folder))


def status_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return H.status_transition_counts(bronze_requests(spark, folder))


def request_version_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return H.request_version_timeline(bronze_requests(spark, folder))


def as_of_snapshot(spark: SparkSession, folder: str, moment=H.DEFAULT_AS_OF) -> DataFrame:
    return H.as_of_snapshot(bronze_requests(spark, folder), moment)


# Silver operations ---------------------------------------------------------------------
def request_durations(spark: SparkSession, folder: str) -> DataFrame:
    return O.request_durations(silver_requests(spark, folder))


def agency_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return O.agency_daily_volume(silver_requests(spark, folder))


def open_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    return O.open_backlog_daily(silver_requests(spark, folder))


def backlog_aging_buckets(spark: SparkSession, folder: str, moment=O.DEFAULT_MOMENT) -> DataFrame:
    return O.backlog_aging_buckets(silver_requests(spark, folder), moment)


def resolution_hours_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    return O.resolution_hours_by_agency(silver_requests(spark, folder))


def overdue_open_requests(spark: SparkSession, folder: str, moment=O.DEFAULT_MOMENT) -> DataFrame:
    return O.overdue_open_requests(silver_requests(spark, folder), moment)


def due_date_compliance_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return O.due_date_compliance_weekly(silver_requests(spark, folder))


def complaint_mix_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return O.complaint_mix_by_borough(silver_requests(spark, folder))


def hourly_intake_profile(spark: SparkSession, folder: str) -> DataFrame:
    return O.hourly_intake_profile(silver_requests(spark, folder))


def channel_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return O.channel_share_daily(silver_requests(spark, folder))


def top_complaint_types_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return O.top_complaint_types_per_day(silver_requests(spark, folder))


def top_incident_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return O.top_incident_addresses(silver_requests(spark, folder))


def repeat_complaints_same_address(spark: SparkSession, folder: str) -> DataFrame:
    return O.repeat_complaints_same_address(silver_requests(spark, folder))


def geo_grid_counts(spark: SparkSession, folder: str) -> DataFrame:
    return O.geo_grid_counts(silver_requests(spark, folder))


def weekly_gold_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return O.weekly_gold_rollup(silver_requests(spark, folder))


def rolling_7day_volume(spark: SparkSession, folder: str) -> DataFrame:
    return O.rolling_7day_volume(silver_requests(spark, folder))


def volume_spike_flags(spark: SparkSession, folder: str) -> DataFrame:
    return O.volume_spike_flags(silver_requests(spark, folder))


# Merge previews ------------------------------------------------------------------------
def _batch(spark, folder, day, run_time):
    return build_silver_day(bronze_requests(spark, folder), day, run_time)


def silver_merge_audit(spark: SparkSession, folder: str, day=DEFAULT_DAY, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    return MA.merge_audit(silver_requests(spark, folder), _batch(spark, folder, day, run_time))


def silver_change_log(spark: SparkSession, folder: str, day=DEFAULT_DAY, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    return MA.change_log(silver_requests(spark, folder), _batch(spark, folder, day, run_time))


def gold_diff_after_refresh(spark: SparkSession, folder: str, day=DEFAULT_DAY,
                            run_time=DEFAULT_RUN_TIME) -> DataFrame:
    silver = silver_requests(spark, folder)
    batch = _batch(spark, folder, day, run_time)
    return MA.gold_diff_for_merge(silver, batch, merge_rows(silver, batch))


# Estimates -----------------------------------------------------------------------------
def approx_distinct_requests_daily(spark: SparkSession, folder: str) -> DataFrame:
    from sluice.reports.approximate import approx_distinct_requests_daily as f
    return f(raw_requests(spark, folder))


def approx_resolution_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from sluice.reports.approximate import approx_resolution_quantiles as f
    return f(silver_requests(spark, folder))


def approx_top_complaints(spark: SparkSession, folder: str) -> DataFrame:
    from sluice.reports.approximate import approx_top_complaints as f
    return f(raw_requests(spark, folder))


def duplicate_request_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from sluice.reports.clusters import duplicate_request_clusters as f
    return f(silver_requests(spark, folder))


# Learned estimates ---------------------------------------------------------------------
def predict_resolution_hours(spark: SparkSession, folder: str) -> DataFrame:
    from sluice.reports.predictions import predict_resolution_hours as f
    return f(silver_requests(spark, folder))


def predict_overdue(spark: SparkSession, folder: str) -> DataFrame:
    from sluice.reports.predictions import predict_overdue as f
    return f(silver_requests(spark, folder))


def forecast_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    from sluice.reports.predictions import forecast_daily_volume as f
    return f(silver_requests(spark, folder))


def time_to_close_curve(spark: SparkSession, folder: str, moment=O.DEFAULT_MOMENT) -> DataFrame:
    return waiting.time_to_close_curve(silver_requests(spark, folder), moment)


def fill_missing_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return places.fill_missing_coordinates(silver_requests(spark, folder))


def complaint_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return places.complaint_hotspots(silver_requests(spark, folder))


def borough_wait_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    return waiting.borough_wait_adjusted(silver_requests(spark, folder))


def gold_quality_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return checks.failing_shares(silver_requests(spark, folder), S.SILVER_KEY, "dt_created")
