import pytest

from sluice.jobs import reports as R
from sluice.jobs import sql_layers as L
from sluice.reports import sql_reports as Q
from tests.oracle import assert_same

CASES = {
    "invalid_value_report": (R.invalid_value_report, Q.INVALID_VALUE_REPORT_SQL),
    "schema_drift_report": (R.schema_drift_report, Q.SCHEMA_DRIFT_REPORT_SQL),
    "repeated_load_report": (R.repeated_load_report, Q.REPEATED_LOAD_REPORT_SQL),
    "late_arrival_report": (R.late_arrival_report, Q.LATE_ARRIVAL_REPORT_SQL),
    "page_completeness": (R.page_completeness, Q.PAGE_COMPLETENESS_SQL),
    "day_boundary_gaps": (R.day_boundary_gaps, Q.DAY_BOUNDARY_GAPS_SQL),
    "cross_feed_key_collisions": (R.cross_feed_key_collisions, Q.CROSS_FEED_KEY_COLLISIONS_SQL),
    "bronze_silver_reconcile": (R.bronze_silver_reconcile, Q.BRONZE_SILVER_RECONCILE_SQL),
    "moved_keys": (R.moved_keys, Q.MOVED_KEYS_SQL),
    "column_null_profile": (R.column_null_profile, Q.COLUMN_NULL_PROFILE_SQL),
    "near_duplicate_labels": (R.near_duplicate_labels, Q.NEAR_DUPLICATE_LABELS_SQL),
    "agency_name_variants": (R.agency_name_variants, Q.AGENCY_NAME_VARIANTS_SQL),
    "unknown_agency_codes": (R.unknown_agency_codes, Q.UNKNOWN_AGENCY_CODES_SQL),
    "negative_duration_report": (R.negative_duration_report, Q.NEGATIVE_DURATION_REPORT_SQL),
    "bronze_version_history": (R.bronze_version_history, Q.BRONZE_VERSION_HISTORY_SQL),
    "reopened_requests": (R.reopened_requests, Q.REOPENED_REQUESTS_SQL),
    "status_transition_counts": (R.status_transition_counts, Q.STATUS_TRANSITION_COUNTS_SQL),
    "request_version_timeline": (R.request_version_timeline, Q.REQUEST_VERSION_TIMELINE_SQL),
    "as_of_snapshot": (R.as_of_snapshot, Q.AS_OF_SNAPSHOT_SQL),
    "request_durations": (R.request_durations, Q.REQUEST_DURATIONS_SQL),
    "agency_daily_volume": (R.agency_daily_volume, Q.AGENCY_DAILY_VOLUME_SQL),
    "open_backlog_daily": (R.open_backlog_daily, Q.OPEN_BACKLOG_DAILY_SQL),
    "backlog_aging_buckets": (R.backlog_aging_buckets, Q.BACKLOG_AGING_BUCKETS_SQL),
    "resolution_hours_by_agency": (R.resolution_hours_by_agency, Q.RESOLUTION_HOURS_BY_AGENCY_SQL),
    "overdue_open_requests": (R.overdue_open_requests, Q.OVERDUE_OPEN_REQUESTS_SQL),
    "due_date_compliance_weekly": (R.due_date_compliance_weekly, Q.DUE_DATE_COMPLIANCE_WEEKLY_SQL),
    "complaint_mix_by_borough": (R.complaint_mix_by_borough, Q.COMPLAINT_MIX_BY_BOROUGH_SQL),
    "hourly_intake_profile": (R.hourly_intake_profile, Q.HOURLY_INTAKE_PROFILE_SQL),
    "channel_share_daily": (R.channel_share_daily, Q.CHANNEL_SHARE_DAILY_SQL),
    "top_complaint_types_per_day": (R.top_complaint_types_per_day, Q.TOP_COMPLAINT_TYPES_PER_DAY_SQL),
    "top_incident_addresses": (R.top_incident_addresses, Q.TOP_INCIDENT_ADDRESSES_SQL),
    "repeat_complaints_same_address": (R.repeat_complaints_same_address, Q.REPEAT_COMPLAINTS_SAME_ADDRESS_SQL),
    "geo_grid_counts": (R.geo_grid_counts, Q.GEO_GRID_COUNTS_SQL),
    "weekly_gold_rollup": (R.weekly_gold_rollup, Q.WEEKLY_GOLD_ROLLUP_SQL),
    "rolling_7day_volume": (R.rolling_7day_volume, Q.ROLLING_7DAY_VOLUME_SQL),
    "volume_spike_flags": (R.volume_spike_flags, Q.VOLUME_SPIKE_FLAGS_SQL),
    "silver_merge_audit": (R.silver_merge_audit, L.SILVER_MERGE_AUDIT_SQL),
    "silver_change_log": (R.silver_change_log, L.SILVER_CHANGE_LOG_SQL),
    "time_to_close_curve": (R.time_to_close_curve, Q.TIME_TO_CLOSE_CURVE_SQL),
    "fill_missing_coordinates": (R.fill_missing_coordinates, Q.FILLED_COORDINATES_SQL),
    "complaint_hotspots": (R.complaint_hotspots, Q.COMPLAINT_HOTSPOTS_SQL),
    "borough_wait_adjusted": (R.borough_wait_adjusted, Q.BOROUGH_WAIT_ADJUSTED_SQL),
    "gold_quality_over_time": (R.gold_quality_over_time, Q.GOLD_QUALITY_OVER_TIME_SQL),
    "gold_diff_after_refresh": (R.gold_diff_after_refresh, L.GOLD_DIFF_AFTER_REFRESH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf), sql, sf)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), sql, odd)
