"""Plans are the ones intended: filters reach the Parquet scan, columns are pruned, the
latest-version ranking is limited before its shuffle, and no transform runs Python per row."""

import io
from contextlib import redirect_stdout

import pytest

from sluice.jobs import layers, reports


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_day_filter_is_pushed_and_columns_pruned(spark, sf):
    plan = _plan(layers.gold_build_day(spark, sf))
    assert "GreaterThanOrEqual(dt_created" in plan and "LessThan(dt_created" in plan
    read = [l for l in plan.splitlines() if l.strip().startswith("ReadSchema")][0]
    assert "nm_resolution_description" not in read and "dt_due" not in read


def test_latest_version_is_limited_before_the_shuffle(spark, sf):
    plan = _plan(layers.silver_build_day(spark, sf))
    assert plan.count("WindowGroupLimit") >= 2
    assert "LessThanOrEqual(created_date" in plan


@pytest.mark.parametrize("job", [layers.silver_build_day, layers.gold_build_day, reports.invalid_value_report,
                                 reports.open_backlog_daily, reports.column_null_profile,
                                 reports.bronze_version_history, reports.repeat_complaints_same_address,
                                 reports.approx_distinct_requests_daily])
def test_no_python_in_transforms(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_lookup_join_is_broadcast(spark, sf):
    plan = _plan(reports.agency_name_variants(spark, sf))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
