"""Values at the edge of the typing rules and of the layer comparison, with results worked out by hand."""

import datetime as dt

from sluice.functions import typing as rules
from sluice.reports.quality import bronze_silver_reconcile


def test_a_final_newline_is_no_part_of_a_number_or_time(spark):
    rows = spark.createDataFrame([("557", "2025-04-01T10:00:00", "40.7"), ("557\n", "2025-04-01T10:00:00\n", "40.7\n")],
                                 "i string, t string, n string")
    got = rows.selectExpr(*[f"{c} rlike r'{p}'" for c, p in (
        ("i", rules.INTEGER_PATTERN), ("t", rules.TIME_PATTERN), ("n", rules.NUMBER_PATTERN))]).collect()
    assert [tuple(r) for r in got] == [(True,) * 3, (False,) * 3]


def test_a_key_without_creation_time_is_not_absent(spark):
    day = dt.datetime(2025, 4, 1, 9)
    bronze = spark.createDataFrame([(1, None), (2, day)], "unique_key long, created_date timestamp")
    silver = spark.createDataFrame([(1, day), (3, day)], "id_service_request long, dt_created timestamp")
    got = bronze_silver_reconcile(bronze, silver).collect()
    assert [tuple(r) for r in got] == [(day.date(), 1, 2, 0, 1, 1)]
