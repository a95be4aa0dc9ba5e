"""Hand-worked rows: day filters, the latest version, the facility sentinel, NULL dimensions,
negative durations, and landed JSON pages in both layouts."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.functions.timeutil import source_day
from sluice.operators import bronze as B
from sluice.operators.gold import build_gold_day
from sluice.operators.silver import build_silver_day
from sluice.sources.raw_files import read_json_day, read_json_pages

D = dt.date(2025, 3, 26)
P = "2025-03-27T06:00:00Z"


def _t(day_offset, hms, frac=0):
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime.combine(D + dt.timedelta(days=day_offset), dt.time(h, m, s, frac))


# (key, created, closed, city, status, facility) - made-up requests for this test.
ROWS = [
    (1, _t(0, "08:00:00"), _t(0, "10:00:00"), "X", "Closed", "N/A"),
    (1, _t(0, "07:00:00"), None, "X", "Open", None),
    (2, _t(0, "09:00:00"), _t(0, "13:30:00"), "X", "Closed", "n/a"),
    (3, _t(0, "10:00:00"), None, "X", "Open", None),
    (4, _t(0, "12:00:00"), _t(0, "11:00:00"), None, "Closed", None),
    (5, _t(0, "00:00:00"), _t(0, "01:00:00"), "X", "Closed", None),
    (6, _t(0, "23:59:59", 500000), None, "X", "Open", None),
    (7, _t(1, "00:00:01"), None, "X", "Open", None),
    (8, _t(0, "14:00:00"), None, "X", "Closed", None),
]


@pytest.fixture(scope="module")
def bronze(spark):
    full = []
    for k, c, cl, city, st, fac in ROWS:
        row = {col: None for col in S.BRONZE_COLUMNS}
        row.update(unique_key=k, created_date=c, closed_date=cl, city=city, status=st, facility_type=fac,
                   agency="A0", agency_name="Agency 0", complaint_type="Noise", borough="B0",
                   open_data_channel_type="PHONE")
        full.append(tuple(row[col] for col in S.BRONZE_COLUMNS))
    return spark.createDataFrame(full, S.BRONZE_SCHEMA)


def _gold(df):
    return {(r.nm_city, r.nm_status): (None if r.vl_hours_difference_create_close_mean is None
                                       else round(r.vl_hours_difference_create_close_mean, 6), r.qt_service_requests)
            for r in build_gold_day(df, D).collect()}


def test_reference_bounds(bronze):
    silver = build_silver_day(bronze, D, P)
    assert _gold(silver) == {("X", "Closed"): (2.5, 4), ("X", "Open"): (None, 1), (None, "Closed"): (-1.0, 1)}
    fac = {r.id_service_request: r.nm_facility_type for r in silver.collect()}
    assert fac[1] is None and fac[2] == "n/a"


def test_source_filter_route(bronze):
    through_api = bronze.where(source_day("created_date", D))
    silver = build_silver_day(through_api, D, P)
    assert _gold(silver) == {("X", "Closed"): (3.25, 3), ("X", "Open"): (None, 1), (None, "Closed"): (-1.0, 1)}


def test_full_day_bounds(bronze):
    silver = build_silver_day(bronze, D, P, bounds="full_day")
    assert _gold(silver) == {("X", "Closed"): (2.5, 4), ("X", "Open"): (None, 2), (None, "Closed"): (-1.0, 1)}


def test_tie_broken_by_update_time_in_any_order(spark, bronze):
    base = bronze.where(F.col("unique_key") == 3)
    a = base.withColumn("resolution_action_updated_date", F.lit("2025-03-27 09:00:00").cast("timestamp_ntz"))
    b = base.withColumn("resolution_action_updated_date", F.lit("2025-03-28 09:00:00").cast("timestamp_ntz")) \
        .withColumn("status", F.lit("Assigned"))
    for df in (a.unionByName(b), b.unionByName(a), b.unionByName(a).repartition(3)):
        assert [r.nm_status for r in build_silver_day(df, D, P).collect()] == ["Assigned"]


def test_json_pages_in_both_layouts(spark):
    rec = {"unique_key": 1, "created_date": "2025-03-26T08:00:00.000", "agency": "A0", "incident_zip": "00083",
           "facility_type": "N/A",
           "location": {"latitude": "40.7128123456", "longitude": "-73.95",
                        "human_address": {"address": "1 Main St", "city": "X", "state": "NY", "zip": "00083"}}}
    enc = dict(rec, unique_key="2")
    enc["location"] = dict(rec["location"], human_address=json.dumps(rec["location"]["human_address"]))
    root = tempfile.mkdtemp(prefix="pages-")
    os.makedirs(f"{root}/2025-03-26")
    with open(f"{root}/2025-03-26/0.json", "w") as f:
        json.dump([rec, enc], f, indent=4)
    records = read_json_day(spark, root, D)
    typed = B.to_bronze(records).orderBy("unique_key").collect()
    assert [r.unique_key for r in typed] == [1, 2]
    for r in typed:
        assert (r.address, r.addr_city, r.addr_zip, r.incident_zip) == ("1 Main St", "X", "00083", 83)
        assert str(r.latitude) == "40.7128105"
    lines = f"{root}/lines.json"
    with open(lines, "w") as f:
        f.write(json.dumps(rec) + "\n" + json.dumps(enc) + "\n")
    assert read_json_pages(spark, lines, "lines").count() == 2
    assert read_json_day(spark, root, dt.date(2025, 3, 27)).count() == 0


def test_bad_values_fail_typing(spark):
    rows = [("N/A", None, None), ("2147483648", None, None), (None, "x" * 51, None), ("007", "A0", "2025-02-30T00:00:00")]
    df = spark.createDataFrame(rows, "unique_key string, agency string, created_date string")
    for c in S.RECORD_SCHEMA.fieldNames():
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(S.RECORD_SCHEMA[c].dataType))
    got = [sorted((f["column"], f["rule"]) for f in r[B.FAILURES]) for r in B.type_records(df).collect()]
    assert got == [[("unique_key", "not_integer")], [("unique_key", "out_of_range")], [("agency", "too_long")],
                   [("created_date", "bad_time")]]


def test_repeat_complaints_across_week_buckets(spark):
    from sluice.reports.operations import repeat_complaints_same_address

    # Made-up requests at one address: 7 days apart exactly (counted), ties on time, a gap over 7 days.
    base = dt.datetime(2025, 4, 2, 12, 0, 0)
    times = [base, base + dt.timedelta(days=7), base + dt.timedelta(days=7), base + dt.timedelta(days=14, seconds=1),
             base + dt.timedelta(days=30), base + dt.timedelta(days=30, hours=1)]
    rows = [(i + 1, t, "1 MAIN ST", "Noise") for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "id_service_request bigint, dt_created timestamp_ntz, "
                                     "nm_incident_address string, nm_complaint_type string")
    got = {r.id_service_request: (r.previous_id, round(r.gap_hours, 6), r.n_prior_7d)
           for r in repeat_complaints_same_address(df).collect()}
    # Request 4 is 168 hours and 1 second after 2 and 3, just outside the window.
    assert got == {2: (1, 168.0, 1), 3: (2, 0.0, 2), 6: (5, 1.0, 1)}


def test_near_duplicate_labels_fold_case(spark):
    from sluice.reports.quality import near_duplicate_labels

    # Made-up city spellings: trailing space, case, and a sharp s that folds to 'ss'.
    cities = ["STRASSE", "Straße ", "strasse", "Oak", "OAK ", "Elm"]
    rows = [{c: None for c in S.SILVER_COLUMNS} for _ in cities]
    for r, c in zip(rows, cities):
        r["nm_city"] = c
    df = spark.createDataFrame([tuple(r[c] for c in S.SILVER_COLUMNS) for r in rows], S.SILVER_SCHEMA)
    got = {(r.normal_form, r.raw_value) for r in near_duplicate_labels(df).collect()}
    assert got == {("strasse", "STRASSE"), ("strasse", "Straße "), ("strasse", "strasse"),
                   ("oak", "Oak"), ("oak", "OAK ")}


def test_only_single_json_objects_parse(spark):
    # Made-up bodies: valid, trailing text, two objects, an array, truncated.
    bodies = ['{"unique_key": "1", "created_date": "2025-03-26T08:00:00"}', '{"unique_key": "2"} xx',
              '{"unique_key": "3"},{"unique_key": "4"}', '[{"unique_key": "5"}]', '{"unique_key": "6"']
    df = spark.createDataFrame([("f", D, 0, i, dt.datetime(2025, 3, 27), b) for i, b in enumerate(bodies)],
                               "source_feed string, load_day date, page_offset bigint, row_in_page int, "
                               "fetched_at timestamp, body string")
    assert [r.unique_key for r in B.valid_json_records(df).collect()] == [1]
    assert sorted(r.row_in_page for r in B.rejected_json_records(df).collect()) == [1, 2, 3, 4]
