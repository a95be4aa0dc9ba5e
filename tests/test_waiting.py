"""Waiting times and places on hand-worked rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from sluice.reports.places import complaint_hotspots, fill_missing_coordinates
from sluice.reports.waiting import borough_wait_adjusted, time_to_close_curve
from tests import made_up

T = dt.datetime(2025, 4, 11)


def curve(spark, *requests):
    """Curves of made-up requests (agency, created and closed as days before T, None: still open)."""
    ago = lambda days: None if days is None else T - dt.timedelta(days=days)
    silver = made_up.silver(spark, *[{"cd_agency": a, "dt_created": ago(c), "dt_closed": ago(x)} for a, c, x in requests])
    return sorted(tuple(r) for r in time_to_close_curve(silver, T).collect())


def test_open_requests_count_for_as_long_as_they_wait(spark):
    # Closed after 1, 2, 2 and 6 days; still open for 2, 4 and 9 days.
    found = curve(spark, ("A", 9, 8), ("A", 9, 7), ("A", 5, 3), ("A", 8, 2), ("A", 2, None), ("A", 4.5, None), ("A", 9, None))
    assert [r[:4] for r in found] == [("A", 1, 7, 1), ("A", 2, 6, 2), ("A", 6, 2, 1)]
    assert [r[4] for r in found] == pytest.approx([6 / 7, 6 / 7 * 4 / 6, 6 / 7 * 4 / 6 / 2])


def test_curve_edges(spark):
    # Closed at T, closed after T, closed before it was created, created at T, a partial day; one agency without a close.
    assert curve(spark, ("A", 3, 0), ("A", 3, -1), ("A", 3, 4), ("A", 0, None), ("B", 1, None)) == [("A", 3, 2, 1, 0.5)]
    assert curve(spark, ("A", 1.99, 0.01)) == [("A", 1, 1, 1, 0.0)]
    assert curve(spark) == []


def test_missing_coordinates_come_from_the_same_address(spark):
    a, b = (Decimal("40.1"), Decimal("-73.9")), (Decimal("40.1"), Decimal("-73.8"))
    rows = [(1, "1 Elm", "X", *a), (2, "1 Elm", "X", *b), (3, "1 Elm", "X", None, None), (3, "1 Elm", "X", None, None),
            (4, "1 Elm", None, None, b[1]), (5, "2 Oak", None, *b), (6, "2 Oak", None, None, None), (7, None, "X", None, None),
            (8, None, "X", *a), (9, "1 elm", "X", None, None), (None, "3 Fir", "X", *a), (10, "3 Fir", "X", *b), (11, "3 Fir", "X", *b),
            (12, "3 Fir", "X", a[0], None)]
    names = ["id_service_request", "nm_incident_address", "cd_borough", "vl_latitude", "vl_longitude"]
    silver = made_up.silver(spark, *[dict(zip(names, r)) for r in rows])
    want = [(1, *a, "recorded"), (2, *b, "recorded"), (3, *a, "address"), (3, *a, "address"), (4, None, None, "none"),
            (5, *b, "recorded"), (6, *b, "address"), (7, None, None, "none"), (8, *a, "recorded"), (9, None, None, "none"),
            (None, *a, "recorded"), (10, *b, "recorded"), (11, *b, "recorded"), (12, *b, "address")]
    assert Counter(tuple(r) for r in fill_missing_coordinates(silver).collect()) == Counter(want)


def test_hotspots_score_a_cell_with_its_neighbours(spark):
    # Four cells: three in a row with 4, 2 and 0 requests of type A, and one far away with 0 (it has only type B).
    at = lambda lat, kind, n: [{"nm_complaint_type": kind, "vl_latitude": Decimal(lat), "vl_longitude": Decimal("-73.9")}] * n
    silver = made_up.silver(spark, *at("40.105", "A", 4), *at("40.115", "A", 2), *at("40.125", "B", 1), *at("41.5", "B", 1),
                            {"nm_complaint_type": "A", "vl_latitude": Decimal("40.1")})
    found = {(r["nm_complaint_type"], str(r["cell_lat"])): (r["n_here"], r["n_around"], r["z"]) for r in complaint_hotspots(silver).collect()}
    sd = ((4 + 16) / 4 - 1.5 ** 2) ** 0.5
    score = lambda around, m: (around - m * 1.5) / (sd * (m * (4 - m) / 3) ** 0.5)
    assert {k[1]: v[:2] for k, v in found.items() if k[0] == "A"} == {"40.10": (4, 6), "40.11": (2, 6), "40.12": (0, 2)}
    assert [found["A", c][2] for c in ("40.10", "40.11", "40.12")] == pytest.approx([score(6, 2), score(6, 3), score(2, 2)])
    assert [r["z"] for r in complaint_hotspots(made_up.silver(spark, *at("40.1", "A", 3))).collect()] == [None]


def test_a_borough_of_slow_kinds_is_not_a_slow_borough(spark):
    # Potholes take 10 hours everywhere; noise takes 1 hour in X and 3 in Y, so 2 are expected.
    row = lambda borough, kind, hours: {"cd_borough": borough, "nm_complaint_type": kind, "dt_created": T, "dt_closed": T + dt.timedelta(hours=hours)}
    silver = made_up.silver(spark, row("X", "Noise", 1), row("Y", "Noise", 3), row("Y", "Hole", 10), row("Z", "Hole", 10), row("Z", "Hole", -5),
                            row(None, "Light", 0), {"cd_borough": "Z", "nm_complaint_type": "Hole", "dt_created": T})
    found = {r["cd_borough"]: tuple(r)[1:] for r in borough_wait_adjusted(silver).collect()}
    assert found == {"X": (1, 1, 2, 0.5), "Y": (2, 6.5, 6, pytest.approx(6.5 / 6)), "Z": (1, 10, 10, 1), None: (1, 0, 0, None)}
