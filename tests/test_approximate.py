"""Estimates stay within their stated error of the exact values."""

from sluice.jobs import reports as R
from tests.oracle import duck

_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
_READ = f"CASE WHEN regexp_full_match(created_date, '{_TIME}') THEN TRY_CAST(created_date AS TIMESTAMP) END"


def test_distinct_estimates_within_five_percent(spark, sf, odd):
    for folder in (sf, odd):
        exact = dict(((d, a), n) for d, a, n in duck(folder).sql(
            f"SELECT CAST({_READ} AS DATE), agency, count(DISTINCT unique_key) FROM raw_requests "
            f"WHERE {_READ} IS NOT NULL AND unique_key IS NOT NULL GROUP BY ALL").fetchall())
        got = {(r.day, r.agency): r.n_requests_est for r in R.approx_distinct_requests_daily(spark, folder).collect()}
        assert set(got) == set(exact)
        for k, n in exact.items():
            assert abs(got[k] - n) <= max(1, 0.05 * n), (k, got[k], n)


def test_quantile_estimates_within_one_percent_rank(spark, sf):
    values = {}
    for a, t, h in duck(sf).sql(
            "SELECT cd_agency, nm_complaint_type, date_diff('microsecond', dt_created, dt_closed) / 3600000000.0 "
            "FROM silver_requests WHERE dt_created IS NOT NULL AND dt_closed IS NOT NULL").fetchall():
        values.setdefault((a, t), []).append(h)
    got = R.approx_resolution_quantiles(spark, sf).collect()
    assert len(got) == len(values)
    for r in got:
        v = sorted(values[(r.cd_agency, r.nm_complaint_type)])
        n = len(v)
        assert r.n_closed == n
        for p, est in ((0.5, r.median_hours_est), (0.9, r.p90_hours_est)):
            ranks = [i + 1 for i, x in enumerate(v) if abs(x - est) < 1e-9]
            assert any(abs(i - p * n) <= 0.01 * n + 1 for i in ranks), (p, est, n)


def test_top_complaints_reports_heavy_types(spark, sf, odd):
    for folder in (sf, odd):
        counts = dict(duck(folder).sql(
            "SELECT complaint_type, count(*) FROM raw_requests WHERE complaint_type IS NOT NULL GROUP BY ALL").fetchall())
        n = sum(counts.values())
        got = {r.complaint_type: r.n_rows_est for r in R.approx_top_complaints(spark, folder).collect()}
        for t, c in counts.items():
            if c >= 0.02 * n:
                assert t in got
            if c < 0.015 * n:
                assert t not in got
        for t, est in got.items():
            assert abs(est - counts[t]) <= 0.005 * n
