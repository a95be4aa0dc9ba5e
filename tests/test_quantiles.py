"""Exact percentiles by rank refinement equal interpolated percentiles computed directly."""

import random

from sluice.operators import quantiles as Q


def _direct(values, p):
    v = sorted(values)
    pos = 1 + p * (len(v) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(v)) if pos != lo else lo
    return v[lo - 1] + (pos - lo) * (v[hi - 1] - v[lo - 1])


def test_refinement_matches_direct(spark, monkeypatch):
    monkeypatch.setattr(Q, "BUCKETS", 4)
    rnd = random.Random(3)
    rows = []
    for g in ["a", "b", None]:
        for _ in range(rnd.randint(1, 400)):
            rows.append((g, float(rnd.choice([rnd.random() * 100, 7.0, 7.0, -3.5]))))
    rows.append(("single", 42.0))
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.med, r.p90) for r in Q.exact_percentiles(df, ["g"], "x", {"med": 0.5, "p90": 0.9}).collect()}
    for g in {r[0] for r in rows}:
        vals = [x for k, x in rows if k == g]
        assert abs(got[g][0] - _direct(vals, 0.5)) < 1e-9
        assert abs(got[g][1] - _direct(vals, 0.9)) < 1e-9
