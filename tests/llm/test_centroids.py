"""k-means against the same rounds in plain Python, on made-up vectors."""

import hashlib
import math
import random

import pytest

from sluice.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, nearest string, q int"


def clusters_by_hand(rows, dims, k, rounds, seed):
    good = [(i, [math.floor(x * 256) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(good, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest() if r[0] is not None else "~", r[1]))
    centres = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in good:
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(centres)]
    return centres, sorted((i or -1, *nearest(v)) for i, v in good)


def run(spark, rows, dims, k, rounds, seed=2):
    df = spark.createDataFrame([(i, v, "x", "y", 1) for i, v in rows], SCHEMA).repartition(3)
    centres = centroids.fit(df, dims, k, rounds, seed)
    out = centroids.assign(df, centres)
    assert out.columns == df.columns
    return centres, sorted((r["vec_id"] or -1, r["nearest"]["distance"], r["nearest"]["cluster"]) for r in out.collect())


def as_float(x):
    import numpy as np
    return float(np.float32(x))


@pytest.mark.parametrize("k,rounds", [(1, 2), (5, 0), (7, 4), (500, 3)])
def test_clusters_equal_plain_python(spark, k, rounds):
    r = random.Random(k)
    rows = [(i, [as_float(r.gauss(i % 4, 0.3)) for _ in range(3)]) for i in range(120)]
    rows += [(200 + i, [0.5, 0.5, 0.5]) for i in range(60)]  # copies: a third of all rows
    rows += [(300, None), (301, []), (302, [1.0, None, 2.0]), (303, [math.nan, 0.0, 0.0]), (304, [math.inf, 0.0, 0.0]),
             (305, [1.0, 2.0]), (306, [1.0, 2.0, 3.0, 4.0]), (None, [0.1, 0.2, 0.3]), (7, [9.0, 9.0, 9.0]), (7, [9.0, 9.0, 9.0])]
    rows = [(i, v and [x if x is None else as_float(x) for x in v]) for i, v in rows]
    assert run(spark, rows, 3, k, rounds) == clusters_by_hand(rows, 3, k, rounds, 2)


def test_equally_near_centroids_give_the_first(spark):
    df = spark.createDataFrame([(1, [0.0]), (2, [1.0])], "vec_id long, embedding array<float>")
    out = centroids.assign(df, [[-256], [256], [256]]).collect()
    assert sorted((r["vec_id"], *r["nearest"]) for r in out) == [(1, 65536, 0), (2, 0, 1)]


def test_huge_components_find_the_centroid_within_reach(spark):
    rows = [(1, [1e7, 1e7, 1e7]), (2, [1e7, 1e7, 0.0]), (3, [0.0, 0.0, 0.0]), (4, [3e38, -3e38, 0.0])]
    rows = [(i, [as_float(x) for x in v]) for i, v in rows]
    _, found = run(spark, rows, 3, 4, 2)
    assert [d for _, d, _ in found] == [0] * 4 and len({c for *_, c in found}) == 4


def test_no_usable_vector_gives_no_row(spark):
    assert run(spark, [], 3, 4, 2) == ([], [])
    assert run(spark, [(1, None), (2, [1.0])], 3, 4, 2) == ([], [])
