"""Clusters checked against a brute-force union-find over all pairs of small inputs."""

import datetime as dt
import itertools
from decimal import Decimal

from sluice import schemas as S
from sluice.jobs import reports as R
from sluice.jobs.common import silver_requests
from sluice.operators.components import connected_components
from sluice.reports.clusters import _neighbours, duplicate_request_clusters, link_edges


def _brute(points):
    parent = {p[0]: p[0] for p in points}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(points):
        for b in points[i + 1:]:
            if (a[1] == b[1] and abs(a[2] - b[2]) <= Decimal("0.001") and abs(a[3] - b[3]) <= Decimal("0.001")
                    and abs((a[4] - b[4]).total_seconds()) <= 86400):
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in points:
        groups.setdefault(find(p[0]), set()).add(p[0])
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def _points(df):
    return [(r.id_service_request, r.nm_complaint_type, r.vl_latitude, r.vl_longitude, r.dt_created)
            for r in df.select(S.SILVER_KEY, "nm_complaint_type", "vl_latitude", "vl_longitude", "dt_created")
            .dropna().collect()]


def test_clusters_equal_brute_force(spark, odd):
    silver = silver_requests(spark, odd)
    got = {r.id_service_request: (r.cluster_id, r.cluster_size) for r in duplicate_request_clusters(silver).collect()}
    assert got == _brute(_points(silver))


def test_chains_and_boundaries(spark):
    # Made-up requests: a chain 1-2-3 (each 0.0009 apart, so 1 and 3 are not directly linked),
    # an exact-threshold pair 10-11, a pair 20-21 split by 24h + 1s, another type for 30.
    base = dt.datetime(2025, 4, 1, 10, 0, 0)
    rows = [
        (1, "Noise", Decimal("44.1000000"), Decimal("-70.1000000"), base),
        (2, "Noise", Decimal("44.1009000"), Decimal("-70.1000000"), base),
        (3, "Noise", Decimal("44.1018000"), Decimal("-70.1000000"), base),
        (10, "Noise", Decimal("44.2000000"), Decimal("-70.2000000"), base),
        (11, "Noise", Decimal("44.2010000"), Decimal("-70.2010000"), base + dt.timedelta(hours=24)),
        (20, "Noise", Decimal("44.3000000"), Decimal("-70.3000000"), base),
        (21, "Noise", Decimal("44.3000000"), Decimal("-70.3000000"), base + dt.timedelta(hours=24, seconds=1)),
        (30, "Heat", Decimal("44.1000000"), Decimal("-70.1000000"), base),
    ]
    df = spark.createDataFrame(rows, "id_service_request bigint, nm_complaint_type string, "
                                     "vl_latitude decimal(10,7), vl_longitude decimal(10,7), dt_created timestamp_ntz")
    got = {r.id_service_request: (r.cluster_id, r.cluster_size) for r in duplicate_request_clusters(df).collect()}
    assert got == _brute(rows)
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 10: (10, 2), 11: (10, 2)}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)], "src long, dst long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert set(roots.values()) == {0} and len(roots) == 201


def test_job_runs_on_whole_table(spark, sf):
    df = R.duplicate_request_clusters(spark, sf)
    assert df.columns == ["id_service_request", "cluster_id", "cluster_size"]
    assert df.where("cluster_size < 2").count() == 0


def test_positions_across_partitions_equal_row_numbers(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from sluice.operators.sequence import POS, positions

    # One hot key spread over many partitions, plus small keys.
    rows = [(1, i) for i in range(500)] + [(k, i) for k in range(2, 40) for i in range(k % 5 + 1)]
    df = spark.createDataFrame(rows, "k long, o long")
    got = positions(df, "k", [F.col("o")], partitions=7)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy("o")))
    g = {(r.k, r.o): r[POS] for r in got.collect()}
    w = {(r.k, r.o): r.rn for r in want.collect()}
    assert g == w


def test_dense_random_points_equal_brute_force(spark):
    import random

    # Made-up requests packed into a few cells so every neighbour direction occurs.
    rnd = random.Random(5)
    base = dt.datetime(2025, 5, 1)
    rows = []
    for i in range(400):
        rows.append((i + 1, rnd.choice(["Noise", "Heat"]),
                     Decimal("44.1000000") + Decimal(rnd.randint(0, 40)) / Decimal(10000),
                     Decimal("-70.1000000") + Decimal(rnd.randint(0, 40)) / Decimal(10000),
                     base + dt.timedelta(hours=rnd.randint(0, 80))))
    df = spark.createDataFrame(rows, "id_service_request bigint, nm_complaint_type string, "
                                     "vl_latitude decimal(10,7), vl_longitude decimal(10,7), dt_created timestamp_ntz")
    got = {r.id_service_request: (r.cluster_id, r.cluster_size) for r in duplicate_request_clusters(df).collect()}
    assert got == _brute(rows)


SCHEMA = ("id_service_request bigint, nm_complaint_type string, vl_latitude decimal(10,7), "
          "vl_longitude decimal(10,7), dt_created timestamp_ntz")


def test_pairs_exactly_at_the_thresholds_are_linked(spark):
    # Made-up pairs, far from each other: at the threshold in one, two and three dimensions in either
    # direction, and the same pairs one unit beyond it in one of them.
    base, rows, linked = dt.datetime(2025, 5, 1, 7), [], set()
    steps = [s for s in itertools.product((-1, 0, 1), repeat=3) if any(s)]
    for n, (step, beyond) in enumerate(itertools.product(steps, (False, True))):
        lat, lon = Decimal("40.0003217") + n * Decimal("0.01"), Decimal("-73.9004999")
        more = [beyond and i == next(i for i, x in enumerate(step) if x) for i in range(3)]
        rows.append((2 * n, "Noise", lat, lon, base))
        rows.append((2 * n + 1, "Noise", lat + step[0] * (Decimal("0.001") + more[0] * Decimal("0.0000001")),
                     lon + step[1] * (Decimal("0.001") + more[1] * Decimal("0.0000001")),
                     base + step[2] * dt.timedelta(hours=24, microseconds=int(more[2]))))
        if not beyond:
            linked |= {2 * n, 2 * n + 1}
    got = {r.id_service_request for r in duplicate_request_clusters(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == linked


def test_dense_diagonal_cells_make_few_links(spark):
    # Two made-up crowds in cells that differ in all three dimensions.
    day, rows = dt.datetime(2025, 5, 1), []
    for i in range(600):
        near = Decimal(i % 300) / 10_000_000
        rows.append((i, "Noise", Decimal("40.0009500") + near + (i >= 300) * Decimal("0.0003"),
                     Decimal("73.0009500") + near + (i >= 300) * Decimal("0.0003"),
                     day + dt.timedelta(hours=23 if i < 300 else 25, seconds=i)))
    edges = link_edges(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(edges) < 2 * len(rows)
    got = duplicate_request_clusters(spark.createDataFrame(rows, SCHEMA)).select("cluster_size").distinct().collect()
    assert [r[0] for r in got] == [600]


def _rows_shuffled(node):
    """Rows that the shuffles of an executed plan wrote."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return _rows_shuffled(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return _rows_shuffled(node.plan())
    own = node.metrics().apply("shuffleRecordsWritten").value() if node.nodeName() == "Exchange" else 0
    return own + sum(_rows_shuffled(node.children().apply(i)) for i in range(node.children().size()))


def test_search_for_neighbours_sends_each_cell_at_most_about_twice(spark):
    # Made-up cells, each with one request in its middle: a cube of 12 by 12 by 12 around zero.
    cells = spark.createDataFrame(
        [("Noise", *c, n, *[5000] * 6) for n, c in enumerate(itertools.product(range(-6, 6), repeat=3))],
        "type string, lat_cell long, lon_cell long, t_cell long, root long, "
        "lat_lo long, lat_hi long, lon_lo long, lon_hi long, t_lo long, t_hi long")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = _neighbours(cells).select("src", "dst")
        pairs = found.collect()
        assert 0 < _rows_shuffled(found._jdf.queryExecution().executedPlan()) < 2.5 * 12 ** 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    # Of n cells in a row n - 1 have a next one, so each pair of neighbours comes exactly once.
    assert len(pairs) == len(set(pairs)) == ((3 * 12 - 2) ** 3 - 12 ** 3) // 2
