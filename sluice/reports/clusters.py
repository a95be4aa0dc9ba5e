"""Clusters of requests that report the same problem: same complaint type, within 0.001 degree
in latitude and in longitude, and within 24 hours, linked transitively.

Requests fall into cells as wide as the thresholds, so that all requests of a cell are linked and
a cell joins its smallest id. Requests of two neighbouring cells are linked when, in each dimension
in which the cells differ, the one in the upper cell lies no further into its cell than the other
does into the lower one. Whether two cells have such requests follows from grouped minima and
maxima, without comparing requests pair by pair (see ``_dominated``).
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.functions.timeutil import elapsed_micros
from sluice.operators.components import connected_components

ID = S.SILVER_KEY
#: The thresholds in whole units: 1e-7 degree and microseconds.
WIDTH = {"lat": 10_000, "lon": 10_000, "t": 24 * 3_600_000_000}
DEGREE_BITS = 14  # binary digits of 0.001 degree
CELL = ["type", *[f"{d}_cell" for d in WIDTH]]
BLOCK_BITS = 2  # four cells to a block in each dimension


def _points(silver: DataFrame) -> DataFrame:
    """Id, cell, and place within the cell (``lat``, ``lon``, ``t``) of every request with all of them."""
    units = {
        "lat": (F.col("vl_latitude") * 10_000_000).cast("long"),
        "lon": (F.col("vl_longitude") * 10_000_000).cast("long"),
        "t": elapsed_micros(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("dt_created")),
    }
    p = silver.select(ID, F.col("nm_complaint_type").alias("type"), *[c.alias(f"_{d}") for d, c in units.items()]).dropna()
    p = p.withColumns({d: F.pmod(f"_{d}", F.lit(w)) for d, w in WIDTH.items()})
    return p.select(ID, "type", *WIDTH, *[F.expr(f"(_{d} - {d}) div {w}").alias(f"{d}_cell") for d, w in WIDTH.items()])


def _neighbours(cells: DataFrame) -> DataFrame:
    """Neighbouring cells whose extremes allow a link: the lower cell, the ``step`` to the upper one,
    the smallest id of either (``src``, ``dst``), and whether the extremes already prove the link (``sure``).

    Cells meet in blocks of four by four by four, which also hold the first cells of the blocks after them. So
    neighbours always share a block, a cell is sent to two blocks on average, and a block has at most 125 cells.
    """
    blocks = cells.withColumn("one_place", _all(F.col(f"{d}_lo") == F.col(f"{d}_hi") for d in WIDTH))
    blocks = blocks.select("type", F.struct(*[c for c in blocks.columns if c != "type"]).alias("cell"))
    for d in WIDTH:
        at = F.col(f"cell.{d}_cell")
        blocks = blocks.withColumn(f"{d}_block", F.explode(F.sequence(F.shiftright(at - 1, BLOCK_BITS), F.shiftright(at, BLOCK_BITS))))
    met = blocks.groupBy("type", *[f"{d}_block" for d in WIDTH]).agg(F.collect_list("cell").alias("cells")).where(F.size("cells") > 1)
    both = met.withColumn("low", F.explode("cells")).withColumn("up", F.explode("cells"))
    step = {d: F.col(f"up.{d}_cell") - F.col(f"low.{d}_cell") for d in WIDTH}
    after = (step["lat"] > 0) | ((step["lat"] == 0) & ((step["lon"] > 0) | ((step["lon"] == 0) & (step["t"] > 0))))
    # Neighbours that share several blocks are taken from the one that holds the smaller place in each dimension.
    here = _all(F.col(f"{d}_block") == F.shiftright(F.least(f"low.{d}_cell", f"up.{d}_cell"), BLOCK_BITS) for d in WIDTH)
    reach = _all((s == 0) | ((s == 1) & (F.col(f"low.{d}_hi") >= F.col(f"up.{d}_lo")))
                 | ((s == -1) & (F.col(f"low.{d}_lo") <= F.col(f"up.{d}_hi"))) for d, s in step.items())
    differ = sum((F.abs(s) for s in step.values()), F.lit(0))
    return both.where(after & here & reach).select(
        "type", *[F.col(f"low.{d}_cell") for d in WIDTH], F.struct(*[s.cast("int").alias(d) for d, s in step.items()]).alias("step"),
        F.col("low.root").alias("src"), F.col("up.root").alias("dst"),
        # In a single dimension the extremes decide, and so they do between requests at one place each.
        ((differ == 1) | (F.col("low.one_place") & F.col("up.one_place"))).alias("sure"))


def _all(conditions) -> Column:
    return functools.reduce(Column.__and__, conditions)


def _dominated(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """(src, dst) of the ``pairs`` (cells that differ in two or three dimensions) with a link.

    A number a is greater than b exactly when at one binary digit a has 1, b has 0, and all digits
    before it are equal. So every request lists, for the first differing dimensions, its digits
    that are 1 (lower cell) or 0 (upper cell) with what precedes them; where both cells list the same,
    the last dimension is decided by the greatest and the smallest value. The lists have
    at most 14 entries a dimension, and requests that list the same are combined before the shuffle.
    """
    def place(d: str) -> Column:
        return F.when(F.col(f"step.{d}") == -1, WIDTH[d] - 1 - F.col(d)).otherwise(F.col(d))

    def digits(d: str, lower: bool) -> Column:
        value = place(d) + int(lower)  # at least as great, as whole numbers: greater after adding one
        return F.array_compact(F.array(*[
            F.when(F.shiftright(value, i) % 2 == int(lower), F.shiftright(value, i + 1) * 16 + i)
            for i in range(DEGREE_BITS)]))

    def listed(side: DataFrame, lower: bool) -> DataFrame:
        none, last = F.array(F.lit(-1).cast("long")), F.when(F.col("step.t") != 0, place("t")).otherwise(place("lon"))
        by_lat = F.when(F.col("step.lat") != 0, digits("lat", lower)).otherwise(none)
        by_lon = F.when((F.col("step.lon") != 0) & (F.col("step.t") != 0), digits("lon", lower)).otherwise(none)
        return side.withColumn("by_lat", F.explode(by_lat)).withColumn("by_lon", F.explode(by_lon)).select(
            *pairs.columns, "by_lat", "by_lon", (last if lower else F.lit(None).cast("long")).alias("low"),
            (F.lit(None).cast("long") if lower else last).alias("up"))

    upper_cell = {f"{d}_cell": F.col(f"{d}_cell") - F.col(f"step.{d}") for d in WIDTH}
    ups = pairs.withColumns({f"{d}_cell": F.col(f"{d}_cell") + F.col(f"step.{d}") for d in WIDTH})
    both = listed(points.join(pairs, CELL), True).unionByName(
        listed(points.join(ups, CELL).withColumns(upper_cell), False))
    return both.groupBy(*pairs.columns, "by_lat", "by_lon").agg(
        F.max("low").alias("low"), F.min("up").alias("up")).where("low >= up").select("src", "dst").distinct()


def link_edges(silver: DataFrame) -> DataFrame:
    """Edges (src, dst) whose components equal those of all links between requests."""
    points = _points(silver)
    extremes = [f(d).alias(f"{d}_{end}") for d in WIDTH for f, end in ((F.min, "lo"), (F.max, "hi"))]
    cells = points.groupBy(*CELL).agg(F.min(ID).alias("root"), *extremes)
    star = points.join(cells, CELL).select(F.col(ID).alias("src"), F.col("root").alias("dst")).where("src != dst")
    pairs = _neighbours(cells).checkpoint()
    return star.unionByName(pairs.where("sure").select("src", "dst")).unionByName(
        _dominated(points, pairs.where("NOT sure").drop("sure")))


def duplicate_request_clusters(silver: DataFrame) -> DataFrame:
    """Each request in a cluster of two or more, with the cluster's smallest id and its size."""
    comp = connected_components(link_edges(silver))
    sizes = comp.groupBy("root").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "root").select(F.col("node").alias(ID), F.col("root").alias("cluster_id"),
                                          "cluster_size")
