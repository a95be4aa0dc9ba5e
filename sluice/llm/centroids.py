"""k-means over whole-number vectors, in expressions that stay inside Spark's own engine.

Vector components are quantised to whole numbers, so that every distance, sum and mean is exact and
a rerun gives the same clusters on any number of machines. The centroids are literals of the plan: for each
vector, one expression takes its squared distance to every centroid and the least of them. A round
then needs one pass over the vectors and one small aggregation, column by column, from which only
``k`` rows of sums reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a component is multiplied with before it is rounded down.
SCALE = 256
#: Distances that do not fit 64 bits are given as this number.
FARTHEST = 2**63 - 1
#: Components are held within this bound, which no distance that fits 64 bits comes near.
LARGEST = 2**62

Centroids = list[list[int]]


def usable(vectors: DataFrame, dims: int, embedding: str = "embedding") -> DataFrame:
    """The rows whose vector has exactly ``dims`` components, none of them NULL, NaN or infinite."""
    x = F.col(embedding)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(x.isNotNull() & (F.size(x) == dims) & finite)


def whole(embedding: str = "embedding", scale: int = SCALE) -> Column:
    """floor(scale * x) of every component x."""
    bound = lambda v: F.greatest(F.least(v, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    return F.transform(embedding, lambda x: F.floor(bound(x.cast("double") * scale)))


def first_centroids(vectors: DataFrame, k: int, seed: int, embedding: str = "embedding", id_col: str = "vec_id") -> Centroids:
    """The ``k`` vectors (all, if there are fewer) whose ids have the smallest hashes with the seed. Rows
    without an id come last; rows that share one go by their components."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    rows = vectors.select(rank.alias("rank"), whole(embedding).alias("q"))
    return [r["q"] for r in rows.orderBy(F.asc_nulls_last("rank"), "q").limit(k).collect()]


def nearest(centroids: Centroids, whole_vector: str) -> Column:
    """``distance`` (squared Euclidean) and ``cluster`` (from 0) of the centroid nearest to a column of whole
    numbers; of equally near ones the first."""
    def distance(x: Column, centroid: Column) -> Column:
        gaps = F.zip_with(x, centroid, lambda a, b: F.try_subtract(a, b))
        return F.coalesce(F.aggregate(gaps, F.lit(0).cast("long"), lambda s, g: F.try_add(s, F.try_multiply(g, g))),
                          F.lit(FARTHEST))

    return F.array_min(F.array(*[
        F.struct(distance(F.col(whole_vector), F.lit(np.array(c, np.int64))).alias("distance"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centroids)]))


def fit(vectors: DataFrame, dims: int, k: int, rounds: int, seed: int, embedding: str = "embedding",
        id_col: str = "vec_id") -> Centroids:
    """The centroids after ``rounds`` rounds. Each moves to the mean of its vectors, rounded down; one
    without vectors stays. The vectors are read once a round, so they should be stored."""
    rows = usable(vectors, dims, embedding)
    numbers = rows.select(whole(embedding).alias("q"))
    centroids = first_centroids(rows, k, seed, embedding, id_col)
    for _ in range(rounds if centroids else 0):
        found = numbers.select("q", nearest(centroids, "q").getField("cluster").alias("cluster"))
        sums = found.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(F.get("q", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(dims)])
        moved = list(centroids)
        for r in sums.collect():  # at most k rows
            moved[r["cluster"]] = [int(r[f"s{i}"]) // r["n"] for i in range(dims)]
        if moved == centroids:
            break
        centroids = moved
    return centroids


def assign(vectors: DataFrame, centroids: Centroids, embedding: str = "embedding") -> DataFrame:
    """``vectors`` that can be compared with the centroids, with a struct column ``nearest`` of
    ``distance`` and ``cluster`` (in place of a column of that name). Without centroids no row is left."""
    if not centroids:
        return vectors.where(F.lit(False)).withColumn(
            "nearest", F.struct(F.lit(0).cast("long").alias("distance"), F.lit(0).alias("cluster")))
    numbers = usable(vectors, len(centroids[0]), embedding).withColumn("nearest", whole(embedding))
    return numbers.withColumn("nearest", nearest(centroids, "nearest"))
