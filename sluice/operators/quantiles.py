"""Exact percentiles per group without holding a group's values in one task.

The value at rank r of a group is found by narrowing a value interval [lo, hi] known to hold it:
each round counts the group's rows in equal-width buckets of the interval (an aggregation with
map-side combining), a running sum over the few buckets finds the one holding rank r, and the
interval shrinks to that bucket's smallest and largest value, until it holds one value. A hot group costs no more memory than a small one.

Percentiles interpolate linearly at position 1 + p(n - 1) between the values at its floor and
ceiling ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def _values_at_ranks(df: DataFrame, keys: list[str], value: str, targets: DataFrame) -> DataFrame:
    """targets: keys + rank (1-based) + lo + hi + below (rows of the group under lo).
    Returns keys + rank + v."""
    spark = df.sparkSession
    done = None
    todo = targets.checkpoint()
    while not todo.isEmpty():
        rows = df.join(todo, keys).where((F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi")))
        width = (F.col("hi") - F.col("lo")) / F.lit(BUCKETS)
        # An interval too narrow or too wide to divide still splits off its smallest value.
        divisible = (width > 0) & (width < float("inf"))
        bucket = F.when(divisible, F.least(F.floor((F.col(value) - F.col("lo")) / width), F.lit(BUCKETS - 1))).otherwise(
            (F.col(value) > F.col("lo")).cast("long"))
        hist = (rows.groupBy(*keys, "rank", "lo", "hi", "below", bucket.alias("b"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("bmin"), F.max(value).alias("bmax")))
        w = Window.partitionBy(*keys, "rank").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("cum", F.sum("n").over(w) + F.col("below"))
        hit = hist.where((F.col("cum") - F.col("n") < F.col("rank")) & (F.col("rank") <= F.col("cum"))).select(
            *keys, "rank", F.col("bmin").alias("lo"), F.col("bmax").alias("hi"),
            (F.col("cum") - F.col("n")).alias("below"), F.col("n")).checkpoint()
        found = hit.where(F.col("lo") == F.col("hi")).select(*keys, "rank", F.col("lo").alias("v"))
        done = found if done is None else done.unionByName(found)
        todo = hit.where(F.col("lo") != F.col("hi")).drop("n")
    if done is None:
        return spark.createDataFrame([], targets.select(*keys, "rank").schema.add("v", "double"))
    return done


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """keys + one column per name in ``probs`` with that percentile of ``value`` (NULLs ignored).
    Group keys may be NULL (compared null-safely through a surrogate)."""
    rows = df.where(F.col(value).isNotNull())
    # Null-safe join keys: a surrogate text per key column.
    sk = [f"_k{i}" for i in range(len(keys))]
    rows = rows.select(*[F.coalesce(F.col(k).cast("string"), F.lit("\u0000null")).alias(s) for k, s in zip(keys, sk)],
                       *[F.col(k).alias(f"_orig{i}") for i, k in enumerate(keys)], F.col(value).cast("double").alias("_v"))
    stats = rows.groupBy(*sk).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"),
                                  *[F.first(f"_orig{i}").alias(f"_orig{i}") for i in range(len(keys))])
    ranks = []
    for name, p in probs.items():
        pos = F.lit(1.0) + F.lit(p) * (F.col("n") - 1)
        ranks.append(F.struct(F.lit(name).alias("name"), F.floor(pos).cast("long").alias("r"), F.lit("lo").alias("side"),
                              (pos - F.floor(pos)).alias("frac")))
        ranks.append(F.struct(F.lit(name).alias("name"), F.ceil(pos).cast("long").alias("r"), F.lit("hi").alias("side"),
                              (pos - F.floor(pos)).alias("frac")))
    wanted = stats.select(*sk, "lo", "hi", F.explode(F.array(*ranks)).alias("t"))
    targets = wanted.select(*sk, F.col("t.r").alias("rank"), "lo", "hi", F.lit(0).cast("long").alias("below")).distinct()
    values = _values_at_ranks(rows.select(*sk, "_v"), sk, "_v", targets)
    values = values.select(*[F.col(s).alias(f"{s}_") for s in sk], F.col("rank").alias("_rank"), "v")
    flat = wanted.select(*sk, F.col("t.name").alias("name"), F.col("t.side").alias("side"),
                         F.col("t.frac").alias("frac"), F.col("t.r").alias("r"))
    picked = flat.join(values, [*[F.col(s) == F.col(f"{s}_") for s in sk], F.col("r") == F.col("_rank")]).select(
        *sk, "name", "side", "frac", "v")
    lo = picked.where(F.col("side") == "lo").select(*sk, "name", "frac", F.col("v").alias("vlo"))
    hi = picked.where(F.col("side") == "hi").select(*sk, "name", F.col("v").alias("vhi"))
    interp = lo.join(hi, [*sk, "name"]).select(*sk, "name", (F.col("vlo") + F.col("frac") * (F.col("vhi") - F.col("vlo"))).alias("q"))
    wide = interp.groupBy(*sk).pivot("name", list(probs)).agg(F.first("q"))
    out = stats.join(wide, sk)
    return out.select(*[F.col(f"_orig{i}").alias(k) for i, k in enumerate(keys)], *list(probs))


