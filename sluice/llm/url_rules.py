"""Block and allow rules for URLs, looked up in a cascade of Bloom filters.

A rule names a host and the start of a path, and holds for all subdomains of the host. Each URL has few
keys that a rule could have: the ends of its host joined with the starts of its path. A Bloom filter
of the listed keys also lets through a few others. As all URLs are known, so are these false positives: a
second filter holds them, a third the listed keys that the second lets through, and so on, until none
is left. For the URLs of the table the cascade is exact, and it is small enough to go to every task,
so that no URL has to travel to its rule.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .workers import prepare

#: Rules of one cascade, at most (about). Longer lists take several, one after the other, so that a task never
#: holds more than some 30 MB of filters.
RULES_AT_ONCE = 4_000_000
#: Share of false positives in the filters after the first, and the fewest 64-bit words of a filter.
FALSE_RATE, LEAST_WORDS = 0.02, 16
#: Tells, from the two hashes that stand for each key, which keys are in a filter or on a list.
Test = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _lower(host: Column) -> Column:
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower())


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#`` (A-Z in lower case), and what
    follows up to ``?`` or ``#``. Both are empty for a URL that is NULL or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return _lower(part(1)), part(2)


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _hashes(keys: Column) -> tuple[Column, Column]:
    return F.transform(keys, lambda k: F.xxhash64(k)), F.transform(keys, lambda k: F.xxhash64(F.lit(1), k))


# One filter: an array of 64-bit words and the number of bits that each key sets -------------------------------
def _bits(depth: int, n_words: int, n_hashes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions of the bits of every key, one row for each hash; every depth of the cascade has its own."""
    turn = np.arange(depth * 64 + 1, depth * 64 + 1 + n_hashes, dtype=np.uint64)[:, None]
    mixed = (a.view(np.uint64) + turn * b.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> np.uint64(32)) % np.uint64(n_words * 64)


def _has(words: np.ndarray, depth: int, n_hashes: int) -> Test:
    def test(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = _bits(depth, len(words), n_hashes, a, b)
        return (words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=0)
    return test


def _filter_of(keys: DataFrame, n: int, false_rate: float, depth: int) -> Test:
    """The Bloom filter of ``n`` keys. Tasks set the bits; only whole words of the filter reach the driver."""
    per_key = -math.log(false_rate) / math.log(2) ** 2
    n_words = max(LEAST_WORDS, math.ceil(n * per_key / 64))
    n_hashes = max(1, round(per_key * math.log(2)))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(_bits(depth, n_words, n_hashes, batch["a"].to_numpy(), batch["b"].to_numpy()))
            word, first = np.unique(at >> np.uint64(6), return_index=True)
            bits = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first) if len(at) else at
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(bits.view(np.int64))], ["word", "bits"])

    words = np.zeros(n_words, np.uint64)
    for part in keys.mapInArrow(set_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow().to_batches():
        words[part["word"].to_numpy()] = part["bits"].to_numpy().view(np.uint64)
    return _has(words, depth, n_hashes)


def cascade(listed: DataFrame, universe: DataFrame, n_universe: int) -> Test:
    """A test that tells ``listed`` keys from all others in ``universe`` (both of columns ``a`` and ``b``; the
    universe is read once and may repeat keys)."""
    listed = listed.distinct().checkpoint()
    n = listed.count()
    if not n:
        return lambda a, b: np.zeros(len(a), bool)
    # About as many false positives as listed keys are left by the first filter: that keeps the whole smallest.
    levels = [_filter_of(listed, n, min(0.5, n / max(n_universe, n) / 2), 0)]
    passing = lambda keys: keys.where(F.get(_asked(levels[-1])(F.array("a"), F.array("b")), F.lit(0)))
    others = passing(universe).distinct().join(listed, ["a", "b"], "left_anti").checkpoint()
    sides = [others, listed]
    while n := sides[0].count():
        levels.append(_filter_of(sides[0], n, FALSE_RATE, len(levels)))
        sides = [passing(sides[1]).checkpoint(), sides[0]]

    def test(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """A key is decided by the first filter that lacks it, or by the last one."""
        found, left = np.zeros(len(a), bool), np.arange(len(a))
        for depth, has in enumerate(levels):
            inside = has(a[left], b[left])
            found[left[~inside]] = depth % 2 == 1
            left = left[inside]
        found[left] = len(levels) % 2 == 1
        return found
    return test


def _asked(test: Test):
    """The test as a function of two array columns, hash by hash."""
    @F.pandas_udf("array<boolean>")
    def ask(a: pd.Series, b: pd.Series) -> pd.Series:
        ends = np.cumsum([len(x) for x in a])
        found = test(*(np.concatenate([*x, np.empty(0, np.int64)]).astype(np.int64) for x in (a, b)))
        return pd.Series(np.split(found, ends[:-1]), index=a.index, dtype=object)
    return ask


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", rules_at_once: int = RULES_AT_ONCE) -> DataFrame:
    """``pages`` with a struct column ``url_rule`` of ``host``, ``path``, ``rule`` and ``verdict`` (in place of a
    column of that name).

    ``rules`` has ``host``, ``path`` and ``verdict`` ('block' or 'allow'). A rule fits a URL if the host is the
    rule's or one of its subdomains and the path starts with the rule's. The longest rule wins (of equally
    long ones that with the longer host). A rule that is listed as both blocks; one with a NULL or an
    empty host fits nothing. URLs that no rule fits have a NULL ``rule`` and are allowed. ``pages`` is
    read several times, its URLs only, so it should be stored."""
    prepare(pages)
    out = F.col("url_rule")
    host, path = _lower(F.col("host")), F.col("path")
    listed = rules.where(host.isNotNull() & path.isNotNull() & (host != "")).groupBy(F.concat(host, path).alias("rule")).agg(
        F.max(F.col("verdict") == "block").alias("block"), F.first(_labels(host)).alias("labels"), F.first(F.length(path)).alias("chars"))
    a, b = _hashes(F.array("rule"))
    listed = listed.select("labels", "chars", F.coalesce("block", F.lit(False)).alias("block"), a[0].alias("a"), b[0].alias("b")).checkpoint()
    shapes = [tuple(r) for r in listed.select("labels", "chars").distinct().collect()]  # few: hosts and paths are short

    host, path = host_and_path(url)
    best = F.lit(None).cast("struct<length:int,host_length:int,rule:string,block:boolean>")
    df = pages.withColumn("url_rule", F.struct(host.alias("host"), path.alias("path"), best.alias("best")))
    keys = F.array_compact(F.array(*[
        F.when((_labels(out["host"]) >= n) & (F.length(out["path"]) >= chars), F.struct(
            F.substring_index(out["host"], ".", -n).alias("host"), F.left(out["path"], F.lit(chars)).alias("path")))
        for n, chars in shapes])) if shapes else F.array().cast("array<struct<host:string,path:string>>")
    hashes = _hashes(F.transform(keys, lambda k: F.concat(k["host"], k["path"])))
    universe = df.select(F.explode(F.arrays_zip(hashes[0].alias("a"), hashes[1].alias("b"))).alias("k")).select("k.a", "k.b")
    n_pages, parts = pages.count(), max(1, math.ceil(listed.count() / rules_at_once))
    for i in range(parts):
        part = listed.where(F.pmod("a", F.lit(parts)) == i)
        known = _asked(cascade(part.select("a", "b"), universe, n_pages * len(shapes)))(*hashes)
        blocked = _asked(cascade(part.where("block").select("a", "b"), part.select("a", "b"), rules_at_once))(*hashes)
        found = F.filter(F.arrays_zip(keys.alias("key"), known.alias("known"), blocked.alias("block")), lambda x: x["known"])
        best = F.array_max(F.transform(found, lambda x: F.struct(
            (F.length(x["key"]["host"]) + F.length(x["key"]["path"])).alias("length"), F.length(x["key"]["host"]).alias("host_length"),
            F.concat(x["key"]["host"], x["key"]["path"]).alias("rule"), x["block"].alias("block"))))
        df = df.withColumn("url_rule", F.struct(out["host"].alias("host"), out["path"].alias("path"),
                                                F.greatest(out["best"], best).alias("best")))
        if i + 1 < parts:  # the next cascade takes the place of this one in memory
            df = df.checkpoint()
    return df.withColumn("url_rule", F.struct(
        out["host"].alias("host"), out["path"].alias("path"), out["best"]["rule"].alias("rule"),
        F.when(out["best"]["block"], "block").otherwise("allow").alias("verdict")))
