"""What each quality filter really does when five of them run one after another.

How many documents a filter removes depends on what ran before it. Instead of running all 120 orders, each
document is judged by every filter once. For each part of the corpus this gives a contingency tensor:
the number of documents for each combination of passed and failed filters, with one axis for each filter.
Every question about any order is then a contraction of that tensor, which takes, along each axis, the
documents that pass, those that fail, or all.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workers import prepare

#: The filters, one letter each: A too few words, B mostly repeated words, C many capitals, D odd symbols, E a copy.
FILTERS = "ABCDE"
#: The limits of A in words, of B and C in hundredths.
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 2
SYMBOLS, CAPITALS = re.compile(rb"[#$%&*|]"), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What is counted: all documents, those labelled good, those labelled toxic.
MEASURES = ("n", "good", "toxic")
PASS, FAIL, ALL = (np.array(x, np.int64) for x in ([1, 0], [0, 1], [1, 1]))
OUT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
       "good_lost long, toxic_lost long, shapley long")


def own_failures(text: str | None) -> int:
    """Which of the filters A to D the text fails, as binary digits (A the first of four)."""
    data = (text or "").encode("utf-8")
    words = data.split()  # of bytes: only ASCII white space cuts
    capitals = len(data) - len(data.translate(None, CAPITALS))
    tests = (len(words) < LEAST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT * len(words),
             100 * capitals > MOST_CAPITALS * len(text or ""), SYMBOLS.search(data) is not None)
    return sum(failed << 3 - i for i, failed in enumerate(tests))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part`` (the source; '' without one), ``failed`` (the failed filters as five binary digits), ``good`` and
    ``toxic`` of every document. A document is a copy if one with a smaller ``doc_id`` has the same text;
    one without an id is never a copy. NULL texts are empty. Only a digest of each text travels."""
    prepare(docs)

    @F.pandas_udf("struct<failed:int,digest:binary>")
    def read(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"failed": [own_failures(t) for t in texts],
                             "digest": [hashlib.blake2b((t or "").encode("utf-8"), digest_size=20).digest() for t in texts]})

    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), read("text").alias("read")).select(
        "doc_id", "part", "read.*").join(marks, "doc_id", "left").checkpoint()
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(firsts, ["digest", "doc_id"], "left").select(
        "part", (F.col("failed") * 2 + copy.cast("int")).alias("failed"), "good", "toxic")


def audit(documents: DataFrame) -> DataFrame:
    """For every part, every order of the filters and every step, the documents that are ``kept`` after it,
    ``removed`` by it, that fail its filter but were removed before (``redundant``) or fail no other
    (``unique_fails``), the good and toxic ones among the removed, and what its filter removes over
    all orders (``shapley``). ``documents`` is the result of ``judged``."""
    cells = documents.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    tensors = cells.groupBy("part").agg(F.collect_list(F.struct("failed", *MEASURES)).alias("cells"))  # 32 at most
    return tensors.mapInPandas(_contract, OUT)


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    axes = range(2, 2 + len(FILTERS))
    for batch in batches:
        tensor = np.zeros((len(batch), len(MEASURES), 2 ** len(FILTERS)), np.int64)
        for i, cells in enumerate(batch["cells"]):
            for c in cells:
                tensor[i, :, c["failed"]] = [c[m] for m in MEASURES]
        tensor = tensor.reshape(len(batch), len(MEASURES), *[2] * len(FILTERS))

        @cache
        def count(passed: frozenset, failed: str = "") -> np.ndarray:
            """Documents of each part that pass and fail these filters, whatever the others say."""
            along = (x for a, f in zip(axes, FILTERS) for x in (PASS if f in passed else FAIL if f in failed else ALL, [a]))
            return np.einsum(tensor, [0, 1, *axes], *along, [0, 1])

        steps = [(order, i, order[i], frozenset(order[:i])) for order in map("".join, permutations(FILTERS))
                 for i in range(len(FILTERS))]
        shapley = {f: sum(count(before, f)[:, 0] for _, _, g, before in steps if g == f) for f in FILTERS}
        for order, i, f, before in steps:
            removed = count(before, f)
            yield pd.DataFrame({
                "part": batch["part"], "filter_order": order, "step": i + 1, "kept": count(before | {f})[:, 0],
                "removed": removed[:, 0], "redundant": (count(frozenset(), f) - removed)[:, 0],
                "unique_fails": count(frozenset(FILTERS) - {f}, f)[:, 0],
                "good_lost": removed[:, 1], "toxic_lost": removed[:, 2], "shapley": shapley[f]})
