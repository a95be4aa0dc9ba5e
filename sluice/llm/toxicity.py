"""Toxic passages as maximum-scoring segments of a text.

Words are read by their first letters (stems), so that inflected forms share evidence. From
labelled documents each stem gets the log-odds of appearing in toxic rather than clean text, with a
Dirichlet prior proportional to its overall frequency. In a text, stems that clearly speak for
toxicity score their log-odds, all others the small negative log-odds of ordinary words. One
linear pass (Ruzzo and Tompa's) finds every maximal segment. By extreme-value statistics, a
segment that scores S arises by chance in n clean words with an expected number of n exp(-S); the
segments expected less than once are the text's toxic passages, and together they give the p-value
of the text. The score sets this p-value against the one that best parts the labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .workers import prepare

WORD = re.compile(r"[^\W\d_]+")
STEMS = (5, 4)  # letters of a stem; the longer one is asked first
#: Labelled documents used for learning, at most (chosen by a hash of their text), and stems kept.
TRAINING_ROWS, MAX_STEMS = 20_000, 20_000
#: Weight of the prior for each occurrence, and the least standard errors of a telling stem.
PRIOR, LEAST_Z = 0.02, 2.0
#: Shorter texts are judged as if they had so many words.
SHORT = 50
OUT = "score double, passages array<struct<start:int,end:int,score:double>>"


def stems(word: str) -> set[str]:
    return {word[:n] for n in STEMS}


@dataclass
class Model:
    """Log-odds of telling stems, log-odds of any other word, and the evidence that scores 0.5."""

    odds: dict[str, float]
    other: float = -0.01
    middle: float = 3.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {"odds": self.odds, "other": self.other, "middle": self.middle, "known": {}}

    def word(self, w: str) -> float:
        if len(self.known) > 150_000:
            self.known.clear()
        s = next((self.odds[w[:n]] for n in STEMS if w[:n] in self.odds), self.other)
        self.known[w] = s
        return s

    def segments(self, words: list[str]) -> list[tuple[int, int, float]]:
        """Every maximal scoring segment as (first word, word after the last, score)."""
        get, word = self.known.get, self.word
        scores = np.array([s if (s := get(w)) is not None else word(w) for w in words])
        found: list[tuple[int, int, float, float]] = []  # first, end, sum before it, sum after it
        lower: list[int] = []  # for each, the last earlier one with a smaller sum before it; those between are never asked again
        at = np.flatnonzero(scores > 0)
        if not len(at):
            return []
        sums = np.append(0.0, np.cumsum(scores))
        for i in at.tolist():
            first, end, low, high = i, i + 1, float(sums[i]), float(sums[i + 1])
            j = len(found) - 1
            while True:
                while j >= 0 and found[j][2] >= low:
                    j = lower[j]
                if j < 0 or found[j][3] >= high:
                    break
                first, low = found[j][0], found[j][2]  # the segments from j on are one with this
                del found[j:]
                j = lower[j]
                del lower[len(found):]
            found.append((first, end, low, high))
            lower.append(j)
        return [(a, b, high - low) for a, b, low, high in found]

    def judge(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The evidence of a text (minus the logarithm of its p-value, at heart) and its passages
        as (first character, character after the last, score)."""
        text = text or ""
        low = text.lower()
        words = WORD.findall(low)
        chance = math.log(max(len(words), SHORT))
        segments = self.segments(words)
        telling = [s for s in segments if s[2] > chance]
        if not telling:
            return max((s[2] for s in segments), default=0.0) - chance, []
        spans = [m.span() for m in WORD.finditer(low)] if len(low) == len(text) else [m.span() for m in WORD.finditer(text)]
        last = len(spans) - 1
        return (sum(s[2] - chance for s in telling),
                [(spans[min(a, last)][0], spans[min(b - 1, last)][1], s) for a, b, s in telling])

    def score(self, evidence: float) -> float:
        """p0 / (p0 + p) for the p-value of the evidence and that of the middle."""
        p, p0 = (-math.expm1(-math.exp(-max(min(e, 700.0), -700.0))) for e in (evidence, self.middle))
        return p0 / (p0 + p)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        seen = {0: Counter(), 1: Counter()}
        for text, toxic in zip(rows["text"], rows["toxic"]):
            seen[toxic].update(set().union(*map(stems, set(WORD.findall(text.lower())))) if text else ())
        every = list(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"stem": every, "clean": [seen[0][s] for s in every], "toxic": [seen[1][s] for s in every]})


def fit(labelled: DataFrame) -> Model:
    """Learns from ``text`` and ``toxic`` (0 or 1; rows with another label are left out). A text
    counts once however many copies it has. Without toxic and clean rows, nothing is toxic."""
    prepare(labelled)
    rows = labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull()).select(
        "text", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("text").alias("h"))
    n = rows.count()
    if n > TRAINING_ROWS:  # an even choice by hash, the same at every run
        rows = rows.where(F.pmod("h", F.lit(1 << 30)) < int((1 << 30) * TRAINING_ROWS / n))
    rows = rows.groupBy("h").agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).drop("h").persist()
    try:
        counts = rows.mapInPandas(_count, "stem string, clean long, toxic long").groupBy("stem").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        total = counts.agg(F.sum("clean"), F.sum("toxic")).first()
        if not total[0] or not total[1]:
            return Model({}, -0.01, 3.0)
        c, t = float(total[0]), float(total[1])
        size = PRIOR * (c + t)
        prior = (F.col("clean") + F.col("toxic")) * F.lit(PRIOR)
        yt, yc = F.col("toxic") + prior, F.col("clean") + prior
        odds = F.log(yt / (F.lit(t + size) - yt)) - F.log(yc / (F.lit(c + size) - yc))
        telling = counts.withColumn("odds", odds).withColumn("z", F.col("odds") / F.sqrt(1 / yt + 1 / yc)).where(
            (F.col("z") >= LEAST_Z) & (F.col("toxic") >= 2)).orderBy(F.desc("z"), "stem").limit(MAX_STEMS).collect()
        model = Model({r["stem"]: r["odds"] for r in telling})
        model.other = _other(rows, model)
        model.middle = _middle(rows, model)
        return model
    finally:
        rows.unpersist()


def _other(rows: DataFrame, model: Model) -> float:
    """Log-odds of a word without a telling stem, from the share of such words in either class."""
    @F.pandas_udf("words long, telling long")
    def tally(texts: pd.Series) -> pd.DataFrame:
        words = [WORD.findall(t.lower()) for t in texts]
        return pd.DataFrame({"words": map(len, words), "telling": [sum(model.word(w) > 0 for w in ws) for ws in words]})

    share = {r[0]: (r[2] + 1) / (r[1] + 2) for r in rows.select("toxic", tally("text").alias("n")).groupBy(
        "toxic").agg(F.sum("n.words"), F.sum("n.telling")).collect()}
    return min(math.log((1 - share[1]) / (1 - share[0])), -0.001)


def _middle(rows: DataFrame, model: Model) -> float:
    """The evidence that parts toxic from clean training rows with the fewest errors, in steps of
    half a unit; of several the middle one."""
    @F.pandas_udf("int")
    def step(texts: pd.Series) -> pd.Series:
        return pd.Series([int(max(-100, min(100, round(2 * model.judge(t)[0])))) for t in texts])

    seen = {(r[0], r[1]): r[2] for r in rows.select(step("text").alias("s"), "toxic").groupBy("s", "toxic").count().collect()}
    errors = [(sum(n for (s, y), n in seen.items() if (s >= cut) != (y == 1)), cut) for cut in range(-100, 102)]
    best = [cut for e, cut in errors if e == min(errors)[0]]
    return best[len(best) // 2] / 2 - 0.25


def score(docs: DataFrame, model: Model, text: str | Column = "text") -> DataFrame:
    """``docs`` with ``toxicity``: a struct of ``score`` (0 to 1, toxic from 0.5) and ``passages``
    (start and end in characters, and score). Texts that are NULL or have no words have no
    passages and a low score."""
    prepare(docs)

    @F.pandas_udf(OUT)
    def run(texts: pd.Series) -> pd.DataFrame:
        judged = [model.judge(t) for t in texts]
        return pd.DataFrame({
            "score": [model.score(e) for e, _ in judged],
            "passages": [[{"start": a, "end": b, "score": s} for a, b, s in p] for _, p in judged]})

    return docs.withColumn("toxicity", run(text))
