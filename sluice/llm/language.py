"""The language of a text: first its family, then the language within the family.

A text becomes the square roots of the shares of its hashed letter pairs and triples. A logistic
model names the family; inside a family, linear support vector machines that each part two
languages vote, so that closely related languages are told apart by what differs between just them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .workers import prepare

#: Families of languages by ISO 639-1 code; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv", "celtic": "br cy ga gd", "uralic": "et fi hu", "turkic": "az kk ky tk tr tt uz",
    "indic": "bn gu hi mr ne pa si ur", "iranian": "fa ku ps tg", "semitic": "am ar he mt", "dravidian": "kn ml ta te",
    "malayic": "id jv ms su tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNKNOWN = "und"
#: Size of the hashed vector, and documents of a language used for learning, at most.
SIZE, ROWS_PER_LANGUAGE = 2048, 600

# Bytes outside a-z and non-ASCII letters' bytes count as one space.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def vector(text: str | None) -> np.ndarray | None:
    """The unit vector of a text; None if it has no letters."""
    low = (text or "").lower()
    if not any(c.isalpha() for c in low):
        return None
    b = np.frombuffer(b" " + low.encode("utf-8").translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    b = b[np.append(True, (b[1:] != 32) | (b[:-1] != 32))]
    pairs = b[:-1] * np.uint32(257) + b[1:]
    triples = pairs[:-1] * np.uint32(263) + b[2:] + np.uint32(1 << 26)
    counts = np.zeros(SIZE)
    for h in (pairs, triples):
        counts += np.bincount((h * np.uint32(2654435761)) >> np.uint32(21), minlength=SIZE)
    return np.sqrt(counts / counts.sum())


@dataclass
class Model:
    """Families with their languages, one row of weights and a bias for each family, and the
    separating plane of each pair of languages of one family (positive side: the first)."""

    families: list[list[str]]
    weights: np.ndarray
    bias: np.ndarray
    planes: dict[tuple[str, str], tuple[np.ndarray, float]]

    def predict(self, text: str | None) -> tuple[str, float]:
        x = vector(text)
        if x is None or not self.families:
            return UNKNOWN, 0.0
        logits = self.weights @ x + self.bias
        p = np.exp(logits - logits.max())
        f = int(np.argmax(p))
        sure, languages = float(p[f] / p.sum()), self.families[f]
        votes = dict.fromkeys(languages, 0.0)
        for a, b in combinations(languages, 2):
            w, c = self.planes[a, b]
            share = 1 / (1 + np.exp(-4 * float(np.clip(w @ x + c, -50, 50))))
            votes[a] += share
            votes[b] += 1 - share
        best = max(languages, key=lambda k: (votes[k], k))
        return best, float(np.clip(sure * (votes[best] / (len(languages) - 1) if len(languages) > 1 else 1), 0, 1))


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Learns from the documents that name their language; at most ``ROWS_PER_LANGUAGE`` of each,
    chosen by a hash of the text. The number of languages, not of documents, bounds the model."""
    prepare(docs)
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.pmod(F.xxhash64(text), F.lit(1 << 30)).alias("h"))
    counts = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for code, n in counts.items():
        chosen |= (F.col("lang") == code) & (F.col("h") < int((1 << 30) * min(1, ROWS_PER_LANGUAGE / n)))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([vector(t) for t in texts], dtype=object)

    known = rows.where(chosen).select("lang", features("text").alias("x")).where("x is not null").select(
        "lang", array_to_vector("x").alias("features")).repartition(4).persist()
    try:
        languages = sorted(r[0] for r in known.select("lang").distinct().collect())
        groups: dict[str, list[str]] = {}
        for code in languages:
            groups.setdefault(FAMILY_OF.get(code.lower()[:2], code), []).append(code)
        families = list(groups.values())
        weights, bias = np.zeros((len(families), SIZE)), np.zeros(len(families))
        if len(families) > 1:
            label = F.coalesce(*[F.when(F.col("lang").isin(f), float(i)) for i, f in enumerate(families)])
            m = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=20, standardization=False).fit(
                known.withColumn("label", label))
            weights, bias = m.coefficientMatrix.toArray(), m.interceptVector.toArray()
        planes = {}
        for f in families:
            for a, b in combinations(f, 2):
                pair = known.where(F.col("lang").isin(a, b)).withColumn("label", (F.col("lang") == a).cast("double"))
                m = LinearSVC(regParam=1e-4, maxIter=20, standardization=False).fit(pair)
                planes[a, b] = m.coefficients.toArray(), float(m.intercept)
        return Model(families, weights, bias, planes)
    finally:
        known.unpersist()


def predict(docs: DataFrame, model: Model, text: str | Column = "text") -> DataFrame:
    """``docs`` with ``language``: a struct of ``lang`` and ``score`` (0 to 1). Texts that are NULL
    or have no letters are ``und`` with score 0."""
    prepare(docs)

    @F.pandas_udf("lang string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return docs.withColumn("language", run(text))
