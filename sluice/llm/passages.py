"""Passages that repeat across documents, by content-defined chunking.

A gear rolling hash runs over the bytes of a text, and a chunk ends where the hash is smaller than
all others close by. So the cuts depend only on the bytes around them: after an insertion or at
another offset, the same passage is cut in the same places within a few words. Chunks are compared
by digest over the whole corpus; a run of adjacent chunks that other documents have too is a
repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .workers import prepare

#: A cut has the smallest hash within so many bytes on either side; chunks average twice as many.
REACH = 16
#: Words in a reported run. A repeated passage loses the chunks at its two ends, some 15 words, so
#: that passages of 50 words and more show while short common phrases do not.
LEAST_WORDS = 30
#: Fixed pseudorandom number of each byte value.
GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)

_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def cuts(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of some bytes, the last one included."""
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    h = GEAR[data]
    for shift in (1, 2, 4, 8):  # h[i] = sum of GEAR[data[i-j]] << j over the last 16 bytes
        older = h[:-shift] << np.uint32(shift)
        h = h.copy()
        h[shift:] += older
    padded = np.full(n + 2 * REACH, np.uint32(0xFFFFFFFF))
    padded[REACH:REACH + n] = h
    low, span = padded, 1  # smallest of the next `span` hashes, by doubling
    while span * 2 <= REACH:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    before, after = low[:n], low[REACH + 1:REACH + 1 + n]
    ends = np.flatnonzero((h < before) & (h < after)) + 1
    follows = np.append(data, np.uint8(0))[ends]
    ends = ends[(follows & 0xC0) != 0x80]  # not inside a character
    return ends if len(ends) and ends[-1] == n else np.append(ends, n)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        out = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            raw = (text.as_py() or "").encode("utf-8")
            data = np.frombuffer(raw, np.uint8)
            ends = cuts(data)
            if len(ends) < 2:
                if not len(ends):
                    continue
            starts = np.append(0, ends[:-1])
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            space = _SPACE[data]
            words = np.append(0, np.cumsum(~space & np.append(True, space[:-1])))
            view = memoryview(raw)
            keys = np.array([digest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64).view(np.int64)
            out.append((np.full(len(ends), doc), keys, chars[starts], chars[ends], words[ends] - words[starts]))
            if sum(len(x[0]) for x in out) > 200_000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)


def _batch(out: list[tuple]) -> pa.RecordBatch:
    doc, key, start, end, words = (np.concatenate(x) for x in zip(*out))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(key), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
         pa.array(words.astype(np.int32))], ["doc", "digest", "start", "end", "words"])


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The passages of ``least_words`` words and more that documents share, in every document that has them.

    Columns: ``doc_id``, ``start`` and ``end`` (characters), ``n_words``, ``first_doc_id`` (the
    document that keeps this text: the smallest id that has it within such a passage) and ``is_first``
    (true in that document). A passage has a row for each stretch that one document keeps, so that
    without the rows that are not first every text stays once. Documents are told apart by ``doc_id``;
    rows without an id take no part, and rows that share an id are one document, so a text repeated
    under the same id is no repeat. Documents without repeated passages have no rows.
    """
    prepare(docs)
    chunks = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), "text").mapInArrow(
        _chunks, "doc long, digest long, start int, end int, words int")
    found = chunks.join(_shared(chunks), "digest").groupBy("doc", "start", "end").agg(
        F.max("words").alias("words"), F.min("digest").alias("digest"))
    by = Window.partitionBy("doc").orderBy("start", "end")
    apart = F.coalesce(F.lag("end").over(by), F.lit(-1)) != F.col("start")
    long = found.withColumn("new", apart.cast("int")).withColumn("run", F.sum("new").over(by)).withColumn(
        "run_words", F.sum("words").over(Window.partitionBy("doc", "run"))).where(F.col("run_words") >= least_words).select(
        "doc", "start", "end", "words", "digest")
    # A short chunk can occur anywhere by chance: only documents with a long passage around it can keep it.
    kept = long.join(_shared(long), "digest")
    other = apart | (F.lag("first_doc").over(by) != F.col("first_doc"))
    return kept.withColumn("new", other.cast("int")).withColumn("part", F.sum("new").over(by)).groupBy("doc", "part").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
        F.first("first_doc").alias("first_doc_id")).select(
        F.col("doc").alias("doc_id"), "start", "end", "n_words", "first_doc_id",
        (F.col("first_doc_id") == F.col("doc")).alias("is_first"))


def _shared(chunks: DataFrame) -> DataFrame:
    """The digests that two documents or more have, with the smallest id of these."""
    return chunks.groupBy("digest").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")).where(
        "first_doc < last_doc").select("digest", "first_doc")
