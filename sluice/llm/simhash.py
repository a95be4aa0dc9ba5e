"""Near-duplicate documents by SimHash fingerprints and anchor points of a covering code.

A document's 64-bit fingerprint holds the majority of every bit over the hashes of its word
shingles, so documents that share most shingles differ in few bits. Two documents are linked when
their fingerprints differ in at most ``MAX_BITS`` bits, and linked documents form classes.

Finding the links needs no all-pairs comparison. The 64 bits are cut into six blocks, and six
choices of three blocks are such that four differing bits always leave one choice with at most
one of them (the blocks left out form a Turan system: any four blocks contain one of its
triples). On each choice, the words of a Hamming code (plus the bits beyond its length) are the
anchors: every value lies within one bit of exactly one anchor, its home. A fingerprint goes to
its home and to every anchor that is the home of a value one bit away, all of them within the
covering radius plus the threshold. Two fingerprints within the threshold therefore meet at the
home of either, and only fingerprints at the same anchor are compared.

Fingerprints at one anchor that are already connected are not linked again, so the links written
stay close to the number of fingerprints even where thousands of near copies meet. Where more than
``CROWD`` fingerprints meet at an anchor, they are dealt out once more: of the eight bytes of two
fingerprints within the threshold at least four agree, so the two meet at one of the 70 choices of
four bytes, together with far fewer others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.components import connected_components
from .workers import prepare

#: Words of a shingle, seed of its hash, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS, SEED, MAX_BITS = 4, 42, 4

# Six blocks as (first bit, width), and the choices of three of them.
BLOCKS = ((0, 11), (11, 10), (21, 11), (32, 10), (42, 11), (53, 11))
CHOICES = ((3, 4, 5), (2, 4, 5), (5, 0, 1), (4, 0, 1), (1, 2, 3), (0, 2, 3))
CROWD = 20_000  # fingerprints that are compared with one another at one anchor
CODE_BITS = 31  # length of the Hamming code; its parity checks are the binary digits of 1..31


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned number; 0 for a text without words."""
    words = (text or "").encode("utf-8").lower().split()  # bytes: only A-Z change, only ASCII space cuts
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])],
                      dtype=">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 15):
        part = hashes[i:i + (1 << 15)]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint`` (the 64 bits as a signed bigint). NULL and empty texts, and
    texts of white space only, have fingerprint 0."""
    prepare(docs)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", prints(text))


def _parity(x: np.ndarray) -> np.ndarray:
    return (np.bitwise_count(x) & 1).astype(np.uint64)


def anchors(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(keys, positions of the fingerprints sent there, whether the keys are their homes)."""
    one, every = np.uint64(1), np.arange(len(prints))
    checks = [np.uint64(sum(1 << (j - 1) for j in range(1, CODE_BITS + 1) if j >> k & 1)) for k in range(5)]
    for c, choice in enumerate(CHOICES):
        value, width = np.zeros(len(prints), np.uint64), 0
        for b in choice:
            first, bits = BLOCKS[b]
            value |= (prints >> np.uint64(first) & np.uint64((1 << bits) - 1)) << np.uint64(width)
            width += bits
        syndrome = sum((_parity(value & m) << np.uint64(k) for k, m in enumerate(checks)), np.uint64(0))
        bit = lambda j: np.where(j > 0, one << (np.maximum(j, one) - one), np.uint64(0))
        home = value ^ bit(syndrome)
        key = lambda a: (a | np.uint64(c << 40)).view(np.int64)
        yield key(home), every, True
        for free in range(CODE_BITS, width):
            yield key(home ^ np.uint64(1 << free)), every, False
        for j in range(1, CODE_BITS + 1):  # homes of the values one bit away: two bits off, each pair once
            other = syndrome ^ np.uint64(j)
            at = np.flatnonzero(other > j)
            yield key(value[at] ^ bit(np.uint64(j)) ^ bit(other[at])), at, False


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for keys, at, home in anchors(prints.view(np.uint64)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(prints[at]), pa.array(np.full(len(at), home))], ["anchor", "fingerprint", "home"])


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i]; a label is the smallest member's number."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        to = np.arange(len(labels))
        np.minimum.at(to, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (to != to[to]).any():
            to = to[to]
        labels = to[labels]


def links_at_anchors(keys: np.ndarray, prints: np.ndarray, home: np.ndarray,
                     max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``max_bits`` at the same anchor; ``keys`` are sorted.

    Row i is compared with row i+1 of all anchors at once, then with row i+2, and so on, while
    rows remain whose anchor reaches that far.
    """
    prints = prints.view(np.uint64)
    ends = np.searchsorted(keys, keys, side="right")
    at, labels, out = np.arange(len(keys)), np.arange(len(keys)), []
    lag = 1
    while len(at := at[at + lag < ends[at]]):
        a, b = at, at + lag
        near = (home[a] | home[b]) & (labels[a] != labels[b])
        a, b = a[near], b[near]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        a, b = a[near], b[near]
        if len(a):
            out.append((a, b))
            labels = _merge(labels, a, b)
        lag += 1
    if not out:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = (np.concatenate(x) for x in zip(*out))
    return prints[a].view(np.int64), prints[b].view(np.int64)


def _compare(max_bits: int, crowd: int | None):
    """Compares the fingerprints of each anchor. With ``crowd``, those of an anchor with more than that many
    are passed on, as rows without a ``dst``, and never lie in memory together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # rows of the last anchor seen, which the next batch may continue
        crowded = None  # the last anchor seen, if its rows are passed on

        def out(src, dst=None):
            return pa.RecordBatch.from_arrays(
                [pa.array(src), pa.nulls(len(src), pa.int64()) if dst is None else pa.array(dst)], ["src", "dst"])

        for batch in batches:
            rows = tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if len(rows[0]) and rows[0][0] == crowded:
                more = np.searchsorted(rows[0], crowded, side="right")
                yield out(rows[1][:more])
                rows = tuple(x[more:] for x in rows)
            if not len(rows[0]):
                continue
            crowded = None
            rows = tuple(np.concatenate(x) for x in zip(*held, rows))
            if crowd is not None:
                starts = np.flatnonzero(np.append(True, rows[0][1:] != rows[0][:-1]))
                sizes = np.diff(np.append(starts, len(rows[0])))
                if sizes[-1] > crowd:
                    crowded = rows[0][-1]
                large = np.repeat(sizes > crowd, sizes)
                if large.any():
                    yield out(rows[1][large])
                    rows = tuple(x[~large] for x in rows)
            last = len(rows[0]) if crowded is not None else np.searchsorted(rows[0], rows[0][-1])
            if last:
                yield out(*links_at_anchors(*(x[:last] for x in rows), max_bits))
            held = [tuple(x[last:].copy() for x in rows)] if last < len(rows[0]) else []
        if held:
            yield out(*links_at_anchors(*held[0], max_bits))
    return run


def _deal_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sends every fingerprint to each choice of four of its bytes."""
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for c, choice in enumerate(combinations(range(8), 4)):
            value = sum((prints.view(np.uint64) >> np.uint64(8 * b) & np.uint64(255)) << np.uint64(8 * i) for i, b in enumerate(choice))
            keys = (value | np.uint64(c << 40)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(prints), pa.array(np.full(len(prints), True))], ["anchor", "fingerprint", "home"])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """(src, dst): links that connect all distinct fingerprints within ``max_bits`` (at most 4)."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover up to {MAX_BITS} differing bits")
    prepare(prints)

    def compared(sent: DataFrame, crowd: int | None) -> DataFrame:
        met = sent.repartition("anchor").sortWithinPartitions("anchor")
        return met.mapInArrow(_compare(max_bits, crowd), "src long, dst long").distinct()

    schema = "anchor long, fingerprint long, home boolean"
    links = compared(prints.select("fingerprint").distinct().mapInArrow(_send, schema), crowd).checkpoint()
    crowded = links.where("dst is null").select("src")
    if crowded.isEmpty():
        return links
    return links.where("dst is not null").unionByName(compared(crowded.mapInArrow(_deal_out, schema), None))


def near_duplicate_classes(prints: DataFrame, max_bits: int = MAX_BITS, id_col: str = "doc_id") -> DataFrame:
    """One row per distinct fingerprint: ``fingerprint``, ``root`` (the class, named by one of its
    fingerprints) and ``component_id`` (the smallest id in the class; NULL if it has none).

    ``prints`` holds the id and the fingerprint of every document and is read several times, so
    it should be stored or checkpointed.
    """
    least = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    roots = connected_components(near_links(prints, max_bits))
    named = least.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least")
    ids = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return named.drop("least").join(ids, "root").select("fingerprint", "root", "component_id")


def keep_one_of_each(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without near duplicates: of each class the row with the smallest ``doc_id`` stays
    (ids that are NULL come last; rows that share the smallest id leave one)."""
    # The documents to keep are found by ids and hashes alone; the texts then travel once, to be matched with them.
    key = F.xxhash64("doc_id", "text")
    prints = with_fingerprints(docs.select("doc_id", "text"), shingle_words=shingle_words).select(
        "doc_id", "fingerprint", key.alias("_document")).checkpoint()
    classes = near_duplicate_classes(prints, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_document"))
    least = prints.groupBy("fingerprint").agg(first.alias("_first"))
    kept = least.join(classes, "fingerprint").groupBy("root").agg(F.min("_first").alias("_first")).select(
        F.col("_first._document").alias("_document"))
    row = F.struct(*[F.col(c) for c in docs.columns])
    return docs.select(key.alias("_document"), row.alias("_row")).join(kept, "_document").groupBy("_document").agg(
        F.first("_row").alias("_row")).select("_row.*")
