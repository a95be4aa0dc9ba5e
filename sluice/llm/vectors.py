"""Exact top-k search by inner product over a bit-sliced index.

Vector components are quantised to whole numbers. The index holds blocks of rows; in a block, slice
b of a component is a bitmap with bit b of every row. A query adds the slices, each shifted as the
digits of the query's own components say, with carry-save adders on whole bitmaps. The sum is
again bit-sliced: going down from its most significant slice, rows with a set bit stay ahead of
the others until k rows are chosen. The rows that tie at the boundary are resolved by id, and the
scores of the chosen rows are read from the slices of the sum.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .workers import prepare

#: Rows of a block and queries that travel together, at most (about); both bound a task's memory.
BLOCK_ROWS, QUERY_ROWS = 32_768, 128
SCALE = 256
#: Quantised components are held within this bound, and scores within 64 bits.
LARGEST, LEAST_SCORE, BEST_SCORE = 2**61, -2**63, 2**63 - 1
_INDEX = "block int, n int, ids binary, low array<long>, widths array<int>, maps binary"
_ONE = np.uint64(1)


def quantise(embedding: str | Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component x, as bigint."""
    bound = lambda v: F.greatest(F.least(v, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    return F.transform(embedding, lambda x: F.floor(bound(x.cast("double") * scale)).cast("long"))


def _usable(embedding: str) -> Column:
    x = F.col(embedding)
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    return x.isNotNull() & F.forall(x, finite)


def _packed(bits: np.ndarray) -> np.ndarray:
    """A bitmap of 64-bit words."""
    words = np.zeros(-(-len(bits) // 64) * 8, np.uint8)
    packed = np.packbits(bits, bitorder="little")
    words[:len(packed)] = packed
    return words.view(np.uint64)


def _set(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """The slices of one block, its rows in the order of id and components, so that a rebuilt block is the
    same. Components are stored without sign, less their smallest value. Rows without an id come last."""
    q = np.zeros((len(rows), max(map(len, rows["q"]), default=0)), np.int64)
    for i, x in enumerate(rows["q"]):
        q[i, :len(x)] = x
    ids, known = rows["id"].to_numpy(np.int64), rows["known"].to_numpy(bool)
    order = np.lexsort([*q.T[::-1], ids, ~known])
    q, low = q[order], q.min(axis=0)
    widths = [int(x).bit_length() for x in q.max(axis=0) - low]
    maps = [_packed((q[:, d] - low[d] >> b & 1).astype(np.uint8)) for d, width in enumerate(widths) for b in range(width)]
    return pd.DataFrame({"block": [rows["block"].iloc[0]], "n": [len(rows)], "ids": [ids[order][:known.sum()].tobytes()],
                         "low": [low.tolist()], "widths": [widths], "maps": [b"".join(m.tobytes() for m in maps)]})


class Slices:
    """The bitmaps of one block."""

    def __init__(self, n: int, ids: bytes, low: np.ndarray, widths: np.ndarray, maps: bytes):
        self.n, self.ids, self.low, self.widths = n, np.frombuffer(ids, np.int64), np.asarray(low, np.int64), list(widths)
        self.maps = np.frombuffer(maps, np.uint64).reshape(sum(self.widths), -(-n // 64))
        self.every = _packed(np.ones(n, np.uint8))

    def rows(self, at: np.ndarray) -> np.ndarray:
        """The components of the rows at some positions."""
        out, first = np.tile(self.low, (len(at), 1)), 0
        for d, width in enumerate(self.widths):
            bits = self.maps[first:first + width, at >> 6] >> (at & 63).astype(np.uint64) & _ONE
            out[:, d] += (bits.astype(np.int64) << np.arange(width)[:, None]).sum(axis=0)
            first += width
        return out

    def total(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of a number for every row, and what to add to it to get the row's inner product."""
        planes: dict[int, list[np.ndarray]] = defaultdict(list)
        rest = sum(int(w) * int(x) for w, x in zip(query, self.low))
        first = 0
        for weight, width in zip(query.tolist(), self.widths):
            maps, place, first = self.maps[first:first + width], 0, first + width
            while weight:  # signed digits: no two neighbours are both set
                if weight & 1:
                    digit = 2 - (weight & 3)
                    for b, bits in enumerate(maps):  # a negative digit adds the complement: -x = (1 - x) - 1
                        planes[place + b].append(bits if digit > 0 else ~bits)
                        rest -= 0 if digit > 0 else 1 << place + b
                    weight -= digit
                weight >>= 1
                place += 1
        out, place = [], 0
        while planes and place <= max(planes):
            column = planes.pop(place, [])
            while len(column) > 1:  # three bitmaps of one place make one there and a carry above
                a, b = column.pop(), column.pop()
                half = a ^ b
                if column:
                    c = column.pop()
                    column.insert(0, half ^ c)
                    planes[place + 1].append(a & b | half & c)
                else:
                    column.append(half)
                    planes[place + 1].append(a & b)
            out.append(column[0] if column else np.zeros_like(self.every))
            place += 1
        return out, rest

    def top(self, query: np.ndarray, k: int, own: int | None) -> list[tuple[int, int]]:
        """Positions and scores of the k best rows, without the row at position ``own``."""
        open_ = self.every.copy()
        if own is not None:
            open_[own >> 6] &= ~(_ONE << np.uint64(own & 63))
        sure = np.zeros_like(open_)
        n_sure, k = 0, min(k, self.n - (own is not None))
        slices, rest = self.total(query)
        for bits in reversed(slices):
            ahead = open_ & bits
            n = int(np.bitwise_count(ahead).sum())
            if n_sure + n > k:
                open_ = ahead
            else:
                sure |= ahead
                n_sure += n
                open_ = open_ & ~bits
            if n_sure == k:
                break
        chosen = _set(sure)
        if n_sure < k:  # all that is left has the same score; rows lie in the order of their ids
            chosen = np.append(chosen, _set(open_)[:k - n_sure])
        score = lambda i: rest + sum((int(bits[i >> 6]) >> (i & 63) & 1) << place for place, bits in enumerate(slices))
        return [(i, min(max(score(i), LEAST_SCORE), BEST_SCORE)) for i in chosen.tolist()]


def build_index(vectors: DataFrame, embedding: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The slices of all rows in blocks, stored in the checkpoint folder. Rows whose vector is NULL or holds NULL,
    NaN or infinite components are left out; shorter vectors count as filled up with zeros."""
    prepare(vectors)
    usable = vectors.where(_usable(embedding))
    blocks = max(1, -(-usable.count() // block_rows))
    rows = usable.select(F.coalesce(F.col("vec_id").cast("long"), F.lit(0)).alias("id"), F.col("vec_id").isNotNull().alias("known"),
                         quantise(embedding).alias("q"))
    return rows.withColumn("block", F.pmod(F.xxhash64("id", "q"), F.lit(blocks)).cast("int")).groupBy(
        "block").applyInPandas(_build, _INDEX).checkpoint()


def top_k(index: DataFrame, every: int, k: int = 5) -> DataFrame:
    """For each row whose id is divisible by ``every``: its ``k`` best other rows as ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller id, rows without an id last. A repeated row
    is a query of its own and a candidate for its twin.

    The blocks stay whole and in place; what travels to each of them are the queries."""
    prepare(index)
    opened = lambda r: Slices(r.n, r.ids, r.low, r.widths, r.maps)

    def queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in batches:
            for r in blocks.itertuples():
                slices = opened(r)
                at = np.flatnonzero(slices.ids % every == 0)
                for i in range(0, len(at), QUERY_ROWS):
                    part = at[i:i + QUERY_ROWS]
                    yield pd.DataFrame({"home": [r.block], "at": [part.tolist()], "query_ids": [slices.ids[part].tolist()],
                                        "weights": [slices.rows(part).tobytes()]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            for r in pairs.itertuples():
                slices, out = opened(r), []
                weights = np.frombuffer(r.weights, np.int64).reshape(len(r.at), -1)
                for at, query_id, weight in zip(r.at, r.query_ids, weights):
                    for i, score in slices.top(weight, k, int(at) if r.home == r.block else None):
                        out.append((r.home, int(at), int(query_id), int(slices.ids[i]) if i < len(slices.ids) else None, score))
                yield pd.DataFrame(out, columns=["home", "at", "query_id", "vec_id", "score"]).astype({"vec_id": "Int64"})

    asked = index.mapInPandas(queries, "home int, at array<int>, query_ids array<long>, weights binary")
    last = index.agg(F.max("block")).first()[0] or 0
    met = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last))))
    best = met.join(index, "block").mapInPandas(search, "home int, at int, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("home", "at").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
