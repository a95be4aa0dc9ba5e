"""Byte-pair encoding and decoding with a published vocabulary, in batches of words.

Texts are cut by the vocabulary's split pattern. The distinct words of a batch that are not known
yet lie in one flat array of symbols; each round looks up every neighbouring pair by binary search
in the sorted merge table and merges those whose turn cannot be changed by any other merge, until no
pair of any word can be merged. These are each word's pairs of lowest rank, and all pairs that rank
below both neighbours and below whatever a merge in that word could make possible. So the number of
rounds depends on the merge table and hardly on the length of a word.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .workers import prepare

#: How byte-level vocabularies cut a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose ids are remembered by a Python worker before it starts afresh.
REMEMBERED = 300_000
#: Bytes of text whose words are merged together, about.
TOGETHER = 4_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that a byte-level vocabulary writes for each byte, as letter -> byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """A byte-level vocabulary: the merge table sorted by pair, and the bytes of every id."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes = [b""] * self.size
        for token, i in vocab.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode("utf-8")
        self.first = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.first[b] = vocab[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        # The lowest rank that a merge can make possible: that of any pair with its new symbol.
        ranks, lowest = np.arange(len(merges)), np.full(self.size, len(merges))
        for side in (0, 1):
            np.minimum.at(lowest, np.array([vocab[m[side]] for m in merges], np.int64), ranks)
        self.follows = np.append(np.maximum(lowest[self.merged], ranks + 1), len(merges))
        self.words = regex.compile(SPLIT)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known = {token: np.int32(i).tobytes() for token, i in self.special.items()}

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as the bytes of 32-bit numbers."""
        none = len(self.merged)
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_owner = [symbols[:0]], [owner[:0]]
        while len(symbols):
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            rank = np.where((self.pairs[at] == keys) & (owner[:-1] == owner[1:]), self.ranks[at], none)
            rank = np.append(rank, none)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            ended = np.repeat(np.minimum.reduceat(rank, starts) == none, lengths)
            done_symbols.append(symbols[ended])
            done_owner.append(owner[ended])
            # Pairs below this rank keep their ranks: no merge in the word makes a new pair below it.
            settled = rank < np.repeat(np.minimum.reduceat(self.follows[rank], starts), lengths)
            # Of overlapping occurrences ("aaa"), every second one counts, from the left.
            runs = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
            sizes = np.diff(np.append(runs, len(rank)))
            place = np.arange(len(rank)) - np.repeat(runs, sizes)
            first = np.repeat(np.append(True, rank[runs[1:]] < rank[runs[1:] - 1]), sizes)
            left = np.flatnonzero(settled & first & (place % 2 == 0) & np.append(rank[:-1] <= rank[1:], True))
            symbols[left] = self.merged[rank[left]]
            keep = ~ended
            keep[left + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
        ids = symbols[np.argsort(owner, kind="stable")].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def learn(self, words: set[str]) -> None:
        """Remembers the ids of all ``words``."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            self.known.update((token, np.int32(i).tobytes()) for token, i in self.special.items())
            new = [w for w in words if w not in self.known]
        for i in range(0, len(new), 50_000):
            part = new[i:i + 50_000]
            self.known.update(zip(part, self.merge([w.encode("utf-8") for w in part])))

    def split(self, text: str) -> list[str]:
        """The words of a text; the strings of special tokens are words of their own."""
        if not self.cut or not self.cut.search(text):
            return self.words.findall(text)
        return [w for part in self.cut.split(text) for w in ([part] if part in self.special else self.words.findall(part))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as the bytes of 32-bit numbers. The words of all texts are merged together."""
        words = [self.split(t or "") for t in texts]
        self.learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", errors="replace")


def _shared(docs: DataFrame, vocabulary: str):
    """The vocabulary file (a few MB whatever the corpus) as a broadcast value."""
    prepare(docs)
    with open(vocabulary, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast({"spec": f.read()})


def _vocabulary(shared) -> Vocabulary:
    """The parsed vocabulary, kept with the broadcast value for the later tasks of a worker."""
    if "vocabulary" not in shared.value:
        shared.value["vocabulary"] = Vocabulary(shared.value["spec"])
    return shared.value["vocabulary"]


def encode(docs: DataFrame, vocabulary: str, text: str | Column = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` (array<int>). NULL and empty texts have no tokens;
    the strings of special tokens become those tokens. ``vocabulary`` is the path of a byte-level
    BPE file in the format of the tokenizers library."""
    shared = _shared(docs, vocabulary)

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        v, out, size = _vocabulary(shared), [], max(1, len(texts) * TOGETHER // max(texts.nbytes, 1))
        for i in range(0, len(texts), size):
            out += v.encode(texts.slice(i, size).to_pylist())
        ends = np.cumsum([0, *(len(x) // 4 for x in out)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(out), np.int32)))

    return docs.withColumn(ids, run(text))


def decode(docs: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of ``ids``; bytes that are not UTF-8 become the replacement character."""
    shared = _shared(docs, vocabulary)

    @F.arrow_udf("string")
    def run(rows: pa.Array) -> pa.Array:
        v = _vocabulary(shared)
        return pa.array([v.decode(r.values.to_numpy().tolist() if r.is_valid else ()) for r in rows], pa.string())

    return docs.withColumn(text, run(ids))
