"""Very long words and texts and very large groups: right results, in time that grows with their length."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import bpe, jobs, mixing, secret_scan, simhash

SCHEMA = "doc_id long, text string, source string"


def seconds(run):
    start = time.perf_counter()
    run()
    return time.perf_counter() - start


def test_one_long_word_has_the_tokens_of_the_tokenizers_library():
    from tokenizers import Tokenizer
    path, r = jobs.vocabulary_path(), random.Random(1)
    known = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        v = bpe.Vocabulary(f.read())
    ids = lambda text: np.frombuffer(v.encode([text])[0], np.int32).tolist()
    for letters in ("a", "ab", "etaoinshr", "abcdefghijklmnopqrstuvwxyz", "-=*", "éüñ中文"):
        for n in (2, 3, 7, 50, 5000):
            word = "".join(r.choices(letters, k=n))
            assert ids(word) == known.encode(word, add_special_tokens=False).ids
    short, long = ("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=n)).encode() for n in (50_000, 200_000))
    assert seconds(lambda: v.merge([long])) < 10 * seconds(lambda: v.merge([short])) + 1


def test_thousands_of_secrets_in_one_text(spark):
    # Made-up keys for this test.
    r = random.Random(2)

    def text(n):
        return " é😀 ".join("".join(r.choices("0123456789abcdef", k=r.randint(24, 40))) + " some words" * (i % 3) for i in range(n))

    def scan(t):
        rows = spark.createDataFrame([(1, t, "a")], SCHEMA)
        return secret_scan.redact(secret_scan.find(rows)).select("secrets", "text").first()

    short, long = text(5_000), text(20_000)
    found = scan(long)
    assert len(found.secrets) == 20_000
    assert all(len(long[s.start:s.end]) >= 24 and " " not in long[s.start:s.end] for s in found.secrets)
    assert found.text == " é😀 ".join("[hex]" + " some words" * (i % 3) for i in range(20_000))
    assert seconds(lambda: scan(long)) < 10 * seconds(lambda: scan(short)) + 2


def test_overlapping_secrets_are_replaced_once(spark):
    # Made-up credentials for this test.
    key = "0af3" * 8
    rows = [(1, f"x token={key} y", "a"), (2, f"{key}", "a"), (3, "a" * 5000 + f" password: {key}{key}. " + "z" * 9000, "a")]
    got = {r.doc_id: r.text for r in secret_scan.redact(secret_scan.find(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got == {1: "x [assign] y", 2: "[hex]", 3: "[hex] [assign] " + "z" * 9000}


def test_a_long_document_is_cut_into_all_its_blocks(spark):
    long = " ".join(f"w{i}" for i in range(300_000))
    rows = [(1, long, "a"), (2, "one two", "a"), (3, None, "a")]
    parts = mixing.mix(spark.createDataFrame(rows, SCHEMA), F.lit(1), 1.0, 2.0)
    got = parts.where("doc_id = 1").orderBy("first_word").select("first_word", "taken", "part").collect()
    assert "".join(r.part for r in got) == long and len(got) > 290
    assert sum(r.taken for r in got) == 300_000


def test_crowded_anchors_are_dealt_out_again(spark):
    r = np.random.default_rng(5)
    bits = r.choice(64, 14, replace=False)
    prints = {int(sum(1 << int(b) for b in bits[r.random(14) < 0.5])) for _ in range(600)}
    prints |= {int(x) for x in r.integers(0, 2**63, 50)} | {2**64 - 1, 2**64 - 2}
    rows = [(i, int(np.uint64(p).view(np.int64))) for i, p in enumerate(sorted(prints))]
    df = spark.createDataFrame(rows, "doc_id long, fingerprint long").repartition(3).checkpoint()

    def classes(links):
        group = {p: p for _, p in rows}

        def root(p):
            while group[p] != p:
                p = group[p]
            return p

        for a, b in links:
            assert (a ^ b).bit_count() <= 2 or (np.int64(a ^ b).view(np.uint64)).item().bit_count() <= 2
            group[root(a)] = root(b)
        return {frozenset(q for _, q in rows if root(q) == root(p)) for _, p in rows}

    near = [(a, b) for _, a in rows for _, b in rows if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    for crowd in (5, simhash.CROWD):
        assert classes([tuple(x) for x in simhash.near_links(df, 2, crowd).collect()]) == classes(near)


def test_one_of_each_class_stays_whatever_the_columns_are_called(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(4, text, "x", 1, 2), (2, text, "y", 3, 4), (2, text, "y", 3, 4), (3, "other words here", "z", 5, 6), (None, text, "n", 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string, component_id long, fingerprint long")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[1], rows[3]]
