"""The corpus operations against brute force, exact round trips and held-out rows, on small rows
that include NULL and empty texts, repeated rows, ties and clashing column names."""

import collections
import hashlib
import math
import os
import random
import re
import timeit

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from sluice.llm import (bpe, jobs, language, mixing, pages, passages, quality, secret_scan, simhash,
                        toxicity, vectors)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n, letters="abcdefgh"):
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n))


def documents(spark, rows):
    rows = [(i, t, lang, source, len(t or "")) for i, t, lang, source in rows]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_rows():
    long = prose(1, 400)
    near = long.replace(long.split()[200], "zz", 1)
    return [(1, long, "en", "b"), (2, near, "en", "b"), (3, None, None, None), (4, "", "en", "a"), (5, " \n\t ", "en", "a"),
            (6, "one", "en", None), (7, long, None, "b"), (7, long, None, "b"), (None, prose(2, 90), "de", "c"),
            (8, "aaaa " * 300, "de", "c"), (9, prose(3, 5000), "fr", "c"), (10, "É😀 word same\x1cword", "fr", "a")]


def test_near_duplicate_classes_equal_brute_force(spark, odd_rows):
    rows = odd_rows + [(100 + i, prose(5, 60) + " " + prose(i, 3), "en", "a") for i in range(25)]

    def brute(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = simhash.with_fingerprints(documents(spark, rows)).select("doc_id", "fingerprint").checkpoint()
    want = sorted((brute(t), i or -1) for i, t, _, _ in rows)
    assert sorted((r[1] % 2**64, r[0] or -1) for r in prints.collect()) == want
    classes = {r.fingerprint % 2**64: r.component_id for r in simhash.near_duplicate_classes(prints).collect()}
    group = {f: {f} for f, _ in want}
    for a in group:
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[a]:
                    group[x] = group[a]
    for f in group:
        ids = [i for g, i in want if g in group[f] and i != -1]
        assert classes[f] == min(ids, default=None)


def test_anchors_meet_every_close_pair():
    r = np.random.default_rng(3)
    for bits in range(5):
        a = r.integers(0, 2**63, 50, dtype=np.uint64)
        b = np.array([int(x) ^ sum(1 << int(j) for j in r.choice(64, bits, replace=False)) for x in a], np.uint64)
        both = np.concatenate([a, b])
        homes, visits = [collections.defaultdict(set) for _ in both], [set() for _ in both]
        for keys, at, home in simhash.anchors(both):
            for k, i in zip(keys.tolist(), at.tolist()):
                visits[i].add(k)
                if home:
                    homes[i][k].add(i)
        assert all(visits[i] & homes[i + 50].keys() for i in range(50))


def test_one_of_each_class_stays(spark, odd_rows):
    kept = simhash.keep_one_of_each(documents(spark, odd_rows)).collect()
    assert sum(r.text == odd_rows[0][1] for r in kept) == 1
    assert {3, 6, 8, 9} <= {r.doc_id for r in kept} and 4 not in {r.doc_id for r in kept}


def test_tokens_equal_the_tokenizers_library(spark, odd_rows):
    from tokenizers import Tokenizer
    path = jobs.vocabulary_path()
    known = Tokenizer.from_file(path)
    rows = odd_rows + [(20, "a<|endoftext|>b", "en", "a"), (21, "it's  x\r\n　 ", "en", "a")]
    got = bpe.decode(bpe.encode(documents(spark, rows), path), path).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.ids == known.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_secrets_equal_plain_search(spark):
    # Made-up credentials for this test.
    key, hexes = "AKIA" + "Z9" * 10, "0af3" * 8
    rows = [(1, f"é😀 password = hunter2hunter2 and {key}, {hexes}", "en", "a"), (2, "token: short", "en", "a"),
            (3, None, "en", "a"), (4, "Api_Key:'abc/def+1' API-key apikey=1234567 AKIA1", "en", "a"),
            (5, "secret: token: abcdefgh", "en", "a"), (5, "secret: token: abcdefgh", "en", "a"), (6, "plain words", None, None)]
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    got = secret_scan.find(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        t = r.text or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(t) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        assert [(s.start, s.number, s.end) for s in r.secrets if s.number < 3] == sorted(want)
    clean = {r.doc_id: r.text for r in secret_scan.redact(secret_scan.find(documents(spark, rows))).collect()}
    assert clean[1] == "é😀 [assign] and [access], [hex]" and clean[3] is None and clean[6] == "plain words"


def test_private_keys_go_with_their_body(spark):
    # Made-up keys for this test.
    r = random.Random(4)
    body = ["".join(r.choices("ABCxyz019+/", k=64)) for _ in range(400)] + ["Qm9keQ=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: DES-EDE3-CBC,0A1B2C\n\n"
    keys = {1: "\n".join([begin, *body, end]), 2: "\n".join([begin, headers, *body, end]), 3: " ".join([begin, *body, end]),
            4: "\\n".join([begin, *body, end]), 5: "\r\n".join([begin, *body]), 6: begin + "\n" + headers + "\n".join(body),
            7: " ".join([begin, *body[:-1]]), 8: begin}
    rows = [(i, f"before {k}\nand text after", "en", "a") for i, k in keys.items()]
    clean = secret_scan.redact(secret_scan.find(documents(spark, rows))).collect()
    assert {r.doc_id: r.text for r in clean} == {i: "before [private_key]\nand text after" for i in keys}


def test_long_tokens_in_urls_are_found():
    # Made-up token for this test.
    rule = next(r for r in secret_scan.RULES if r.kind == "login_url")
    url = f"https://{'u' * 150}:{'t0k3n' * 300}@"
    assert re.search(rule.pattern, f"clone {url}example.org/x")[0] == url


def test_trigram_queries():
    q = secret_scan.trigram_query
    assert q("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert q("(?:abcd|xyz)+q?") == [frozenset({"abc", "bcd"}), frozenset({"xyz"})]
    assert q("[0-9a-f]{24,}") == [frozenset()] and q("(?:abc)?x") == [frozenset()]


def test_mix_meets_targets_and_takes_no_document_too_often(spark, odd_rows):
    rows = odd_rows + [(200 + i, prose(i, 30 + 40 * (i % 9)), "en", "abc"[i % 3]) for i in range(90)]
    docs = documents(spark, rows).withColumnRenamed("n_chars", "size")  # a clashing name
    parts = mixing.mix(docs, jobs.alternating_weight(), 1.5, 2.0, block_words=64).toPandas()
    by_doc = parts.groupby("document").agg(taken=("taken", "sum"), size=("size", "first"))
    assert len(by_doc) == len(rows) and (by_doc.taken <= 2 * by_doc["size"]).all()
    assert sum(by_doc["size"]) == sum(len(WORD.findall(r[1] or "")) for r in rows)
    by_source = parts.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by_source.taken - by_source.target) <= 1).all()
    assert abs(by_source.target.sum() - 1.5 * by_doc["size"].sum()) < 1
    assert all(len(WORD.findall(p or "")) == n for p, n in zip(parts.part, parts.taken))
    again = mixing.mix(docs.repartition(7), jobs.alternating_weight(), 1.5, 2.0, block_words=64).toPandas()
    assert sorted(zip(parts.document, parts.first_word, parts.taken)) == sorted(zip(again.document, again.first_word, again.taken))


def test_permutation_is_one(spark):
    from pyspark.sql import functions as F
    for n in (1, 2, 37, 100):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(5))).collect()
        assert sorted(r[0] for r in got) == list(range(n))


def test_quality_counts_equal_brute_force(spark, odd_rows):
    line = "a line of text"
    rows = odd_rows + [(30, f"{line}\n{line}\n \n \nx # | y\n{line}", "en", "a"), (31, "a b a b a b c", "en", "a")]
    got = quality.judge(documents(spark, rows)).collect()
    texts = collections.defaultdict(set)
    for i, t, _, _ in rows:
        t = t or ""
        w = WORD.findall(t)
        windows = list(zip(w, w[1:], w[2:]))
        twice = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)} if len(w) < 600 else set()
        lines = [x for x in t.split("\n") if WORD.search(x)]
        texts[i].add((len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(twice)))
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) in texts[r.doc_id]
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept)
    assert all(r.kept for r in got if r.doc_id in (1, 2))


def test_a_third_of_bad_texts_does_not_raise_their_limit(spark):
    # Text with symbols strewn in, made up for this test.
    bad = lambda seed: prose(seed, 90).replace(" ", " #$%* ")
    rows = [(i, prose(i, 90), "en", "ab"[i % 2]) for i in range(140)]
    rows += [(1000 + i, bad(i), "en", "a") for i in range(30)] + [(2000 + i, bad(99), "en", "b") for i in range(90)]
    got = quality.judge(documents(spark, rows)).collect()
    assert len(got) == len(rows) and not any(r.base_failed for r in got if r.doc_id < 2000)
    assert {r.doc_id for r in got if r.kept} == set(range(140))


def test_verdicts_equal_limits_worked_out_in_python(spark):
    """Sources where symbols are rare, common in all texts, or common in bad ones only get different limits."""
    r = random.Random(8)

    def text(i, symbols):
        words = [w + "$" * (r.random() < symbols) for w in prose(i, r.randint(60, 200)).split()]
        return "".join(w + r.choice([" "] * 9 + ["\n", "\nsame\n"]) for w in words)

    rows = [(i, text(i, r.choice(chances)), lang, source) for i, (lang, source, chances) in enumerate(
        [("en", "prose", [0, 0, 0.01])] * 80 + [("en", "prices", [0.2, 0.3, 0.4])] * 80 + [("en", "mixed", [0, 0, 0.5])] * 60 +
        [("de", "prose", [0.02])] * 40 + [("de", None, [0, 0.3])] * 9)]
    got = {x.doc_id: x for x in quality.judge(documents(spark, rows)).collect()}
    groups, at = collections.defaultdict(list), lambda values, rank: sorted(values)[max(math.ceil(rank * len(values)) - 1, 0)]
    for i, _, lang, source in rows:
        if not got[i].base_failed:
            groups[lang, source].append(got[i])
            groups[lang,].append(got[i])
    limits = collections.defaultdict(dict)
    for m in quality.MEASURES:
        q = {k: [at([x[m] for x in v], rank) for rank in (0.1, 0.5, 0.9)] for k, v in groups.items()}
        usual = at([high - mid for k, (_, mid, high) in q.items() if len(k) == 2], quality.USUAL)
        own = {k: mid + quality.SPREADS * max(mid - low, usual) for k, (low, mid, _) in q.items()}
        for k in q:
            n = len(groups[k])
            limits[k][m] = (n * own[k] + quality.BORROWED * own[k[:1]]) / (n + quality.BORROWED)
    for i, _, lang, source in rows:
        x = got[i]
        allowed = dict(zip(quality.MEASURES, (5 / x.word_chars, 15 / x.n_words, 5 / x.n_lines, 1)))
        beyond = [x[m] - allowed[m] - limits[lang, source][m] for m in quality.MEASURES]
        assert min(map(abs, beyond)) < 1e-9 or x.kept == (not x.base_failed and max(beyond) <= 0)
    assert len({round(limits[k]["symbol_share"], 3) for k in limits if len(k) == 2}) >= 3
    assert any(not x.kept for x in groups["en", "mixed"]) and all(x.kept for x in groups["en", "prices"])


def test_repeated_passages_show_and_clean_documents_do_not(spark):
    shared = prose(99, 55)
    rows = [(i, f"{prose(i, 40 + i)} {shared} {prose(50 + i, 60)}", "en", "a") for i in range(8)]
    rows += [(100 + i, prose(200 + i, 300), "en", "a") for i in range(8)] + [(300, None, "en", "a"), (None, shared, "en", "a")]
    got = passages.repeated_passages(documents(spark, rows)).collect()
    assert {r.doc_id for r in got} == set(range(8))
    text = {r[0]: r[1] for r in rows}
    for r in got:  # a chunk at the edge may hold a few letters that happen to agree as well
        at = text[r.doc_id].index(shared)
        assert at - 40 < r.start and r.end < at + len(shared) + 40 and r.first_doc_id <= r.doc_id


def test_every_repeated_passage_stays_once(spark):
    one, two, three = prose(301, 80), prose(302, 80), prose(303, 80)
    own = lambda i: prose(400 + i, 50)
    chunk = one.encode()[:passages.cuts(np.frombuffer(one.encode(), np.uint8))[3]].decode()
    rows = [(1, f"{own(1)} {chunk} {own(2)}"), (10, f"{own(3)} {one} {own(4)}"), (11, f"{own(5)} {one} {own(6)}"),
            (2, f"{own(7)} {two} {own(8)}"), (3, f"{own(9)} {two} {three} {own(10)}"), (4, f"{own(11)} {three} {own(12)}")]
    got = passages.repeated_passages(documents(spark, [(i, t, "en", "a") for i, t in rows])).collect()
    left = dict(rows)
    for r in sorted(got, key=lambda r: -r.start):
        if not r.is_first:
            left[r.doc_id] = left[r.doc_id][:r.start] + left[r.doc_id][r.end:]
    for passage, keeper, others in ((one, 10, [11]), (two, 2, [3]), (three, 3, [4])):
        middle = " ".join(passage.split()[20:60])
        assert middle in left[keeper] and not any(middle in left[i] for i in others)


def test_top_k_equals_brute_force(spark):
    r = np.random.default_rng(1)
    rows = [(i, [float(x) for x in r.normal(0, 0.3, 6)]) for i in range(150)]
    rows += [(150, rows[0][1]), (0, rows[0][1]), (151, None), (152, [None] * 6), (153, [float("nan")] * 6), (154, [0.0] * 6)]
    rows += [(155, [1e7, 0, 0, 0, 0, 0]), (200, [0, -1e7, 0.5, 0, 0, 0]), (156, [0, 0, 0, 3e6, 0, 9e5]), (157, [float("inf")] * 6)]
    rows += [(None, [0, 0, 0, 0, 1e6, 0]), (None, [0, 0, 0, 0, 1e6, 0]), (158, [0, 0, 0, 0, 1e6, 0]), (250, []), (159, [0.5, 0.5])]
    rows = [(i, x and [v if v is None else float(v) for v in x]) for i, x in rows]
    v = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    usable = [(i, x) for i, x in rows if x is not None and all(v is not None and np.isfinite(v) for v in x)]
    good = [(i, [int(np.floor(float(np.float32(v)) * 256)) for v in x]) for i, x in usable]
    want = []
    for a, (i, x) in enumerate(good):
        if i is not None and i % 50 == 0:
            best = sorted((-sum(p * q for p, q in zip(x, y)), j is None, j or 0) for b, (j, y) in enumerate(good) if b != a)[:5]
            want += [(i, n + 1, None if none else j, -s) for n, (s, none, j) in enumerate(best)]
    for block_rows in (40, 1000):
        got = vectors.top_k(vectors.build_index(v, block_rows=block_rows), every=50, k=5).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_scores_beyond_64_bits_keep_their_order(spark):
    rows = [(0, [3e38, 1.0]), (1, [3e38, 0.0]), (2, [-3e38, 0.0]), (3, [1.0, 0.0])]
    got = vectors.top_k(vectors.build_index(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), every=50).collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(1, 2**63 - 1), (3, 2**63 - 1), (2, -2**63)]


def test_main_text():
    page = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><div class="cookie-notice">We use</div>
    <nav><ul><li><a href="/x">Menu</a></li></ul></nav><main><h1>Head &amp; line</h1><p>First  <b>par</b>agraph.<br>Next
    line</p><div class='ad'>Buy <div>now</div></div><p>Last &lt;b&gt;</p><section id="comments"><p>I agree</p></section></main>
    <aside>Side</aside><form><p>Mail</p></form><footer>Foot</footer></body></html>"""
    assert pages.main_text(page) == "Head & line First paragraph. Next line Last <b>"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<p></p>") == ""
    assert pages.main_text("just text < 3") == "just text < 3"


def test_main_text_goes_on_after_an_advert():
    one, two = prose(1, 80), prose(2, 60)
    for p in ("p", "div class=para"):
        tag = p.split()[0]
        page = f"""<body><div class="text"><h1>Title</h1><{p}>{one}</{tag}><{p}>{two}</{tag}><div class="ad">Buy now</div>
        <{p}>A short end.</{tag}><form>Mail</form><{p}>The last word.</{tag}></div><footer>Foot</footer></body>"""
        for x in (page, page.replace("><", ">\n\n<")):
            assert pages.main_text(x) == f"Title {one} {two} A short end. The last word."


def test_main_text_of_an_open_head_and_of_ordinary_names():
    text = prose(1, 80)
    parts = ["<h2 id=navigation>Navigation</h2>", '<p class="share-price">The share price</p>', "<button>Go <p>After</p>",
             '<section id="related-work"><p>Earlier work</p></section>', '<section id="search"><p>Search trees</p></section>']
    for part in parts:
        page = f"<html><head><title>Name</title><meta charset=utf-8><body><article><p>{text}</p>{part}</article>"
        assert pages.main_text(page) == f"{text} {re.sub('<[^>]*>', '', part)}"
    for part in ['<div class="share-buttons">Tell all</div>', '<div id="comments"><p>I agree</p></div>', "<div class='ad-slot-3'>Buy</div>",
                 '<ul class="post related-posts"><li>More</li></ul>', '<p class="comments">9</p>']:
        assert pages.main_text(f"<body><article><p>{text}</p>{part}</article>") == text


def test_a_long_page_takes_time_in_proportion():
    took = lambda n: min(timeit.repeat(lambda: pages.main_text("<article>" + "<button>x <p>some text here</p>" * n), number=1, repeat=3))
    assert took(40_000) < 4 * took(20_000)


def test_main_text_leaves_out_menus_and_notices_by_their_text():
    one, two, three = prose(1, 80), prose(2, 60), prose(3, 70)
    links = "".join(f'<li><a href="/{i}">{prose(i, 4)}</a></li>' for i in range(9))
    page = f"""<body><div class="top"><ul>{links}</ul></div><div class="msg"><p>We keep settings on your device.</p></div><div class="hd">
    <h1>Title</h1></div><div class="text"><p>{one}</p><p>See <a href="/x">this</a>.</p><ul>{links}</ul><blockquote>{two}</blockquote>
    <p>{three}</p></div><div class="more"><ul>{links}</ul></div><div class="end"><p>All rights reserved.</p></div></body>"""
    for x in (page, page.replace("><", ">\n<"), " ".join(page.split())):
        assert pages.main_text(x) == f"Title {one} See this. {two} {three}"


def test_toxicity_learns_stems(spark):
    # Made-up insults for this test.
    rows = [(i, prose(i, 80) + (f" blurgh{'ab'[i % 2]} {prose(i + 500, 30)} snarfle" if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(120)]
    train = spark.createDataFrame(rows[:80], "doc_id long, text string, toxic int")
    model = toxicity.fit(train)
    asked = [*rows[80:], (1000, None, 0), (1001, "", 0), (1002, "...", 0)]
    got = toxicity.score(spark.createDataFrame(asked, "doc_id long, text string, toxic int"), model).collect()
    assert all(0 <= r.toxicity.score <= 1 for r in got)
    assert all(r.toxicity.score < 0.5 for r in got if not (r.text or "").strip("."))
    right = sum((r.toxicity.score >= 0.5) == bool(r.toxic) for r in got)
    assert right >= 0.9 * len(got), [(r.toxic, r.toxicity) for r in got]
    assert any("snarfle" in r.text[p.start:p.end] for r in got if r.toxic for p in r.toxicity.passages)
    assert toxicity.fit(train.limit(0)).judge("x")[1] == []


def test_segments_equal_their_definition_and_take_time_in_proportion():
    """Maximal segments: the best stretch of words, and again what is best on each side of it."""
    model = toxicity.Model({"aaaa": 1.0, "bbbb": 2.5}, other=-0.75)

    def best(scores, first):
        ends = [(sum(scores[i:j]), -i, -j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        if not ends or max(ends)[0] <= 0:
            return []
        top = max(ends)[0]
        i, j = min(((-i, -j) for s, i, j in ends if s == top), key=lambda x: (x[1] - x[0], x))
        return best(scores[:i], first) + [(first + i, first + j, top)] + best(scores[j:], first + j)

    for seed in range(60):
        words = random.Random(seed).choices(["aaaa", "bbbb", "cc", "dd"], k=24)
        assert sum(s for *_, s in model.segments(words)) == sum(s for *_, s in best([model.word(w) for w in words], 0))
    took = lambda n: min(timeit.repeat(lambda: model.segments(["aaaa", "cc", "cc"] * n), number=1, repeat=3))
    assert took(400_000) < 4 * took(200_000)


def test_languages_on_held_out_rows(spark):
    letters = {"en": "thaeroni", "de": "schugeni", "fr": "éauxtrel", "es": "ciónalsd"}
    rows = [(i, prose(i, 40, letters[k]), k, "a", 0) for k in letters for i in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.fit(docs.where("doc_id < 20"))
    odd = spark.createDataFrame([(90, None, "und", "a", 0), (91, "12 !", "und", "a", 0)], SCHEMA)
    got = language.predict(docs.where("doc_id >= 20").union(odd), model).collect()
    assert all(r.language.lang == r.lang and 0 <= r.language.score <= 1 for r in got)


def test_empty_tables(spark, odd_rows):
    none = documents(spark, odd_rows).limit(0)
    assert simhash.keep_one_of_each(none).count() == passages.repeated_passages(none).count() == 0
    assert quality.judge(none).count() == mixing.mix(none, jobs.alternating_weight()).count() == secret_scan.find(none).count() == 0
    v = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.top_k(vectors.build_index(v), 50).count() == 0
    assert language.predict(none, language.fit(none)).count() == 0


def test_pipeline_on_odd_tables(spark, odd):
    out = corpus_pipeline.run(spark, odd)
    assert out.count() > 500 and out.where("not exact").isEmpty()


def test_digest_columns(spark, odd):
    got = jobs.found_secrets(spark, odd).where("n_assign + n_access + n_hex = 0").first()
    assert got.base_sha256 == hashlib.sha256(b"").hexdigest()
    assert os.path.exists(jobs.vocabulary_path())
