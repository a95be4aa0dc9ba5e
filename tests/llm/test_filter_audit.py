"""The filter audit against running every order of the filters over made-up documents."""

import random
import re
from itertools import permutations

from sluice.llm import filter_audit

DOCS = "doc_id long, text string, source string, part string, failed string, good string"


def run_filters(rows, labels):
    fails = {}
    for n, (i, text, source) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[n] = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                    "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows)}
    out, shapley = {}, {}
    for part in {s or "" for *_, s in rows}:
        members = [n for n, r in enumerate(rows) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, f in enumerate(order, 1):
                removed = [n for n in left if fails[n][f]]
                left = [n for n in left if not fails[n][f]]
                marks = [labels.get(rows[n][0], (None, None)) for n in removed]
                shapley[part, f] = shapley.get((part, f), 0) + len(removed)
                out[part, order, step] = [
                    len(left), len(removed), sum(fails[n][f] for n in members) - len(removed),
                    sum(fails[n][f] and sum(fails[n].values()) == 1 for n in members),
                    sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def check(spark, rows, labels):
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS).repartition(3)
    marks = spark.createDataFrame([(i, q, t, "x") for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int, part string")
    found = filter_audit.audit(filter_audit.judged(docs, marks)).collect()
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found} == run_filters(rows, labels)
    assert len(found) == 600 * len({s or "" for *_, s in rows})


def text(r):
    words = ["".join(r.choices("abcdefghijklmnop", k=4)) for _ in range(r.choice([0, 3, 199, 200, 201, 260]))]
    if r.random() < 0.4:
        words = words[:20] * (len(words) // 20 + 1)
    words += r.choice([[], [], ["é#"], ["GREAT" * 8], ["A" * 40, "|"]])
    return r.choice([" ", "\n", "\x1c"]).join(words)


def test_audit_equals_running_the_filters(spark):
    r = random.Random(3)
    rows = [(i, text(r), r.choice(["a", "b", None, ""])) for i in range(150)]
    rows += [(1000 + i, r.choice(rows)[1], r.choice("ab")) for i in range(60)]
    rows += [(2000 + i, "same text", "hot") for i in range(100)]
    rows += [(3000, None, "a"), (3001, "", "b"), (3002, " \n", "b"), (None, "same text", "a"), (None, "same text", "a"),
             (5, rows[5][1], "b"), (3003, "w " * 200_000, "long")]
    labels = {i: (r.choice([0, 1, None]), r.choice([0, 1, None])) for i, *_ in rows if i is not None and r.random() < 0.6}
    check(spark, rows, labels)


def test_no_documents_or_no_labels(spark):
    check(spark, [], {})
    check(spark, [(1, "a", "s")], {})
