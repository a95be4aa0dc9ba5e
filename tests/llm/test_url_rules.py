"""URL rules against a plain search through all of them, on made-up hosts and paths."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import url_rules

RULES = "host string, path string, verdict string"


def by_hand(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for h, p, v in rules:
        h = h and re.sub("[A-Z]", lambda x: x[0].lower(), h)
        if h and p is not None and ("." + host).endswith("." + h) and path.startswith(p):
            fits.append((len(h + p), len(h), h + p, v == "block"))
    best = max(fits, default=None)
    return host, path, best and best[2], "block" if best and best[3] else "allow"


def check(spark, urls, rules, **kwargs):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, url_rule string").repartition(3)
    out = url_rules.judge(pages, spark.createDataFrame(rules, RULES), **kwargs)
    assert out.columns == pages.columns
    found = {r["page_id"]: tuple(r["url_rule"]) for r in out.collect()}
    assert found == {i: by_hand(u, rules) for i, u in enumerate(urls)}


ODD_URLS = [None, "", "no scheme", "http://", "://", "http://a.b", "http://a.b?x=/c/", "http://A.B/c/#d", "http://a.b/c/d?e://f/g",
            "http://x.a.b/c", "http://xa.b/c/", "http://a.b/c/\nd", "http://É.a.b/c/É", "http://a.b:80/c/", "http://.a.b/c/",
            "http://a.b/" + "c/" * 50_000]
ODD_RULES = [("a.b", "/c/", "block"), ("A.b", "/c/d", "allow"), ("b", "", "block"), ("x.a.b", "/", "allow"), ("é.a.b", "/", "allow"),
             ("", "/", "block"), (None, "/", "block"), ("a.b", None, "block"), ("a.b", "/c/", "allow"), ("a.b", "/c/", "block")]


def test_odd_urls_and_rules(spark):
    check(spark, ODD_URLS, ODD_RULES)
    check(spark, ODD_URLS, [])
    check(spark, [], ODD_RULES)


@pytest.mark.parametrize("rules_at_once", [10_000, 150])
def test_coarse_filters_stay_exact(spark, monkeypatch, rules_at_once):
    """With filters that let half of all keys through, it takes many levels to tell the rules from the rest."""
    monkeypatch.setattr(url_rules, "FALSE_RATE", 0.5)
    monkeypatch.setattr(url_rules, "LEAST_WORDS", 1)
    r = random.Random(4)
    host = lambda: ".".join(r.choices("abcdefgh", k=r.randint(1, 4)))
    path = lambda: "/" + "".join(r.choices("pqr/", k=r.randint(0, 3)))
    rules = [(host(), path(), r.choice(["block", "allow"])) for _ in range(300)]
    rules = [k + (max(v for *x, v in rules if tuple(x) == k),) for k in {(h, p) for h, p, _ in rules}]
    urls = [f"https://{host()}{path()}{path()}" for _ in range(700)] + ["http://a.b/pp"] * 400
    check(spark, urls, rules, rules_at_once=rules_at_once)


def test_cascade_has_several_levels_and_no_error(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "FALSE_RATE", 0.5)
    keys = spark.range(20_000).select("id", F.xxhash64("id").alias("a"), F.xxhash64(F.lit(1), "id").alias("b")).checkpoint()
    test = url_rules.cascade(keys.where("id % 10 = 0").select("a", "b"), keys.select("a", "b"), 100)
    rows = keys.toPandas()
    assert (test(rows["a"].to_numpy(), rows["b"].to_numpy()) == (rows["id"].to_numpy() % 10 == 0)).all()
    unseen = np.arange(5, dtype=np.int64)
    assert test(unseen, unseen).dtype == bool
