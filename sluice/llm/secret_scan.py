"""Secrets in texts, found with a trigram index.

From each rule's regular expression follows which trigrams a match must contain, as alternatives
of sets. The index lists, for each of these trigrams, the texts that have it; intersecting the
lists leaves the texts that can match a rule, and only these are searched with its expression.
Rules that no trigram can stand for, such as runs of hexadecimal digits, are searched in every text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression, and the least length of one of its groups (0: all of it)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A line break or a space as texts have it inside of a key, also escaped or quoted.
_GAP = r"""(?:[\s>"',]|\\[nr])"""
#: A private key up to its END line. Without one it goes on over encryption headers, lines of nothing
#: but base64, and long base64 words where line breaks have become spaces.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}END [A-Z ]*PRIVATE KEY-----|"
    rf"(?:{_GAP}++(?:Proc-Type|DEK-Info):\x20*[^\s\\]+)*+"
    rf"(?:{_GAP}++[A-Za-z0-9+/]{{40,}}+=*+|(?:\x20*(?:\r?\n|(?:\\r)?\\n))++[\x20>\"']*+[A-Za-z0-9+/]++=*+(?=[\x20\"',]*(?:[\r\n\\]|\Z)))*+)")

#: The kinds in the order in which spans that start together are listed.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("login_url", r"[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s/:@]++:[^\s/:@]++@"),
)
BASE = ("assign", "access", "hex")
#: Characters of the stretches in which secrets are replaced.
STRETCH = 4096


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams: a match has all trigrams of one of them. An empty
    alternative means that a match need not have any."""
    def walk(items) -> list[frozenset[str]]:
        found, run = [frozenset()], ""

        def end(found, run):
            return [f | {run[i:i + 3] for i in range(len(run) - 2)} for f in found]

        for kind, value in items:
            if kind is op.LITERAL:
                run += chr(value).lower()
                continue
            inner = None
            if kind is op.SUBPATTERN:
                inner = walk(value[3])
            elif kind is op.BRANCH:
                inner = [f for branch in value[1] for f in walk(branch)]
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
                inner = walk(value[2])
            found, run = end(found, run), ""
            if inner:
                found = [a | b for a in found for b in inner]
        return end(found, run)

    return list(dict.fromkeys(walk(parser.parse(pattern))))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """(text_key, kinds): the hashes of the texts that can match indexed rules, and those rules."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {k: q for k, q in queries.items() if all(q)}
    trigrams = sorted(set().union(*[a for q in indexed.values() for a in q]))
    low = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("text_key"), F.lower(text).alias("low"))
    present = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    postings = low.select("text_key", F.explode(present).alias("trigram"))
    met = postings.groupBy("text_key").agg(F.collect_set("trigram").alias("have"))

    def possible(alternatives: list[frozenset[str]]) -> Column:
        out = F.lit(False)
        for a in alternatives:
            out |= F.size(F.array_intersect("have", F.array(*map(F.lit, sorted(a))))) == len(a)
        return out

    kinds = F.array_compact(F.array(*[F.when(possible(q), F.lit(k)) for k, q in indexed.items()]))
    return met.select("text_key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum, maximum or the like of an array of whole numbers. Each step combines every
    value with the one twice as far before it as in the last step, so thousands of values take few steps."""
    steps = F.filter(F.array(*[F.lit(1 << i) for i in range(31)]), lambda s: s < F.size(values))
    return F.aggregate(steps, values, lambda done, s: F.transform(
        done, lambda x, i: F.when(i >= s, combine(x, F.get(done, i - s))).otherwise(x)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, rule: Rule, number: int) -> Column:
    """Spans of the rule's matches. What lies between them comes from splitting at the matches, so
    the lengths of both give the positions."""
    lengths = lambda parts: F.transform(parts, F.length)
    parts = F.arrays_zip(
        lengths(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))).alias("all"),
        lengths(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))).alias("value"),
        lengths(F.split(text, rule.pattern, -1)).alias("gap"))  # one more than matches: what follows the last

    def span(p: Column, end: Column) -> Column:
        return F.when(p["value"] >= rule.least, F.struct(
            (end - p["all"]).alias("start"), F.lit(number).alias("number"), end.alias("end"), F.lit(rule.kind).alias("kind")))

    def spans(parts: Column) -> Column:
        steps = F.transform(parts, lambda p: p["gap"] + F.coalesce(p["all"], F.lit(0)))
        return F.array_compact(F.zip_with(parts, _with(steps, lambda s: _running(s, lambda a, b: a + b)), span))

    return _with(parts, spans)


def find(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, number of the rule, end, kind) in characters,
    by start and rule. The matches of one rule do not overlap; those of different rules may. NULL
    texts count as empty."""
    keys = candidates(docs, rules, text).withColumnsRenamed({"text_key": "_key", "kinds": "_kinds"})
    joined = docs.withColumn("_text_key", F.xxhash64(text)).join(keys, F.col("_text_key") == F.col("_key"), "left")
    none = F.array().cast("array<struct<start:int,number:int,end:int,kind:string>>")
    found = []
    for i, rule in enumerate(rules):
        hit = F.col(text).rlike(rule.pattern)
        if all(trigram_query(rule.pattern)):
            hit = F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False)) & hit
        found.append(F.when(hit, _matches(F.col(text), rule, i)).otherwise(none))
    return joined.withColumn("secrets", F.sort_array(F.concat(*found))).drop("_key", "_kinds", "_text_key")


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """``found`` with every secret in ``text`` replaced by its kind in brackets; of secrets that
    overlap the first gives the name."""
    t = F.col(text)
    # Stretches of the text, so that no piece is looked for from the start of a very long one.
    stretches = F.regexp_extract_all(t, F.lit(f"(?s).{{1,{STRETCH}}}"), F.lit(0))

    def between(cut: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / STRETCH).cast("int")
        near = F.array_join(F.slice(cut, first + 1, F.floor(end / STRETCH).cast("int") - first + 1), "")
        return F.substring(near, start - first * STRETCH + 1, end - start)

    def clean(cut: Column, ends: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            return F.when(s["start"] >= before, F.concat(between(cut, before, s["start"]), F.lit("["), s["kind"], F.lit("]")))

        rest = between(cut, F.element_at(ends, -1), F.length(t))
        return F.concat(F.array_join(F.transform("secrets", piece), ""), rest)

    ends = _with(F.transform("secrets", lambda s: s["end"]), lambda e: _running(e, F.greatest))
    redacted = _with(stretches, lambda cut: _with(ends, lambda e: clean(cut, e)))
    return found.withColumn(text, F.when(F.size("secrets") > 0, redacted).otherwise(t))
