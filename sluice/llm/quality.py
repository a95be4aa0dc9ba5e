"""Quality rules whose limits follow the data of each language and source.

Fixed limits that suit one source cut into another. Here every language and source gets its own
limits from mergeable quantile sketches (KLL) of its documents' measures, each text counted once. A
limit lies several spreads above the median. The spread is taken below the median, or as sources
usually have it above, whichever is more: even a source without any bad document loses none, and where a third
of the texts are bad, these hardly move their own limit. The sketches of a language are merged
into one, and a small group leans on its language's limits by weight, without a switch at some size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import SPACE, words

SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS, MOST_REPEATED = 50, 0.5  # fixed rules: fewer words, or a larger share of repeated ones
#: Measures held against a limit.
MEASURES = ("symbol_share", "repeat_share", "dup_line_share", "mean_word_chars")
#: What any document may have beyond its limit: so many symbols, repeated windows or lines, and so many characters in
#: its mean word.
FEW, LONGER = 5, 1.0
#: A limit lies so many spreads above the median. Spreads reach from the median to the lowest or the highest tenth.
SPREADS = 8.0
#: The usual spread above the median is what so large a share of all sources stay within, so that bad ones do not set it.
USUAL = 0.25
#: Documents of the language that count along with those of its source.
BORROWED = 50


def _no_words(line: Column) -> Column:
    return ~line.rlike(f"[^{SPACE[1:]}")


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (with a word),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words
    within three-word windows that occur twice or more). NULL texts count as empty."""
    t = F.coalesce(F.col(text), F.lit(""))
    kept = docs.columns
    d = docs.withColumn("_words", words(t)).withColumn("_lines", F.filter(F.split(t, "\n"), lambda x: ~_no_words(x)))
    d = d.withColumn("_windows", F.when(F.size("_words") > 2, F.transform(
        F.slice("_words", F.lit(1), F.size("_words") - 2),
        lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))))
    d = d.select(
        *kept, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        # Most texts repeat no window; only the others need theirs in order.
        F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
            F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_sorted"))
    repeated = F.filter("_sorted", lambda x, i: (F.get("_sorted", i + 1)["h"] == x["h"]) | (
        (i > 0) & (F.get("_sorted", F.greatest(i - 1, F.lit(0)))["h"] == x["h"])))
    d = d.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    covered = F.aggregate(
        "_starts", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, s: F.struct((s + 3).alias("end"), (a["n"] + s + 3 - F.greatest(s, a["end"])).alias("n")),
        lambda a: a["n"])
    return d.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_sorted", "_starts")


def limits(counted: DataFrame) -> DataFrame:
    """``lang``, ``source`` and one limit for each measure, from the distinct texts that pass the fixed rules."""
    good = counted.where(~F.col("base_failed")).groupBy("lang", "source", "_text_key").agg(
        *[F.first(m).alias(m) for m in MEASURES])
    group = good.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    language = group.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

    q = lambda measure, rank: F.kll_sketch_get_quantile_double(measure, F.lit(rank))
    above = group.agg(*[F.percentile_approx(q(m, 0.9) - q(m, 0.5), USUAL).alias(m) for m in MEASURES]).first()  # four numbers
    limit = lambda m: q(m, 0.5) + SPREADS * F.greatest(q(m, 0.5) - q(m, 0.1), F.lit(above[m] or 0.0))
    own = group.select("lang", "source", "n", *[limit(m).alias(m) for m in MEASURES])
    wide = language.select(F.col("lang").alias("_lang"), *[limit(m).alias(f"_{m}") for m in MEASURES])
    return own.join(wide, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        *[((F.col("n") * F.col(m) + BORROWED * F.col(f"_{m}")) / (F.col("n") + BORROWED)).alias(f"_{m}") for m in MEASURES])


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` (without its text) with the counts, ``base_failed`` (too few words, or mostly
    repeated ones) and ``kept`` (it passed, and no measure is beyond the limit of its language and
    source; documents without either form groups of their own)."""
    share = lambda a, b: F.coalesce((F.col(a) if isinstance(a, str) else F.lit(a)) / F.when(F.col(b) > 0, F.col(b)), F.lit(0.0))
    keyed = docs.select(*[c for c in docs.columns if c == "text" or c not in COUNTS], F.xxhash64("text").alias("_text_key"))
    counted = with_counts(keyed).drop("text").withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    counted = counted.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "repeat_share": share("n_repeat_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"), "mean_word_chars": share("word_chars", "n_words"),
    }).checkpoint()  # numbers only: the texts are read once
    allowed = {"symbol_share": share(FEW, "word_chars"), "repeat_share": share(3 * FEW, "n_words"),
               "dup_line_share": share(FEW, "n_lines"), "mean_word_chars": F.lit(LONGER)}
    within = F.lit(True)
    for m in MEASURES:
        within &= F.col(m) - allowed[m] <= F.coalesce(F.col(f"_{m}"), F.lit(float("inf")))
    joined = counted.join(limits(counted), F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(
        F.col("_source")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & within).drop(
        "_lang", "_source", "_text_key", *[f"_{m}" for m in MEASURES])


COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES)
