"""Gold with cleaned labels: letter case and outer spaces no longer split a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice import schemas as S
from sluice.operators.gold import build_gold_all


def label_key(label: str | Column) -> Column:
    """What all spellings of a label have in common: no spaces (U+0020) at the ends, lower case."""
    return F.lower(F.trim(label))


def usual_spellings(silver: DataFrame, columns: list[str]) -> DataFrame:
    """``column``, ``key`` and ``label``: for every label of every column its most frequent spelling (of equally
    frequent ones the first in code point order), spaces at the ends left out."""
    each = silver.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.trim(c).alias("label")) for c in columns])).alias("x")).select("x.*")
    counted = each.where(F.col("label").isNotNull()).groupBy("column", "label").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), "label"))
    return counted.groupBy("column", label_key("label").alias("key")).agg(best.getField("label").alias("label"))


def build_clean_gold(silver: DataFrame) -> DataFrame:
    """Gold of every day, with one spelling for all values of a dimension that differ only in case or outer
    spaces.

    Rows are grouped by what their spellings have in common, and the usual spelling is looked up for the
    groups. So no silver row has to meet the dictionary, however frequent its label."""
    gold = build_gold_all(silver.withColumns({c: label_key(c) for c in S.GOLD_DIMS}))
    spellings = usual_spellings(silver, S.GOLD_DIMS)
    for c in S.GOLD_DIMS:
        of_column = spellings.where(F.col("column") == c).select(F.col("key").alias(c), F.col("label").alias("_label"))
        gold = gold.join(of_column, c, "left").withColumn(c, F.col("_label")).drop("_label")
    return gold.select(*S.GOLD_COLUMNS)
