"""The operations applied to whole tables: functions of a session and the folder with the tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, centroids, filter_audit, language, mixing, pages, passages, quality, secret_scan, simhash, toxicity, url_rules, vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(n: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``n`` (0 without an id)."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n)), F.lit(0))


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def alternating_weight() -> Column:
    """Weights 3, 1, 2, repeating, for the sources in code point order."""
    return F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("source_number") % 3 + 1).cast("int"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    parts = mixing.mix(docs, alternating_weight(), 1.5, 2.0, texts=False)
    return parts.groupBy("document").agg(
        F.first("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("source_size").alias("source_size"),
        F.first("target").alias("target"), F.sum("taken").alias("taken")).drop("document")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _remainder(5) == 0)
    labelled = docs.where(~F.col("held_out")).join(_table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id")
    return toxicity.score(docs, toxicity.fit(labelled)).select(
        "doc_id", "held_out", F.col("toxicity.score").alias("score"), (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.passages").alias("passages"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", _remainder(4) == 2)
    model = language.fit(docs.where(~F.col("held_out")))
    return language.predict(docs.drop("lang"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    found = secret_scan.find(_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in secret_scan.BASE],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages that documents share, one row for each document that has one."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vectors.top_k(vectors.build_index(_table(spark, folder, "embeddings")), every=50, k=5)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    path = vocabulary_path()
    both = bpe.decode(bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), path), path)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and class of near duplicates of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    prints = simhash.with_fingerprints(docs).select("doc_id", "fingerprint").checkpoint()
    return prints.join(simhash.near_duplicate_classes(prints), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return quality.judge(_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *quality.MEASURES)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The k-means cluster of every vector, with the summed distances of its cluster and of all."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    centres = centroids.fit(vectors, dims=64, k=40, rounds=5, seed=2)
    found = centroids.assign(vectors, centres).select("vec_id", "nearest.cluster", "nearest.distance").checkpoint()
    inertia = [0] * len(centres)
    for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect():
        inertia[r["cluster"]] = int(r["sum"])  # one row for each of the 40 clusters
    bounded = lambda n: F.lit(min(n, centroids.FARTHEST)).cast("long")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    of_cluster = lambda values: F.get(F.array(*values), F.col("cluster"))
    return found.select(
        "vec_id", "cluster", "distance", of_cluster(map(bounded, inertia)).cast("long").alias("cluster_inertia"),
        bounded(sum(inertia)).alias("inertia"), of_cluster(map(F.lit, digests)).cast("string").alias("centroid_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")],
        "host string, path string, verdict string")
    return url_rules.judge(_table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "url_rule.*")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from every source, in each of their 120 orders."""
    return filter_audit.audit(filter_audit.judged(_table(spark, folder, "documents"), _table(spark, folder, "labels")))
