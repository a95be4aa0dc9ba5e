"""From raw documents to training tokens, in five stages.

Toxic documents go, of near duplicates one stays, secrets are blanked out, the sources are mixed by
weight, and what remains is encoded. Every stage is a function of (spark, docs, sf_dir) and works on
all that the stage before it kept; each result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import bpe, jobs, mixing, secret_scan, simhash, toxicity
from sluice.sinks.tables import new_workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic, by what the labelled ones among them teach."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score(docs, model).where(F.col("toxicity.score") < 0.5).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return simhash.keep_one_of_each(docs.select(*COLUMNS))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret replaced by the name of its kind."""
    return secret_scan.redact(secret_scan.find(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The parts of documents in a mix of the sources one and a half times as large as the input."""
    parts = mixing.mix(docs.select(*COLUMNS), jobs.alternating_weight(), 1.5, 2.0).where("taken > 0")
    return parts.withColumn("text", F.col("part")).withColumn("n_chars", F.length("part").cast("long")).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every part, and whether they decode to its text."""
    path = jobs.vocabulary_path()
    both = bpe.decode(bpe.encode(docs, path), path)
    return both.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
                       F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    root, docs = new_workspace(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
