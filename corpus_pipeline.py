"""From raw documents to a training mixture, as a row of stages.

Each stage works on the documents that the one before it kept. All but the last return the
columns of ``documents``; the last adds the rate at which to draw each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skiplens.llm.decontamination import drop_leaking
from skiplens.llm.domain_mixing import LANGUAGE_TARGETS, mix_domains
from skiplens.llm.quality_classifier import KEEP_FROM, score_quality
from skiplens.llm.simhash_dedup import near_duplicates
from skiplens.llm.storage import stored
from skiplens.llm.substring_dedup import remove_repeats


def set_aside(docs: DataFrame, *added: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with its columns of the names that an operator adds renamed, and how to get them back."""
    names = {name: f"__own_{i}" for i, name in enumerate(docs.columns) if name.lower() in added}
    return docs.withColumnsRenamed(names), [F.col(names.get(name, name)).alias(name) for name in docs.columns]


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below its threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    given, own = set_aside(docs, "score")
    return score_quality(given, labels).filter(F.col("score") >= KEEP_FROM).select(own)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with near-equal fingerprints keep the one with the smallest id.

    A missing id counts as the largest. Different texts with the same id, or without one,
    stay apart unless their fingerprints are close; of equal rows one stays.
    """
    # The text's hash tells rows apart that share an id or have none.
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = near_duplicates(docs.select(row.alias("row"), "text"), id_col="row")
    kept = stored(groups.select("component_id.*").distinct())
    given, own = set_aside(docs, "text_hash")
    rows = given.withColumn("text_hash", F.xxhash64("text"))
    same = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows["text_hash"] == kept["text_hash"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select(own)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of which nothing is left."""
    given, own = set_aside(docs, "n_words", "n_removed", "kept_text")
    cut = remove_repeats(given).filter("n_words = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(own)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    return drop_leaking(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def balance_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the rate at which to draw each document for the wanted shares of languages."""
    return mix_domains(docs, LANGUAGE_TARGETS)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("language_mixture", balance_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
