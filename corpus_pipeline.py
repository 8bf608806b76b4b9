"""From raw documents to training tokens: filter, clean, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last one adds their tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import output_root
from encore.llm import bpe, decontaminate, line_dedup, quality, simhash
from encore.llm.columns import others, quoted

LEAST_QUALITY = 0.3


def _sized(docs: DataFrame) -> DataFrame:
    """``n_chars``, if there is one, brought up to date after texts changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model gives a probability of at least ``LEAST_QUALITY``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit_quality(quality.training_rows(docs.select("doc_id", "text"), labels, "quality"))
    scored = quality.with_quality(docs, model, into="__quality")
    return scored.where(F.col("__quality") >= LEAST_QUALITY).select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that at least ten of them share."""
    names = {c: f"__column{i}" if c.lower() in ("n_lines", "n_dropped") else c for i, c in enumerate(docs.columns)}
    kept = line_dedup.drop_shared_lines(docs.withColumnsRenamed(names))   # adds columns with those two names
    return _sized(kept.select([F.col(quoted(names[c])).alias(c) for c in docs.columns]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of ten or more words of a benchmark item."""
    return _sized(decontaminate.remove_every_passage(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with ``token_ids`` and ``n_tokens``, which replace columns of
    these names; ``text`` is decoded from the ids."""
    kept = [quoted(c) for c in others(docs, ["token_ids", "n_tokens"])]
    return bpe.encode_texts(docs, decoded="text").select(*kept, "token_ids", "n_tokens")


STAGES = [
    ("quality", drop_poor_documents),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written under the output root before the next reads it."""
    folder = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
