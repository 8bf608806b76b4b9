"""The corpus pipeline over the small tables and a table made up for the test."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm import decontaminate, quality


def test_every_stage_keeps_the_columns_and_takes_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns = docs.columns
    out = corpus_pipeline.run(spark, small)
    assert out.columns == [*columns, "token_ids", "n_tokens"]
    kept = out.count()
    assert 0 < kept < docs.count()
    assert out.select("doc_id").distinct().count() == kept
    assert out.where(F.length("text") != F.col("n_chars")).count() == 0
    benchmark = spark.read.parquet(f"{small}/benchmark.parquet")
    assert decontaminate.find_passages(out, benchmark).where(F.size("spans") > 0).count() == 0


def test_odd_rows_pass(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_quality_separates_held_out_documents(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    scored = quality.document_quality(spark, data).join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id")
    right = scored.where("held_out and quality is not null").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.98


def test_quality_of_odd_rows(spark):
    rnd = random.Random(1)
    rows = [(i, " ".join(rnd.choice("abcdefgh") * rnd.randint(1, 9) for _ in range(50)), 1) for i in range(40)]
    rows += [(i, "spam " * 50, 0) for i in range(40, 80)] + [(80, None, 1), (81, "", None), (None, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    for labelled in (docs, docs.where("false"), docs.where("doc_id = 3")):
        scores = [r.score for r in quality.with_quality(docs, quality.fit_quality(labelled)).collect()]
        assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)


def test_columns_with_names_that_stages_use(spark, small, scratch):
    docs = spark.read.parquet(f"{small}/documents.parquet").drop("n_chars").selectExpr(
        "*", "doc_id as quality", "doc_id as N_lines", "doc_id as n_dropped", "doc_id as n_tokens")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        assert kept.where("quality = doc_id and N_lines = doc_id and n_dropped = doc_id and n_tokens = doc_id").count() > 0
    out = corpus_pipeline.encode_documents(spark, docs, small)
    assert sorted(out.columns) == sorted([*docs.columns, "token_ids"])
    out.write.parquet(f"{scratch}/clashing_columns")
