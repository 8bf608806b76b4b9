"""Inputs in many files, empty inputs, read errors, and work spread over tasks."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from encore.config import dataset_root
from encore.plans import feedback, model, prepare
from encore.sources import publish, roundtrip
from encore.sources.schemas import CATALOG

TABLES = ["accounts", "listen_events", "rating_posts"]


def test_play_log_of_many_files(spark, small, scratch):
    folder = os.path.join(scratch, "many_files")
    log = spark.read.parquet(f"{small}/play_log.parquet")
    log.repartition(50).write.parquet(f"{folder}/play_log.parquet")
    assert (prepare.prepare_dataset(spark, folder).exceptAll(prepare.prepare_dataset(spark, small)).count()) == 0


def test_empty_uploads_and_events(spark, small, scratch):
    folder = os.path.join(scratch, "empty_inputs")
    os.makedirs(folder)
    shutil.copy(f"{small}/play_log.parquet", folder)
    for table in TABLES:
        spark.read.parquet(f"{small}/{table}.parquet").where("false").write.parquet(f"{folder}/{table}.parquet")
    assert feedback.parse_rating_posts(spark, folder).count() == 0
    assert feedback.resolve_artist_id(spark, folder).count() == 0
    assert feedback.append_feedback_log(spark, folder).count() == 0


def test_only_a_missing_path_counts_as_no_log(spark, small, monkeypatch):
    first = feedback.append_feedback_log(spark, small).count()
    assert feedback.append_feedback_log(spark, small).count() == first

    def denied(error):
        return False
    monkeypatch.setattr(publish, "is_missing", denied)
    with pytest.raises(AnalysisException):
        publish.current_version(spark, dataset_root(spark, small), "never_written")


def test_quarantine_is_written(spark, small):
    rejected = prepare.play_log_rejects(spark, small)
    stored = publish.current_version(spark, dataset_root(spark, small), "play_log_quarantine")
    path = publish.version_path(dataset_root(spark, small), "play_log_quarantine", stored)
    assert spark.read.schema(rejected.schema).parquet(path).count() == rejected.count()


def test_outer_blanks_are_quoted(spark, scratch):
    names = ["plain", "trailing  ", " leading", 'a "b", c', "two\nlines", "", None]
    df = spark.createDataFrame(list(enumerate(names)), CATALOG)
    path = os.path.join(scratch, "quoted_csv")
    roundtrip.write_csv(df.coalesce(1), path)
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    assert text == '0,plain\n1,"trailing  "\n2," leading"\n3,"a ""b"", c"\n4,"two\nlines"\n5,""\n6,'
    assert sorted(map(tuple, roundtrip.read_csv(spark, path, CATALOG).collect())) == list(enumerate(names))


def test_blocks_depend_on_the_ratings_alone():
    assert model.block_counts(10) == {"numUserBlocks": 2, "numItemBlocks": 2}
    assert model.block_counts(10**9) == {"numUserBlocks": 125, "numItemBlocks": 63}


def test_broadcast_dictionaries_share_one_bound(spark, small, monkeypatch):
    for users, artists, expected in ((1_100_000, 300_000, (True, True)), (1_900_000, 1_900_000, (True, False)),
                                     (7_000_000, 1_900_000, (False, True)), (7_000_000, 2_100_000, (False, False))):
        assert tuple(prepare.small_dictionaries(users, artists).values()) == expected
    rows = sorted(prepare.prepare_dataset(spark, small).collect())
    monkeypatch.setattr(prepare, "MAX_BROADCAST_KEYS", 0)
    assert sorted(prepare.prepare_dataset(spark, small).collect()) == rows
