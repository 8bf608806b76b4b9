"""Keyword jobs over listeners' tag text and favourite artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.config import dataset_root
from encore.operators import genres
from encore.operators import keywords as K
from encore.plans.prepare import prepared
from encore.sources import roundtrip
from encore.sources.publish import new_version, version_path
from encore.sources.tables import read_table


def tag_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tag_lines").select("text")


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.keyword_counts(tag_text(spark, data_dir))


def ascii_fold_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.fold_vocabulary(keyword_counts(spark, data_dir))


def keyword_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.keyword_bubbles(keyword_counts(spark, data_dir))


def keyword_bubbles_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.merged_bubbles(K.folded_counts(keyword_counts(spark, data_dir)))


def favorite_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    ready = prepared(spark, data_dir)
    return K.favorite_keywords(ready.table(spark, "ratings"), ready.table(spark, "catalog"))


def listener_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bubble chart of each listener's favourite artists."""
    return K.listener_bubbles(favorite_keywords(spark, data_dir))


def artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label that listeners tag each artist with most."""
    artists = prepared(spark, data_dir).table(spark, "artists")
    return genres.artist_genres(artists, read_table(spark, data_dir, "tag_lines"))


def scan_tag_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tag text as a plain UTF-8 text folder, one line per row,
    and read the folder back as lines."""
    folder = version_path(dataset_root(spark, data_dir), "tag_text", new_version())
    roundtrip.write_lines(tag_text(spark, data_dir), "text", folder)
    return roundtrip.read_lines(spark, folder)
