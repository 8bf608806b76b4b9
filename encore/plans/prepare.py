"""Preparation jobs: raw play log in, dictionaries, ratings and catalog out.

Each job takes ``(spark, data_dir)``, reads ``play_log`` from ``data_dir``
with its declared schema and returns a DataFrame.  Jobs that publish tables
write them under the dataset's output folder (see ``encore.config``), as a
new version that replaces the previous one atomically.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import code_tag, dataset_root
from encore.functions import expressions
from encore.operators import numbering
from encore.operators import prepare as P
from encore.sources.publish import (commit_version, current_version, new_version, publish,
                                    publish_partitioned, version_path)
from encore.sources.tables import data_files, read_table, table_path

PREPARED = "prepared"
# Most dictionary keys joined to the play log by broadcast.  They pass through the
# driver as hash tables of about 250 bytes for each 40-character key.
MAX_BROADCAST_KEYS = 2_000_000


def play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_log")


def encoded_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = play_log(spark, data_dir)
    return P.encode_plays(plays, P.user_dictionary(plays), P.artist_dictionary(plays))


@dataclass(frozen=True)
class Prepared:
    """One published output of the preparation job: ``users`` and
    ``artists`` dictionaries, ``scaled`` lines (every play line with its ids
    and rating), training ``ratings``, the ``catalog`` and the quarantined
    ``play_log_rejects``, all built from the same play log."""
    path: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{name}")


_PREPARED: dict[tuple[str, str, str], Prepared] = {}
_PREPARE_CODE = code_tag(P, numbering, expressions)


def small_dictionaries(users: int, artists: int) -> dict[str, bool]:
    """Which dictionaries of so many keys are broadcast: both if they fit together, else the smaller one if it fits."""
    both = users + artists <= MAX_BROADCAST_KEYS
    return {"broadcast_users": both or users <= min(artists, MAX_BROADCAST_KEYS),
            "broadcast_artists": both or artists < users and artists <= MAX_BROADCAST_KEYS}


def scaled_from_log(spark: SparkSession, data_dir: str, baseline: str = "run_head") -> DataFrame:
    plays = play_log(spark, data_dir)
    return P.encode_and_scale(plays, P.user_dictionary(plays), P.artist_dictionary(plays), baseline=baseline)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of the files under ``path`` (their names, lengths and
    modification times) and of the code that builds the prepared tables."""
    listed = "\n".join(f"{name} {size} {time}" for name, size, time in data_files(spark, path))
    return f"{hashlib.sha1(listed.encode()).hexdigest()}:{_PREPARE_CODE}"


def build_prepared(spark: SparkSession, data_dir: str) -> Prepared:
    """Run the preparation job and publish all its tables as one version.

    Dictionaries are written first and read back, so encoding joins stored
    tables; the encoded, scaled lines are written once and the ratings,
    catalog and conflicts all start from that table instead of the log.
    """
    fingerprint = input_fingerprint(spark, table_path(data_dir, "play_log"))
    root = dataset_root(spark, data_dir)
    version = new_version()
    base = version_path(root, PREPARED, version)
    plays = play_log(spark, data_dir)

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    users = write(P.user_dictionary(plays), "users")
    artists = write(P.artist_dictionary(plays), "artists")
    # Stored dictionaries are counted cheaply; small ones are broadcast.
    scaled = write(P.encode_and_scale(plays, users, artists, **small_dictionaries(users.count(), artists.count())), "scaled")
    write(P.ratings_from_scaled(scaled), "ratings")
    write(P.artist_catalog(scaled), "catalog")
    write(P.split_valid_plays(plays)[1], "play_log_rejects")
    commit_version(spark, root, PREPARED, version, source=fingerprint)
    prepared_data = Prepared(base)
    _PREPARED[(spark.sparkContext.applicationId, data_dir.rstrip("/"), fingerprint)] = prepared_data
    return prepared_data


def prepared(spark: SparkSession, data_dir: str) -> Prepared:
    """The published preparation output for the current play log, built on
    first use.  Downstream jobs read these tables instead of deriving
    dictionaries and ratings from the raw log again; a changed log (other
    files, sizes or times) gets a fresh build."""
    fingerprint = input_fingerprint(spark, table_path(data_dir, "play_log"))
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), fingerprint)
    if key in _PREPARED:
        return _PREPARED[key]
    root = dataset_root(spark, data_dir)
    version = current_version(spark, root, PREPARED, source=fingerprint)
    if version is None:
        return build_prepared(spark, data_dir)
    _PREPARED[key] = Prepared(version_path(root, PREPARED, version))
    return _PREPARED[key]


def training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training ratings bag of the current preparation output."""
    return prepared(spark, data_dir).table(spark, "ratings")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist catalog of the current preparation output."""
    return prepared(spark, data_dir).table(spark, "catalog")


def user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_sha1, user_id`` of the current preparation output."""
    return prepared(spark, data_dir).table(spark, "users").select("user_sha1", "user_id")


def ingest_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every play line; publish accepted lines as ``plays_clean``
    and rejected ones as ``play_log_rejects`` from a single pass over the
    log, partitioned by status.  Returns the accepted lines."""
    plays = play_log(spark, data_dir)
    tagged = plays.select(*P.PLAY_COLUMNS, P.reject_reason().alias("reason")).withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
    root = dataset_root(spark, data_dir)
    path = publish_partitioned(tagged, root, "play_log_ingest", "status")
    clean = spark.read.schema(tagged.schema).parquet(path).where(F.col("status") == "accepted")
    return clean.select(*P.PLAY_COLUMNS)


def play_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined play lines with the first failing check as ``reason``,
    published as the ``play_log_quarantine`` table."""
    _, rejected = P.split_valid_plays(play_log(spark, data_dir))
    rejected = rejected.select(*P.PLAY_COLUMNS, "reason")
    path = publish(rejected, dataset_root(spark, data_dir), "play_log_quarantine")
    return spark.read.schema(rejected.schema).parquet(path)


def user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    users = P.user_dictionary(play_log(spark, data_dir))
    path = publish(users, dataset_root(spark, data_dir), "user_dictionary")
    return spark.read.parquet(path)


def artist_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    artists = P.artist_dictionary(play_log(spark, data_dir))
    path = publish(artists, dataset_root(spark, data_dir), "artist_dictionary")
    return spark.read.parquet(path)


def encode_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoded_plays(spark, data_dir)


def scaled_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaled_from_log(spark, data_dir)


def scaled_plays_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaled_from_log(spark, data_dir, baseline="max")


def prepare_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = P.ratings_from_scaled(scaled_from_log(spark, data_dir))
    path = publish(ratings, dataset_root(spark, data_dir), "ratings")
    return spark.read.parquet(path)


def artist_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    names = P.artist_catalog(encoded_plays(spark, data_dir))
    path = publish(names, dataset_root(spark, data_dir), "artist_catalog")
    return spark.read.parquet(path)


def catalog_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids seen with several names, from the prepared lines."""
    ready = prepared(spark, data_dir)
    return P.catalog_name_conflicts(ready.table(spark, "scaled"), ready.table(spark, "artists"),
                                    ready.table(spark, "catalog"))


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation job: publishes dictionaries, scaled lines,
    ratings, catalog and quarantine together as one new version (a rerun
    replaces them all) and returns the ratings."""
    return build_prepared(spark, data_dir).table(spark, "ratings")
