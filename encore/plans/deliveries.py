"""The prepared dataset kept current from deliveries of play log lines.

Every delivery is read once and leaves a part of its own: new dictionary entries,
its encoded lines, the newest run head of each of its listeners, the last name of
each of its artists and its invalid lines.  Parts only add to each other, so the
dataset is the parts put together, whatever the deliveries were, and equals one
built from the whole log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.expressions import scaled_rating
from encore.operators import prepare as P
from encore.operators.numbering import sequence_numbers
from encore.plans.prepare import small_dictionaries
from encore.sources.publish import commit_version, committed_versions, new_version, version_path

SCHEMAS = {
    "users": "user_sha1 string, user_id int, first_line_no long",
    "artists": "artist_mbid string, artist_id int, first_line_no long",
    "lines": "line_no long, user_id int, artist_id int, artist_name string, plays long",
    "heads": "user_id int, line_no long, baseline long",
    "names": "artist_id int, line_no long, artist_name string",
    "play_log_rejects": "line_no long, user_sha1 string, artist_mbid string, artist_name string, plays long, reason string",
    "end": "line_no long, user_id int",
}


@dataclass(frozen=True)
class Dataset:
    """The dataset after its first deliveries, whose parts lie in ``parts``."""
    spark: SparkSession
    parts: tuple[str, ...]

    def stored(self, table: str) -> DataFrame:
        """All parts of one of the tables in ``SCHEMAS``."""
        if not self.parts:
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(*[f"{part}/{table}" for part in self.parts])

    def baselines(self) -> DataFrame:
        """``user_id, baseline``: plays on the first line of each listener's last run."""
        return self.stored("heads").groupBy("user_id").agg(F.max_by("baseline", "line_no").alias("baseline"))

    def scaled(self, lines: DataFrame | None = None) -> DataFrame:
        """All lines, or the given ones, with their ``rating``."""
        lines = self.stored("lines") if lines is None else lines
        rating = scaled_rating(F.col("plays"), F.col("baseline")).alias("rating")
        return lines.join(self.baselines(), "user_id", "left").select(*lines.columns, rating)

    def ratings(self) -> DataFrame:
        return P.ratings_from_scaled(self.scaled())

    def catalog(self) -> DataFrame:
        """One name per artist: the last one that is not empty."""
        return self.stored("names").groupBy("artist_id").agg(F.max_by("artist_name", "line_no").alias("artist_name"))


def dataset(spark: SparkSession, root: str, name: str = "deliveries") -> Dataset:
    """The published dataset ``name`` under ``root``; an empty one before the first delivery."""
    return Dataset(spark, tuple(version_path(root, name, v) for v in committed_versions(spark, root, name)))


def _extended(known: DataFrame, seen: DataFrame, key: str, id_col: str) -> DataFrame:
    """Entries for keys that ``known`` lacks, numbered on from it in order of appearance."""
    known_keys = known.select(F.col(key).alias("_known"))
    fresh = seen.join(known_keys, F.col(key).eqNullSafe(F.col("_known")), "left_anti")
    numbered = sequence_numbers(fresh, "first_line_no", id_col, start=known.count())
    return numbered.select(key, F.col(id_col).cast("int").alias(id_col), "first_line_no")


def apply_delivery(spark: SparkSession, root: str, plays: DataFrame, name: str = "deliveries") -> tuple[Dataset, Dataset]:
    """Add the lines of ``plays`` to the dataset ``name``; return it as it was before and as it is now.

    Deliveries continue the log: lines up to the last published ``line_no`` are taken as
    already there, so applying a delivery again changes nothing.  Published ids never
    change.  All parts of a delivery appear together.
    """
    before = dataset(spark, root, name)
    end = before.stored("end").orderBy(F.desc("line_no")).first()
    if end is not None:
        plays = plays.where(F.col("line_no") > end.line_no)
    if plays.isEmpty():
        return before, before
    version = new_version()
    after = Dataset(spark, (*before.parts, version_path(root, name, version)))

    def write(df: DataFrame, table: str) -> None:
        df.write.parquet(f"{after.parts[-1]}/{table}")

    users = plays.groupBy("user_sha1").agg(F.min("line_no").alias("first_line_no"))
    artists = plays.groupBy(P.artist_key().alias("artist_mbid")).agg(F.min("line_no").alias("first_line_no"))
    write(_extended(before.stored("users"), users, "user_sha1", "user_id"), "users")
    write(_extended(before.stored("artists"), artists, "artist_mbid", "artist_id"), "artists")
    users, artists = after.stored("users"), after.stored("artists")
    write(P.encode_plays(plays, users, artists, **small_dictionaries(users.count(), artists.count())), "lines")

    lines = spark.read.schema(SCHEMAS["lines"]).parquet(f"{after.parts[-1]}/lines")
    heads = P.run_heads(lines)
    if end is not None:   # the delivery may begin inside a run
        first = lines.agg(F.min("line_no")).first()[0]
        heads = heads.where((F.col("line_no") != first) | (F.col("user_id") != end.user_id))
    write(heads.groupBy("user_id").agg(F.max("line_no").alias("line_no"), F.max_by("plays", "line_no").alias("baseline")),
          "heads")
    write(lines.where("artist_name != ''").groupBy("artist_id").agg(
        F.max("line_no").alias("line_no"), F.max_by("artist_name", "line_no").alias("artist_name")), "names")
    write(P.split_valid_plays(plays)[1], "play_log_rejects")
    write(lines.agg(F.max("line_no").alias("line_no"), F.max_by("user_id", "line_no").alias("user_id")), "end")
    commit_version(spark, root, name, version)
    return before, after


def rating_changes(before: Dataset, after: Dataset) -> DataFrame:
    """``line_no, user_id, artist_id, old_rating, new_rating`` of every line whose rating the last delivery changed.

    Only lines of listeners with a new run, and new lines, are read.
    """
    if before.parts == after.parts:
        return after.scaled().where("false").select("line_no", "user_id", "artist_id", F.col("rating").alias("old_rating"),
                                                    F.col("rating").alias("new_rating"))
    added = Dataset(after.spark, after.parts[-1:])
    touched = before.stored("lines").join(added.stored("heads"), "user_id", "left_semi")
    old = before.scaled(touched).withColumnRenamed("rating", "old_rating")
    fresh = added.stored("lines").withColumn("old_rating", F.lit(None).cast("double"))
    changed = after.scaled(old.unionByName(fresh))
    return changed.where(~F.col("old_rating").eqNullSafe(F.col("rating"))).select(
        "line_no", "user_id", "artist_id", "old_rating", F.col("rating").alias("new_rating"))
