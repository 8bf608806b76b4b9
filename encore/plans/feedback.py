"""Feedback jobs: player clicks and rating uploads into ratings, logs,
current ratings and playlist positions."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import dataset_root
from encore.operators import feedback as FB
from encore.operators import uploads as U
from encore.plans.prepare import prepared, training_ratings
from encore.sources import feedback_files
from encore.sources.publish import is_missing, new_version, publish, publish_partitioned, version_path
from encore.sources.schemas import FEEDBACK_LOG
from encore.sources.tables import read_table


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return FB.feedback_to_rating(read_table(spark, data_dir, "listen_events"))


def lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(artist catalog, user dictionary) of the prepared play log."""
    ready = prepared(spark, data_dir)
    return (ready.table(spark, "catalog"),
            ready.table(spark, "users").select("user_sha1", "user_id"))


def resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    names, users = lookups(spark, data_dir)
    return FB.resolved_events(clicks(spark, data_dir), names, users)


def feedback_to_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks(spark, data_dir)


def resolve_artist_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved feedback.  One pass resolves every click and writes the
    resolution partitioned by status; the unresolved part is the rejects
    table, the resolved part is returned."""
    names, users = lookups(spark, data_dir)
    resolution = FB.resolve(clicks(spark, data_dir), names, users).withColumn(
        "status", F.when(F.col("reason").isNull(), "resolved").otherwise("rejected"))
    path = publish_partitioned(resolution, dataset_root(spark, data_dir), "feedback_resolution",
                               "status")
    stored = spark.read.schema(resolution.schema).parquet(path)
    return stored.where(F.col("status") == "resolved").select(
        "event_id", "user_id", "session_id", "artist_id", "rating")


def feedback_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    names, users = lookups(spark, data_dir)
    return FB.rejected_events(FB.resolve(clicks(spark, data_dir), names, users))


def append_feedback_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append resolved events to the durable feedback log, each event once.

    Each run appends only the events the log does not hold yet (an anti
    join on ``event_id``, reading that one column of the log) as a new run
    folder, so rerunning the job or replaying redelivered events adds
    nothing and a run never rewrites earlier rows.  Returns the whole log.
    """
    log_dir = f"{dataset_root(spark, data_dir)}/feedback_log"
    incoming = FB.feedback_log(resolved(spark, data_dir))
    existing = _read_log(spark, log_dir)
    if existing is not None:
        incoming = incoming.join(existing.select("event_id"), "event_id", "left_anti")
    incoming.write.mode("overwrite").parquet(f"{log_dir}/run={new_version()}")
    return _read_log(spark, log_dir)


def _read_log(spark: SparkSession, log_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(FEEDBACK_LOG).parquet(log_dir).select(*FEEDBACK_LOG.fieldNames())
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None  # no run has written the log yet


def append_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings plus one row per resolved event; writes a snapshot."""
    rows = FB.append_ratings(training_ratings(spark, data_dir), resolved(spark, data_dir))
    path = publish(rows, dataset_root(spark, data_dir), "ratings_with_feedback")
    return spark.read.parquet(path)


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's current rating per artist; writes a snapshot."""
    current = FB.upsert_ratings(resolved(spark, data_dir))
    path = publish(current, dataset_root(spark, data_dir), "current_ratings")
    return spark.read.parquet(path)


def playlist_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return FB.playlist_slots(clicks(spark, data_dir))


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.upload_lines(read_table(spark, data_dir, "rating_posts"))


def parse_rating_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted upload lines.  One pass parses every body and writes the
    accepted and malformed lines partitioned by status; the malformed part
    is the quarantine table."""
    lines = upload_lines(spark, data_dir).where(F.col("status") != "dropped")
    path = publish_partitioned(lines, dataset_root(spark, data_dir), "rating_post_lines", "status")
    return U.accepted_lines(spark.read.schema(lines.schema).parquet(path))


def rating_post_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.rejected_lines(upload_lines(spark, data_dir))


def scan_feedback_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the durable feedback log, brought up to date, as one
    ``user_<id>.file`` per listener, then read every file back, taking the
    listener from the file name."""
    log = append_feedback_log(spark, data_dir)
    folder = version_path(dataset_root(spark, data_dir), "feedback_files", new_version())
    feedback_files.write_user_files(log, folder)
    return feedback_files.read_user_files(spark, folder)
