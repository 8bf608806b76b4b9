"""The nightly job: new feedback and uploads in, every listener's next list out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import LIST_SIZE
from encore.operators import feedback as FB
from encore.plans.catalog import resolve_track
from encore.plans.feedback import clicks, lookups, upload_lines
from encore.plans.model import Snapshot, fit_snapshot, rank_listeners
from encore.plans.prepare import prepared

SNAPSHOT = "nightly_snapshot"
RATING_RANGE = (0.0, 10.0)


def checked_uploads(lines: DataFrame, users: DataFrame, artists: DataFrame) -> DataFrame:
    """Parsed upload lines with ``user_id`` and the ``reason`` why a line
    cannot be trained on: malformed, unknown_user, unknown_artist or
    rating_out_of_range; null when it can."""
    known = artists.select("artist_id", F.lit(True).alias("_known"))
    reason = (F.when(F.col("status") == "rejected", F.lit("malformed"))
              .when(F.col("user_id").isNull(), F.lit("unknown_user"))
              .when(F.col("_known").isNull(), F.lit("unknown_artist"))
              .when(~F.col("rating").between(*RATING_RANGE), F.lit("rating_out_of_range")))
    return (lines.where(F.col("status") != "dropped").join(users.select("user_sha1", "user_id"), "user_sha1", "left")
            .join(known, "artist_id", "left")
            .select("post_id", "line_no", "line", "user_id", "artist_id", "rating", reason.alias("reason")))


def nightly_refresh(spark: SparkSession, data_dir: str, k: int = LIST_SIZE) -> DataFrame:
    """Refit on plays, feedback and usable uploads, and list ``k`` artists with a track for every listener.

    Ratings, statistics, model, lists, unusable upload lines and unresolved
    feedback become current together, as one version; a rerun replaces them.
    """
    ready = prepared(spark, data_dir)
    names, users = lookups(spark, data_dir)
    events = clicks(spark, data_dir)
    uploads = checked_uploads(upload_lines(spark, data_dir), users, ready.table(spark, "artists"))
    ratings = FB.append_ratings(ready.table(spark, "ratings"), FB.resolved_events(events, names, users))
    ratings = FB.append_ratings(ratings, uploads.where("reason is null"))

    def add_tables(snap: Snapshot) -> None:
        rejects = FB.rejected_events(FB.resolve(events, names, users))
        rejects.write.parquet(f"{snap.path}/feedback_rejects")
        uploads.where("reason is not null").write.parquet(f"{snap.path}/upload_rejects")
        tracks = resolve_track(spark, data_dir).select("artist_id", "track_id")
        lists = rank_listeners(spark, snap, k).join(tracks, "artist_id", "left")
        lists.select("user_id", "rank", "artist_id", "artist_name", "score", "n_ratings",
                     "track_id").write.parquet(f"{snap.path}/lists")

    snap = fit_snapshot(spark, data_dir, ratings, names, name=SNAPSHOT,
                        stored_catalog=f"{ready.path}/catalog", add_tables=add_tables)
    return spark.read.parquet(f"{snap.path}/lists")
