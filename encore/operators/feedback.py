"""Player feedback: clicks to ratings, id resolution, logs and upserts.

Redelivered events share an ``event_id`` and are identical, so every step
deduplicates on ``event_id``; a rerun or a replayed batch therefore never
adds rows.  Event time plays no part: order is ``event_id`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.config import DISLIKE_RATING, LIKE_RATING, PLAYLIST_LENGTH
from encore.operators.numbering import sequence_numbers


def click_rating() -> F.Column:
    """8 for an exact ``like``, 2 for an exact ``dislike``, else null."""
    return (F.when(F.col("action") == "like", F.lit(LIKE_RATING))
            .when(F.col("action") == "dislike", F.lit(DISLIKE_RATING)))


def feedback_to_rating(events: DataFrame) -> DataFrame:
    """One row per distinct like/dislike event with its rating.

    Redeliveries of an event are identical rows, so removing repeated whole
    rows keeps one row per ``event_id``; as a grouping on all columns this is
    a hash aggregation with map-side combining, where keeping the first row
    per ``event_id`` would sort every event."""
    rated = (events.where(F.col("action").isin("like", "dislike"))
             .select("event_id", "user_sha1", "session_id", "artist_name",
                     click_rating().alias("rating")))
    return rated.distinct()


def name_key(name: F.Column, ignore_case: bool) -> F.Column:
    return F.lower(name) if ignore_case else name


def name_index(catalog: DataFrame, ignore_case: bool = False) -> DataFrame:
    """``_name_key, artist_id``: the smallest catalog id of each name, compared
    exactly, or ignoring case when ``ignore_case``."""
    return (catalog.groupBy(name_key(F.col("artist_name"), ignore_case).alias("_name_key"))
            .agg(F.min("artist_id").alias("artist_id")))


def _with_name_key(feedback: DataFrame, ignore_case: bool) -> DataFrame:
    return feedback.withColumn("_name_key", name_key(F.col("artist_name"), ignore_case))


def resolve(feedback: DataFrame, catalog: DataFrame, users: DataFrame,
            ignore_case: bool = False) -> DataFrame:
    """Feedback rows with ``artist_id``, ``user_id`` (null when unresolved)
    and ``reason`` (null when both resolved)."""
    joined = (_with_name_key(feedback, ignore_case)
              .join(name_index(catalog, ignore_case), "_name_key", "left")
              .join(users.select("user_sha1", "user_id"), "user_sha1", "left"))
    reason = (F.when(F.col("artist_id").isNull(), F.lit("unknown_artist"))
              .when(F.col("user_id").isNull(), F.lit("unknown_user")))
    return joined.withColumn("reason", reason)


def resolved_events(feedback: DataFrame, catalog: DataFrame, users: DataFrame,
                    ignore_case: bool = False) -> DataFrame:
    """Feedback whose artist name and listener both resolve, with their ids."""
    return (_with_name_key(feedback, ignore_case)
            .join(name_index(catalog, ignore_case), "_name_key")
            .join(users.select("user_sha1", "user_id"), "user_sha1")
            .select("event_id", "user_id", "session_id", "artist_id", "rating"))


def rejected_events(resolution: DataFrame) -> DataFrame:
    return resolution.where(F.col("reason").isNotNull()).select(
        "event_id", "user_sha1", "artist_name", "reason")


def append_ratings(ratings: DataFrame, resolved: DataFrame) -> DataFrame:
    """Bag union: every training row plus one row per resolved event."""
    return ratings.select("user_id", "artist_id", "rating").unionByName(
        resolved.select("user_id", "artist_id", "rating"))


def upsert_ratings(resolved: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current rating per (listener, artist): the event with the largest id
    wins.  ``current`` (same columns as the result) is merged in, so applying
    events in any batching, or twice, gives the same table."""
    rows = resolved.select("user_id", "artist_id", "rating",
                           F.col("event_id").alias("last_event_id"))
    if current is not None:
        rows = rows.unionByName(current.select("user_id", "artist_id", "rating", "last_event_id"))
    return latest_per_pair(rows)


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """Fold ``user_id, artist_id, rating, last_event_id`` rows to the row with
    the largest event id per pair.  The fold is associative, so partial
    results (per batch, per file) can be folded again in any grouping."""
    return rows.groupBy("user_id", "artist_id").agg(
        F.max_by("rating", "last_event_id").alias("rating"),
        F.max("last_event_id").alias("last_event_id"))


def feedback_log(resolved: DataFrame) -> DataFrame:
    """Log rows of resolved events.  Resolution keeps one row per event
    (clicks are deduplicated and both lookups are one-to-one), so no further
    deduplication is needed."""
    return resolved.select("event_id", "user_id", "artist_id", "rating")


def playlist_slots(feedback: DataFrame, list_length: int = PLAYLIST_LENGTH) -> DataFrame:
    """Position ``n`` of each event in its session, with the list it belongs
    to and its slot in that list.  Numbering is bucketed on ``event_id``, so a
    very long session is never handled by one task."""
    numbered = sequence_numbers(feedback.select("event_id", "user_sha1", "session_id"),
                                "event_id", "n", partition_cols=["user_sha1", "session_id"],
                                start=1)
    return numbered.select(
        "event_id", "user_sha1", "session_id", F.col("n").cast("long").alias("n"),
        F.expr(f"(n - 1) div {list_length}").cast("long").alias("list_no"),
        F.expr(f"(n - 1) % {list_length}").cast("int").alias("slot"))
