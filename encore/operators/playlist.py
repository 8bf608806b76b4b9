"""What a listening session plays: a seed artist, then one artist per click.

A click in slot ``s`` of a list plays the list's artist of rank ``s`` + 1.  A
list keeps the ranking that was valid at its first click; rankings published
while it plays count from the next list on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.numbering import DEFAULT_BUCKET_WIDTH

SESSION = ["user_sha1", "session_id"]


def valid_versions(starts: DataFrame, versions: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """As-of join: ``starts`` (``user_id, event_id``) with ``valid_from``, the listener's
    latest version (``user_id, valid_from``) at or before the event; null if there is none.

    Both sides are merged in event order and the newest version is carried along.
    Buckets of event ids bound what one task sorts, however active a listener is.
    """
    merged = starts.select("user_id", F.col("event_id").alias("at"), F.lit(True).alias("start"),
                           F.lit(None).cast("long").alias("version"))
    merged = merged.union(versions.select("user_id", "valid_from", F.lit(False), "valid_from").distinct())
    merged = merged.withColumn("bucket", F.floor(F.col("at") / bucket_width))
    so_far = Window.partitionBy("user_id", "bucket").orderBy("at", "start").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = merged.groupBy("user_id", "bucket").agg(F.max("version").alias("last")).select(
        "user_id", "bucket", F.max("last").over(before).alias("carried"))
    return (merged.withColumn("inside", F.max("version").over(so_far)).where("start")
            .join(carried, ["user_id", "bucket"])
            .select("user_id", F.col("at").alias("event_id"), F.coalesce("inside", "carried").alias("valid_from")))


def next_artists(slots: DataFrame, lists: DataFrame, seed_artist_id: int,
                 bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The artist that every click plays next, and the one that opens each session.

    ``slots`` are playlist positions with the ``user_id`` (or null) of the listener;
    ``lists`` has ``user_id, valid_from, rank, artist_id, score``, where ``valid_from``
    is the event a ranking counts from.  Opening rows have ``n`` = 0, the seed artist
    and no event.  A click without a ranking, or beyond the end of a short one, plays none.
    """
    starts = slots.where("slot = 0 and user_id is not null")
    valid = valid_versions(starts.select("user_id", "event_id"), lists.select("user_id", "valid_from"), bucket_width)
    valid = starts.select(*SESSION, "list_no", "event_id").join(valid.drop("user_id"), "event_id").drop("event_id")
    # Listeners without an id match no list; a key of their own keeps them from meeting in one task.
    key = F.coalesce(F.col("user_id").cast("long"), -1 - F.col("event_id"))
    clicks = slots.join(valid, [*SESSION, "list_no"], "left").select(
        "*", key.alias("_key"), (F.col("slot") + 1).alias("rank"))
    ranked = lists.select(F.col("user_id").cast("long").alias("_key"), "valid_from", "rank", "artist_id", "score")
    columns = ["event_id", *SESSION, "user_id", "n", "list_no", "slot", "artist_id", "score"]
    played = clicks.join(ranked, ["_key", "valid_from", "rank"], "left").select(columns)
    opening = {"event_id": None, "n": 0, "list_no": None, "slot": None, "artist_id": seed_artist_id, "score": None}
    return played.union(slots.where("n = 1").select(*[
        F.lit(opening[c]).cast(played.schema[c].dataType).alias(c) if c in opening else F.col(c) for c in columns]))
