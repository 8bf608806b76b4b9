"""Playlists of listening sessions, each list ranked on the feedback before it."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import LIST_SIZE, checkpointed, dataset_root
from encore.operators import feedback as FB
from encore.operators.playlist import next_artists
from encore.plans.catalog import resolve_track
from encore.plans.model import current_snapshot, fit_snapshot, rank_listeners, resolved_feedback
from encore.plans.prepare import prepared, user_ids
from encore.sources.publish import publish
from encore.sources.tables import read_table

REFITS = 1      # each one is a full fit; raise it for fresher lists
FITS_AT_ONCE = 2    # a fit has fewer tasks than a cluster has cores; each needs memory and disk of its own


def refit_points(slots: DataFrame, refits: int) -> list[int]:
    """The events before which the recommender is refitted, evenly over the feedback; the first event comes first."""
    first, last = slots.agg(F.min("event_id"), F.max("event_id")).first()
    if first is None:
        return []
    return sorted({first + (last + 1 - first) * i // (refits + 1) for i in range(refits + 1)})


def ranked_lists(spark: SparkSession, data_dir: str, slots: DataFrame, k: int = LIST_SIZE,
                 refits: int = REFITS) -> DataFrame:
    """``user_id, valid_from, rank, artist_id, score``: rankings for every listener who begins a list.

    The first model learns from plays alone, each later one also from the feedback
    before its ``valid_from``.  A listener is ranked by the models that were current
    when one of their lists began.  Publishes the ``playlist_rankings`` table.
    """
    ready = prepared(spark, data_dir)
    feedback = resolved_feedback(spark, data_dir)
    points = refit_points(slots, refits)

    def ranked(start: int, end: int | None) -> DataFrame:
        begun = slots.where("slot = 0 and user_id is not null").where(F.col("event_id") >= start)
        begun = begun if end is None else begun.where(F.col("event_id") < end)
        snapshot = current_snapshot(spark, data_dir) if start == points[0] else fit_snapshot(
            spark, data_dir, FB.append_ratings(ready.table(spark, "ratings"), feedback.where(F.col("event_id") < start)),
            ready.table(spark, "catalog"), name="playlist_model", stored_catalog=f"{ready.path}/catalog")
        lists = rank_listeners(spark, snapshot, k, listeners=begun.select("user_id").distinct())
        return lists.select("user_id", F.lit(start).cast("long").alias("valid_from"), "rank", "artist_id", "score")

    with ThreadPool(FITS_AT_ONCE) as pool:  # no model needs another one
        made = pool.starmap(inheritable_thread_target(spark)(ranked), zip(points, [*points[1:], None]), chunksize=1)
    empty = spark.createDataFrame([], "user_id int, valid_from long, rank int, artist_id int, score float")
    path = publish(reduce(DataFrame.union, made, empty), dataset_root(spark, data_dir), "playlist_rankings")
    return spark.read.parquet(path)


def seed_artist(spark: SparkSession, data_dir: str) -> int | None:
    """The artist with the most ratings (of several, the smallest id), among those with a name."""
    snapshot = current_snapshot(spark, data_dir)
    named = snapshot.stats(spark).join(snapshot.catalog(spark), "artist_id", "left_semi")
    row = named.orderBy(F.desc("n_ratings"), "artist_id").first()
    return None if row is None else row.artist_id


def playlist_with_tracks(spark: SparkSession, data_dir: str, k: int = LIST_SIZE, refits: int = REFITS,
                         seed_artist_id: int | None = None) -> DataFrame:
    """For every like/dislike click, the artist that plays next and the track chosen for it.

    A session opens with the seed artist (row ``n`` = 0, by default the most rated
    one).  Clicks then walk through lists of 20; each list is ranked by the model that
    was current when it began, so it follows the feedback given before.  Clicks of
    unknown listeners, or beyond the end of a short list, have no artist and track.
    """
    events = FB.feedback_to_rating(read_table(spark, data_dir, "listen_events"))
    slots = checkpointed(FB.playlist_slots(events).join(user_ids(spark, data_dir), "user_sha1", "left"))
    lists = ranked_lists(spark, data_dir, slots, k, refits)
    if seed_artist_id is None:
        seed_artist_id = seed_artist(spark, data_dir)
    played = next_artists(slots, lists, seed_artist_id)

    tracks = resolve_track(spark, data_dir).select("artist_id", "track_id", F.col("source").alias("track_source"))
    chosen = tracks.join(prepared(spark, data_dir).table(spark, "catalog"), "artist_id", "full")
    # Rows without an artist match nothing, so they need not meet in one task.
    key = F.coalesce(F.col("artist_id").cast("long"), -1 - F.coalesce("event_id", F.lit(0)))
    chosen = chosen.withColumn("_key", F.col("artist_id").cast("long")).drop("artist_id")
    return played.withColumn("_key", key).join(chosen, "_key", "left").select(
        "event_id", "user_sha1", "session_id", "user_id", "n", "list_no", "slot", "artist_id", "artist_name", "score",
        "track_id", "track_source")
