"""Choosing one playable track per artist from music-API metadata.

First choice: the artist's top track in the ``US`` market with the lowest
position (ties: smallest track id).  Otherwise the first track (lowest
position, then track id) of the artist's first album (lowest position,
then album id); later albums are never tried.  Otherwise none.
Every choice is a ``min_by`` over a struct key, a partial aggregation, so an
artist with very many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MARKET = "US"


def first_market_track(top_tracks: DataFrame, market: str = DEFAULT_MARKET) -> DataFrame:
    return (top_tracks.where(F.col("country") == market)
            .groupBy("artist_mbid")
            .agg(F.min_by("track_id", F.struct("position", "track_id")).alias("top_track")))


def first_album(albums: DataFrame) -> DataFrame:
    return albums.groupBy("artist_mbid").agg(
        F.min_by("album_id", F.struct("position", "album_id")).alias("album_id"))


def first_album_track(album_tracks: DataFrame) -> DataFrame:
    return album_tracks.groupBy("album_id").agg(
        F.min_by("track_id", F.struct("position", "track_id")).alias("album_track"))


def resolve_track(artists: DataFrame, top_tracks: DataFrame, albums: DataFrame,
                  album_tracks: DataFrame, market: str = DEFAULT_MARKET,
                  url_prefix: str | None = None) -> DataFrame:
    """``artist_id, artist_mbid, track_id, source`` for every artist with a
    key; with ``url_prefix`` also ``track_url`` (prefix + track id, null
    when no track was chosen)."""
    keyed = artists.where(F.col("artist_mbid").isNotNull()).select("artist_id", "artist_mbid")
    album_pick = first_album(albums).join(first_album_track(album_tracks), "album_id", "left")
    chosen = (keyed.join(first_market_track(top_tracks, market), "artist_mbid", "left")
              .join(album_pick.select("artist_mbid", "album_track"), "artist_mbid", "left"))
    source = (F.when(F.col("top_track").isNotNull(), F.lit("top"))
              .when(F.col("album_track").isNotNull(), F.lit("album")))
    picked = chosen.select("artist_id", "artist_mbid",
                           F.coalesce("top_track", "album_track").alias("track_id"),
                           source.alias("source"))
    if url_prefix is not None:
        picked = picked.withColumn("track_url", F.concat(F.lit(url_prefix), F.col("track_id")))
    return picked
