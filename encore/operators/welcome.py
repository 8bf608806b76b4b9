"""First playlists for accounts that have not played anything yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.config import LIST_SIZE


def market_tracks(top_tracks: DataFrame) -> DataFrame:
    """``country, artist_mbid, track_id``: the artist's best placed track in each market."""
    return (top_tracks.where("track_id is not null").groupBy("country", "artist_mbid")
            .agg(F.min_by("track_id", F.struct("position", "track_id")).alias("track_id")))


def first_places(ranked: DataFrame, length: int) -> DataFrame:
    """The first ``length`` rows of each country, with ``rank`` numbered anew without gaps."""
    place = F.row_number().over(Window.partitionBy("country").orderBy("rank"))
    return ranked.withColumn("place", place).where(F.col("place") <= length).select(
        "country", F.col("place").alias("rank"), "artist_id", "track_id")


def welcome_playlists(accounts: DataFrame, by_country: DataFrame, overall: DataFrame,
                      length: int = LIST_SIZE) -> DataFrame:
    """``account_id, rank, artist_id, track_id`` for ``accounts`` (``account_id, country``).

    ``by_country`` (``country, rank, artist_id, track_id``) ranks the playable
    artists of each market, ``overall`` (the same without ``country``) those of all.
    An account whose country is null or has no list gets the overall one.
    """
    local = first_places(by_country.where("country is not null"), length)
    general = first_places(overall.orderBy("rank").limit(length).withColumn("country", F.lit(None).cast("string")), length)
    markets = local.select(F.col("country").alias("market")).distinct()
    placed = accounts.join(markets, F.col("country") == F.col("market"), "left").select("account_id", "market")
    lists = local.unionByName(general)
    return placed.join(lists, F.col("market").eqNullSafe(F.col("country"))).select("account_id", "rank", "artist_id", "track_id")
