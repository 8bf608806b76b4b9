"""Per-artist rating statistics and support filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.config import MIN_RATINGS
from encore.operators.numbering import global_rank, group_rank


# Sums are exact for ratings of up to twelve decimals.
RATING_SUM = "decimal(38,12)"


def exact_mean(sum_col: F.Column, n_col: F.Column) -> F.Column:
    return (sum_col.cast("double") / n_col.cast("double")).alias("avg_rating")


def rating_sums(ratings: DataFrame) -> DataFrame:
    """``artist_id, n_ratings, sum_rating``; the sum is exact decimal, so
    the mean does not depend on summation order or partitioning."""
    return ratings.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum(F.col("rating").cast(RATING_SUM)).alias("sum_rating"))


def artist_rating_stats(ratings: DataFrame) -> DataFrame:
    """``artist_id, n_ratings, avg_rating`` over a ratings bag (repeats count)."""
    sums = rating_sums(ratings)
    return sums.select("artist_id", "n_ratings", exact_mean(F.col("sum_rating"), F.col("n_ratings")))


def min_support(stats: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    return stats.where(F.col("n_ratings") >= min_ratings)


def artist_popularity(ratings: DataFrame) -> DataFrame:
    """Artists ranked by rating rows, most first, ties by ascending id."""
    counts = ratings.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    ranked = global_rank(counts, [F.col("n_ratings").desc(), F.col("artist_id").asc()])
    return ranked.select("artist_id", "n_ratings", F.col("rank").cast("int").alias("rank"))


def other_users_ratings(ratings: DataFrame, user_id: int = 0) -> DataFrame:
    return ratings.where(F.col("user_id") != F.lit(user_id))


def popularity_by_country(plays: DataFrame, countries: DataFrame) -> DataFrame:
    """Artists ranked within each country by rating rows, ties by ascending id.

    ``plays`` has ``user_id, artist_id, plays, rating``; ``countries`` has one
    ``country`` per ``user_id``.  Other listeners' plays are left out.
    """
    totals = plays.join(countries, "user_id").groupBy("country", "artist_id").agg(
        F.sum(F.col("plays").cast("decimal(28,0)")).alias("n_plays"), F.count("rating").alias("n_ratings"))
    ranked = group_rank(totals, ["country"], [F.col("n_ratings").desc(), F.col("artist_id").asc()])
    return ranked.select("country", "artist_id", "n_plays", "n_ratings", "rank")
