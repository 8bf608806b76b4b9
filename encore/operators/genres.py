"""Genres of artists, taken from what listeners tag them with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expressions import words
from encore.functions.fold import distinct_labels


def artist_genres(artists: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """``artist_id, genre, n_lines`` for every artist of the dictionary.

    The genre is the label found in most of the artist's tag lines; ties go to the
    label found in more lines of all artists, then to the smaller label.  A line
    counts once for each of its labels.  Artists without a label, and lines
    without an artist key, get a null genre.  Lines are counted where they are
    read, so neither a popular artist nor a frequent label gathers in one task.
    """
    found = (tag_lines.select("artist_mbid", F.explode(distinct_labels(words(F.col("text")))).alias("genre"))
             .groupBy("artist_mbid", "genre").agg(F.count("*").alias("n_lines")))
    everywhere = found.groupBy("genre").agg(F.sum("n_lines").alias("n_all"))
    most = (found.where("artist_mbid != ''").join(everywhere, "genre").groupBy("artist_mbid")
            .agg(F.min(F.struct((-F.col("n_lines")).alias("fewer"), (-F.col("n_all")).alias("rarer"), "genre")).alias("best")))
    return artists.join(most, "artist_mbid", "left").select(
        "artist_id", F.col("best.genre").alias("genre"), F.coalesce(-F.col("best.fewer"), F.lit(0)).cast("long").alias("n_lines"))
