"""Keyword statistics for the bubble chart.

Words are maximal runs of non-white-space characters (Unicode White_Space),
kept exactly as written.  Counting is a partial aggregation, so a very
frequent word never gathers in one task; folding runs once per distinct
word, after counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.config import LIKE_RATING
from encore.functions.expressions import words
from encore.functions.fold import ascii_fold
from encore.operators.numbering import global_rank, group_rank


def keyword_counts(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` over every line of ``text_col``."""
    return (lines.select(F.explode(words(F.col(text_col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def fold_vocabulary(counts: DataFrame) -> DataFrame:
    """``word, folded``: NFKD decomposition with non-ASCII code points removed."""
    return counts.select("word", ascii_fold(F.col("word")).alias("folded"))


def folded_counts(counts: DataFrame) -> DataFrame:
    """``word, folded, n``."""
    return counts.select("word", ascii_fold(F.col("word")).alias("folded"), "n")


def keyword_bubbles(counts: DataFrame) -> DataFrame:
    """``word, folded, n, rank`` by count descending, then folded label, then
    word (code point order)."""
    ranked = global_rank(folded_counts(counts), [F.col("n").desc(), F.col("folded").asc(), F.col("word").asc()])
    return ranked.select("word", "folded", "n", F.col("rank").cast("int").alias("rank"))


def merged_bubbles(words: DataFrame) -> DataFrame:
    """One bubble per non-empty folded label, counts summed."""
    merged = (words.where(F.col("folded") != "")
              .groupBy("folded").agg(F.sum("n").cast("long").alias("n")))
    ranked = global_rank(merged, [F.col("n").desc(), F.col("folded").asc()])
    return ranked.select("folded", "n", F.col("rank").cast("int").alias("rank"))


def favorite_keywords(ratings: DataFrame, catalog: DataFrame,
                      min_rating: float = LIKE_RATING) -> DataFrame:
    """``user_id, word, n``: words in the names of each listener's favourite
    artists (rating at least ``min_rating``); every favourite row counts."""
    favourites = ratings.where(F.col("rating") >= min_rating).select("user_id", "artist_id")
    named = favourites.join(catalog.select("artist_id", "artist_name"), "artist_id")
    return (named.select("user_id", F.explode(words(F.col("artist_name"))).alias("word"))
            .groupBy("user_id", "word").agg(F.count(F.lit(1)).alias("n")))


def listener_bubbles(favourites: DataFrame) -> DataFrame:
    """``user_id, word, folded, n, rank``: each listener's favourite words by
    count descending, then folded label, then word (code point order)."""
    folded = favourites.select("user_id", "word", ascii_fold(F.col("word")).alias("folded"), "n")
    ranked = group_rank(folded, ["user_id"], [F.col("n").desc(), F.col("folded").asc(), F.col("word").asc()])
    return ranked.select("user_id", "word", "folded", "n", "rank")
