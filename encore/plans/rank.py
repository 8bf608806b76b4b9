"""Statistics, candidates and stand-in rankings over the training ratings.

The stand-in score ``((31u + 17a) mod 1000) / 100`` replaces the model so
that candidate selection, the support filter, the name and count joins,
top-k, list merging and export can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.config import LIST_SIZE, MIN_RATINGS, checkpointed, dataset_root
from encore.operators import candidates as C
from encore.operators import stats as S
from encore.operators.ranking import top_k_per_user
from encore.plans.prepare import prepared, training_ratings
from encore.sources.publish import publish

MERGE_LISTS = (0, 1, 2, 3)
MERGE_LIST_SIZE = 10


def artist_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.artist_rating_stats(training_ratings(spark, data_dir))


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.artist_popularity(training_ratings(spark, data_dir))


def min_support_artists(spark: SparkSession, data_dir: str,
                        min_ratings: int = MIN_RATINGS) -> DataFrame:
    return S.min_support(S.artist_rating_stats(training_ratings(spark, data_dir)), min_ratings)


def other_users_ratings(spark: SparkSession, data_dir: str, user_id: int = 0) -> DataFrame:
    return S.other_users_ratings(training_ratings(spark, data_dir), user_id)


def tag_ratings_with_genre(spark: SparkSession, data_dir: str, genre: int = 1) -> DataFrame:
    """Every training rating with a constant placeholder ``genre``."""
    return training_ratings(spark, data_dir).withColumn("genre", F.lit(genre).cast("int"))


def candidate_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.candidate_pairs(training_ratings(spark, data_dir), unrated=False)


def unrated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.candidate_pairs(training_ratings(spark, data_dir), unrated=True)


def eligible_artists(ratings: DataFrame, artist_names: DataFrame,
                     min_ratings: int = MIN_RATINGS) -> DataFrame:
    """``artist_id, artist_name, n_ratings`` of artists that may be offered:
    in the catalog and with at least ``min_ratings`` rating rows."""
    support = S.min_support(S.artist_rating_stats(ratings), min_ratings)
    return artist_names.join(support.select("artist_id", "n_ratings"), "artist_id")


def stand_in_lists(spark: SparkSession, data_dir: str, k: int, unrated: bool,
                   lists=(0,)) -> tuple[DataFrame, DataFrame]:
    """(ranked rows ``user_id, list_no, artist_id, score, rank``, eligible)."""
    ready = prepared(spark, data_dir)
    ratings = ready.table(spark, "ratings")
    eligible = checkpointed(eligible_artists(ratings, ready.table(spark, "catalog")))
    users = (ratings.select("user_id").distinct()
             .join(C.exclusions(ratings, unrated, eligible), "user_id", "left"))
    return top_k_per_user(users, eligible, k, kind="stand_in", lists=lists), eligible


def _named(ranked: DataFrame, eligible: DataFrame) -> DataFrame:
    return ranked.join(eligible, "artist_id").select(
        "user_id", "artist_id", "artist_name", "score", "n_ratings", "rank")


def injected_top_k(spark: SparkSession, data_dir: str, k: int = LIST_SIZE) -> DataFrame:
    ranked, eligible = stand_in_lists(spark, data_dir, k, unrated=False)
    return _named(ranked, eligible)


def injected_top_k_unrated(spark: SparkSession, data_dir: str, k: int = LIST_SIZE) -> DataFrame:
    ranked, eligible = stand_in_lists(spark, data_dir, k, unrated=True)
    return _named(ranked, eligible)


def merge_ranked_lists(ranked: DataFrame, k: int, dedupe: bool) -> DataFrame:
    """Merge several ranked lists per listener into one list of ``k``.

    Without ``dedupe`` an artist held by two lists may appear twice; with it
    each artist keeps its best entry (ties: lowest list number).  Each
    listener holds at most ``lists * list size`` rows, so the per-listener
    windows are bounded.
    """
    rows = ranked.select("user_id", "artist_id", "score", F.col("list_no"))
    if dedupe:
        rows = rows.repartition("user_id")  # serves both windows
        best = Window.partitionBy("user_id", "artist_id").orderBy(
            F.col("score").desc(), F.col("list_no").asc())
        rows = rows.withColumn("_b", F.row_number().over(best)).where("_b = 1").drop("_b")
    order = Window.partitionBy("user_id").orderBy(
        F.col("score").desc(), F.col("artist_id").asc(), F.col("list_no").asc())
    return (rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", "rank", "artist_id", "score", "list_no"))


def merge_top_k(spark: SparkSession, data_dir: str, k: int = LIST_SIZE) -> DataFrame:
    ranked, _ = stand_in_lists(spark, data_dir, MERGE_LIST_SIZE, unrated=False, lists=MERGE_LISTS)
    return merge_ranked_lists(ranked, k, dedupe=False)


def merge_top_k_dedupe(spark: SparkSession, data_dir: str, k: int = LIST_SIZE) -> DataFrame:
    ranked, _ = stand_in_lists(spark, data_dir, MERGE_LIST_SIZE, unrated=False, lists=MERGE_LISTS)
    return merge_ranked_lists(ranked, k, dedupe=True)


DOC_ENTRY = "array<struct<artist_id:int,artist_name:string,score:double,n_ratings:bigint>>"


def parse_recommendation_documents(docs: DataFrame) -> DataFrame:
    """Rows back from ``user_id, doc`` documents, rank taken from array order."""
    return docs.select("user_id", F.posexplode(F.from_json("doc", DOC_ENTRY)).alias("pos", "e")).select(
        "user_id", "e.artist_id", "e.artist_name", "e.score", "e.n_ratings",
        (F.col("pos") + 1).cast("int").alias("rank"))


def recommendation_documents(ranked: DataFrame) -> DataFrame:
    """``user_id, doc``: each listener's list as one JSON array in rank order.
    A list holds at most k entries, so collecting it per listener is bounded."""
    entry = F.struct("rank", "artist_id", "artist_name", "score", "n_ratings")
    docs = ranked.groupBy("user_id").agg(F.array_sort(F.collect_list(entry)).alias("_l"))
    objects = F.transform("_l", lambda e: F.struct(
        e["artist_id"].alias("artist_id"), e["artist_name"].alias("artist_name"),
        e["score"].alias("score"), e["n_ratings"].alias("n_ratings")))
    return docs.select("user_id", F.to_json(objects).alias("doc"))


def export_recommendations_json(spark: SparkSession, data_dir: str,
                                k: int = LIST_SIZE) -> DataFrame:
    """Write one JSON document per listener (the exchange format between
    serving nodes) and return the documents read back."""
    docs = recommendation_documents(injected_top_k(spark, data_dir, k))
    path = publish(docs, dataset_root(spark, data_dir), "recommendation_docs", fmt="json")
    return spark.read.schema("user_id int, doc string").json(path)
