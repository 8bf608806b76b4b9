"""Recommender jobs: fit, score, rank, retrain and evaluate.

The recommender is explicit-feedback ALS from ``pyspark.ml`` with the
published settings (rank 10, 20 iterations, regularization 0.2 scaled by
each id's rating count, seed 5).  A fit is published as one *snapshot*: the
model, the per-artist statistics of the ratings it was fitted on, and a
manifest naming those ratings and the catalog (stored tables are referenced,
new ones written inside the snapshot), made current by a single version
record, so a reader never pairs a model with other statistics.  Jobs in one
application share the snapshot of their dataset instead of refitting.
"""

from __future__ import annotations

import gc
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore import config
from encore.config import LIST_SIZE, checkpointed, dataset_root, ensure_checkpoint_dir
from encore.operators import candidates as C
from encore.operators import feedback as FB
from encore.operators import stats as S
from encore.operators import uploads as U
from encore.operators.ranking import top_k_per_user
from encore.plans.prepare import prepared, training_ratings, user_ids
from encore.plans.rank import eligible_artists
from encore.sources.publish import commit_version, new_version, publish, version_path
from encore.sources.tables import read_table

SNAPSHOT = "model_snapshot"
# Largest artist list (id, name, count) joined to rankings by broadcast.
MAX_BROADCAST_NAMES = 500_000
# Iterations of a fit after which the vectors it sent are removed from disk.
CHECKPOINT_INTERVAL = 2


@dataclass(frozen=True)
class Snapshot:
    """A published fit: ``model`` and ``stats`` inside ``path``; the ratings
    and catalog it used, either inside ``path`` or in an already stored
    table (a manifest in ``path`` names both locations)."""
    path: str
    ratings_path: str
    catalog_path: str

    def ratings(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.ratings_path)

    def stats(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/stats")

    def catalog(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.catalog_path)

    def model(self) -> ALSModel:
        series = self.path.rsplit("/v=", 1)[0]
        path, fitted = _FITTED.get(series, (None, None))
        return fitted if path == self.path else ALSModel.load(f"{self.path}/model")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Snapshot":
        row = spark.read.json(f"{path}/manifest").first()
        return Snapshot(path, row["ratings"], row["catalog"])


_CURRENT: dict[tuple[str, str], Snapshot] = {}
# The latest model fitted in this process per snapshot series, so a job that
# has just fitted and saved a model does not read it back.  Only the latest
# is kept: a stream that refits per batch must not accumulate models.
_FITTED: dict[str, tuple[str, ALSModel]] = {}


def als(**overrides) -> ALS:
    params = dict(rank=config.ALS_RANK, maxIter=config.ALS_MAX_ITER,
                  regParam=config.ALS_REG_PARAM, seed=config.ALS_SEED,
                  implicitPrefs=False, nonnegative=False, coldStartStrategy="drop",
                  checkpointInterval=CHECKPOINT_INTERVAL,
                  userCol="user_id", itemCol="artist_id", ratingCol="rating")
    params.update(overrides)
    return ALS(**params).setPredictionCol("score")


def block_counts(n_ratings: int, ratings_per_block: int = 100_000) -> dict:
    """ALS block counts, from the ratings alone: starting factors depend on
    the blocks, so the same ratings must get the same blocks on any cluster.

    In every iteration each vector is sent to all blocks that hold one of its
    ratings; with many small blocks that is nearly one vector per rating.  So
    from 12 blocks of listeners and 6 of artists on (fewer, as the listeners
    outnumber them), blocks first grow to 8 and 16 million ratings, at some
    ten bytes each, before there are more."""
    def blocks(most_small: int, largest: int) -> int:
        return max(2, min(most_small, -(-n_ratings // ratings_per_block)), -(-n_ratings // largest))

    return {"numUserBlocks": blocks(12, 8_000_000), "numItemBlocks": blocks(6, 16_000_000)}


def fit(ratings: DataFrame, **parameters) -> ALSModel:
    """Fit the recommender on ``ratings``; ``parameters`` replace the published ones.

    A fit leaves vectors and shuffled ratings on disk.  Spark removes them once
    the driver has collected the fit as garbage, which on a large heap may come
    after many fits, so each fit first has the earlier ones collected.  Those
    whose model is still referenced stay."""
    gc.collect()  # Python's references first; Spark drops them while it counts
    blocks = block_counts(ratings.count())
    ratings.sparkSession._jvm.System.gc()
    return als(**blocks, **parameters).fit(ratings)


def fit_snapshot(spark: SparkSession, data_dir: str, ratings: DataFrame,
                 artist_names: DataFrame, name: str = SNAPSHOT,
                 stored_ratings: str | None = None, stored_catalog: str | None = None,
                 add_tables: Callable[[Snapshot], None] | None = None,
                 parameters: dict | None = None) -> Snapshot:
    """Fit on ``ratings`` and publish stats, model and a manifest of the
    ratings and catalog used; ``add_tables`` may write more tables into the
    snapshot's path before it becomes current.  Tables already stored (``stored_ratings``,
    ``stored_catalog``) are referenced, not copied; others are written into
    the snapshot first, so the model is always fitted on stored data.
    ``parameters`` of the model replace the published ones."""
    ensure_checkpoint_dir(spark)
    root = dataset_root(spark, data_dir)
    version = new_version()
    base = version_path(root, name, version)
    if stored_ratings is None:
        stored_ratings = f"{base}/ratings"
        ratings.write.mode("overwrite").parquet(stored_ratings)
    if stored_catalog is None:
        stored_catalog = f"{base}/catalog"
        artist_names.write.mode("overwrite").parquet(stored_catalog)
    stored = spark.read.parquet(stored_ratings)
    S.artist_rating_stats(stored).write.mode("overwrite").parquet(f"{base}/stats")
    stored = stored.cache()
    model = fit(stored, **(parameters or {}))
    model.write().overwrite().save(f"{base}/model")
    stored.unpersist()
    _FITTED[base.rsplit("/v=", 1)[0]] = (base, model)
    manifest = spark.createDataFrame([(stored_ratings, stored_catalog)], "ratings string, catalog string")
    manifest.coalesce(1).write.mode("overwrite").json(f"{base}/manifest")
    snap = Snapshot(base, stored_ratings, stored_catalog)
    if add_tables is not None:
        add_tables(snap)
    commit_version(spark, root, name, version)
    return snap


def _key(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, prepared(spark, data_dir).path


def train(spark: SparkSession, data_dir: str) -> Snapshot:
    ready = prepared(spark, data_dir)
    snap = fit_snapshot(spark, data_dir, ready.table(spark, "ratings"),
                        ready.table(spark, "catalog"), stored_ratings=f"{ready.path}/ratings",
                        stored_catalog=f"{ready.path}/catalog")
    _CURRENT[(spark.sparkContext.applicationId, ready.path)] = snap
    return snap


def current_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    """The snapshot fitted on the current preparation output of this
    dataset in this application, fitting it on first use."""
    snap = _CURRENT.get(_key(spark, data_dir))
    return snap if snap is not None else train(spark, data_dir)


def train_als_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and publish a snapshot; return its factors as ``side, id, features``."""
    model = train(spark, data_dir).model()
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    artists = model.itemFactors.select(F.lit("artist").alias("side"), "id", "features")
    return users.unionByName(artists)


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model score of every distinct rated (listener, artist) pair."""
    snap = current_snapshot(spark, data_dir)
    pairs = snap.ratings(spark).select("user_id", "artist_id").distinct()
    return snap.model().transform(pairs).select("user_id", "artist_id", "score")


def score_named(snap: Snapshot, spark: SparkSession, requests: DataFrame) -> DataFrame:
    """Score request rows and attach the catalog name and rating count;
    requests without both vectors, a name or statistics are dropped."""
    scored = snap.model().transform(requests)
    names = snap.catalog(spark)
    counts = snap.stats(spark).select("artist_id", "n_ratings")
    return scored.join(names, "artist_id").join(counts, "artist_id")


def resolved_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like/dislike events resolved to listener and artist ids."""
    events = FB.feedback_to_rating(read_table(spark, data_dir, "listen_events"))
    ready = prepared(spark, data_dir)
    return FB.resolved_events(events, ready.table(spark, "catalog"),
                              ready.table(spark, "users").select("user_sha1", "user_id"))


def predict_ratings_named(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = current_snapshot(spark, data_dir)
    pairs = resolved_feedback(spark, data_dir).select("user_id", "artist_id").distinct()
    return score_named(snap, spark, pairs).select(
        "user_id", "artist_id", "artist_name", "score", "n_ratings")


def score_requested_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every accepted upload line as a request for that artist."""
    snap = current_snapshot(spark, data_dir)
    lines = U.accepted_lines(U.upload_lines(read_table(spark, data_dir, "rating_posts")))
    requests = lines.join(user_ids(spark, data_dir), "user_sha1").select("post_id", "line_no", "user_id", "artist_id")
    return score_named(snap, spark, requests).select(
        "post_id", "line_no", "user_id", "artist_id", "artist_name", "score", "n_ratings")


def rank_by_factors(ratings: DataFrame, artist_names: DataFrame, user_factors: DataFrame,
                    artist_factors: DataFrame, k: int = LIST_SIZE, unrated: bool = False,
                    listeners: DataFrame | None = None) -> DataFrame:
    """Top ``k`` eligible artists per listener by factor dot product.

    Eligible for listener ``u``: in the catalog, with enough rating rows,
    and rated by someone other than ``u`` (``unrated``: not rated by ``u``).
    Factors are ``id, features`` tables as ``ALSModel`` exposes them;
    ``listeners`` (``user_id``) restricts the listeners ranked.
    """
    eligible = checkpointed(eligible_artists(ratings, artist_names))
    items = eligible.join(artist_factors.withColumnRenamed("id", "artist_id"), "artist_id")
    users = user_factors.withColumnRenamed("id", "user_id")
    if listeners is not None:
        users = users.join(listeners.select("user_id"), "user_id", "left_semi")
    users = users.join(C.exclusions(ratings, unrated, eligible), "user_id", "left")
    ranked = top_k_per_user(users, items.select("artist_id", "features"), k, kind="dot")
    # Popular artists are in most lists; a broadcast spares a join on so few keys.
    named = F.broadcast(eligible) if eligible.count() <= MAX_BROADCAST_NAMES else eligible
    return ranked.join(named, "artist_id").select(
        "user_id", "artist_id", "artist_name", "score", "n_ratings", "rank")


def rank_listeners(spark: SparkSession, snap: Snapshot, k: int = LIST_SIZE,
                   unrated: bool = False, listeners: DataFrame | None = None) -> DataFrame:
    """Top ``k`` eligible artists per listener with a snapshot's model."""
    model = snap.model()
    return rank_by_factors(snap.ratings(spark), snap.catalog(spark), model.userFactors,
                           model.itemFactors, k, unrated, listeners)


def top_recommendations(spark: SparkSession, data_dir: str, k: int = LIST_SIZE) -> DataFrame:
    """The flagship: 21 best artists per listener; writes the table."""
    recs = rank_listeners(spark, current_snapshot(spark, data_dir), k)
    path = publish(recs, dataset_root(spark, data_dir), "recommendations")
    return spark.read.parquet(path)


def top_recommendations_unrated(spark: SparkSession, data_dir: str,
                                k: int = LIST_SIZE) -> DataFrame:
    return rank_listeners(spark, current_snapshot(spark, data_dir), k, unrated=True)


def recommend_for_listener(spark: SparkSession, data_dir: str, user_sha1: str | None = None,
                           k: int = LIST_SIZE) -> DataFrame:
    """The next ``k`` artists for one listener given by hashed e-mail; by
    default the first listener of the log.  Unknown hashes give no rows."""
    users = user_ids(spark, data_dir)
    if user_sha1 is None:
        who = users.where(F.col("user_id") == 0).select("user_id")
    else:
        who = users.where(F.col("user_sha1") == F.lit(user_sha1)).select("user_id")
    recs = rank_listeners(spark, current_snapshot(spark, data_dir), k, listeners=who)
    return recs.orderBy("rank")


def retrain_with_feedback(spark: SparkSession, data_dir: str, k: int = LIST_SIZE,
                          feedback_mode: str = "append") -> DataFrame:
    """Add resolved feedback to the training ratings, refit from scratch,
    publish the new snapshot and re-rank every listener on it.

    ``feedback_mode="append"`` adds one row per event (repeats and all);
    ``"upsert"`` adds one row per (listener, artist) with its latest rating.
    """
    resolved = resolved_feedback(spark, data_dir)
    if feedback_mode == "upsert":
        latest = FB.upsert_ratings(resolved)
        resolved = latest.select("user_id", "artist_id", "rating")
    elif feedback_mode != "append":
        raise ValueError(f"unknown feedback_mode {feedback_mode!r}")
    ready = prepared(spark, data_dir)
    ratings = FB.append_ratings(ready.table(spark, "ratings"), resolved)
    snap = fit_snapshot(spark, data_dir, ratings, ready.table(spark, "catalog"),
                        name="model_snapshot_with_feedback",
                        stored_catalog=f"{ready.path}/catalog")
    return rank_listeners(spark, snap, k)


def held_out() -> Column:
    """Whether a rating is kept from training to measure the model: ``(7u + 13a) mod 5 = 0``."""
    return F.pmod(F.col("user_id").cast("long") * 7 + F.col("artist_id").cast("long") * 13, F.lit(5)) == 0


def holdout_error(model: ALSModel, held: DataFrame) -> DataFrame:
    """``n_heldout, n_scored, rmse``: the error on the rows of ``held`` that both factors cover."""
    scored = model.setColdStartStrategy("nan").transform(held)
    covered = ~F.isnan("score")
    return scored.agg(
        F.count(F.lit(1)).alias("n_heldout"),
        F.count(F.when(covered, F.lit(1))).alias("n_scored"),
        F.sqrt(F.avg(F.when(covered, F.pow(F.col("rating") - F.col("score"), 2)))).alias("rmse"))


def model_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit without the held-out ratings and report the error on them."""
    ensure_checkpoint_dir(spark)
    ratings = training_ratings(spark, data_dir)
    train_rows = ratings.where(~held_out()).cache()
    model = fit(train_rows)
    train_rows.unpersist()
    return holdout_error(model, ratings.where(held_out()))


def agreement(scored: DataFrame) -> DataFrame:
    """``user_id, n_liked, n_disliked, agreement`` from ``user_id, liked,
    score`` rows: the share of a listener's (liked, disliked) combinations in
    which the liked one scores higher, equal scores counting one half.

    Counts per score are summed in score order, so no combinations are made.
    Scores are dealt by range and each range starts from the sum of those
    below it, so many tasks share a listener with much feedback.
    """
    counts = scored.groupBy("user_id", "score").agg(
        F.count_if("liked").alias("_up"), F.count_if(~F.col("liked")).alias("_down"))
    ranges = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = checkpointed(counts.repartitionByRange(ranges, "user_id", "score").withColumn("_range", F.spark_partition_id()))

    def below(groups: list[str], order: str) -> Column:
        before = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_down").over(before), F.lit(0))

    starts = (counts.groupBy("user_id", "_range").agg(F.sum("_down").alias("_down"))
              .select("user_id", "_range", below(["user_id"], "_range").alias("_start")))
    won = F.col("_up") * (F.col("_start") + F.col("_below") + F.col("_down") / 2)
    counts = counts.withColumn("_below", below(["user_id", "_range"], "score")).join(starts, ["user_id", "_range"])
    totals = counts.withColumn("_won", won).groupBy("user_id").agg(
        F.sum("_up").alias("n_liked"), F.sum("_down").alias("n_disliked"), F.sum("_won").alias("_won"))
    return totals.where("n_liked > 0 and n_disliked > 0").select(
        "user_id", "n_liked", "n_disliked",
        (F.col("_won") / (F.col("n_liked").cast("double") * F.col("n_disliked"))).alias("agreement"))


def feedback_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener, how often the model, trained on plays alone, scores
    artists they liked above artists they disliked."""
    current = FB.upsert_ratings(resolved_feedback(spark, data_dir))
    pairs = current.select("user_id", "artist_id", (F.col("rating") == config.LIKE_RATING).alias("liked"))
    return agreement(current_snapshot(spark, data_dir).model().transform(pairs))
