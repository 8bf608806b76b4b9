"""Recommender checks that hold for any fitted factors: the normal
equations, brute-force ranking, unknown ids, and quality on planted data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from encore.plans import model as M
from encore.plans.rank import merge_ranked_lists


def test_user_vectors_solve_normal_equations(spark, small):
    snap = M.current_snapshot(spark, small)
    model = snap.model()
    ratings = snap.ratings(spark).toPandas()
    users = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features, dtype=np.float64) for r in model.itemFactors.collect()}
    worst = 0.0
    for uid, rows in ratings.groupby("user_id"):
        y = np.stack([items[a] for a in rows["artist_id"]])
        lhs = y.T @ y + 0.2 * len(rows) * np.eye(y.shape[1])
        x = np.linalg.solve(lhs, y.T @ rows["rating"].to_numpy())
        worst = max(worst, np.linalg.norm(users[uid] - x) / max(np.linalg.norm(x), 1e-12))
    assert worst < 1e-4


def test_top_recommendations_equal_brute_force(spark, small):
    snap = M.current_snapshot(spark, small)
    got = M.top_recommendations(spark, small).toPandas()
    model = snap.model()
    ratings = snap.ratings(spark).toPandas()
    names = {r.artist_id: r.artist_name for r in snap.catalog(spark).collect()}
    counts = ratings.groupby("artist_id").size()
    eligible = sorted(a for a in names if counts.get(a, 0) >= 25)
    items = {r.id: np.array(r.features, dtype=np.float32) for r in model.itemFactors.collect()}
    raters = ratings.groupby("artist_id")["user_id"].apply(set)
    expected = []
    for r in model.userFactors.collect():
        u = np.array(r.features, dtype=np.float32)
        scored = []
        for a in eligible:
            if raters[a] == {r.id}:
                continue
            s = np.float32(0)
            for i in range(len(u)):
                s = np.float32(s + np.float32(u[i] * items[a][i]))
            scored.append((-float(s), a))
        for rank, (neg, a) in enumerate(sorted(scored)[:21], start=1):
            expected.append((r.id, a, rank))
    assert sorted(zip(got.user_id, got.artist_id, got["rank"])) == sorted(expected)
    assert set(got.columns) >= {"artist_name", "score", "n_ratings"}


def test_unknown_listener_gets_no_rows(spark, small):
    assert M.recommend_for_listener(spark, small, user_sha1="0" * 40).count() == 0
    first = M.recommend_for_listener(spark, small).toPandas()
    assert list(first["rank"]) == list(range(1, len(first) + 1))


def test_injected_ranking_case(spark):
    # Made-up ratings: listener 0 against artists 1..6 with fixed scores
    # carried by one-dimensional factors (score = 1 * artist factor).
    rows = []
    others = list(range(1, 41))
    rows += [(0, 1, 5.0)] + [(u, 1, 5.0) for u in others[:24]]
    rows += [(u, 2, 5.0) for u in others[:24]]
    rows += [(u, 3, 5.0) for u in others[:30]]
    rows += [(u, 4, 5.0) for u in others[:30]]
    rows += [(0, 5, 5.0)] * 25
    rows += [(u, 6, 5.0) for u in others[:40]]
    ratings = spark.createDataFrame(rows, "user_id int, artist_id int, rating double")
    names = spark.createDataFrame([(a, f"artist {a}") for a in range(1, 6)],
                                  "artist_id int, artist_name string")
    scores = {1: 9.0, 2: 9.9, 3: 8.0, 4: 8.0, 5: 9.5, 6: 9.7}
    item_f = spark.createDataFrame([(a, [s]) for a, s in scores.items()], "id int, features array<float>")
    user_f = spark.createDataFrame([(0, [1.0])], "id int, features array<float>")
    top = M.rank_by_factors(ratings, names, user_f, item_f, k=3).orderBy("rank").collect()
    assert [r.artist_id for r in top] == [1, 3, 4]
    assert [r.n_ratings for r in top] == [25, 30, 30]
    unrated = M.rank_by_factors(ratings, names, user_f, item_f, k=3, unrated=True)
    assert [r.artist_id for r in unrated.orderBy("rank").collect()] == [3, 4]


def test_merge_lists_case(spark):
    ranked = spark.createDataFrame(
        [(1, 0, 10, 9.0, 1), (1, 0, 11, 7.0, 2), (1, 1, 10, 8.0, 1), (1, 1, 12, 6.0, 2)],
        "user_id int, list_no int, artist_id int, score double, rank int")
    plain = merge_ranked_lists(ranked, 3, dedupe=False).orderBy("rank").collect()
    assert [(r.artist_id, r.score) for r in plain] == [(10, 9.0), (10, 8.0), (11, 7.0)]
    dedup = merge_ranked_lists(ranked, 3, dedupe=True).orderBy("rank").collect()
    assert [(r.artist_id, r.score) for r in dedup] == [(10, 9.0), (11, 7.0), (12, 6.0)]


def test_lists_are_merged_with_one_shuffle(spark, capsys):
    ranked = spark.createDataFrame([(1, 5, 2.0, 0), (1, 5, 3.0, 1)], "user_id int, artist_id int, score double, list_no int")
    merge_ranked_lists(ranked, 3, dedupe=True).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_planted_low_rank_quality(spark):
    rows = [(u, a, 8.0 if u % 4 == a % 4 else 2.0) for u in range(200) for a in range(80)]
    df = spark.createDataFrame(rows, "user_id int, artist_id int, rating double")
    held = F.pmod(F.xxhash64("user_id", "artist_id"), F.lit(5)) == 0
    model = M.als(**M.block_counts(16000)).fit(df.where(~held))
    scored = model.transform(df.where(held)).toPandas()
    rmse = float(np.sqrt(((scored["rating"] - scored["score"]) ** 2).mean()))
    assert rmse < 1.0
    items = model.itemFactors.toPandas()
    mat = np.stack(items["features"].to_numpy())
    for r in model.userFactors.collect():
        best = items["id"].iloc[int(np.argmax(mat @ np.array(r.features)))]
        assert best % 4 == r.id % 4


def test_holdout_rmse_counts(spark, small):
    row = M.model_holdout_rmse(spark, small).first()
    assert row.n_heldout >= row.n_scored > 0
    assert np.isfinite(row.rmse)


def test_retrain_with_feedback_uses_appended_ratings(spark, small):
    from conftest import run_sql
    from encore.config import dataset_root
    from encore.plans import feedback_sql
    from encore.sources.publish import current_version, version_path

    recs = M.retrain_with_feedback(spark, small).toPandas()
    root = dataset_root(spark, small)
    version = current_version(spark, root, "model_snapshot_with_feedback")
    snap = M.Snapshot.load(spark, version_path(root, "model_snapshot_with_feedback", version))
    expected = len(run_sql(small, feedback_sql.APPEND_RATINGS_SQL))
    assert snap.ratings(spark).count() == expected
    stats = snap.stats(spark).toPandas()
    combined = run_sql(small, feedback_sql.STATS_WITH_FEEDBACK_SQL)
    assert sorted(zip(stats.artist_id, stats.n_ratings)) == \
        sorted(zip(combined.artist_id, combined.n_ratings))
    per_user = recs.groupby("user_id")["rank"].apply(list)
    assert all(ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 21 for ranks in per_user)


def test_stream_model_refresh_ranks_boundary_listeners(spark, small):
    from encore.streaming import jobs as S

    lists = S.stream_model_refresh(spark, small).toPandas()
    assert len(lists) > 0
    assert lists["rank"].between(1, 21).all()
    again = S.stream_model_refresh(spark, small).toPandas()
    assert len(again) == len(lists)


def test_retrain_with_upserted_feedback(spark, small):
    from conftest import run_sql
    from encore.config import dataset_root
    from encore.plans import feedback_sql, prepare_sql
    from encore.sources.publish import current_version, version_path

    recs = M.retrain_with_feedback(spark, small, feedback_mode="upsert")
    assert recs.count() > 0
    root = dataset_root(spark, small)
    version = current_version(spark, root, "model_snapshot_with_feedback")
    snap = M.Snapshot.load(spark, version_path(root, "model_snapshot_with_feedback", version))
    expected = (len(run_sql(small, prepare_sql.PREPARE_RATINGS_SQL))
                + len(run_sql(small, feedback_sql.UPSERT_RATINGS_SQL)))
    assert snap.ratings(spark).count() == expected
