"""Scores of requested pairs, agreement with feedback, listener bubbles and the nightly job."""

from __future__ import annotations

import unicodedata

import numpy as np
import pytest

from conftest import run_sql
from encore.plans import catalog, feedback, feedback_sql, keywords, nightly
from encore.plans import model as M


@pytest.fixture(scope="module")
def dot(spark, small):
    """Dot product of a pair's vectors, or None without both."""
    model = M.current_snapshot(spark, small).model()
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    return lambda u, a: float(users[u] @ items[a]) if u in users and a in items else None


def test_predictions_are_dot_products(spark, small, dot):
    snap = M.current_snapshot(spark, small)
    rated = {(r.user_id, r.artist_id) for r in snap.ratings(spark).collect()}
    got = M.predict_pairs(spark, small).collect()
    assert {(r.user_id, r.artist_id) for r in got} == rated and len(got) == len(rated)
    counts = {r.artist_id: r.n_ratings for r in snap.stats(spark).collect()}
    names = {r.artist_id: r.artist_name for r in snap.catalog(spark).collect()}
    clicked = {(r.user_id, r.artist_id) for r in M.resolved_feedback(spark, small).collect()}
    named = M.predict_ratings_named(spark, small).collect()
    assert {(r.user_id, r.artist_id) for r in named} == {p for p in clicked if dot(*p) is not None and p[1] in names}
    requested = M.score_requested_artists(spark, small).collect()
    assert requested
    for r in got + named + requested:
        assert r.score == pytest.approx(dot(r.user_id, r.artist_id), rel=1e-5, abs=1e-4)
    for r in named + requested:
        assert (r.artist_name, r.n_ratings) == (names[r.artist_id], counts[r.artist_id])


def test_agreement_equals_all_combinations(spark):
    rows = [(u, bool((u * i) % 3), float((i * 7 + u) % 5)) for u in range(1, 8) for i in range(u * 2)] + [(9, True, 1.0)]
    got = {r.user_id: tuple(r)[1:] for r in M.agreement(spark.createDataFrame(rows, "user_id int, liked boolean, score float")).collect()}
    expected = {}
    for u in {r[0] for r in rows}:
        up, down = ([s for v, liked, s in rows if v == u and liked == side] for side in (True, False))
        if up and down:
            wins = sum((a > b) + (a == b) / 2 for a in up for b in down)
            expected[u] = (len(up), len(down), pytest.approx(wins / len(up) / len(down)))
    assert got == expected


def test_agreement_orders_no_listener_in_one_task(spark):
    rows = spark.range(20_000).selectExpr("1 AS user_id", "id % 3 = 0 AS liked", "CAST(id AS float) AS score")
    found = M.agreement(rows)
    assert found.first().agreement == pytest.approx(0.5, abs=1e-3)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    ordered = [line for line in plan.split("\n") if "Window" in line and "score" in line]
    assert ordered and all("_range" in line for line in ordered)


def test_feedback_agreement_lies_between_0_and_1(spark, small):
    rows = M.feedback_agreement(spark, small).collect()
    assert rows and all(0 <= r.agreement <= 1 and r.n_liked and r.n_disliked for r in rows)


def test_listener_bubbles(spark, small):
    expected, by_user = [], {}
    for r in keywords.favorite_keywords(spark, small).collect():
        folded = unicodedata.normalize("NFKD", r.word).encode("ascii", "ignore").decode()
        by_user.setdefault(r.user_id, []).append((-r.n, folded, r.word))
    for user, words in by_user.items():
        expected += [(user, w, f, -n, i) for i, (n, f, w) in enumerate(sorted(words), start=1)]
    assert sorted(map(tuple, keywords.listener_bubbles(spark, small).collect())) == sorted(expected)


def test_upload_lines_that_cannot_be_trained_on(spark):
    # Made-up upload lines.
    lines = spark.createDataFrame(
        [(1, "a", 1, "", "accepted", 7, 10.0), (1, "a", 2, "", "accepted", 7, 10.5), (1, "a", 3, "", "accepted", 8, 1.0),
         (2, "b", 1, "", "accepted", 7, 1.0), (2, "b", 2, "x,1", "rejected", None, 1.0), (2, "b", 3, ",", "dropped", None, None)],
        "post_id long, user_sha1 string, line_no int, line string, status string, artist_id int, rating double")
    users = spark.createDataFrame([("a", 5)], "user_sha1 string, user_id int")
    got = nightly.checked_uploads(lines, users, spark.createDataFrame([(7,)], "artist_id int")).collect()
    assert {(r.post_id, r.line_no): r.reason for r in got} == {
        (1, 1): None, (1, 2): "rating_out_of_range", (1, 3): "unknown_artist", (2, 1): "unknown_user", (2, 2): "malformed"}


def test_nightly_refresh(spark, small):
    from encore.config import dataset_root
    from encore.sources.publish import current_version, version_path

    lists = nightly.nightly_refresh(spark, small).collect()
    root = dataset_root(spark, small)
    path = version_path(root, nightly.SNAPSHOT, current_version(spark, root, nightly.SNAPSHOT))
    users = {r.user_sha1: r.user_id for r in feedback.lookups(spark, small)[1].collect()}
    artists = {r.artist_id for r in M.prepared(spark, small).table(spark, "artists").collect()}
    uploads = [r for r in feedback.parse_rating_posts(spark, small).collect()
               if r.user_sha1 in users and r.artist_id in artists and 0 <= r.rating <= 10]
    ratings = M.Snapshot.load(spark, path).ratings(spark).count()
    assert ratings == len(run_sql(small, feedback_sql.APPEND_RATINGS_SQL)) + len(uploads)
    tracks = {r.artist_id: r.track_id for r in catalog.resolve_track(spark, small).collect()}
    assert lists and all(r.track_id == tracks.get(r.artist_id) for r in lists)
    assert len({(r.user_id, r["rank"]) for r in lists}) == len(lists)
    assert len(lists) == len(nightly.nightly_refresh(spark, small).collect())
