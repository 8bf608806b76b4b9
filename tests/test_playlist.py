"""Playlists: seed artist, lists that follow feedback, and tracks.  The sessions are made up."""

from __future__ import annotations

import random
import threading

import pytest

from encore.config import dataset_root
from encore.operators import feedback as FB
from encore.operators import playlist as P
from encore.plans import playlist, prepare
from encore.sources.publish import read_current

LISTS = "user_id int, valid_from long, rank int, artist_id int, score float"


def positions(spark, clicks):
    """Playlist positions of (event, session, listener id) clicks."""
    users = {u for _, _, u in clicks if u is not None}
    slots = FB.playlist_slots(spark.createDataFrame([(e, f"u{u}", s) for e, s, u in clicks],
                                                    "event_id long, user_sha1 string, session_id long"))
    return slots.join(spark.createDataFrame([(f"u{u}", u) for u in users], "user_sha1 string, user_id int"),
                      "user_sha1", "left")


@pytest.mark.parametrize("width", [1 << 20, 7])
def test_a_session_of_45_clicks_plays_three_lists(spark, width):
    clicks = [(100 + 2 * i, 1, 4) for i in range(45)] + [(101, 9, None)]
    # Clicks 1, 21 and 41 are events 100, 140 and 180.  The version from 139 replaces that of 120 in
    # time for the second list, the one from 180 counts at once, those from 142 and 181 come too late.
    versions = [50, 120, 139, 142, 180, 181]
    lists = [(4, v, rank, 1000 * v + rank, 1.0) for v in versions for rank in range(1, 22)]
    lists += [(5, 99, rank, 7, 1.0) for rank in range(1, 22)]
    got = P.next_artists(positions(spark, clicks), spark.createDataFrame(lists, LISTS), 77, width).collect()
    played = {r.n: r.artist_id for r in got if r.session_id == 1}
    expected = {0: 77} | {n: 1000 * v + (n - 1) % 20 + 1 for n in range(1, 46)
                          for v in [50 if n <= 20 else 142 - 3 if n <= 40 else 180]}
    assert played == expected
    assert {r.n: r.artist_id for r in got if r.session_id == 9} == {0: 77, 1: None}


def test_versions_equal_a_search(spark):
    rnd = random.Random(5)
    starts = [(rnd.randint(1, 4), e) for e in rnd.sample(range(-300, 300), 150)]
    versions = [(rnd.randint(1, 3), rnd.randint(-300, 300)) for _ in range(40)]
    got = P.valid_versions(spark.createDataFrame(starts, "user_id int, event_id long"),
                           spark.createDataFrame(versions, "user_id int, valid_from long"), 50)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(u, e, max((v for w, v in versions if w == u and v <= e), default=None)) for u, e in starts], key=str)


def test_short_and_missing_lists(spark):
    lists = spark.createDataFrame([(1, 0, 1, 10, 1.0)], LISTS)
    got = P.next_artists(positions(spark, [(1, 1, 1), (2, 1, 1), (3, 2, 2)]), lists, None).collect()
    assert sorted((r.session_id, r.n, r.artist_id) for r in got if r.n and r.artist_id) == [(1, 1, 10)]
    assert len(got) == 5
    assert P.next_artists(positions(spark, [(1, 1, 1)]).where("false"), lists, 3).collect() == []


def test_lists_follow_feedback_and_every_click_is_kept(spark, small):
    rows = playlist.playlist_with_tracks(spark, small, refits=1).collect()
    slots = FB.playlist_slots(FB.feedback_to_rating(spark.read.parquet(f"{small}/listen_events.parquet")))
    assert sorted(r.event_id for r in rows if r.n) == sorted(r.event_id for r in slots.collect())
    openings = [r for r in rows if r.n == 0]
    assert len(openings) == slots.select("user_sha1", "session_id").distinct().count()
    assert len({(r.artist_id, r.artist_name, r.track_id) for r in openings}) == 1 and openings[0].artist_name
    names = {r.artist_id: r.artist_name for r in prepare.catalog(spark, small).collect()}
    table = read_current(spark, dataset_root(spark, small), "playlist_rankings").collect()
    ranked = {(r.user_id, r.valid_from, r.rank): r.artist_id for r in table}
    points = {r.valid_from for r in table}
    begun = {(r.user_sha1, r.session_id, r.list_no): r.event_id for r in rows if r.slot == 0}
    assert len(points) == 2
    for row in rows:
        if row.n:
            start = begun[row.user_sha1, row.session_id, row.list_no]
            version = max((p for p in points if p <= start), default=None)
            assert row.artist_id == ranked.get((row.user_id, version, row.slot + 1))
            assert row.artist_name == names.get(row.artist_id)
    assert any(r.track_id for r in rows if r.n)


def test_models_are_fitted_side_by_side(spark, small, monkeypatch):
    both = threading.Barrier(2, timeout=30)
    lists = spark.createDataFrame([(1, 10, "ten", 1.0, 30, 1)],
                                  "user_id int, artist_id int, artist_name string, score float, n_ratings long, rank int")
    monkeypatch.setattr(playlist, "current_snapshot", lambda *args: both.wait() and None)
    monkeypatch.setattr(playlist, "fit_snapshot", lambda *args, **options: both.wait() and None)
    monkeypatch.setattr(playlist, "rank_listeners", lambda *args, **options: lists)
    got = playlist.ranked_lists(spark, small, positions(spark, [(e, 1, 1) for e in range(100, 140)]), refits=1)
    assert sorted((r.valid_from, r.artist_id) for r in got.collect()) == [(100, 10), (120, 10)]
