"""Feedback, uploads and playlist positions on small hand-built inputs."""

from __future__ import annotations

from encore.operators import feedback as FB
from encore.operators import uploads as U
from encore.sources import feedback_files
from encore.sources.schemas import LISTEN_EVENTS, RATING_POSTS

LISTENER = "f" * 40


def events(spark, rows):
    return spark.createDataFrame(
        [(e, u, s, n, a, None) for e, u, s, n, a in rows], LISTEN_EVENTS)


def sample_log(spark):
    # Made-up player log: 68 likes over 13 artists, one session.
    rows = [(i, LISTENER, 1, f"artist {i % 13}", "like") for i in range(1, 69)]
    return events(spark, rows)


def lookups(spark):
    catalog = spark.createDataFrame([(a, f"artist {a}") for a in range(13)],
                                    "artist_id int, artist_name string")
    users = spark.createDataFrame([(LISTENER, 0)], "user_sha1 string, user_id int")
    return catalog, users


def test_append_keeps_repeats_and_upsert_keeps_latest(spark):
    catalog, users = lookups(spark)
    resolved = FB.resolved_events(FB.feedback_to_rating(sample_log(spark)), catalog, users)
    ratings = spark.createDataFrame([], "user_id int, artist_id int, rating double")
    assert FB.append_ratings(ratings, resolved).count() == 68
    current = FB.upsert_ratings(resolved)
    assert current.count() == 13
    dislike = events(spark, [(69, LISTENER, 1, "artist 3", "dislike")])
    later = FB.resolved_events(FB.feedback_to_rating(dislike), catalog, users)
    merged = {(r.artist_id): r.rating for r in FB.upsert_ratings(later, current).collect()}
    assert merged[3] == 2.0 and sum(1 for v in merged.values() if v == 8.0) == 12
    again = FB.upsert_ratings(later, FB.upsert_ratings(later, current))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, FB.upsert_ratings(later, current).collect()))


def test_playlist_positions(spark):
    slots = {r.event_id: (r.n, r.list_no, r.slot)
             for r in FB.playlist_slots(FB.feedback_to_rating(sample_log(spark))).collect()}
    assert slots[1] == (1, 0, 0)
    assert slots[20] == (20, 0, 19)
    assert slots[21] == (21, 1, 0)
    assert slots[68] == (68, 3, 7)


def test_actions_and_redeliveries(spark):
    rows = [(1, LISTENER, 1, "artist 1", "like"), (1, LISTENER, 1, "artist 1", "like"),
            (2, LISTENER, 1, "artist 2", "LIKE"), (3, LISTENER, 1, "artist 2", " like"),
            (4, LISTENER, 1, "artist 2", "dislike"), (5, LISTENER, 1, "artist 2", None),
            (6, LISTENER, 1, "artist 2", "skip"), (7, LISTENER, 1, "Artist 2", "like"),
            (8, "0" * 40, 1, "artist 2", "like")]
    fb = FB.feedback_to_rating(events(spark, rows))
    assert sorted((r.event_id, r.rating) for r in fb.collect()) == [
        (1, 8.0), (4, 2.0), (7, 8.0), (8, 8.0)]
    catalog, users = lookups(spark)
    rejects = {r.event_id: r.reason
               for r in FB.rejected_events(FB.resolve(fb, catalog, users)).collect()}
    assert rejects == {7: "unknown_artist", 8: "unknown_user"}
    loose = {r.event_id: r.artist_id
             for r in FB.resolved_events(fb, catalog, users, ignore_case=True).collect()}
    assert loose == {1: 1, 4: 2, 7: 2}


def test_upload_lines(spark):
    # Made-up upload bodies covering each parsing rule.
    body = "\n".join([
        "  1,2", " 7 , 4 \r", "", "   ", ",8", "5,", "5", "7.0,2", "x3,8", "3,nan",
        "3,1e400", "3,8,extra", "99999999999,8", "-4,+2.5e1", "6, .5", "6,inf"]) + "\n\n"
    posts = spark.createDataFrame([(1, LISTENER, None, body)], RATING_POSTS)
    lines = U.upload_lines(posts)
    accepted = sorted((r.line_no, r.artist_id, r.rating) for r in U.accepted_lines(lines).collect())
    assert accepted == [(1, 1, 2.0), (2, 7, 4.0), (12, 3, 8.0), (14, -4, 25.0), (15, 6, 0.5)]
    rejected = sorted((r.line_no, r.line) for r in U.rejected_lines(lines).collect())
    assert rejected == [(8, "7.0,2"), (9, "x3,8"), (10, "3,nan"), (11, "3,1e400"),
                        (13, "99999999999,8"), (16, "6,inf")]


def test_an_empty_feedback_log_comes_back_empty(spark, scratch):
    log = spark.createDataFrame([], "user_id int, event_id long, artist_id int, rating double")
    folder = f"{scratch}/no_feedback_files"
    assert feedback_files.write_user_files(log, folder) == 0
    back = feedback_files.read_user_files(spark, folder)
    assert back.collect() == [] and back.dtypes == log.drop("event_id").dtypes
