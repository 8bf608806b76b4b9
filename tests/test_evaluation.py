"""Parameter choice, backtests, genres and first playlists."""

from __future__ import annotations

from encore.operators.genres import artist_genres
from encore.operators.welcome import welcome_playlists
from encore.plans import catalog, keywords, model
from encore.plans.prepare import prepared


def test_genres(spark):
    artists = spark.createDataFrame([("a", 0), ("b", 1), (None, 2), ("c", 3)], "artist_mbid string, artist_id int")
    # Made-up tag lines.
    lines = spark.createDataFrame([
        ("a", "Rock rock ROCK pop"), ("a", "métal"), ("a", "Metal"), ("a", "pop"), ("b", "東京 jazz"), ("b", None),
        (None, "pop"), ("", "jazz"), ("x", "東京"), ("x", "東京"), ("c", "  ")], "artist_mbid string, text string")
    got = sorted(map(tuple, artist_genres(artists, lines).collect()))
    assert got == [(0, "pop", 2), (1, "東京", 1), (2, None, 0), (3, None, 0)]


def test_first_playlists(spark):
    accounts = spark.createDataFrame([(1, "US"), (2, "us"), (3, None), (4, "SE")], "account_id long, country string")
    by_country = spark.createDataFrame([("US", 2, 7, "t7"), ("US", 5, 8, "t8"), ("US", 6, 9, "t9"), ("SE", 1, 9, "s9")],
                                       "country string, rank int, artist_id int, track_id string")
    overall = spark.createDataFrame([(4, 9, "g9"), (2, 5, "g5"), (9, 6, "g6")], "rank int, artist_id int, track_id string")
    got = sorted(map(tuple, welcome_playlists(accounts, by_country, overall, length=2).collect()))
    general = [(1, 5, "g5"), (2, 9, "g9")]
    assert got == [(1, 1, 7, "t7"), (1, 2, 8, "t8"), *[(2, *r) for r in general], *[(3, *r) for r in general], (4, 1, 9, "s9")]


def test_new_reports_on_the_small_tables(spark, small):
    artists = prepared(spark, small).table(spark, "artists").count()
    assert keywords.artist_genres(spark, small).count() == artists
    lists = catalog.welcome_playlists(spark, small).toPandas()
    assert len(lists) and not lists.duplicated(["account_id", "rank"]).any()
    assert lists.track_id.notna().all() and (lists.groupby("account_id")["rank"].max() == lists.groupby("account_id").size()).all()
