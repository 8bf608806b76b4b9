"""Keywords, folding, track choice, hashing and file round trips on small
hand-built inputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from encore.functions.expressions import sha1_hex
from encore.functions.fold import fold_text
from encore.operators import keywords as K
from encore.operators import tracks as TR
from encore.sources import feedback_files, roundtrip
from encore.sources.schemas import CATALOG, RATINGS


def test_keyword_counts_bubbles_and_merge(spark):
    lines = spark.createDataFrame([("Björk Bjork rock",), ("rock Rock\u3000東京\tStraße",),
                                   ("",), ("   ",)], "text string")
    counts = K.keyword_counts(lines)
    assert {r.word: r.n for r in counts.collect()} == {
        "Björk": 1, "Bjork": 1, "rock": 2, "Rock": 1, "東京": 1, "Straße": 1}
    bubbles = [(r.word, r.folded, r.n, r.rank)
               for r in K.keyword_bubbles(counts).orderBy("rank").collect()]
    assert bubbles == [("rock", "rock", 2, 1), ("東京", "", 1, 2), ("Bjork", "Bjork", 1, 3),
                       ("Björk", "Bjork", 1, 4), ("Rock", "Rock", 1, 5), ("Straße", "Strae", 1, 6)]
    merged = [(r.folded, r.n, r.rank)
              for r in K.merged_bubbles(K.keyword_bubbles(counts)).orderBy("rank").collect()]
    assert merged == [("Bjork", 2, 1), ("rock", 2, 2), ("Rock", 1, 3), ("Strae", 1, 4)]


def test_fold_matches_examples():
    assert fold_text("électro") == "electro"
    assert fold_text("ﬁne") == "fine"
    assert fold_text("Straße") == "Strae"
    assert fold_text("東京") == ""


def test_favorite_keywords(spark):
    ratings = spark.createDataFrame([(1, 10, 8.0), (1, 10, 9.0), (1, 11, 7.9), (2, 12, 8.0)],
                                    "user_id int, artist_id int, rating double")
    catalog = spark.createDataFrame([(10, "The Band"), (11, "Other"), (13, "Missing")], CATALOG)
    got = {(r.user_id, r.word): r.n for r in K.favorite_keywords(ratings, catalog).collect()}
    assert got == {(1, "The"): 2, (1, "Band"): 2}


def test_track_choice_branches(spark):
    artists = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c"), (3, None)],
                                    "artist_id int, artist_mbid string")
    top = spark.createDataFrame(
        [("a", "US", 2, "t2"), ("a", "US", 1, "t9"), ("a", "US", 1, "t1"), ("b", "us", 1, "tx")],
        "artist_mbid string, country string, position int, track_id string")
    albums = spark.createDataFrame([("b", 2, "B2"), ("b", 1, "B1"), ("c", 1, "C1")],
                                   "artist_mbid string, position int, album_id string")
    tracks = spark.createDataFrame([("B1", 3, "b13"), ("B1", 1, "b11"), ("B2", 1, "b21")],
                                   "album_id string, position int, track_id string")
    got = {r.artist_id: (r.track_id, r.source)
           for r in TR.resolve_track(artists, top, albums, tracks).collect()}
    assert got == {0: ("t1", "top"), 1: ("b11", "album"), 2: (None, None)}
    urls = {r.artist_id: r.track_url for r in
            TR.resolve_track(artists, top, albums, tracks, url_prefix="https://tracks.example/").collect()}
    assert urls == {0: "https://tracks.example/t1", 1: "https://tracks.example/b11", 2: None}


def test_sha1_example(spark):
    df = spark.createDataFrame([("foo@bar.net",)], "email string")
    assert df.select(sha1_hex(F.col("email"))).first()[0] == \
        "62e8a8e6a893103a75c2132fa880e7f07e8fa517"


def test_catalog_csv_round_trip(spark, scratch):
    # Made-up names with every character the writer must protect.
    names = [(1, "Crosby, Stills"), (2, 'The "Band"'), (3, "trailing  "), (4, "  leading"),
             (5, "two\nlines"), (6, "   "), (7, "x" * 600), (8, "Björk, 東京 \"live\"")]
    df = spark.createDataFrame(names, CATALOG)
    folder = os.path.join(scratch, "catalog_csv")
    roundtrip.write_csv(df, folder)
    back = sorted(map(tuple, roundtrip.read_csv(spark, folder, CATALOG).collect()))
    assert back == sorted(names)


def test_ratings_csv_round_trip(spark, scratch):
    rows = [(1, 2, 0.1), (1, 2, 0.1), (3, 4, 1e-7), (5, 6, 123456789.25)]
    folder = os.path.join(scratch, "ratings_csv")
    roundtrip.write_csv(spark.createDataFrame(rows, RATINGS), folder)
    assert sorted(map(tuple, roundtrip.read_csv(spark, folder, RATINGS).collect())) == sorted(rows)


def test_text_round_trip(spark, scratch):
    texts = ["", "   ", "a\tb", "\u3000x\u3000", "trail ", "rock"]
    folder = os.path.join(scratch, "text")
    roundtrip.write_lines(spark.createDataFrame([(t,) for t in texts], "text string"), "text", folder)
    assert sorted(r.value for r in roundtrip.read_lines(spark, folder).collect()) == sorted(texts)


def test_feedback_files_round_trip(spark, scratch):
    log = spark.createDataFrame([(1, 5, 10, 8.0), (1, 6, 10, 8.0), (2, 7, 3, 2.0), (30, 8, 1, 8.0)],
                                "user_id int, event_id long, artist_id int, rating double")
    folder = os.path.join(scratch, "feedback_files")
    assert feedback_files.write_user_files(log, folder) == 4
    assert sorted(os.listdir(folder)) == ["user_1.file", "user_2.file", "user_30.file"]
    back = sorted(map(tuple, feedback_files.read_user_files(spark, folder).collect()))
    assert back == [(1, 10, 8.0), (1, 10, 8.0), (2, 3, 2.0), (30, 1, 8.0)]


def test_feedback_files_are_listed_without_a_job(spark, scratch):
    log = spark.range(40).selectExpr("int(id) user_id", "id event_id", "int(id) artist_id", "8.0D rating")
    folder = os.path.join(scratch, "many_feedback_files")
    feedback_files.write_user_files(log, folder)
    spark.sparkContext.setJobGroup("listing", "reading feedback files")
    back = feedback_files.read_user_files(spark, folder)
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("listing")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not started and back.count() == 40
