"""Preparation on small hand-built logs: ids, run heads, rounding, catalog
choice, and independence from partitioning and bucket width."""

from __future__ import annotations

from encore.operators import prepare as P
from encore.operators import stats as S
from encore.operators.numbering import sequence_numbers
from encore.sources.schemas import PLAY_LOG

# Made-up play lines: listener keys, artist keys, names and counts.
LINES = [
    (1, "ua", "mx", "Björk", 200),
    (2, "ua", "my", "Crosby, Stills", 50),
    (3, "ua", "mz", 'The "Band"', 1),
    (4, "ub", "my", "Crosby, Stills", 16),
    (5, "ub", "mx", "Bjork", 1),
    (6, "uc", "", "Unknown A", 4),
    (7, "uc", None, "Unknown B", 8),
    (8, "ua", "mw", "Late", 100),
]


def plays(spark):
    return spark.createDataFrame(LINES, PLAY_LOG)


def encoded(spark, bucket_width=1 << 20):
    p = plays(spark)
    return P.encode_plays(p, P.user_dictionary(p, bucket_width), P.artist_dictionary(p, bucket_width))


def test_dense_ids_in_first_seen_order(spark):
    rows = {r.line_no: (r.user_id, r.artist_id) for r in encoded(spark).collect()}
    assert rows == {1: (0, 0), 2: (0, 1), 3: (0, 2), 4: (1, 1), 5: (1, 0),
                    6: (2, 3), 7: (2, 3), 8: (0, 4)}


def test_run_head_and_max_baselines(spark):
    for width in (1 << 20, 3, 1):
        enc = encoded(spark, width)
        head = {r.line_no: r.rating for r in P.scale_plays(enc, "run_head", width).collect()}
        assert head == {1: 20.0, 2: 5.0, 3: 0.1, 4: 10.0, 5: 0.62, 6: 10.0, 7: 20.0, 8: 10.0}
        top = {r.line_no: r.rating for r in P.scale_plays(enc, "max", width).collect()}
        assert top == {1: 10.0, 2: 2.5, 3: 0.05, 4: 10.0, 5: 0.62, 6: 5.0, 7: 10.0, 8: 5.0}


def test_catalog_takes_last_non_empty_name(spark):
    got = {r.artist_id: r.artist_name for r in P.artist_catalog(encoded(spark)).collect()}
    assert got == {0: "Bjork", 1: "Crosby, Stills", 2: 'The "Band"', 3: "Unknown B", 4: "Late"}


def test_popularity_ties_by_id(spark):
    ratings = P.ratings_from_scaled(P.scale_plays(encoded(spark)))
    got = [(r.artist_id, r.n_ratings, r.rank)
           for r in S.artist_popularity(ratings).orderBy("rank").collect()]
    assert got == [(0, 2, 1), (1, 2, 2), (3, 2, 3), (2, 1, 4), (4, 1, 5)]


def test_zero_and_null_baselines_give_null(spark):
    # Made-up lines: a listener whose last run starts with zero plays, and
    # one whose run head has no play count.
    lines = [(1, "ux", "a", "A", 5), (2, "ux", "b", "B", 0), (3, "uy", "a", "A", None),
             (4, "uy", "b", "B", 3), (5, "ux", "a", "A", 0)]
    p = spark.createDataFrame(lines, PLAY_LOG)
    enc = P.encode_plays(p, P.user_dictionary(p), P.artist_dictionary(p))
    got = {r.line_no: r.rating for r in P.scale_plays(enc).collect()}
    assert got == {1: None, 2: None, 3: None, 4: None, 5: None}
    assert P.ratings_from_scaled(P.scale_plays(enc)).count() == 0


def test_validation_reasons_in_order(spark):
    good = "a" * 40
    lines = [(1, good, "m", "x", 3), (2, good.upper(), "m", "x", None), (3, good, "m", "x", None),
             (4, good, "m", "x", -1), (5, good[:-1], "m", "x", 0), (6, good, "m", "x", 0),
             (7, good + "\n", "m", "x", 1), (8, " " + good, "m", "x", 1)]
    accepted, rejected = P.split_valid_plays(spark.createDataFrame(lines, PLAY_LOG))
    assert sorted(r.line_no for r in accepted.collect()) == [1, 6]
    assert {r.line_no: r.reason for r in rejected.collect()} == {
        2: "bad_user", 3: "missing_plays", 4: "negative_plays", 5: "bad_user",
        7: "bad_user", 8: "bad_user"}


def test_numbering_is_partition_and_bucket_independent(spark, small):
    from encore.plans.prepare import play_log

    log = play_log(spark, small)
    base = {r.user_sha1: r.user_id for r in P.user_dictionary(log).collect()}
    for width, parts in ((7, 5), (1, 3), (1 << 20, 11)):
        other = P.user_dictionary(log.repartition(parts), bucket_width=width)
        assert {r.user_sha1: r.user_id for r in other.collect()} == base
    assert sorted(base.values()) == list(range(len(base)))


def test_grouped_sequence_numbers(spark):
    rows = [("g", i * 3) for i in range(10)] + [("h", 5), ("h", 1)]
    df = spark.createDataFrame(rows, "g string, o long")
    got = {(r.g, r.o): r.n for r in sequence_numbers(df, "o", "n", ["g"], start=1,
                                                     bucket_width=4).collect()}
    assert got[("g", 0)] == 1 and got[("g", 27)] == 10
    assert got[("h", 1)] == 1 and got[("h", 5)] == 2
    assert sorted(v for (g, _), v in got.items() if g == "g") == list(range(1, 11))


def test_scaled_ratings_are_rounded_half_to_even(spark):
    # 1000 * 1 / 16 = 62.5 and 1000 * 3 / 16 = 187.5: ties go to the even
    # neighbour, 62 and 188.
    lines = [(1, "u", "a", "A", 16), (2, "u", "b", "B", 1), (3, "u", "c", "C", 3)]
    p = spark.createDataFrame(lines, PLAY_LOG)
    enc = P.encode_plays(p, P.user_dictionary(p), P.artist_dictionary(p))
    got = {r.line_no: r.rating for r in P.scale_plays(enc).collect()}
    assert got == {1: 10.0, 2: 0.62, 3: 1.88}


def test_scaling_and_catalog_ignore_input_partitioning(spark, odd):
    from encore.plans.prepare import play_log

    def results(log, width):
        enc = P.encode_plays(log, P.user_dictionary(log, width), P.artist_dictionary(log, width))
        scaled = sorted(map(tuple, P.scale_plays(enc, "run_head", width).collect()),
                        key=lambda r: r[0])
        names = sorted(map(tuple, P.artist_catalog(enc).collect()))
        return scaled, names

    log = play_log(spark, odd)
    base = results(log, 1 << 20)
    shuffled = log.repartition(13, "artist_name").sortWithinPartitions("plays")
    assert results(shuffled, 997) == base


def test_scaling_before_and_after_encoding_is_the_same(spark, odd):
    log = spark.read.parquet(f"{odd}/play_log.parquet")
    users, artists = P.user_dictionary(log), P.artist_dictionary(log)
    for width in (7, 1 << 20):
        together = P.encode_and_scale(log.repartition(5), users, artists, width)
        apart = P.scale_plays(P.encode_plays(log, users, artists), "run_head", 50)
        assert sorted(map(str, together.collect())) == sorted(map(str, apart.collect()))


def test_means_of_ratings_with_three_decimals(spark):
    ratings = spark.createDataFrame([(1, 5, 7.125), (2, 5, 0.001)], "user_id int, artist_id int, rating double")
    assert S.artist_rating_stats(ratings).first() == (5, 2, 3.563)


def test_scaling_by_the_largest_count_encodes_the_log_once(spark):
    log = spark.createDataFrame([*LINES, (9, None, "mx", "No listener", 900)], PLAY_LOG)
    users, artists = P.user_dictionary(log), P.artist_dictionary(log)
    once = P.encode_and_scale(log, users, artists, baseline="max")
    apart = P.scale_plays(P.encode_plays(log, users, artists), "max")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, apart.collect()), key=str)
    joins = [df._jdf.queryExecution().optimizedPlan().toString().count("Join ") for df in (once, apart)]
    assert joins[0] < joins[1]
