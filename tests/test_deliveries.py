"""A dataset built from deliveries equals one built from the whole log.  Hand-written lines are made up."""

from __future__ import annotations

import uuid

import pytest

from encore.operators import prepare as P
from encore.plans import deliveries as D

PLAYS = "line_no long, user_sha1 string, artist_mbid string, artist_name string, plays long"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def assert_equal_to_a_full_build(built, plays):
    users, artists = P.user_dictionary(plays), P.artist_dictionary(plays)
    scaled = P.scale_plays(P.encode_plays(plays, users, artists))
    assert rows(built.stored("users")) == rows(users)
    assert rows(built.stored("artists")) == rows(artists)
    assert rows(built.scaled().select(scaled.columns)) == rows(scaled)
    assert rows(built.ratings()) == rows(P.ratings_from_scaled(scaled))
    assert rows(built.catalog()) == rows(P.artist_catalog(scaled))
    assert rows(built.stored("play_log_rejects")) == rows(P.split_valid_plays(plays)[1])


@pytest.mark.parametrize("table", ["small", "odd"])
def test_deliveries_equal_a_full_build(spark, request, scratch, table):
    plays = spark.read.parquet(f"{request.getfixturevalue(table)}/play_log.parquet").select(PLAYS.replace(",", "").split()[::2])
    plays = plays.dropDuplicates(["line_no"]).where("line_no is not null").cache()
    last = plays.selectExpr("max(line_no)").first()[0]
    name = uuid.uuid4().hex
    for end in (last // 3, last // 3 + 1, last * 4 // 5, last):   # each file holds the log so far
        before, after = D.apply_delivery(spark, scratch, plays.where(f"line_no <= {end}"), name)
    assert len(after.parts) == 4
    assert_equal_to_a_full_build(after, plays)

    old, new = ({r.line_no: r.rating for r in d.scaled().collect()} for d in (before, after))
    changed = {r.line_no: (r.old_rating, r.new_rating) for r in D.rating_changes(before, after).collect()}
    assert changed == {n: (old.get(n), new[n]) for n in new if old.get(n) != new[n]}

    again = D.apply_delivery(spark, scratch, plays, name)
    assert again[0].parts == again[1].parts == D.dataset(spark, scratch, name).parts == after.parts
    assert D.rating_changes(*again).collect() == []


def test_a_run_that_goes_on_in_the_next_delivery(spark, scratch):
    first = [(1, "a", "x", "X", 10), (2, "b", "x", "X", 4), (3, "a", None, "", 20), (4, "a", "y", "Y", 5)]
    second = [(5, "a", "x", "X2", 40), (6, "b", "z", None, None), (7, "c", "", "Q", 0)]
    name = uuid.uuid4().hex
    D.apply_delivery(spark, scratch, spark.createDataFrame(first, PLAYS), name)
    before, after = D.apply_delivery(spark, scratch, spark.createDataFrame(second, PLAYS), name)
    assert_equal_to_a_full_build(after, spark.createDataFrame(first + second, PLAYS))
    # The last run of "a" still begins at line 3; "b" begins a new one without a play count.
    assert rows(D.rating_changes(before, after)) == [(2, 1, 0, 10.0, None), (5, 0, 0, None, 20.0)]


def test_nothing_delivered(spark, scratch):
    none = spark.createDataFrame([], PLAYS)
    before, after = D.apply_delivery(spark, scratch, none, uuid.uuid4().hex)
    assert before.parts == after.parts == ()
    assert D.rating_changes(before, after).collect() == after.ratings().collect() == after.catalog().collect() == []
