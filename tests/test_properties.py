"""Property checks against plain-Python statements of the same rules, on
generated inputs (made up by the generator, including blank and malformed
lines)."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from encore.functions.expressions import words
from encore.operators import uploads as U
from encore.operators.numbering import sequence_numbers
from encore.sources.schemas import RATING_POSTS

# The Unicode White_Space characters.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
               "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
SPACE_RUN = re.compile("[" + re.escape(WHITE_SPACE) + "]+")
SLOW = settings(max_examples=15, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_words(text: str) -> list[str]:
    return [w for w in SPACE_RUN.split(text) if w]


def python_upload_lines(body: str):
    """The upload rules in plain Python: (accepted, rejected) line lists."""
    accepted, rejected = [], []
    for no, line in enumerate(body.strip(WHITE_SPACE).split("\n"), start=1):
        if not line.strip(WHITE_SPACE):
            continue
        fields = line.split(",")
        f1 = fields[0].strip(WHITE_SPACE)
        f2 = fields[1].strip(WHITE_SPACE) if len(fields) > 1 else ""
        if not f1 or not f2:
            continue
        ok_id = re.fullmatch(r"[+-]?[0-9]+", f1) is not None and -2**31 <= int(f1) < 2**31
        ok_rating = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", f2) is not None
        if ok_rating:
            ok_rating = math.isfinite(float(f2))
        if ok_id and ok_rating:
            accepted.append((no, int(f1), float(f2)))
        else:
            rejected.append((no, line))
    return accepted, rejected


pieces = st.sampled_from(["1", "42", "-7", "+3", "007", "2147483648", "x1", "7.0", "8", "2.5",
                          ".5", "5.", "1e3", "1e400", "nan", "inf", "", " ", "\r", "\t", ",",
                          "\u3000", "\xa0", "é"])
line = st.lists(pieces, min_size=0, max_size=6).map("".join)
bodies = st.lists(line, min_size=1, max_size=8).map("\n".join)


@SLOW
@given(st.lists(bodies, min_size=1, max_size=4))
def test_upload_parsing_matches_python(spark, posts):
    df = spark.createDataFrame([(i, "u", None, b) for i, b in enumerate(posts)], RATING_POSTS)
    lines = U.upload_lines(df)
    got_ok = sorted((r.post_id, r.line_no, r.artist_id, r.rating)
                    for r in U.accepted_lines(lines).collect())
    got_bad = sorted((r.post_id, r.line_no, r.line) for r in U.rejected_lines(lines).collect())
    exp_ok, exp_bad = [], []
    for i, body in enumerate(posts):
        ok, bad = python_upload_lines(body)
        exp_ok += [(i, *row) for row in ok]
        exp_bad += [(i, *row) for row in bad]
    assert got_ok == sorted(exp_ok)
    assert got_bad == sorted(exp_bad)


text = st.lists(st.sampled_from(["rock", "Rock", "東京", "ﬁne", "a", " ", "\t", "\u3000", "\xa0",
                                 "\u2028", "\x1c", "é"]), max_size=12).map("".join)


@SLOW
@given(st.lists(text, min_size=1, max_size=6))
def test_word_split_matches_unicode_white_space(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.w for r in df.selectExpr("text").select(words(df.text).alias("w")).collect()]
    assert got == [python_words(t) for t in texts]


@SLOW
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 60)), min_size=1, max_size=40,
                unique=True),
       st.sampled_from([1, 2, 5, 1 << 20]))
def test_sequence_numbers_match_sorted_positions(spark, rows, width):
    df = spark.createDataFrame(rows, "g string, o long")
    got = {(r.g, r.o): r.n for r in sequence_numbers(df, "o", "n", ["g"], bucket_width=width).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        for pos, o in enumerate(sorted(o for h, o in rows if h == g)):
            expected[(g, o)] = pos
    assert got == expected


@SLOW
@given(st.lists(st.tuples(st.integers(0, 4), st.sampled_from(["a", "b", "B", "é", ""]),
                          st.integers(0, 1000)), min_size=1, max_size=60, unique_by=lambda t: t[2]),
       st.integers(1, 9))
def test_global_rank_matches_sorted(spark, rows, partitions):
    from pyspark.sql import functions as F

    from encore.operators.numbering import global_rank

    df = spark.createDataFrame(rows, "n int, s string, k int").repartition(partitions)
    ranked = global_rank(df, [F.col("n").desc(), F.col("s").asc(), F.col("k").asc()],
                         num_partitions=partitions)
    got = sorted((r.rank, r.k) for r in ranked.collect())
    order = sorted(rows, key=lambda r: (-r[0], r[1].encode("utf-8"), r[2]))
    assert got == [(i + 1, r[2]) for i, r in enumerate(order)]


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 10**12)),
                          st.one_of(st.none(), st.integers(-5, 10**6))), min_size=1, max_size=40))
def test_scaled_rating_matches_python(spark, pairs):
    from pyspark.sql import functions as F

    from encore.functions.expressions import scaled_rating

    df = spark.createDataFrame(pairs, "plays long, baseline long")
    got = [r.rating for r in df.select(
        scaled_rating(F.col("plays"), F.col("baseline")).alias("rating")).collect()]
    expected = [None if p is None or b is None or b == 0
                else round(float(p) * 1000.0 / float(b)) / 100.0 for p, b in pairs]
    assert got == expected
