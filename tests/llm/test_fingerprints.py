"""Fingerprints and their search against brute force.  All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from encore.llm import fingerprints as FP


def prints(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, fingerprint string")
    got = {r.id: r.fingerprint for r in FP.text_fingerprints(df, ["id"]).collect()}
    assert sorted(got) == list(range(len(texts)))
    return [got[i] for i in range(len(texts))]


def test_votes_are_counted_by_weight(spark):
    text = "The cat saw the cat and the extraordinarily long dog"
    words = text.lower().split()
    pairs = list(zip(words, [*words[1:], None]))
    hashed = spark.createDataFrame(pairs, "one string, two string").select(
        "one", "two", F.xxhash64("one", "two").alias("a"), F.xxhash64("two", "one", F.lit(1)).alias("b")).collect()
    expected = {}
    for half in "ab":
        votes = [0] * 48
        for row in hashed:
            weight = min(16, len(row.one) + len(row.two or ""))
            for bit in range(48):
                votes[bit] += weight if row[half] >> bit & 1 else -weight
        expected[half] = sum(1 << bit for bit in range(48) if votes[bit] > 0)
    assert prints(spark, [text])[0].asDict() == expected


def test_odd_texts(spark):
    got = prints(spark, [None, "", " \n\t", "word", " WORD\n", "a b", "b a", "é x\x85y", "long text " * 300_000, "long text"])
    assert [tuple(g) for g in got[:3]] == [(0, 0)] * 3
    assert got[3] == got[4] != got[0]
    assert len(set(got[3:9])) == 5
    none = spark.createDataFrame([], "id int, text string")
    assert FP.text_fingerprints(none, ["id"]).collect() == []


def test_repeated_rows_and_null_keys(spark):
    df = spark.createDataFrame([(None, "one two three")] * 5 + [(1, "one two three")], "`a.b` int, text string")
    got = FP.text_fingerprints(df, ["a.b"]).collect()
    assert len(got) == 2 and got[0].fingerprint == got[1].fingerprint


def test_edited_texts_are_more_alike_than_others(spark):
    rnd = random.Random(3)
    texts = [" ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 9))) for _ in range(200)) for _ in range(60)]
    edited = [t[:len(t) // 2] + u[:len(u) // 2] for t, u in zip(texts, texts[1:] + texts[:1])]
    got = prints(spark, texts + edited)
    pairs = [(got[i], got[60 + i], got[(i + 1) % 60]) for i in range(60)]
    row = spark.createDataFrame(pairs, "own struct<a:long,b:long>, edited struct<a:long,b:long>, other struct<a:long,b:long>")
    near = row.select(FP.likeness(row.own, row.edited), FP.likeness(row.own, row.other), FP.likeness(row.own, row.own),
                      FP.digits(row.own)).collect()
    assert sum(r[0] > r[1] for r in near) >= 57 and all(r[2] == 1 for r in near)
    assert [r[3] for r in near] == [f"{g.a:012x}{g.b:012x}" for g in got[:60]]


def test_search_finds_all_within_the_radius(spark):
    rnd = random.Random(4)
    made = [(0, 0), (2**48 - 1, 2**48 - 1)]
    for _ in range(40):
        base = rnd.getrandbits(96)
        for _ in range(8):
            near = base
            for bit in rnd.sample(range(96), rnd.randint(0, 6)):
                near ^= 1 << bit
            made.append((near >> 48, near & (2**48 - 1)))
    df = spark.createDataFrame([(m,) for m in made * 2 + [None]], "fingerprint struct<a:long,b:long>")
    asked = df.where("fingerprint is null or fingerprint.a % 3 = 0")
    for radius in (0, 3, 6):
        got = [(tuple(r.query), tuple(r.fingerprint), r.distance) for r in FP.similar_fingerprints(asked, df, radius).collect()]
        apart = {(q, p): (q[0] ^ p[0]).bit_count() + (q[1] ^ p[1]).bit_count() for q in made if q[0] % 3 == 0 for p in made}
        assert sorted(got) == sorted((q, p, d) for (q, p), d in apart.items() if d <= radius)
    assert FP.similar_fingerprints(asked, df.where("false")).collect() == []
