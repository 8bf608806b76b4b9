"""SimHash groups, components and embedding groups against brute force.  All rows are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from encore.llm import embedding_dedup, simhash
from encore.llm.components import components


def brute_components(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def brute_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [words[i:i + 3] for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_a_random_graph(spark):
    rnd = random.Random(1)
    edges = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(230)] + [(i, i + 1) for i in range(500, 560)]
    expected = brute_components({n for e in edges for n in e}, edges)
    got = components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == {n: c for n, c in expected.items() if n != c}
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.mark.parametrize("block", [16_384, 20])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BUCKET_BLOCK", block)
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "A b", "a  B", "one", "x\x85y z q"]
    for _ in range(25):
        base = [rnd.choice(words) for _ in range(rnd.randint(3, 200))]
        for _ in range(rnd.randint(1, 15)):
            copy = list(base)
            copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    rows = [(i, t) for i, t in enumerate(texts)]
    prints = {i: brute_fingerprint(t) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = brute_components(prints, links)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = simhash.near_duplicate_groups(df).collect()
    assert {r.id: (r.fingerprint % 2**64, r.component) for r in got} == {i: (prints[i], expected[i]) for i in prints}
    kept = simhash.keep_one_of_each_group(df).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(expected.values()))


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_masks_miss_no_pair(distance):
    rnd = np.random.default_rng(3)
    sample = rnd.integers(-2**63, 2**63, 200)
    for total in (100, 10**6, 10**10):
        masks = simhash.plan_masks(sample, total, distance)
        for _ in range(300):
            flips = sum(1 << int(b) for b in rnd.choice(64, distance, replace=False))
            assert any(flips & m % 2**64 == 0 for m in masks)


def test_repeated_and_null_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "a b c d"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.id or 0, r.component or 0) for r in simhash.near_duplicate_groups(df).collect()) == [
        (0, 0), (0, 1), (1, 1), (1, 1), (2, 1)]
    assert sorted(r.doc_id or 0 for r in simhash.keep_one_of_each_group(df).collect()) == [0, 0, 1, 1]
    assert simhash.keep_one_of_each_group(df.where("false")).collect() == []


@pytest.mark.parametrize("block", [8_192, 40])
def test_embedding_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rnd = np.random.default_rng(4)
    vectors = [v + rnd.normal(0, 0.1, 16) for v in rnd.normal(size=(60, 16)) for _ in range(rnd.integers(1, 6))]
    vectors += [vectors[3], vectors[3], vectors[5] * 4]
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(vectors)]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    near = {i: [j for j in units if i != j and units[i] @ units[j] >= 0.9] for i in units}
    expected = brute_components(units, [(i, j) for i in near for j in near[i]])
    rows += [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0]),
             (906, [2.0, 4.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.id: (r.n_links, r.component) for r in embedding_dedup.embedding_groups(df).collect()}
    assert len(got) == len(rows)
    assert [got[i] for i in range(900, 905)] == [(0, i) for i in range(900, 905)]
    assert got[905] == got[906] == (1, 905)
    links = sum(len(x) for x in near.values())
    assert links * 0.98 <= sum(got[i][0] for i in units) <= links
    assert np.mean([got[i] == (len(near[i]), expected[i]) for i in units]) > 0.9
    assert embedding_dedup.embedding_groups(df.where("false")).collect() == []


def test_verified_pairs_all_count():
    rnd = np.random.default_rng(2)
    vectors = rnd.normal(size=64) + rnd.normal(0, 0.32, (400, 64))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    found = sum(int(linked.sum()) for *_, linked in embedding_dedup._compare(units, units, False, 0.9))
    assert 20_000 < near.sum() == found
    for rows, columns, linked in embedding_dedup._compare(units, units, True, 0.9):
        assert (rows[:, None] < columns)[linked].all()
