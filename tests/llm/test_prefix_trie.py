"""The conversation trie against a dictionary of all openings.  All turns are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from encore.llm import prefix_trie as PT

COLUMNS = "conv_id long, turn int, role string, text string, depth string, node_a int"


def brute_nodes(conversations):
    """(smallest member, depth) -> the other columns, for conversations given as tuples of turns."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, inside in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * words
    return {(min(m), len(n)): (min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n])
            for n, m in members.items()}


def found_nodes(trie):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    rows = [tuple(r) for r in trie.nodes.select(columns).collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    return {r[:2]: r[2:] for r in rows}


def random_conversations(seed, count):
    rnd = random.Random(seed)
    made = {}
    for conv in rnd.sample(range(-50, 1000), count):
        base = rnd.choice(list(made.values())) if made and rnd.random() < 0.8 else ()
        own = tuple((rnd.choice(["user", "assistant", ""]), rnd.choice(["", "a", "a b\tc", "b \n", "ü x\x85y"]))
                    for _ in range(rnd.randint(0, 5)))
        made[conv] = base[:rnd.randint(0, len(base))] + own
    return made


def as_rows(conversations):
    # Empty roles and texts come as nulls half of the time; the last two columns have names that the trie uses itself.
    return [(conv, at or None, role or (None if at % 2 else ""), text or (None if conv % 2 else ""), "x", at)
            for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("height, block", [(16, 1 << 16), (2, 3), (3, 1)])
def test_nodes_equal_a_dictionary_of_openings(spark, monkeypatch, height, block):
    monkeypatch.setattr(PT, "BLOCK", block)
    made = random_conversations(height, 60)
    ids = spark.createDataFrame([(c,) for c in [*made, None]], "conv_id long")
    turns = spark.createDataFrame([*as_rows(made), (None, 0, "user", "no id", "x", 0)], COLUMNS)
    trie = PT.prefix_trie(turns, ids, height=height)
    assert found_nodes(trie) == brute_nodes(made)

    ended = defaultdict(list)
    for conv, turns in made.items():
        ended[turns].append(conv)
    expected = sorted(sha256(",".join(map(str, sorted(m))).encode()).hexdigest() for m in ended.values())
    assert sorted(r.digest for r in PT.member_digests(trie.members).collect()) == expected


def test_a_long_conversation_and_its_copies(spark):
    long = tuple(("user", f"turn {i}") for i in range(700))
    made = {1: long, 2: long, 3: long[:650], 4: (("user", "alone"),)}
    turns = spark.createDataFrame(as_rows(made), COLUMNS)
    assert found_nodes(PT.prefix_trie(turns, height=4)) == brute_nodes(made)


def test_repeated_rows_are_turns_and_ties_do_not_depend_on_order(spark):
    rows = [(1, 0, "user", "a", "", 0)] * 2 + [(1, 0, "user", "b", "", 0)]
    tied = [(2, 0, "user", "b", "", 0)] + [(2, 0, "user", "a", "", 0)] * 2
    nodes = found_nodes(PT.prefix_trie(spark.createDataFrame(rows + tied, COLUMNS)))
    assert {key: value[1] for key, value in nodes.items()} == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (1, 3): 2}


def test_no_conversations_and_only_empty_ones(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert found_nodes(PT.prefix_trie(none)) == {}
    trie = PT.prefix_trie(none, spark.createDataFrame([(7,), (5,), (5,)], "conv_id long"))
    assert found_nodes(trie) == {(5, 0): (None, 2, 0, 1, 0)}
    assert [r.digest for r in PT.member_digests(trie.members).collect()] == [sha256(b"5,7").hexdigest()]
