"""The prefix trie of conversations: which openings they share and what sharing them saves.

A node is a distinct sequence of opening turns.  Its key is the XOR of one hash
per turn and position, so the keys of all openings of a conversation are running
totals, and a conversation of any length is spread over many tasks.

Totals over subtrees are rolled up in bands of ``height`` levels.  A node adds its
value to its ancestors in its own band only.  The tops of the bands form a trie of
their own, ``height`` times shallower, which is rolled up in the same way; then
every finished top adds its total to its ancestors in the band above it.  A trie of
depth d thus takes log(d) rounds, and a node reaches at most ``height`` others in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.config import checkpointed
from encore.llm.columns import quoted
from encore.operators.numbering import group_rank

BAND_HEIGHT = 16
BLOCK = 1 << 16      # turns of one conversation, or ids of one digest, that a task handles together
SALTS = 256          # tasks that the children of one node are dealt to at most
WORD = r"[^\x20\x09-\x0D]+"
KEY = ["node_a", "node_b"]


@dataclass(frozen=True)
class Trie:
    """``nodes``: one row per node, ``members``: the node at which each conversation ends."""
    nodes: DataFrame
    members: DataFrame


def _openings(turns: DataFrame) -> DataFrame:
    """``conv``, ``depth``, the node's key, its parent's key (``up_a``, ``up_b``) and the last turn's ``words``."""
    placed = group_rank(turns, ["conv"], [F.col("at").asc_nulls_first(), F.col("a"), F.col("b")], "depth")
    placed = placed.select("conv", "depth", "words", F.expr(f"(depth - 1) div {BLOCK}").alias("block"),
                           F.xxhash64("depth", "a", "b").alias("x"), F.xxhash64("b", "a", "depth").alias("y"))
    inside = Window.partitionBy("conv", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("conv", "block").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    blocks = blocks.select("conv", "block", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                              for c in "xy"])
    keyed = placed.select("*", *[F.bit_xor(c).over(inside).alias(f"{c}_inside") for c in "xy"]).join(
        blocks, ["conv", "block"])
    a, b = (F.col(f"{c}_inside").bitwiseXOR(F.col(f"{c}_before")) for c in "xy")
    return keyed.select("conv", "depth", a.alias("node_a"), b.alias("node_b"), a.bitwiseXOR(F.col("x")).alias("up_a"),
                        b.bitwiseXOR(F.col("y")).alias("up_b"), "words")


def _sums(rows: DataFrame) -> DataFrame:
    # A node always adds to itself, so the smallest conversation seen is the node's own.
    return rows.groupBy(*KEY).agg(F.min("depth").alias("depth"), F.min("conv").alias("conv"),
                                  F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))


def _rolled_up(values: DataFrame, openings: DataFrame, deepest: int, height: int, step: int = 1) -> DataFrame:
    """``values`` summed over subtrees, for nodes at every ``step``-th level.

    A node's ancestors are the openings of ``conv``, its smallest member.
    """
    width = step * height

    def band(depth: Column) -> Column:
        return F.floor((depth - 1) / width)

    above = openings.where((F.col("depth") - 1) % step == 0).select(
        F.col("conv").alias("member"), band(F.col("depth")).alias("band"), F.col("depth").alias("level"), *KEY)

    def sent(nodes: DataFrame, to_band: Column) -> DataFrame:
        """The nodes' values at each of their ancestors in ``to_band``, themselves included."""
        source = nodes.drop(*KEY).withColumn("to_band", to_band)
        return source.join(above, (F.col("conv") == F.col("member")) & (F.col("to_band") == F.col("band"))
                           & (F.col("level") <= F.col("depth"))).select(
            *KEY, F.col("level").alias("depth"), "conv", "n_leaves", "saved")

    own = _sums(sent(values, band(F.col("depth"))))
    if deepest <= width:
        return own
    own = checkpointed(own)
    tops = _rolled_up(own.where((F.col("depth") - 1) % width == 0), openings, deepest, height, width)
    return _sums(own.select(*KEY, "depth", "conv", "n_leaves", "saved").union(
        sent(tops.where(F.col("depth") > 1), band(F.col("depth")) - 1)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                order_col: str = "turn", role_col: str = "role", text_col: str = "text",
                height: int = BAND_HEIGHT) -> Trie:
    """The trie of all openings of the conversations in ``turns`` (one row per turn).

    Turns follow ``order_col``, nulls first; turns with equal places follow a hash
    of their content, and repeated rows are turns of their own.  A null role or
    text is an empty one.  ``conversations`` may name further ids, which have no turns.
    Rows without an id belong to no conversation and are left out.  Other columns
    are not read.

    ``nodes`` has, with the key ``node_a``, ``node_b``:

    - ``conv_id``, the smallest member, ``depth``, and ``parent_conv_id``, the parent's smallest member;
    - ``n_convs`` (members) and ``n_children``;
    - ``n_leaves``, the childless nodes in its subtree, itself included;
    - ``saved_tokens``: the words that need no second processing when each node of the subtree is processed once.

    ``height`` is 2 at least.  The root has depth 0 and no parent; without any conversation there is no node.
    ``members`` has ``conv_id`` and the key of the node where the conversation ends.
    """
    own_id = F.col(quoted(id_col)).alias("conv")
    role, text = (F.coalesce(F.col(quoted(c)).cast("string"), F.lit("")) for c in (role_col, text_col))
    hashed = turns.where(F.col(quoted(id_col)).isNotNull()).select(
        own_id, F.col(quoted(order_col)).alias("at"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    openings = checkpointed(_openings(hashed))
    ends = openings.groupBy("conv").agg(*[F.max_by(c, "depth").alias(c) for c in KEY])
    if conversations is not None:
        named = conversations.select(own_id).where("conv is not null").distinct()
        ends = named.join(ends, "conv", "full").select("conv", *[F.coalesce(c, F.lit(0)).alias(c) for c in KEY])
    ends = checkpointed(ends)

    nodes = checkpointed(openings.groupBy(*KEY).agg(
        *[F.min(c).alias(c) for c in ("up_a", "up_b", "depth", "conv", "words")], F.count("*").alias("n_convs")))
    # The children of a node are spread over SALTS groups, which are counted and meet the parent first.
    dealt = nodes.withColumn("salt", F.pmod(F.xxhash64("conv"), F.lit(SALTS)))
    families = dealt.where("depth > 1").groupBy("up_a", "up_b", "salt").agg(F.count("*").alias("n"))
    parents = nodes.select(F.col("node_a").alias("up_a"), F.col("node_b").alias("up_b"), F.col("conv").alias("parent"))
    families = checkpointed(families.join(parents, ["up_a", "up_b"]))
    counts = families.groupBy(F.col("up_a").alias("node_a"), F.col("up_b").alias("node_b")).agg(
        F.sum("n").alias("n_children"))
    nodes = checkpointed(
        dealt.join(families.drop("n"), ["up_a", "up_b", "salt"], "left").join(counts, KEY, "left")
        .select(*KEY, "depth", "conv", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))

    values = nodes.select(*KEY, "depth", "conv", (F.col("n_children") == 0).cast("long").alias("n_leaves"), "saved")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _rolled_up(values, openings, deepest, height).select(*KEY, "n_leaves", F.col("saved").alias("total"))

    first = ends.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).first()
    below = values.agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"),
                       F.count_if(F.col("depth") == 1).alias("n_children")).first()
    least = F.lit(first.conv).cast(ends.schema["conv"].dataType)   # of all: the root's, the parent of every first turn
    inner = nodes.join(totals, KEY).select(
        *KEY, F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") == 1, least).otherwise(F.col("parent")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", F.col("total").alias("saved_tokens"))
    root = [0, 0, least, 0, None, first.n_convs, below.n_children, below.n_leaves or 1, below.saved or 0]
    top = ends.sparkSession.range(1 if first.n_convs else 0).select(
        *[(v if isinstance(v, Column) else F.lit(v)).cast(f.dataType).alias(f.name) for v, f in zip(root, inner.schema)])
    return Trie(top.union(inner), ends.select(F.col("conv").alias("conv_id"), *KEY))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined last column over each run of rows with one key."""
    key, digest = None, None
    for batch in batches:
        done = []
        for a, b, part in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) == key:
                digest.update(b"," + part.encode())
                continue
            if key is not None:
                done.append((*key, digest.hexdigest()))
            key, digest = (a, b), sha256(part.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*KEY, "digest"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, digest.hexdigest())], names=[*KEY, "digest"])


def member_digests(members: DataFrame) -> DataFrame:
    """One row per node where conversations end: its key and the SHA-256 ``digest`` of their ids.

    The (integer) ids are joined by commas in ascending order.  They are sorted and joined in
    blocks of neighbouring ids; one task then digests the blocks of a node one after another.
    """
    blocks = members.groupBy(*KEY, F.expr(f"conv_id div {BLOCK}").alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (blocks.repartition(*KEY).sortWithinPartitions(*KEY, "block").select(*KEY, "ids")
            .mapInArrow(_digests, "node_a long, node_b long, digest string"))
