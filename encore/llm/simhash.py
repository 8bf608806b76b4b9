"""Near-duplicate texts by SimHash fingerprints and generalised pigeonhole search.

The 64 bits are split into parts of correlated bits.  When two fingerprints
differ in at most ``d`` bits, then for any part thresholds ``t`` with
``sum(t + 1) = d + 1`` some part differs in at most its own ``t`` bits.  The
thresholds are chosen by dynamic programming on the candidate counts that a
sample of fingerprints predicts; they change the work, never the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from encore.config import checkpointed
from encore.llm.columns import quoted, with_text_columns
from encore.llm.components import components

SHINGLES_PER_STEP = 1 << 16
PLAN_SAMPLE = 1_500        # fingerprints that the part thresholds are planned on
BUCKET_BLOCK = 16_384      # fingerprints compared in one group at most, times two
MOST_MASKS = 600           # per part; more rows than that per fingerprint are never worth it
ROW_COST = 200             # cost of shuffling one row, in pair comparisons


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words."""
    from xxhash import xxh64_digest

    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[b" ".join(words)]]
    digests = b"".join(map(xxh64_digest, map(b" ".join, zip(*shifted)), repeat(42)))
    rows = np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(rows[i:i + SHINGLES_PER_STEP], axis=1).sum(axis=0, dtype=np.int64)
               for i in range(0, len(rows), SHINGLES_PER_STEP))
    return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big", signed=True)


def with_fingerprints(df: DataFrame, text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``df`` with the long ``fingerprint`` of each text; null and empty texts have 0."""
    def start():
        return lambda column: [[fingerprint(x.as_py() or "", shingle) for x in column]]

    return with_text_columns(df, text_col, [StructField("fingerprint", LongType())], start)


def _parts(bits: np.ndarray, count: int) -> list[np.ndarray]:
    """Bit positions in ``count`` groups, each bit next to the ones it correlates with most."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    alike = np.abs(centred.T @ centred / np.outer(spread, spread))
    order, left = [0], set(range(1, bits.shape[1]))
    while left:
        following = max(left, key=lambda b: (alike[b, order[-8:]].sum(), -b))
        order.append(following)
        left.remove(following)
    return np.array_split(np.array(order), count)


def plan_masks(sample: np.ndarray, total: int, distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` agree under at least one of them."""
    if len(sample) < 2:
        sample = np.array([0, -1])
    bits = np.unpackbits(sample.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64)
    best: tuple[float, list[int]] = (np.inf, [])
    for count in range(1, distance + 2):
        parts, costs = _parts(bits, count), []
        for part in parts:
            own = bits[:, part]
            apart = (own @ (1 - own).T + (1 - own) @ own.T)[np.triu_indices(len(own), 1)]
            share = np.bincount(apart.astype(int), minlength=65) / len(apart)
            width = len(part)
            costs.append([0.0] + [
                comb(width, t) * total * ROW_COST
                + total ** 2 / 2 * sum(share[d] * comb(width - d, t - d) for d in range(t + 1))
                if comb(width, t) <= MOST_MASKS else np.inf
                for t in range(min(distance, width) + 1)])
        # chosen[s]: the least cost of the parts so far when they use s of the distance + 1 units
        chosen: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for cost in costs:
            following: dict[int, tuple[float, tuple[int, ...]]] = {}
            for used, (spent, taken) in chosen.items():
                for units, more in enumerate(cost):
                    if used + units <= distance + 1 and spent + more < following.get(used + units, (np.inf,))[0]:
                        following[used + units] = (spent + more, (*taken, units))
            chosen = following
        if distance + 1 in chosen and chosen[distance + 1][0] < best[0]:
            masks = []
            for part, units in zip(parts, chosen[distance + 1][1]):
                for ignored in combinations(part, units - 1) if units else ():
                    mask = sum(1 << int(63 - b) for b in part if b not in ignored)
                    masks.append(mask - (1 << 64) if mask >> 63 else mask)
            best = (chosen[distance + 1][0], masks)
    return best[1]


def spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each linked group among distinct ``prints``: its smallest member and the others."""
    left = np.sort(prints)
    while len(left) > 1:
        seed, left = left[0], left[1:]
        found, open_ = [], [seed]
        while open_ and len(left):
            near = np.bitwise_count((left ^ open_.pop()).view(np.uint64)) <= distance
            if near.any():
                found.append(left[near])
                open_.extend(left[near])
                left = left[~near]
        if found:
            yield seed, np.concatenate(found)


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of rows that agree in all columns but the last, the fingerprint."""
    rest = None
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
        rows = rows if rest is None else np.concatenate([rest, rows])
        edges = np.flatnonzero((rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)) + 1
        last = edges[-1] if len(edges) else 0
        rest = rows[last:]
        yield from _run_links(rows[:last], edges[:-1], distance)
    if rest is not None:
        yield from _run_links(rest, np.zeros(0, dtype=np.int64), distance)


def _run_links(rows: np.ndarray, edges: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    if not len(rows):
        return
    starts = np.concatenate([[0], edges])
    sizes = np.diff(np.concatenate([starts, [len(rows)]]))
    prints = rows[:, -1]
    first = starts[sizes == 2]
    near = np.bitwise_count((prints[first] ^ prints[first + 1]).view(np.uint64)) <= distance
    a, b = [prints[first[near]]], [prints[first[near] + 1]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        for seed, others in spanning_links(np.unique(prints[start:start + size]), distance):
            a.append(np.full(len(others), seed))
            b.append(others)
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``distance`` bits.

    Fingerprints that agree under a mask are compared in one group, which
    returns a spanning forest instead of all its pairs.  A group over
    ``BUCKET_BLOCK`` is cut into blocks, and every pair of blocks is a group
    of its own.
    """
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(PLAN_SAMPLE).collect()
    masks = plan_masks(np.array([r.fingerprint for r in sample], dtype=np.int64), total, distance)
    probes = (prints.select("fingerprint", F.explode(F.lit(masks)).alias("mask"))
              .select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"), "fingerprint"))
    large = checkpointed(probes.groupBy("mask", "value").count().where(F.col("count") > BUCKET_BLOCK)
                         .withColumn("blocks", F.ceil(F.col("count") / BUCKET_BLOCK)).drop("count"))
    pair = F.lit(0).cast("long")
    if large.count():
        probes = probes.join(large, ["mask", "value"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
        probes = probes.select("*", own.alias("own"),
                               F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
        pair = F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
    return (probes.select("mask", "value", pair.alias("pair"), "fingerprint")
            .repartition("mask", "value", "pair").sortWithinPartitions("mask", "value", "pair")
            .mapInArrow(lambda batches: _links(batches, distance), "a long, b long"))


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row (``id``, ``fingerprint``, ``component``) for every row of ``df``.

    Texts link when their fingerprints differ in at most ``distance`` bits;
    ``component`` is the smallest id that links lead to.  Copies share one
    fingerprint and are handled once.  Texts without words have fingerprint 0
    and link like any other.  Null ids keep their row and are never the
    smallest, unless a component has no other (then ``component`` is null).
    """
    source = df.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
    marked = checkpointed(with_fingerprints(source, "text", shingle).drop("text"))
    prints = checkpointed(marked.groupBy("fingerprint").agg(F.min("id").alias("least")))
    joined = components(linked_fingerprints(prints.select("fingerprint"), distance))
    roots = prints.join(joined, prints.fingerprint == joined.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    groups = roots.groupBy("root").agg(F.min("least").alias("component"))
    labels = roots.join(groups, "root").select("fingerprint", "component")
    return marked.join(labels, "fingerprint").select("id", "fingerprint", "component")


def keep_one_of_each_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle: int = 3, distance: int = 3) -> DataFrame:
    """``df`` with one document of each group of near duplicates, the one with the smallest id.

    Rows that share an id are one document and stay or go together; rows
    without an id stay.
    """
    kept = (near_duplicate_groups(df, id_col, text_col, shingle, distance).where("id = component")
            .select(F.col("id").alias("__kept")).distinct())
    own = df[quoted(id_col)]
    return df.join(kept, own == F.col("__kept"), "left").where(own.isNull() | F.col("__kept").isNotNull()).drop("__kept")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(documents).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
