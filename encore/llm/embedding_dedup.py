"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Close vectors fall close together on most random lines.  A pair is verified
exactly when it lies within one window on at least so many lines that pairs
at the threshold pass with probability ``RECALL``; other pairs that are
verified along with it count as well.  Vectors are sorted along
their strongest direction into blocks, and only blocks that this direction
does not rule out meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import checkpointed
from encore.llm.columns import chosen, quoted
from encore.llm.components import components

LINES = 32
WINDOW = 1.2          # half-width in standard deviations of a pair at the threshold
RECALL = 0.99
BLOCK = 8_192         # vectors per block
TILE = 256
SAMPLE = 2_000        # vectors that the sorting direction is taken from; affects speed only
UNITS = 16            # quantization steps per half-window


def least_collisions(threshold: float) -> int:
    """The collision count that pairs at the cosine ``threshold`` reach with probability ``RECALL``."""
    hit = erf(WINDOW / sqrt(2))
    passing = 0.0
    for count in range(LINES, 0, -1):
        passing += comb(LINES, count) * hit ** count * (1 - hit) ** (LINES - count)
        if passing >= RECALL:
            return count
    return 0


def projections(units: np.ndarray, threshold: float) -> np.ndarray:
    """Window steps of unit vectors on each random line; they wrap around at 256."""
    lines = np.random.default_rng(5).normal(size=(units.shape[1], LINES))
    scale = UNITS / (WINDOW * sqrt(2 - 2 * threshold))
    return np.floor(units @ lines * scale).astype(np.int64).astype(np.uint8).T.copy()


def spanning_stars(linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each connected part of a two-sided graph."""
    open_ = linked.any(axis=1)
    while open_.any():
        rows = np.zeros(len(linked), dtype=bool)
        rows[np.argmax(open_)] = True
        while True:
            columns = linked[rows].any(axis=0)
            more = linked[:, columns].any(axis=1)
            if (more == rows).all():
                break
            rows = more
        open_ &= ~rows
        yield np.flatnonzero(rows), np.flatnonzero(columns)


def _compare(left: np.ndarray, right: np.ndarray, same: bool, threshold: float) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Links between two blocks of unit vectors, by tile: first row, its rows, columns and links."""
    own, other = projections(left, threshold), projections(right, threshold)
    least, reach = least_collisions(threshold), np.uint8(UNITS + 1)
    for start in range(0, len(left), TILE):
        begin = start if same else 0
        shape = (min(TILE, len(left) - start), len(right) - begin)
        count, apart, near = np.zeros(shape, np.uint8), np.empty(shape, np.uint8), np.empty(shape, bool)
        for a, b in zip(own[:, start:start + TILE], other[:, begin:]):
            np.subtract((a + reach)[:, None], b[None], out=apart)
            np.less_equal(apart, 2 * reach, out=near)
            np.add(count, near.view(np.uint8), out=count)
        near = count >= least
        if same:
            near &= np.arange(shape[1]) > np.arange(shape[0])[:, None]
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if len(rows):
            exact = left[start + rows] @ right[begin + columns].T >= threshold
            if same:
                exact &= columns > rows[:, None]
            if exact.any():
                yield start + rows, begin + columns, exact


def links_of_blocks(table: pa.Table, threshold: float) -> pa.Table:
    """Link counts (``a`` null) and connecting links (``n`` null) of one pair of blocks."""
    block = table.column("block").to_numpy()
    ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
    units = np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(len(ids), -1)
    first = block == block.min()
    same = bool(table.column("low")[0].as_py() == table.column("high")[0].as_py())
    sides = (np.flatnonzero(first), np.flatnonzero(first if same else ~first))
    found = np.zeros(len(ids), dtype=np.int64)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for rows, columns, linked in _compare(units[sides[0]], units[sides[1]], same, threshold) if same or not first.all() else ():
        left, right = sides[0][rows], sides[1][columns]
        np.add.at(found, left, linked @ copies[right])
        np.add.at(found, right, copies[left] @ linked)
        for i, j in spanning_stars(linked):
            group = np.concatenate([ids[left[i]], ids[right[j]]])
            a.append(group)
            b.append(np.full(len(group), group.min()))
    some = np.flatnonzero(found)
    a, b = np.concatenate(a), np.concatenate(b)
    return pa.table({"node": pa.array(np.concatenate([ids[some], a])),
                     "to": pa.array([None] * len(some) + b.tolist(), type=pa.int64()),
                     "n": pa.array(found[some].tolist() + [None] * len(a), type=pa.int64())})


def unit_vectors(df: DataFrame) -> DataFrame:
    """``id`` and ``unit`` (packed doubles) of the vectors that have a direction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for vector in batch.column(1):
                values = np.array(vector.as_py() or [], dtype=np.float64)
                size = np.linalg.norm(values / (np.abs(values).max(initial=0) or 1)) if np.isfinite(values).all() else 0
                made.append((values / np.abs(values).max() / size).tobytes() if size > 0 else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, type=pa.binary())], names=["id", "unit"])

    return df.mapInArrow(run, "id long, unit binary")


def embedding_groups(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     threshold: float = 0.9) -> DataFrame:
    """(``id``, ``n_links``, ``component``) for every vector of ``df``.

    Vectors link when their cosine is at least ``threshold``; ``component`` is
    the smallest id that links lead to.  Equal directions are compared once
    and counted as often as they occur.  Vectors that are null, empty, zero or
    hold null or non-finite numbers link with nothing, nor do vectors of
    different lengths.
    """
    source = df.select(F.col(quoted(id_col)).cast("long").alias("id"),
                       F.col(quoted(vector_col)).cast("array<double>").alias("vector"))
    vectors = checkpointed(unit_vectors(source))
    distinct = checkpointed(vectors.where("unit is not null").groupBy("unit")
                            .agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    found = None
    for (size,) in distinct.select(F.length("unit")).distinct().collect():
        part = _links(distinct.where(F.length("unit") == size), threshold)
        found = part if found is None else found.union(part)
    if found is None:
        return vectors.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    found = checkpointed(found)
    counts = found.where("n is not null").groupBy("node").agg(F.sum("n").alias("n"))
    joined = components(found.where("n is null").select(F.col("node").alias("a"), F.col("to").alias("b")))
    labels = (distinct.join(counts, distinct["first"] == counts.node, "left").drop("node")
              .join(joined, F.col("first") == joined.node, "left")
              .select("unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first").alias("component")))
    return vectors.join(labels, "unit", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))


def _links(distinct: DataFrame, threshold: float) -> DataFrame:
    """Link counts and connecting links among distinct directions of one length."""
    total = distinct.count()
    sample = np.stack([np.frombuffer(r.unit) for r in
                       distinct.select("unit").where(chosen(min(1.0, SAMPLE / total), F.col("unit"))).collect()])
    direction = np.linalg.eigh(sample.T @ sample - len(sample) * np.outer(sample.mean(0), sample.mean(0)))[1][:, -1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = np.frombuffer(b"".join(batch.column(0).to_pylist())).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(units @ direction)], names=["unit", "id", "copies", "at"])

    placed = checkpointed(distinct.select("unit", F.col("first").alias("id"), "copies")
                          .mapInArrow(place, "unit binary, id long, copies long, at double"))
    blocks = -(-total // BLOCK)
    edges = sorted(set(placed.approxQuantile("at", [i / blocks for i in range(1, blocks)], 0.1 / blocks))) if blocks > 1 else []
    # On a line of unit length, linked vectors are at most their distance apart.
    bounds, gap = [-2.0, *edges, 2.0], sqrt(2 - 2 * threshold) + 1e-9
    last = [max(j for j in range(i, len(bounds) - 1) if j == i or bounds[j] - bounds[i + 1] <= gap) for i in range(len(bounds) - 1)]
    first = [min(j for j in range(i + 1) if last[j] >= i) for i in range(len(last))]
    own = F.size(F.filter(F.lit(edges).cast("array<double>"), lambda e: e <= F.col("at")))
    met = (placed.withColumn("block", own)
           .withColumn("other", F.explode(F.sequence(F.get(F.lit(first), F.col("block")), F.get(F.lit(last), F.col("block")))))
           .select("id", "unit", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return met.groupBy("low", "high").applyInArrow(lambda table: links_of_blocks(table, threshold),
                                                   "node long, to long, n long")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the smallest id of a group is kept."""
    found = embedding_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
