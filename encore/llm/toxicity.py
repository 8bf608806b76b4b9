"""Toxicity by a chain of linear classifiers over word beginnings.

Categories are predicted one after another; each model also sees the
probabilities of the categories before it.  In training those come from
models that did not see the row, so later models learn how reliable they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from encore.config import checkpointed
from encore.llm.columns import quoted, with_text_columns
from encore.llm.quality import training_rows

TRAINING_ROWS = 8_000       # labelled rows that the chain is fitted on, about this many at most
BEGINNINGS = (4, 5, 6, 8)   # bytes of a word that make a feature; words up to 8 bytes count whole
PER_CATEGORY = 200          # features kept for each category
LEAST_DOCUMENTS = 4         # labelled documents that a feature must occur in
LEAST_Z = 4.0               # standard errors by which its share must be higher in the category
FOLDS = 3
RIDGE = 1e-4
STEPS = 150

IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def features(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word beginnings of all texts as numbers, and the text each stands in."""
    data = [v.lower().encode("utf-8") + b" " for v in values]
    joined = np.frombuffer(b" " + b"".join(data) + b" " * 8, dtype=np.uint8)
    edges = np.diff(IN_WORD[joined].astype(np.int8))
    start, end = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
    limits = np.cumsum([1, *map(len, data)])
    row = np.searchsorted(limits, start, side="right") - 1
    codes = np.lib.stride_tricks.sliding_window_view(joined, 8)[start].copy().view("<u8").ravel()
    size = np.minimum(end - start, 8).astype(np.uint64)
    out, rows = [codes & (np.uint64(2**64 - 1) >> (np.uint64(64) - np.uint64(8) * size))], [row]
    for n in BEGINNINGS[:-1]:
        long = size > n
        out.append(codes[long] & np.uint64(2**(8 * n) - 1))
        rows.append(row[long])
    return np.concatenate(out), np.concatenate(rows)


class Vocabulary:
    """Numbers the chosen features; everything else is passed over quickly."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.unique(codes.astype(np.uint64))
        self.maybe = np.zeros(1 << 18, dtype=bool)
        self.maybe[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)

    def matrix(self, values: list[str]) -> np.ndarray:
        """Which feature occurs in which text."""
        found = np.zeros((len(values), len(self.codes)), dtype=np.float32)
        if values and len(self.codes):
            codes, rows = features(values)
            near = self.maybe[self._slot(codes)]
            codes, rows = codes[near], rows[near]
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            same = self.codes[at] == codes
            found[rows[same], at[same]] = 1.0
        return found


def _probability(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ weights[:-1] + weights[-1], -30, 30)))


def fit_logistic(rows: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Ridge-penalized logistic regression by accelerated gradient steps; the last weight is the constant."""
    wide = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float32)
    target = target.astype(np.float32)
    top = np.ones(wide.shape[1], dtype=np.float32)
    for _ in range(8):  # power iteration for the largest curvature
        top = wide.T @ (wide @ (top / np.linalg.norm(top)))
    step = np.float32(1 / (0.3 * np.linalg.norm(top) / len(wide) + RIDGE))
    weights = ahead = np.zeros(wide.shape[1], dtype=np.float32)
    for k in range(STEPS):
        error = 1 / (1 + np.exp(-np.clip(wide @ ahead, -30, 30))) - target
        following = ahead - step * (wide.T @ error / np.float32(len(wide)) + np.float32(RIDGE) * ahead)
        ahead = following + np.float32(k / (k + 3)) * (following - weights)
        weights = following
    return weights


class Chain:
    """Categories in order, each with weights for the features and the earlier probabilities."""

    def __init__(self, categories: list[str], vocabulary: Vocabulary, weights: list[np.ndarray],
                 thresholds: list[float]):
        self.categories, self.vocabulary, self.weights = categories, vocabulary, weights
        self.thresholds = thresholds  # where each category starts

    def score(self, values: list[str]) -> np.ndarray:
        rows = self.vocabulary.matrix(values)
        for weights in self.weights:
            rows = np.column_stack([rows, _probability(rows, weights)])
        return rows[:, len(self.vocabulary.codes):]


def best_threshold(probability: np.ndarray, target: np.ndarray) -> float:
    """The threshold of the highest F1 score, halfway to the next lower probability."""
    if not target.any():
        return 0.5
    order = np.argsort(-probability, kind="stable")
    ranked = probability[order]
    right = np.cumsum(target[order])
    score = 2 * right / (np.arange(1, len(ranked) + 1) + target.sum())
    last_of_ties = np.append(ranked[1:] < ranked[:-1], True)
    best = int(np.argmax(np.where(last_of_ties, score, -1)))
    return float((ranked[best] + (ranked[best + 1] if best + 1 < len(ranked) else 0)) / 2)


def fit_chain(labelled: DataFrame, categories: list[str], text_col: str = "text") -> Chain:
    """Fit the chain on ``labelled``, whose ``categories`` columns hold 0 or 1 (null: 0).

    The rows should be a bounded sample: their features, not their texts, are
    gathered on the driver.  A category without examples gets a probability near 0.
    """
    columns = [F.coalesce(F.col(quoted(c)).cast("int"), F.lit(0)) for c in categories]
    rows = checkpointed(labelled.select(F.array(columns).alias("labels"),
                                        F.coalesce(F.col(quoted(text_col)), F.lit("")).alias("text")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column(0).to_pylist(), dtype=np.int64).reshape(batch.num_rows, -1)
            codes, row = features([t.as_py() for t in batch.column(1)])
            pairs = np.unique(np.stack([codes, row.astype(np.uint64)], axis=1), axis=0)
            distinct, at = np.unique(pairs[:, 0], return_inverse=True)
            held = labels[pairs[:, 1].astype(np.int64)]
            sums = [np.bincount(at, weights=w, minlength=len(distinct)).astype(np.int64)
                    for w in [np.ones(len(at)), *held.T]]
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), *map(pa.array, sums)],
                                             names=["code", "n", *[f"n{i}" for i in range(len(categories))]])

    names = [f"n{i}" for i in range(len(categories))]
    counts = rows.mapInArrow(count, ", ".join(f"{c} long" for c in ["code", "n", *names]))
    counts = checkpointed(counts.groupBy("code").agg(*[F.sum(c).alias(c) for c in ["n", *names]])
                          .where(F.col("n") >= LEAST_DOCUMENTS))
    totals = rows.agg(F.count("*"), *[F.sum(F.col("labels")[i]) for i in range(len(categories))]).first()
    chosen: set[int] = set()
    for name, inside in zip(names, totals[1:]):
        if inside and inside < totals[0]:
            outside, share = totals[0] - inside, F.col("n") / totals[0]
            z = ((F.col(name) / inside - (F.col("n") - F.col(name)) / outside)
                 / F.sqrt(share * (1 - share) * (1 / inside + 1 / outside) + 1e-12))
            best = counts.withColumn("z", z).where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "code").limit(PER_CATEGORY)
            chosen |= {r.code for r in best.collect()}
    vocabulary = Vocabulary(np.array(sorted(chosen), dtype=np.int64).view(np.uint64))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = vocabulary.matrix([t.as_py() for t in batch.column(1)]).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r.tobytes() for r in np.packbits(found, axis=1)], type=pa.binary())],
                names=["labels", "bits"])

    small = rows.mapInArrow(reduce, "labels array<int>, bits binary").toPandas()
    width = len(vocabulary.codes)
    held = np.frombuffer(b"".join(small.bits), dtype=np.uint8).reshape(len(small), -1) if width and len(small) else np.zeros((len(small), 0), np.uint8)
    known = np.unpackbits(held, axis=1)[:, :width].astype(np.float32)
    labels = np.array(small.labels.tolist(), dtype=np.float64).reshape(len(small), len(categories))
    fold = np.random.default_rng(1).permutation(len(small)) % FOLDS
    weights, thresholds = [], []
    for target in labels.T:
        if not len(known):
            weights.append(np.append(np.zeros(known.shape[1]), -5.0))
        else:
            weights.append(fit_logistic(known, target))
        apart = np.zeros(len(known))
        for k in range(FOLDS):
            if (fold == k).any() and (fold != k).any():
                apart[fold == k] = _probability(known[fold == k], fit_logistic(known[fold != k], target[fold != k]))
        thresholds.append(best_threshold(apart, target))
        known = np.column_stack([known, apart.astype(np.float32)])
    return Chain(categories, vocabulary, weights, thresholds)


def with_toxicity(df: DataFrame, chain: Chain, text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """``df`` with the array of category probabilities of each text, in chain order.

    Null texts score as empty ones; repeated rows score alike; an input
    column named as ``into`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(chain)

    def start():
        return lambda column: [pa.array(shared.value.score([x.as_py() or "" for x in column]).astype(np.float64).tolist(),
                                        type=pa.list_(pa.float64()))]

    return with_text_columns(df, text_col, [StructField(into, ArrayType(DoubleType()))], start)


def document_toxicity(spark: SparkSession, data_dir: str, languages: int = 8) -> DataFrame:
    """Probability that each document is toxic, after that of abuse in each frequent language.

    The language of labelled documents only defines the categories that are
    learned first; scores use nothing but the text.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = training_rows(documents.select("doc_id", "text", "lang"), labels, "toxic", most=TRAINING_ROWS)
    rows = checkpointed(rows)
    frequent = (rows.where("toxic = 1 and lang is not null").groupBy("lang").count()
                .orderBy(F.desc("count"), "lang").limit(languages).collect())
    spoken = {f"toxic_{r.lang}": r.lang for r in frequent}
    labelled = rows.select("text", *[((F.col("toxic") == 1) & (F.col("lang") == lang)).cast("int").alias(c)
                                     for c, lang in spoken.items()], "toxic")
    chain = fit_chain(labelled, [*spoken, "toxic"])
    scored = with_toxicity(documents.select("doc_id", "text"), chain)
    by_category = F.map_from_arrays(F.lit([*spoken, "toxic"]), F.col("toxicity"))
    return scored.select("doc_id", F.element_at("toxicity", -1).alias("score"),
                         (F.element_at("toxicity", -1) >= chain.thresholds[-1]).alias("toxic"), by_category.alias("categories"))
