"""Text quality scores from document statistics.

Random Fourier features approximate a Gaussian kernel over statistics of each
text.  Ridge weights come from normal equations summed over partitions, and
isotonic regression on held-back rows turns their output into probabilities.
"""

from __future__ import annotations

import zlib
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from encore.config import checkpointed
from encore.llm.columns import chosen, quoted, with_text_columns

TRAINING_ROWS = 20_000     # labelled rows that the model is fitted on, about this many at most
FEATURES = 300             # random Fourier features
BANDWIDTH = 4.0            # of the Gaussian kernel, in standard deviations of the statistics
RIDGE = 1e-3               # per training row
PARTS = 8                  # partitions that the normal equations are summed over
SEED = 7

CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n",
           b".,;:!?", b"|<>{}[]()=/\\_#*+~^$%&@", b"'\"-", bytes(range(128, 256))]
COMPRESSED_BYTES = 1 << 16


def statistics(text: str) -> list[float]:
    """Length, repetition and character statistics of a text, all finite, for the empty text too."""
    data, words, lines = text.encode("utf-8"), text.split(), text.split("\n")
    size, count, distinct = max(1, len(data)), max(1, len(words)), set(words)
    shares = [(len(data) - len(data.translate(None, c))) / size for c in CLASSES]
    packed = [len(zlib.compress(data[i:i + COMPRESSED_BYTES], 1)) for i in range(0, len(data), COMPRESSED_BYTES)]
    lengths = list(map(len, words))
    return [log1p(len(data)), log1p(len(words)), sum(lengths) / count, log1p(max(lengths, default=0)),
            len(distinct) / count, len(distinct) / count ** 0.8, sum(map((3).__ge__, lengths)) / count,
            len(lines) / count, len(set(lines)) / len(lines), sum(packed) / size,
            sum(map(str.istitle, distinct)) / count, *[s ** 0.5 for s in shares]]


def with_statistics(df: DataFrame, text_col: str = "text", into: str = "statistics") -> DataFrame:
    """``df`` with the array of :func:`statistics` of each text."""
    def start():
        return lambda column: [[statistics(x.as_py() or "") for x in column]]

    return with_text_columns(df, text_col, [StructField(into, ArrayType(DoubleType()))], start)


class Kernel:
    """Random Fourier features of standardized statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, features: int = FEATURES):
        random = np.random.default_rng(SEED)
        self.mean, self.spread = mean, spread
        self.turns = random.normal(0, 1 / BANDWIDTH, (len(mean), features))
        self.shift = random.uniform(0, 2 * np.pi, features)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.spread, -8, 8)
        return np.hstack([np.sqrt(2 / len(self.shift)) * np.cos(scaled @ self.turns + self.shift),
                          np.ones((len(rows), 1))])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64).reshape(len(column), -1)


def ridge_weights(rows: DataFrame, kernel: Kernel) -> np.ndarray:
    """Weights for ``label`` on the kernel features of ``statistics``, from summed normal equations."""
    def run(batches):
        size = len(kernel.shift) + 1
        total = np.zeros((size, size + 1))
        for batch in batches:
            features = kernel(_matrix(batch.column(0)))
            target = batch.column(1).to_numpy(zero_copy_only=False).astype(np.float64)
            total += features.T @ np.column_stack([features, target])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    size = len(kernel.shift) + 1
    parts = rows.select("statistics", "label").mapInArrow(run, "sums binary").collect()
    total = sum(np.frombuffer(p.sums).reshape(size, size + 1) for p in parts)
    grid = total[:, :-1] + RIDGE * max(1.0, total[-1, -2]) * np.eye(size)
    return np.linalg.solve(grid, total[:, -1])


class QualityModel:
    """Kernel ridge scores calibrated to probabilities."""

    def __init__(self, kernel: Kernel, weights: np.ndarray, raw: np.ndarray, probability: np.ndarray):
        self.kernel, self.weights, self.raw, self.probability = kernel, weights, raw, probability

    def score(self, values: list[str]) -> np.ndarray:
        if not values:
            return np.zeros(0)
        raw = self.kernel(np.array([statistics(v) for v in values])) @ self.weights
        return np.clip(np.interp(raw, self.raw, self.probability), 0.0, 1.0)


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                id_col: str = "doc_id") -> QualityModel:
    """Fit on labelled texts: four fifths for the weights, one for the calibration.

    Rows with a null label are left out.  Without any labelled row every
    text scores one half.
    """
    rows = with_statistics(labelled.where(F.col(quoted(label_col)).isNotNull())
                           .select(F.col(quoted(text_col)).alias("text"), F.col(quoted(label_col)).cast("double").alias("label"),
                                   (F.pmod(F.xxhash64(quoted(id_col)), F.lit(5)) == 0).alias("later")))
    rows = checkpointed(rows.drop("text").repartition(PARTS))
    width = len(statistics(""))
    moments = rows.select([f(F.col("statistics")[i]) for i in range(width) for f in (F.avg, F.stddev_pop)]).first()
    mean, spread = (np.array([m if m is not None else 0.0 for m in moments[k::2]]) for k in (0, 1))
    kernel = Kernel(mean, np.where(spread > 1e-9, spread, 1.0))
    early, late = rows.where("not later"), rows.where("later")
    if early.isEmpty() or late.isEmpty():
        early = late = rows
    if rows.isEmpty():
        return QualityModel(kernel, np.zeros(FEATURES + 1), np.zeros(1), np.array([0.5]))
    weights = ridge_weights(early, kernel)

    def predict(batches):
        for batch in batches:
            raw = kernel(_matrix(batch.column(0))) @ weights
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column(1)], names=["features", "label"])

    raw = late.select("statistics", "label").mapInArrow(predict, "features double, label double")
    steps = IsotonicRegression(featuresCol="features", labelCol="label").fit(raw)
    return QualityModel(kernel, weights, steps.boundaries.toArray(), steps.predictions.toArray())


def with_quality(df: DataFrame, model: QualityModel, text_col: str = "text", into: str = "score") -> DataFrame:
    """``df`` with the probability that each text is good; null texts score as empty ones."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda column: [pa.array(shared.value.score([x.as_py() or "" for x in column]))]

    return with_text_columns(df, text_col, [StructField(into, DoubleType())], start)


def training_rows(documents: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                  folds: int = 5, most: int = TRAINING_ROWS) -> DataFrame:
    """Documents with their label, outside the held-out fold (crc32 of the id, fold 0).

    About ``most`` rows at most, chosen by a hash of the id, so the label side
    is small enough to broadcast whatever the corpus.
    """
    known = labels.where(F.col(quoted(label_col)).isNotNull() & ~held_out(F.col(quoted(id_col)), folds))
    share = min(1.0, most / max(1, known.count()))
    sample = known.where(chosen(share, F.lit(SEED), F.col(quoted(id_col))))
    sample = sample.groupBy(id_col).agg(F.max(quoted(label_col)).alias(label_col))
    return documents.join(F.broadcast(sample), id_col)


def held_out(key, folds: int):
    """Whether a row is in fold 0 of ``folds``, by the crc32 of its id as text."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out fifth."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality(training_rows(documents, labels, "quality"))
    return with_quality(documents, model).select(
        "doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
