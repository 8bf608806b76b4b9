"""Session-level settings: where jobs write, where lineage is cut.

Every job writes its tables under an output root taken from the session:
``encore.output.dir`` when set, else ``spark.sql.warehouse.dir``.  On a
cluster both should name shared storage.  Lineage is cut with reliable
checkpoints in ``spark.checkpoint.dir``; the library only falls back to a
folder under the output root when the session names none.
"""

from __future__ import annotations

import hashlib
import inspect
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "encore.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Recommender settings of the published engine.
ALS_RANK = 10
ALS_MAX_ITER = 20
ALS_REG_PARAM = 0.2
ALS_SEED = 5
MIN_RATINGS = 25
LIST_SIZE = 21
PLAYLIST_LENGTH = 20
LIKE_RATING = 8.0
DISLIKE_RATING = 2.0


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def output_root(spark: SparkSession) -> str:
    root = _conf(spark, OUTPUT_DIR_KEY) or _conf(spark, "spark.sql.warehouse.dir")
    if root is None:
        raise RuntimeError(f"set {OUTPUT_DIR_KEY} or spark.sql.warehouse.dir")
    return root.rstrip("/")


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Output folder for one input dataset, so inputs never share outputs."""
    normalized = data_dir.rstrip("/")
    tag = hashlib.sha1(normalized.encode("utf-8")).hexdigest()[:12]
    name = os.path.basename(normalized) or "data"
    return f"{output_root(spark)}/encore/{name}-{tag}"


def checkpointed(df):
    """``df`` materialized in the checkpoint folder, with its lineage cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the session's checkpoint folder.

    Uses ``spark.checkpoint.dir`` when the session names one; otherwise a
    folder under the output root, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = _conf(spark, CHECKPOINT_DIR_KEY)
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if current is not None:
        return current
    fallback = f"{output_root(spark)}/encore/_checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback


def code_tag(*modules) -> str:
    """Short hash of the source of ``modules``: outputs cached across runs
    (the prepared tables, stream checkpoints) are keyed by it, so a change
    to the code that builds them gets a fresh build instead of a stale one."""
    digest = hashlib.sha1()
    for module in modules:
        digest.update(inspect.getsource(module).encode("utf-8"))
    return digest.hexdigest()[:10]
