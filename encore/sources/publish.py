"""Atomic publishing of written tables.

A job never overwrites a table in place: it writes a complete new version
into its own folder, then appends one small record naming that version to
the table's version log.  Readers take the newest logged version, so they
see either the old or the new table, never a mix, and rerunning a job
replaces the visible table instead of appending to it.  Several tables can
be published under one version record (a model snapshot with the ratings
and statistics it was fitted on).
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "_versions"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing was ever written there."""
    return error.getCondition() == "PATH_NOT_FOUND"


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, name: str, version: str) -> str:
    return f"{root}/{name}/v={version}"


_LOG_SCHEMA = "name string, version string, source string"


def commit_version(spark: SparkSession, root: str, name: str, version: str,
                   source: str | None = None) -> None:
    """Make ``version`` current; ``source`` records what it was built from."""
    record = spark.createDataFrame([(name, version, source)], _LOG_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{root}/{name}/{_LOG}")


def current_version(spark: SparkSession, root: str, name: str, source: str | None = None,
                    before: str | None = None) -> str | None:
    """Newest committed version, optionally only among those built from
    ``source`` or older than ``before``."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).json(f"{root}/{name}/{_LOG}")
        if source is not None:
            log = log.where(F.col("source") == source)
        if before is not None:
            log = log.where(F.col("version") < before)
        row = log.agg(F.max("version").alias("v")).first()
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None  # no version was ever committed
    return None if row is None else row["v"]


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """All committed versions, oldest first; for tables that each version adds to."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).json(f"{root}/{name}/{_LOG}")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return []  # no version was ever committed
    return sorted({row["version"] for row in log.select("version").collect()})


def current_record(spark: SparkSession, root: str, name: str) -> tuple[str, str | None] | None:
    """(version, source) of the newest committed version, or None."""
    version = current_version(spark, root, name)
    if version is None:
        return None
    log = spark.read.schema(_LOG_SCHEMA).json(f"{root}/{name}/{_LOG}")
    row = log.where(F.col("version") == version).select("source").first()
    return version, None if row is None else row["source"]


def publish(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of table ``name`` and make it current."""
    spark = df.sparkSession
    version = new_version()
    df.write.mode("overwrite").format(fmt).save(version_path(root, name, version))
    commit_version(spark, root, name, version)
    return version_path(root, name, version)


def publish_partitioned(df: DataFrame, root: str, name: str, column: str) -> str:
    """``publish`` with the table partitioned by ``column``, so several
    outputs of one pass (accepted and quarantined rows) are written once and
    read back with partition pruning."""
    version = new_version()
    path = version_path(root, name, version)
    df.write.mode("overwrite").partitionBy(column).parquet(path)
    commit_version(df.sparkSession, root, name, version)
    return path


def read_current(spark: SparkSession, root: str, name: str, schema=None,
                 fmt: str = "parquet") -> DataFrame:
    version = current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"table {name} has no published version under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version_path(root, name, version))
