"""Distributed numbering and ranking.

A global ``row_number()`` without ``partitionBy`` pulls every row into one
task.  These helpers number rows without that bottleneck:

* ``sequence_numbers`` cuts the ordering key into fixed-width buckets, counts
  rows per bucket, turns the counts into offsets with a window over the small
  count table, and numbers rows inside each bucket.  A bucket holds at most
  ``bucket_width`` rows because ordering values are unique within a group, so
  no task sees an unbounded group, and the numbers do not depend on how the
  input is partitioned.

* ``global_rank`` ranks by any composite ordering: it range-partitions and
  sorts, materializes the sorted rows with a reliable checkpoint (range
  bounds are sampled, so the rows must be fixed before they are counted),
  and adds each partition's offset to the row's position in its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.config import ensure_checkpoint_dir

DEFAULT_BUCKET_WIDTH = 1 << 20


def sequence_numbers(df: DataFrame, order_col: str, id_col: str,
                     partition_cols: Sequence[str] = (), start: int = 0,
                     bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``id_col``: ``start``-based position of each row by ascending
    ``order_col`` within ``partition_cols``.  ``order_col`` must be an
    integral column whose values are unique and non-null in each group."""
    parts = list(partition_cols)
    bucket = F.expr(f"`{order_col}` div {int(bucket_width)}")
    bucketed = df.withColumn("_bucket", bucket)
    counts = bucketed.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*parts, "_bucket").orderBy(order_col)
    numbered = bucketed.withColumn("_rn", F.row_number().over(inside))
    return (numbered.join(offsets, [*parts, "_bucket"])
            .withColumn(id_col, F.col("_offset") + F.col("_rn") - 1 + F.lit(start))
            .drop("_bucket", "_offset", "_rn"))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based, gap-free ``rank_col`` (long) by the composite ``order``."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order)
               .sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("long"), 33))
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a size-bounded broadcast.
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, F.col("_offset") + F.col("_pos") + 1)
            .drop("_pid", "_pos", "_offset"))


def group_rank(df: DataFrame, groups: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based, gap-free int ``rank_col`` by ``order`` within ``groups``
    (non-null columns).  Large groups are ranked by many tasks."""
    placed = global_rank(df, [*map(F.col, groups), *order], "_place")
    first = placed.groupBy(*groups).agg(F.min("_place").alias("_first"))
    return (placed.join(first, list(groups))
            .withColumn(rank_col, (F.col("_place") - F.col("_first") + 1).cast("int")).drop("_place", "_first"))
