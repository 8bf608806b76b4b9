"""Adding computed columns to a DataFrame from plain functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

TEXT = "__text"
HASHES = 1 << 52         # hash values told apart when sampling: enough for a few rows of any table
STEP_BYTES = 2_000_000   # of text handled at a time, whatever the size of Spark's batches


def quoted(name: str) -> str:
    """``name`` as a column reference, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def others(df: DataFrame, names: list[str]) -> list[str]:
    """The columns of ``df`` that none of ``names`` would replace."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def chosen(share: float, *columns: Column) -> Column:
    """Whether a row is in a sample of about ``share`` of all rows, decided by a hash of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(HASHES)) < int(share * HASHES)


def most_frequent(counts: DataFrame, count_col: str, most: int) -> list[Row]:
    """The rows of ``counts`` with the largest counts, at most ``most``.

    Rows with equal counts come together or not at all.  How many rows have each
    count gives the least count that belongs to the result, so only the result is
    sent to the driver.
    """
    sizes = counts.groupBy(F.col(count_col).alias("n")).agg(F.count("*").alias("rows"))
    so_far = F.sum("rows").over(Window.orderBy(F.desc("n")))   # one row per distinct count
    least = sizes.select("n", so_far.alias("rows")).where(F.col("rows") <= most).agg(F.min("n")).first()[0]
    return [] if least is None else counts.where(F.col(count_col) >= least).collect()


def slices(batches: Iterator[pa.RecordBatch], size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the last column of each holds about ``size`` bytes (or one row)."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0)
        steps = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64)) // size
        edges = [0, *(np.flatnonzero(np.diff(steps)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def with_text_columns(df: DataFrame, text_col: str, fields: list[StructField],
                      start: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """``df`` with ``fields`` appended, computed from ``text_col`` batch by batch.

    ``start`` runs once per task and returns the function that maps a batch's
    texts to one array (or list) per field.  Columns of ``df`` with the name
    of a new field are replaced.
    """
    keep = others(df, [f.name for f in fields])
    schema = StructType([df.schema[c] for c in keep] + fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        step = start()
        for batch in slices(batches):
            made = step(batch.column(batch.num_columns - 1))
            made = [a if isinstance(a, pa.Array) else pa.array(a, type=t)
                    for a, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + made, names=names)

    source = df.select(*[F.col(quoted(c)) for c in keep],
                       F.col(quoted(text_col)).cast("string").alias(TEXT))
    return source.mapInArrow(run, schema)


def texts(column: pa.Array) -> Iterator[str]:
    """The batch's texts one at a time, null as the empty text."""
    for value in column:
        yield value.as_py() or ""

