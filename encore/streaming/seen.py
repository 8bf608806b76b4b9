"""Dropping redelivered rows of a stream by ranges of the ids seen so far.

Ids are dealt to groups of 2^16 neighbours.  A group's state holds the ids seen
as merged ranges, so once its ids have arrived, in whatever order, it holds one
range.  State then grows with the number of groups, not of rows, and a copy is
recognised however late it comes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

SPAN_BITS = 16
NO_ID = -(1 << 63)       # stands for a null id, which counts as one id
STATE = T.StructType([T.StructField("first", T.ArrayType(T.LongType())), T.StructField("last", T.ArrayType(T.LongType()))])


def contains(first: np.ndarray, last: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ``ids`` lie in one of the ascending, separate ranges."""
    at = np.searchsorted(first, ids, side="right") - 1
    return (at >= 0) & (ids <= np.append(last, NO_ID)[at])


def extended(first: np.ndarray, last: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with new, distinct ``ids`` added; ranges that touch become one."""
    first, last = np.sort(np.concatenate([first, ids])), np.sort(np.concatenate([last, ids]))
    apart = first[1:] > last[:-1] + 1
    return first[np.r_[True, apart]], last[np.r_[apart, True]]


def first_deliveries(rows: DataFrame, id_col: str) -> DataFrame:
    """The stream ``rows`` with one row for each value of ``id_col``.

    Copies are taken to be equal.  Pass rows of all ids, even those not needed
    later: gaps between ids keep ranges apart.
    """
    names = rows.columns
    keyed = rows.withColumn(id_col, F.coalesce(id_col, F.lit(NO_ID))).withColumn("_span", F.shiftright(id_col, SPAN_BITS))

    def unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, last = (np.array(a, dtype=np.int64) for a in (state.get if state.exists else ([], [])))
        for batch in batches:
            batch = batch.drop_duplicates(id_col)
            batch = batch[~contains(first, last, batch[id_col].to_numpy(np.int64))]
            if len(batch):
                first, last = extended(first, last, batch[id_col].to_numpy(np.int64))
                yield batch[names]
        state.update((first.tolist(), last.tolist()))

    found = keyed.groupBy("_span").applyInPandasWithState(
        unseen, rows.schema, STATE, "append", GroupStateTimeout.NoTimeout)
    return found.withColumn(id_col, F.nullif(F.col(id_col), F.lit(NO_ID)))
