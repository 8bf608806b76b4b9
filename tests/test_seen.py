"""Redelivered rows and ranges of seen ids."""

from __future__ import annotations

import os
import random

import numpy as np

from encore.streaming.seen import contains, extended, first_deliveries


def test_ranges_equal_a_set():
    draw = random.Random(5)
    for _ in range(200):
        first = last = np.zeros(0, np.int64)
        known: set[int] = set()
        for _ in range(6):
            ids = np.array(draw.sample(range(-20, 40), draw.randint(1, 12)), dtype=np.int64)
            old = contains(first, last, ids)
            assert old.tolist() == [i in known for i in ids.tolist()]
            if not old.all():
                first, last = extended(first, last, ids[~old])
            known |= set(ids.tolist())
            assert known == {i for a, b in zip(first, last) for i in range(a, b + 1)}
            assert (first[1:] > last[:-1] + 1).all()
    assert [a.tolist() for a in extended(np.array([1, 7]), np.array([4, 9]), np.array([6, 5]))] == [[1], [9]]


def test_each_row_comes_once_in_any_order(spark, scratch):
    draw = random.Random(6)
    rows = [(i, f"row {i}") for i in [None, -5, *range(70_000 - 300, 70_000)]]
    arriving = rows + draw.sample(rows, 120)
    draw.shuffle(arriving)
    source = os.path.join(scratch, "redelivered")
    for part in range(4):
        frame = spark.createDataFrame(arriving[part::4], "id long, name string")
        frame.coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema("id long, name string").option("maxFilesPerTrigger", 1).parquet(source)
    query = (first_deliveries(stream, "id").writeStream.format("memory").queryName("delivered_once")
             .option("checkpointLocation", os.path.join(scratch, "delivered_once")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(map(tuple, spark.table("delivered_once").collect()), key=str) == sorted(rows, key=str)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4
