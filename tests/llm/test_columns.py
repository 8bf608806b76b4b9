"""Choosing rows for the driver: the most frequent ones, and samples by hash."""

import random

from pyspark.sql import functions as F

from encore.llm.columns import HASHES, chosen, most_frequent


def test_most_frequent_equals_a_full_sort(spark):
    draw = random.Random(3)
    rows = [(f"w{i}", int(1000 / draw.randint(1, 400)) + 1) for i in range(3_000)]
    counts = spark.createDataFrame(rows, "word string, n long").repartition(6)
    by_count = sorted((n for _, n in rows), reverse=True)
    for most in (0, 1, 10, 500, 3_000, 5_000):
        # Counts that reach past the limit are left out as a whole.
        expected = {w for w, n in rows if most >= len(rows) or n > by_count[most]}
        assert {r.word for r in most_frequent(counts, "n", most)} == expected
    assert most_frequent(counts.limit(0), "n", 5) == []


def test_samples_keep_their_share_at_any_size(spark):
    ids = spark.range(200_000)
    for share in (1.0, 0.01, 0.0005):
        found = ids.where(chosen(share, F.col("id"))).count()
        assert abs(found - 200_000 * share) <= 5 * (200_000 * share * (1 - share)) ** 0.5
    assert int(20_000 / 1e13 * HASHES) > 0   # ten trillion rows
