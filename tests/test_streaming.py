"""Streams equal their batch twins across several micro-batches, a stop and
a restart, and a redelivery arriving in a later batch."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, run_sql
from encore.plans import feedback_sql
from encore.streaming import charts
from encore.streaming import jobs as S


def split_events(data_dir: str, folder: str, parts: int) -> list[str]:
    """Write the listen_events table as ``parts`` files in event_id order,
    plus, in the last file, a second copy of the first like event."""
    table = pq.read_table(os.path.join(data_dir, "listen_events.parquet")).sort_by("event_id")
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        if i == parts - 1:
            # A made-up late redelivery: a copy of the first like event.
            likes = [j for j, a in enumerate(table.column("action").to_pylist()) if a == "like"]
            chunk = pa.concat_tables([chunk, table.slice(likes[0], 1)])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.fixture
def staged(scratch, small, request):
    """A source folder that receives the first half of the files, then the rest."""
    base = os.path.join(scratch, f"stream-{request.node.name}")
    files = split_events(small, os.path.join(base, "all"), 4)
    source = os.path.join(base, "source")
    os.makedirs(source)
    return base, files, source


def _arrive(files, source):
    for f in files:
        os.link(f, os.path.join(source, os.path.basename(f)))


def test_feedback_ingest_restart(spark, small, staged):
    base, files, source = staged
    out = os.path.join(base, "out")
    names, users = S._lookups(spark, small)
    expected = run_sql(small, feedback_sql.UPSERT_RATINGS_SQL)
    _arrive(files[:2], source)
    S.start_feedback_ingest(spark, source, names, users, out, max_files_per_trigger=1).awaitTermination()
    assert S.compact_current_ratings(spark, out) is not None
    _arrive(files[2:], source)
    S.start_feedback_ingest(spark, source, names, users, out, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(S.current_ratings(spark, out).toPandas(), expected)
    S.compact_current_ratings(spark, out)
    assert_same_rows(S.current_ratings(spark, out).toPandas(), expected)
    log = S._read_batches(spark, f"{out}/feedback_log", S.LOG_SCHEMA).toPandas()
    assert_same_rows(log, run_sql(small, feedback_sql.APPEND_FEEDBACK_LOG_SQL))
    rejects = S._read_batches(spark, f"{out}/feedback_rejects", S.REJECT_SCHEMA).toPandas()
    assert_same_rows(rejects, run_sql(small, feedback_sql.FEEDBACK_REJECTS_SQL))


def test_playlist_slots_restart(spark, small, staged):
    base, files, source = staged
    out = os.path.join(base, "out")
    _arrive(files[:1], source)
    S.start_playlist_slots(spark, source, out, max_files_per_trigger=1).awaitTermination()
    _arrive(files[1:], source)
    S.start_playlist_slots(spark, source, out, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(f"{out}/slots").select(
        "event_id", "user_sha1", "session_id", "n", "list_no", "slot").toPandas()
    assert_same_rows(got, run_sql(small, feedback_sql.PLAYLIST_SLOTS_SQL))


def test_clicks_in_the_wrong_order_are_all_accounted_for(spark, small, staged):
    base, files, source = staged
    out = os.path.join(base, "out")
    for later_first in (files[2:], files[:2]):
        _arrive(later_first, source)
        S.start_playlist_slots(spark, source, out).awaitTermination()
    placed = [r.event_id for r in S.written_slots(spark, out).collect()]
    late = [r.event_id for r in S.late_clicks(spark, out).collect()]
    expected = run_sql(small, feedback_sql.PLAYLIST_SLOTS_SQL)["event_id"]
    assert late and sorted(placed + late) == sorted(expected)


def test_artist_stats_restart(spark, small, staged):
    from encore.plans.prepare import training_ratings

    base, files, source = staged
    out = os.path.join(base, "out")
    names, users = S._lookups(spark, small)
    _arrive(files[:3], source)
    S.start_artist_stats(spark, source, names, users, out, max_files_per_trigger=2).awaitTermination()
    _arrive(files[3:], source)
    S.start_artist_stats(spark, source, names, users, out, max_files_per_trigger=2).awaitTermination()
    deltas = S._read_batches(spark, f"{out}/deltas", S.DELTA_SCHEMA)
    got = S.combined_stats(training_ratings(spark, small), deltas).toPandas()
    assert_same_rows(got, run_sql(small, feedback_sql.STATS_WITH_FEEDBACK_SQL))


def test_weekly_charts_with_late_likes(spark, small, staged):
    base, files, source = staged
    out = os.path.join(base, "out")
    names, users = S._lookups(spark, small)
    for arrived in ([files[0], files[3]], [files[1]], [files[2]]):   # later weeks first
        _arrive(arrived, source)
        charts.start_weekly_charts(spark, source, names, users, out).awaitTermination()
    got, expected = charts.weekly_charts(spark, out, names).toPandas(), run_sql(small, feedback_sql.WEEKLY_CHARTS_SQL)
    for found in (got, expected):
        found["week_start"] = found["week_start"].astype(str).str[:10]
    assert_same_rows(got, expected)
    assert got["previous_rank"].notna().any()


def test_rating_posts_restart(spark, small, scratch):
    table = pq.read_table(os.path.join(small, "rating_posts.parquet")).sort_by("post_id")
    base = os.path.join(scratch, "stream-uploads")
    source = os.path.join(base, "source")
    os.makedirs(source)
    n = table.num_rows
    parts = [table.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3) for i in range(3)]
    out = os.path.join(base, "out")
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(source, f"part-{i}.parquet"))
        S.start_rating_posts(spark, source, out, max_files_per_trigger=1).awaitTermination()
    accepted = S._read_batches(spark, f"{out}/accepted", S.ACCEPTED_SCHEMA).toPandas()
    assert_same_rows(accepted, run_sql(small, feedback_sql.PARSE_RATING_POSTS_SQL))
    rejected = spark.read.parquet(f"{out}/rejected").select("post_id", "line_no", "line").toPandas()
    assert_same_rows(rejected, run_sql(small, feedback_sql.RATING_POST_REJECTS_SQL))


def test_batches_from_two_runs_are_read_once(spark, scratch, monkeypatch):
    folder = os.path.join(scratch, "attempts")
    rows = spark.createDataFrame([(1, 2, 3, 8.0), (4, 5, 6, 2.0)], S.LOG_SCHEMA)
    monkeypatch.setattr(S, "RUN_ID", "00000000000000000001-aaaaaaaa")
    S._write_batch(rows, folder, 0)
    monkeypatch.setattr(S, "RUN_ID", "00000000000000000002-bbbbbbbb")
    S._write_batch(rows, folder, 0)
    S._write_batch(spark.createDataFrame([(1, 2, 3, 8.0)], S.LOG_SCHEMA), folder, 1)
    assert sorted(os.listdir(os.path.join(folder, "batch_id=0"))) == [
        "attempt=00000000000000000001-aaaaaaaa", "attempt=00000000000000000002-bbbbbbbb"]
    got = sorted(map(tuple, S._read_batches(spark, folder, S.LOG_SCHEMA, with_batch=True).collect()))
    assert got == [(1, 2, 3, 8.0, 0), (1, 2, 3, 8.0, 1), (4, 5, 6, 2.0, 0)]


def test_a_large_batch_is_read_by_many_tasks(spark, scratch):
    """However large a batch is, its rows are not gathered to find the newest attempt."""
    folder = os.path.join(scratch, "one-batch")
    S._write_batch(spark.range(0, 4_000, 1, 4).withColumnRenamed("id", "event_id"), folder, 0)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.maxPartitionBytes": "1024"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = S._read_batches(spark, folder, S.T.StructType([S.SLOT_SCHEMA["event_id"]]))
        tasks = rows.withColumn("task", S.F.spark_partition_id()).toPandas()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(tasks["event_id"]) == list(range(4_000))
    assert tasks["task"].nunique() >= 4
