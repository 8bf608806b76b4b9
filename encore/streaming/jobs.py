"""Structured Streaming versions of the feedback jobs.

Every job reads its input table as a stream of files, keeps its progress in
a checkpoint under the dataset's output folder, and writes its results so
that a replayed micro-batch changes nothing:

* ``foreachBatch`` writers put each batch's rows under ``batch_id=<id>`` and
  overwrite exactly that folder, so a retried batch replaces its own output;
* in the ingestion and statistics streams, redelivered feedback events are
  dropped by ``seen.first_deliveries``, whose ranges of seen ids live in the
  checkpoint, so a copy arriving in a later batch is still recognised after a
  restart;
* playlist counters are per-session state of ``applyInPandasWithState``;
  a click at or below a session's last id gets no slot, and is a redelivery
  or, when no slot was written for it, a late click that is kept apart;
* current ratings are per-batch upsert deltas, folded on read and
  compacted on demand.

Each ``stream_*`` job runs with ``availableNow`` (process what has arrived,
then stop) and returns the final table; running it again resumes from the
checkpoint and adds nothing for input it has already seen.  ``start_*``
functions take explicit paths and a trigger for long-running use.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from encore.config import LIST_SIZE, PLAYLIST_LENGTH, code_tag, dataset_root
from encore.operators import feedback as FB
from encore.operators import stats as S
from encore.operators import uploads as U
from encore.plans.feedback import lookups
from encore.plans.prepare import prepared, training_ratings
from encore.sources.publish import (commit_version, current_record, is_missing, new_version,
                                    version_path)
from encore.sources.schemas import FEEDBACK_LOG
from encore.sources.tables import read_stream_table
from encore.streaming import seen
from encore.streaming.seen import first_deliveries


def stream_source(data_dir: str, name: str) -> str:
    """Stream path of an input table.  The one-character class makes it a
    glob, so both a single Parquet file and a folder of arriving files can
    feed the stream."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _stream_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Output and checkpoint folder of a stream; a change to the stream or
    feedback code starts a fresh checkpoint instead of resuming an
    incompatible one."""
    return f"{dataset_root(spark, data_dir)}/streams/{job}-{_STREAM_CODE}"


# Each run writes its batches under its own attempt folder: a batch retried
# in this run replaces only this run's attempt, and output left by earlier
# runs is never removed.  Readers keep the newest attempt of each batch.
RUN_ID = new_version()


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}/attempt={RUN_ID}")


def _read_batches(spark: SparkSession, folder: str, schema: T.StructType,
                  with_batch: bool = False) -> DataFrame:
    """Every batch written under ``folder``, one attempt per batch (all
    attempts of a batch hold the same rows, since a batch is replayed from
    the same input); ``batch_id`` is kept on request."""
    columns = schema.fieldNames() + (["batch_id"] if with_batch else [])
    try:
        rows = spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        empty = T.StructType(schema.fields + ([T.StructField("batch_id", T.LongType())]
                                              if with_batch else []))
        return spark.createDataFrame([], empty)
    newest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    # One row per batch; a shuffle join would bring all rows of a batch into one task.
    return rows.join(F.broadcast(newest), ["batch_id", "attempt"], "left_semi").select(*columns)


def _run(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored catalog and user dictionary the stream joins against."""
    return lookups(spark, data_dir)


def clicks(events: DataFrame) -> DataFrame:
    """Like/dislike clicks with their ratings."""
    return (events.where(F.col("action").isin("like", "dislike"))
            .select("event_id", "user_sha1", "session_id", "artist_name",
                    FB.click_rating().alias("rating")))


def deduplicated_clicks(events: DataFrame) -> DataFrame:
    """Like/dislike clicks, each once, whenever copies of it arrive."""
    rating = F.when(F.col("action").isin("like", "dislike"), FB.click_rating())
    once = first_deliveries(events.select("event_id", "user_sha1", "artist_name", rating.alias("rating")), "event_id")
    return once.where("rating is not null")


# -- feedback ingestion --------------------------------------------------------

LOG_SCHEMA = FEEDBACK_LOG
REJECT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("user_sha1", T.StringType()),
    T.StructField("artist_name", T.StringType()), T.StructField("reason", T.StringType())])
CURRENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("artist_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType()), T.StructField("last_event_id", T.LongType())])


def start_feedback_ingest(spark: SparkSession, source: str, names: DataFrame, users: DataFrame,
                          out: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Resolve, log and upsert every click once.

    Per batch: resolved events go to ``feedback_log``, unresolved ones to
    ``feedback_rejects``, and the batch's latest rating per (listener,
    artist) to ``current_deltas``.  A batch writes only its own rows, so its
    cost does not grow with the table; ``current_ratings`` folds the deltas
    with the same latest-event-wins rule, which gives the same table for any
    batching.
    """
    rated = deduplicated_clicks(read_stream_table(spark, source, "listen_events",
                                                  max_files_per_trigger))

    def process(batch: DataFrame, batch_id: int) -> None:
        # One resolution per batch feeds the log, the rejects and the deltas;
        # the stream has already removed redeliveries.
        resolution = FB.resolve(batch, names, users).persist()
        resolved = resolution.where(F.col("reason").isNull()).select(
            "event_id", "user_id", "artist_id", "rating")
        _write_batch(resolved, f"{out}/feedback_log", batch_id)
        _write_batch(FB.rejected_events(resolution), f"{out}/feedback_rejects", batch_id)
        _write_batch(FB.upsert_ratings(resolved), f"{out}/current_deltas", batch_id)
        resolution.unpersist()

    return _run(rated.writeStream.foreachBatch(process), f"{out}/_checkpoint", trigger)


def current_ratings(spark: SparkSession, out: str) -> DataFrame:
    """Current rating per (listener, artist) of an ingestion stream: the
    latest compaction (if any) plus the deltas of later batches, folded by
    largest event id."""
    deltas = _read_batches(spark, f"{out}/current_deltas", CURRENT_SCHEMA, with_batch=True)
    record = current_record(spark, out, "current_compacted")
    if record is None:
        return FB.latest_per_pair(deltas.drop("batch_id"))
    version, upto = record
    compacted = spark.read.schema(CURRENT_SCHEMA).parquet(
        version_path(out, "current_compacted", version))
    newer = deltas.where(F.col("batch_id") > int(upto)).drop("batch_id")
    return FB.latest_per_pair(compacted.unionByName(newer))


def compact_current_ratings(spark: SparkSession, out: str) -> int | None:
    """Fold every delta written so far into one current-ratings table, so
    later reads start from it and fold only newer batches.  Deltas are kept;
    returns the last batch id folded, or None when there is nothing."""
    deltas = _read_batches(spark, f"{out}/current_deltas", CURRENT_SCHEMA, with_batch=True)
    upto = deltas.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    folded = current_ratings(spark, out)
    version = new_version()
    folded.write.parquet(version_path(out, "current_compacted", version))
    commit_version(spark, out, "current_compacted", version, source=str(int(upto)))
    return int(upto)


def stream_feedback_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _stream_root(spark, data_dir, "feedback_ingest")
    names, users = _lookups(spark, data_dir)
    start_feedback_ingest(spark, stream_source(data_dir, "listen_events"), names, users,
                          out).awaitTermination()
    return current_ratings(spark, out)


# -- artist statistics ---------------------------------------------------------

DELTA_SCHEMA = T.StructType([
    T.StructField("artist_id", T.IntegerType()), T.StructField("n_ratings", T.LongType()),
    T.StructField("sum_rating", T.DecimalType(38, 12))])


def start_artist_stats(spark: SparkSession, source: str, names: DataFrame, users: DataFrame,
                       out: str, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per batch, the count and exact sum of resolved ratings per artist."""
    rated = deduplicated_clicks(read_stream_table(spark, source, "listen_events",
                                                  max_files_per_trigger))

    def process(batch: DataFrame, batch_id: int) -> None:
        resolved = FB.resolve(batch, names, users).where("reason is null")
        _write_batch(S.rating_sums(resolved), f"{out}/deltas", batch_id)

    return _run(rated.writeStream.foreachBatch(process), f"{out}/_checkpoint", trigger)


def combined_stats(static_ratings: DataFrame, deltas: DataFrame) -> DataFrame:
    """Statistics over the training ratings plus every streamed batch."""
    both = S.rating_sums(static_ratings).unionByName(deltas.select(*DELTA_SCHEMA.fieldNames()))
    totals = both.groupBy("artist_id").agg(F.sum("n_ratings").alias("n_ratings"),
                                           F.sum("sum_rating").alias("sum_rating"))
    return totals.select("artist_id", F.col("n_ratings").cast("long").alias("n_ratings"),
                         S.exact_mean(F.col("sum_rating"), F.col("n_ratings")))


def stream_artist_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _stream_root(spark, data_dir, "artist_stats")
    names, users = _lookups(spark, data_dir)
    start_artist_stats(spark, stream_source(data_dir, "listen_events"), names, users,
                       out).awaitTermination()
    deltas = _read_batches(spark, f"{out}/deltas", DELTA_SCHEMA)
    return combined_stats(training_ratings(spark, data_dir), deltas)


# -- playlist slots ------------------------------------------------------------

SLOT_STATE = T.StructType([T.StructField("n", T.LongType()),
                           T.StructField("last_event_id", T.LongType())])
SLOT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("user_sha1", T.StringType()),
    T.StructField("session_id", T.LongType()), T.StructField("n", T.LongType()),
    T.StructField("list_no", T.LongType()), T.StructField("slot", T.IntegerType()),
    T.StructField("artist_name", T.StringType()), T.StructField("rating", T.DoubleType())])

SLOT_COLUMNS = ["event_id", "user_sha1", "session_id", "n", "list_no", "slot"]


def _advance_sessions(list_length: int):
    def advance(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        user_sha1, session_id = key
        n, last = state.get if state.exists else (0, -1)
        frames = list(batches)
        rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        ids = rows["event_id"].to_numpy(dtype=np.int64)
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        once = np.r_[True, ids[1:] != ids[:-1]]
        order, ids = order[once], ids[once]
        new = ids > last
        positions = np.where(new, n + np.cumsum(new), 0)
        if new.any():
            state.update((int(positions[-1]), int(ids[-1])))
        yield pd.DataFrame({
            "event_id": ids,
            "user_sha1": user_sha1, "session_id": session_id,
            "n": positions, "list_no": np.where(new, (positions - 1) // list_length, -1),
            "slot": np.where(new, (positions - 1) % list_length, -1).astype(np.int32),
            "artist_name": rows["artist_name"].to_numpy()[order],
            "rating": rows["rating"].to_numpy(dtype=np.float64)[order],
        })
    return advance


def session_slots(clicks: DataFrame, list_length: int = PLAYLIST_LENGTH) -> DataFrame:
    """Streaming playlist positions: one counter per (listener, session).

    Events of a session should arrive in ``event_id`` order across batches.
    An event at or below the session's last id is a redelivery or came late;
    it is passed on with ``n`` 0 and no slot (-1), and the written events tell
    which it is.  So no per-event deduplication state is kept."""
    return clicks.groupBy("user_sha1", "session_id").applyInPandasWithState(
        _advance_sessions(list_length), SLOT_SCHEMA, SLOT_STATE, "append",
        GroupStateTimeout.NoTimeout)


def start_playlist_slots(spark: SparkSession, source: str, out: str,
                         trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per batch, playlist positions go to ``slots`` and events at or below
    their session's last id to ``unplaced`` (see ``late_clicks``)."""
    events = read_stream_table(spark, source, "listen_events", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*SLOT_COLUMNS).persist()
        _write_batch(batch.where("n > 0"), f"{out}/slots", batch_id)
        _write_batch(batch.where("n = 0"), f"{out}/unplaced", batch_id)
        batch.unpersist()

    return _run(session_slots(clicks(events)).writeStream.foreachBatch(process), f"{out}/_checkpoint", trigger)


def written_slots(spark: SparkSession, out: str) -> DataFrame:
    return _read_batches(spark, f"{out}/slots", T.StructType([SLOT_SCHEMA[c] for c in SLOT_COLUMNS]))


def late_clicks(spark: SparkSession, out: str) -> DataFrame:
    """``event_id, user_sha1, session_id`` of clicks that arrived after later
    clicks of their session were placed, each once; copies of placed clicks
    are not among them."""
    keys = ["event_id", "user_sha1", "session_id"]
    unplaced = _read_batches(spark, f"{out}/unplaced", T.StructType([SLOT_SCHEMA[c] for c in keys]))
    return unplaced.distinct().join(written_slots(spark, out), "event_id", "left_anti")


def stream_playlist_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _stream_root(spark, data_dir, "playlist_slots")
    start_playlist_slots(spark, stream_source(data_dir, "listen_events"), out).awaitTermination()
    return written_slots(spark, out)


# -- rating uploads ------------------------------------------------------------

ACCEPTED_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("user_sha1", T.StringType()), T.StructField("artist_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType())])


def start_rating_posts(spark: SparkSession, source: str, out: str, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    posts = read_stream_table(spark, source, "rating_posts", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = U.upload_lines(batch).persist()
        _write_batch(U.accepted_lines(lines), f"{out}/accepted", batch_id)
        _write_batch(U.rejected_lines(lines), f"{out}/rejected", batch_id)
        lines.unpersist()

    return _run(posts.writeStream.foreachBatch(process), f"{out}/_checkpoint", trigger)


def stream_rating_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _stream_root(spark, data_dir, "rating_posts")
    start_rating_posts(spark, stream_source(data_dir, "rating_posts"), out).awaitTermination()
    return _read_batches(spark, f"{out}/accepted", ACCEPTED_SCHEMA)


# -- model refresh -------------------------------------------------------------

REFRESH_SCHEMA = T.StructType([
    T.StructField("refresh_batch", T.LongType()), T.StructField("user_id", T.IntegerType()),
    T.StructField("artist_id", T.IntegerType()), T.StructField("artist_name", T.StringType()),
    T.StructField("score", T.FloatType()), T.StructField("n_ratings", T.LongType()),
    T.StructField("rank", T.IntegerType())])


def start_model_refresh(spark: SparkSession, data_dir: str, source: str, names: DataFrame,
                        users: DataFrame, out: str, k: int = LIST_SIZE,
                        trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Retrain and re-rank when a listener reaches a playlist boundary.

    Clicks advance per-session playlist counters; resolved clicks are logged
    per batch.  When any click of a batch opens a new list (slot 0), the
    recommender is refitted once from scratch on the training ratings plus
    every logged click so far, and the listeners who reached a boundary are
    re-ranked; their new lists are written under the batch id.
    """
    from encore.plans.model import fit_snapshot, rank_listeners

    events = read_stream_table(spark, source, "listen_events", max_files_per_trigger)
    slots = session_slots(clicks(events))

    def process(batch: DataFrame, batch_id: int) -> None:
        bspark = batch.sparkSession
        batch = batch.persist()
        # Clicks without a slot came late or again; only those not logged yet are new.
        earlier = _read_batches(bspark, f"{out}/feedback_log", LOG_SCHEMA, with_batch=True)
        again = (batch.where("n = 0").select("event_id")
                 .join(earlier.where(F.col("batch_id") < batch_id), "event_id", "left_semi"))
        resolved = FB.resolved_events(batch.join(again, "event_id", "left_anti"), names, users)
        _write_batch(FB.feedback_log(resolved), f"{out}/feedback_log", batch_id)
        boundary = (batch.where(F.col("slot") == 0).select("user_sha1")
                    .join(users, "user_sha1").select("user_id").distinct())
        if boundary.isEmpty():
            batch.unpersist()
            return
        logged = _read_batches(bspark, f"{out}/feedback_log", LOG_SCHEMA)
        ready = prepared(bspark, data_dir)
        ratings = FB.append_ratings(ready.table(bspark, "ratings"), logged)
        snap = fit_snapshot(bspark, data_dir, ratings, ready.table(bspark, "catalog"),
                            name="model_snapshot_streamed",
                            stored_catalog=f"{ready.path}/catalog")
        lists = rank_listeners(bspark, snap, k, listeners=boundary)
        _write_batch(lists.withColumn("refresh_batch", F.lit(batch_id).cast("long")),
                     f"{out}/lists", batch_id)
        batch.unpersist()

    return _run(slots.writeStream.foreachBatch(process), f"{out}/_checkpoint", trigger)


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _stream_root(spark, data_dir, "model_refresh")
    names, users = _lookups(spark, data_dir)
    start_model_refresh(spark, data_dir, stream_source(data_dir, "listen_events"), names, users,
                        out).awaitTermination()
    return _read_batches(spark, f"{out}/lists", REFRESH_SCHEMA)


_STREAM_CODE = code_tag(sys.modules[__name__], seen, FB, U, S)
