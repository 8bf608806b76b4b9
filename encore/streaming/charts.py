"""Weekly charts of the most liked artists, kept current from the feedback stream.

Each batch adds its likes and publishes the charts of the weeks they belong to anew,
so a late like corrects its own week and no other week is computed again.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore.config import code_tag
from encore.operators import feedback as FB
from encore.operators.numbering import group_rank
from encore.plans.feedback import lookups
from encore.sources.tables import read_stream_table
from encore.streaming import jobs, seen

LIKES = T.StructType([T.StructField("week_start", T.DateType()), T.StructField("artist_id", T.IntegerType()),
                      T.StructField("user_id", T.IntegerType())])
CHARTS = T.StructType([T.StructField("week_start", T.DateType()), T.StructField("artist_id", T.IntegerType()),
                       T.StructField("n_listeners", T.LongType()), T.StructField("rank", T.IntegerType())])


def weekly_likes(events: DataFrame) -> DataFrame:
    """``user_sha1, artist_name, week_start`` of every like, once; weeks start on Monday."""
    day = F.col("event_ts").cast("date")
    week = F.when(F.col("action") == "like", F.date_sub(day, F.weekday(day)).cast("string"))
    once = seen.first_deliveries(events.select("event_id", "user_sha1", "artist_name", week.alias("week_start")), "event_id")
    return once.where("week_start is not null").withColumn("week_start", F.col("week_start").cast("date"))


def start_weekly_charts(spark: SparkSession, source: str, names: DataFrame, users: DataFrame, out: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per batch, its likes go to ``likes`` and the charts of their weeks to ``charts``."""
    likes = weekly_likes(read_stream_table(spark, source, "listen_events", max_files_per_trigger))

    def process(batch: DataFrame, batch_id: int) -> None:
        found = FB.resolve(batch, names, users).where("reason is null").select(*LIKES.fieldNames()).distinct()
        jobs._write_batch(found, f"{out}/likes", batch_id)
        stored = jobs._read_batches(batch.sparkSession, f"{out}/likes", LIKES, with_batch=True)
        weeks = stored.where(F.col("batch_id") == batch_id).select("week_start").distinct()
        counts = (stored.join(weeks, "week_start", "left_semi").select(*LIKES.fieldNames()).distinct()
                  .groupBy("week_start", "artist_id").agg(F.count("*").alias("n_listeners")))
        ranked = group_rank(counts, ["week_start"], [F.desc("n_listeners"), F.asc("artist_id")])
        jobs._write_batch(ranked.select(*CHARTS.fieldNames()), f"{out}/charts", batch_id)

    return jobs._run(likes.writeStream.foreachBatch(process), f"{out}/_checkpoint", trigger)


def weekly_charts(spark: SparkSession, out: str, names: DataFrame) -> DataFrame:
    """The newest chart of every week, with each artist's ``previous_rank`` in the week before."""
    stored = jobs._read_batches(spark, f"{out}/charts", CHARTS, with_batch=True)
    newest = stored.groupBy("week_start").agg(F.max("batch_id").alias("batch_id"))
    charts = stored.join(newest, ["week_start", "batch_id"], "left_semi").drop("batch_id")
    before = charts.select(F.date_add("week_start", 7).alias("week_start"), "artist_id", F.col("rank").alias("previous_rank"))
    return (charts.join(before, ["week_start", "artist_id"], "left").join(names.select("artist_id", "artist_name"), "artist_id")
            .select("week_start", "artist_id", "artist_name", "n_listeners", "rank", "previous_rank"))


def stream_weekly_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charts of all weeks after the feedback that has arrived."""
    out = jobs._stream_root(spark, data_dir, f"weekly_charts-{_CODE}")
    names, users = lookups(spark, data_dir)
    start_weekly_charts(spark, jobs.stream_source(data_dir, "listen_events"), names, users, out).awaitTermination()
    return weekly_charts(spark, out, names)


_CODE = code_tag(sys.modules[__name__])
