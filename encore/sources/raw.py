"""Readers for raw text exports: the tab-separated play log, and headerless
ratings and catalog CSV files whose fields arrive as strings.

Typed cleaning follows one rule: a row with an empty required field is
dropped silently (an incomplete export line), while a row whose fields are
present but do not parse, or parse to a non-finite rating, goes to a rejects
DataFrame instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.config import checkpointed
from encore.functions.expressions import strip_space
from encore.operators.uploads import DECIMAL, INTEGER
from encore.sources.publish import publish
from encore.sources.roundtrip import CSV_OPTIONS
from encore.sources.schemas import PLAY_LOG

def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, value``: the lines of a text file or folder with their
    0-based position, files taken in name order.

    The lines are stored once in the order they were read, with the file
    split they came from.  Counts per split give each split its offset, so
    the text is neither sorted nor shuffled; the offsets hold one row per
    split (128 MB of text by default), which bounds their broadcast.
    """
    split = ["_file", "_start"]
    lines = checkpointed(spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at")))
    sizes = lines.groupBy(*split).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*split, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return lines.join(F.broadcast(offsets), split).select(
        (F.col("_at") + F.col("_shift")).alias("line_no"), "value")


def read_play_log_tsv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(play log rows, malformed lines) of a raw play log as TSV: listener
    hash, artist key, artist name, plays.

    Lines are split on every tab, without quoting or trimming.  A line is
    malformed unless it has four fields and its play count is empty or a
    64-bit integer; it is returned whole (``line_no, value``).  ``line_no`` is
    the 0-based position in the text, malformed lines counted.  TSV cannot
    tell an empty field from a missing one: empty names stay empty strings,
    an empty artist key or play count becomes null.
    """
    fields = F.split(F.col("value"), "\t", -1)
    plays = F.get(fields, 3)
    number = F.when(plays.rlike(INTEGER), plays.try_cast("long"))
    lines = numbered_lines(spark, path).select(
        "line_no", F.get(fields, 0).alias("user_sha1"), F.nullif(F.get(fields, 1), F.lit("")).alias("artist_mbid"),
        F.get(fields, 2).alias("artist_name"), number.alias("plays"), "value",
        ((F.size(fields) == 4) & ((plays == "") | number.isNotNull())).alias("_ok"))
    return lines.where("_ok").select(PLAY_LOG.fieldNames()), lines.where("not _ok").select("line_no", "value")


def convert_play_log_tsv(spark: SparkSession, tsv_path: str, out_dir: str) -> str:
    """Convert a raw TSV play log into the ``play_log`` input table under
    ``out_dir`` (``<out_dir>/play_log.parquet``, which must not exist yet),
    keeping file order as ``line_no``; malformed lines go to
    ``<out_dir>/play_log_malformed.parquet``.  Returns the table path."""
    path = f"{out_dir.rstrip('/')}/play_log.parquet"
    plays, malformed = read_play_log_tsv(spark, tsv_path)
    plays.write.mode("errorifexists").parquet(path)
    malformed.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/play_log_malformed.parquet")
    return path


def publish_cleaned(rows: DataFrame, quarantined: DataFrame, root: str, name: str) -> DataFrame:
    """Publish ``quarantined`` as table ``<name>_quarantine`` and ``rows`` as
    table ``name`` under ``root``; returns the latter."""
    publish(quarantined, root, f"{name}_quarantine")
    return rows.sparkSession.read.schema(rows.schema).parquet(publish(rows, root, name))


def _raw_csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def clean_ratings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``user_id int, artist_id int, rating double``, rejects) from string
    columns ``user_id, artist_id, rating``; fields are stripped of white
    space first."""
    t = {c: strip_space(F.col(c)) for c in ("user_id", "artist_id", "rating")}
    complete = raw.where((t["user_id"] != "") & (t["artist_id"] != "") & (t["rating"] != ""))
    typed = complete.select(
        "*",
        F.when(t["user_id"].rlike(INTEGER), t["user_id"].try_cast("int")).alias("_u"),
        F.when(t["artist_id"].rlike(INTEGER), t["artist_id"].try_cast("int")).alias("_a"),
        F.when(t["rating"].rlike(DECIMAL), t["rating"].try_cast("double")).alias("_r"))
    ok = (F.col("_u").isNotNull() & F.col("_a").isNotNull() & F.col("_r").isNotNull()
          & ~F.isnan("_r") & (F.abs("_r") != F.lit(float("inf"))))
    good = typed.where(ok).select(F.col("_u").alias("user_id"), F.col("_a").alias("artist_id"),
                                  F.col("_r").alias("rating"))
    bad = typed.where(~ok).select("user_id", "artist_id", "rating")
    return good, bad


def clean_artists(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``artist_id int, artist_name string``, rejects) from string columns;
    the id is stripped of white space, the name is kept exactly."""
    ident = strip_space(F.col("artist_id"))
    complete = raw.where((ident != "") & (F.col("artist_name") != ""))
    typed = complete.select("*", F.when(ident.rlike(INTEGER), ident.try_cast("int")).alias("_a"))
    good = typed.where(F.col("_a").isNotNull()).select(F.col("_a").alias("artist_id"),
                                                       "artist_name")
    bad = typed.where(F.col("_a").isNull()).select("artist_id", "artist_name")
    return good, bad


def read_ratings_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return clean_ratings(_raw_csv(spark, path, ["user_id", "artist_id", "rating"]))


def read_artists_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return clean_artists(_raw_csv(spark, path, ["artist_id", "artist_name"]))
