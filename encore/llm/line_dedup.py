"""Removing lines that many documents share, with built-in functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import checkpointed
from encore.llm.columns import others, quoted

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\f\r"
BROADCAST_LINES = 1_000_000   # shared lines (12 bytes each) sent to every executor at most
SALTS = 32


def line_key(line: Column) -> Column:
    """``line`` without outer white space and with A-Z in lower case."""
    ascii_only = F.length(line) == F.octet_length(line)
    return F.btrim(F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER)),
                   F.lit(BLANKS))


def _hashes(lines: Column, min_length: int) -> Column:
    """96 bits of hash per line, null for lines too short to judge."""
    def hashed(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.length(key) >= min_length,
                      F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b")))
    return F.transform(lines, hashed)


def drop_shared_lines(df: DataFrame, text_col: str = "text", min_documents: int = 10,
                      min_length: int = 1) -> DataFrame:
    """``df`` without the lines found in at least ``min_documents`` rows.

    Lines are compared by :func:`line_key`; lines whose key has fewer than
    ``min_length`` characters always stay.  Adds ``n_lines`` (before) and
    ``n_dropped``, replacing input columns of those names.  A row counts once
    however often it holds a line, and each row counts, repeated rows too.  A
    null or empty text is one empty line and comes back empty.

    The shared lines are found by a hash count with map-side combining.  They
    are then joined to line positions, and each text is put together from the
    stretches between its dropped positions.  Texts cross the network once.
    """
    keep = others(df, ["n_lines", "n_dropped"])
    text = F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit(""))
    # Rows with equal keys hold equal texts and so lose the same positions; the other columns
    # are hashed too, so that copies of a text do not meet in one task.
    keys = [F.xxhash64(text), F.xxhash64(*[F.col(quoted(c)) for c in keep])]
    lines = F.split(text, "\n", -1)

    hashes = df.select(F.explode(F.array_distinct(_hashes(lines, min_length))).alias("h"))
    shared = checkpointed(hashes.where("h is not null").groupBy("h.a", "h.b").count()
                          .where(F.col("count") >= min_documents).select("a", "b"))

    places = (df.select(*[k.alias(f"k{i}") for i, k in enumerate(keys)],
                        F.posexplode(_hashes(lines, min_length)).alias("at", "h"))
              .where("h is not null").select("k0", "k1", "at", "h.a", "h.b"))
    if shared.count() <= BROADCAST_LINES:
        dropped = places.join(F.broadcast(shared), ["a", "b"])
    else:  # spread each line over several tasks, whatever its frequency
        salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        dropped = (places.withColumn("salt", F.pmod(F.hash("k1", "at"), F.lit(SALTS)))
                   .join(shared.withColumn("salt", salts), ["a", "b", "salt"]))
    dropped = dropped.groupBy("k0", "k1").agg(F.array_sort(F.collect_set("at")).alias("__drop"))

    named = df.select(*[F.col(quoted(c)) for c in keep],
                      *[k.alias(f"__k{i}") for i, k in enumerate(keys)])
    same = reduce(Column.__and__, [F.col(f"__k{i}") == dropped[f"k{i}"] for i in range(2)])
    joined = named.join(dropped, same, "left").withColumn("__lines", lines)
    # Stretch i lies between dropped positions i-1 and i.
    ends = F.concat("__drop", F.array(F.size("__lines")))
    stretches = F.transform(ends, lambda end, i: F.slice(
        "__lines", F.when(i == 0, 1).otherwise(F.get("__drop", i - 1) + 2),
        end - F.when(i == 0, 0).otherwise(F.get("__drop", i - 1) + 1)))
    kept = F.when(F.col("__drop").isNull(), text).otherwise(F.array_join(F.flatten(stretches), "\n"))
    return joined.select(*[kept.alias(c) if c == text_col else F.col(quoted(c)) for c in keep],
                         F.size("__lines").cast("long").alias("n_lines"),
                         F.coalesce(F.size("__drop"), F.lit(0)).cast("long").alias("n_dropped"))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped, and a digest of the kept text, for every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
