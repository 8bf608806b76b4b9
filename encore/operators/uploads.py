"""Bulk rating uploads: bodies of ``artist_id,rating`` lines.

A body is stripped of surrounding white space and split on line feeds into
lines numbered from 1.  Blank lines yield nothing.  The first two comma
fields are trimmed; a line with either empty or missing is dropped silently;
otherwise the id must be a base-10 integer in 32-bit range and the rating a
finite decimal number, or the line is rejected with its raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expressions import strip_space

# Field patterns; \z anchors at the absolute end of the field.
INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def upload_lines(posts: DataFrame) -> DataFrame:
    """Every non-blank line: ``post_id, user_sha1, line_no, line, status,
    artist_id, rating`` with ``status`` one of accepted, rejected, dropped."""
    lines = posts.select(
        "post_id", "user_sha1",
        F.posexplode(F.split(strip_space(F.col("body")), "\n")).alias("pos", "line"))
    fields = F.split(F.col("line"), ",")
    f1 = strip_space(F.get(fields, 0))
    f2 = strip_space(F.get(fields, 1))
    parsed = lines.where(strip_space(F.col("line")) != "").select(
        "post_id", "user_sha1", (F.col("pos") + 1).cast("int").alias("line_no"), "line",
        f1.alias("f1"), f2.alias("f2"))
    artist_id = F.when(F.col("f1").rlike(INTEGER), F.expr("try_cast(f1 AS INT)"))
    rating = F.when(F.col("f2").rlike(DECIMAL), F.expr("try_cast(f2 AS DOUBLE)"))
    typed = parsed.withColumn("artist_id", artist_id).withColumn("rating", rating)
    finite = (F.col("rating").isNotNull() & ~F.isnan("rating")
              & (F.abs("rating") != F.lit(float("inf"))))
    status = (F.when(F.coalesce(F.col("f1"), F.lit("")) == "", F.lit("dropped"))
              .when(F.coalesce(F.col("f2"), F.lit("")) == "", F.lit("dropped"))
              .when(F.col("artist_id").isNotNull() & finite, F.lit("accepted"))
              .otherwise(F.lit("rejected")))
    return typed.withColumn("status", status).drop("f1", "f2")


def accepted_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("status") == "accepted").select(
        "post_id", "line_no", "user_sha1", "artist_id", "rating")


def rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("status") == "rejected").select("post_id", "line_no", "line")
