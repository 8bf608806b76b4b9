"""File formats between jobs: headerless CSV, plain text lines and JSON.

CSV is written without a header, with ``"`` as both quote and escape (an
embedded quote is written as two quotes; Spark's default escape is a
backslash, which would corrupt such names), with leading and trailing
blanks kept, and read back with a declared schema.  Multi-line reading keeps
quoted line breaks inside one field.  Writers refuse an existing path rather
than replace it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}


def csv_field(value: Column) -> Column:
    """``value`` as a CSV field: quoted when empty, or when it holds a comma,
    a quote, a line break or an outer blank; null is an unquoted empty field."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(r'^\z|[",\r\n]|^\s|\s\z'), quoted).otherwise(text), F.lit(""))


def write_csv(df: DataFrame, path: str) -> None:
    """Spark's own CSV writer leaves outer blanks unquoted, which other readers may trim."""
    line = F.concat_ws(",", *[csv_field(df[c]) for c in df.columns])
    df.select(line).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # A null value that no field holds keeps quoted empty fields apart from nulls.
    return (spark.read.schema(schema).options(**CSV_OPTIONS | {"nullValue": "\0"})
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))


def write_lines(df: DataFrame, column: str, path: str) -> None:
    df.select(column).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path)
