"""Rearranging texts so that a model learns to fill in their middle."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from encore.llm.columns import others, quoted, slices

MARKERS = ("<P>", "<S>", "<M>")    # before the prefix, the suffix and the middle
CHARACTER = r"(?s:.)"
PLAIN_PERCENT = 10                 # of texts that stay as they are
SUFFIX_FIRST_PERCENT = 20          # of the others
UNITS_PER_MATCH = 1 << 20          # so that a very long text's captures stay below some 100 MB
FIELDS = [StructField("n_units", LongType()), StructField("form", StringType()),
          StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()),
          StructField("output", StringType())]


def unit_ends(pattern: regex.Pattern, text: str) -> np.ndarray | None:
    """Where each unit of ``text`` ends, or None if the text is not a row of units.

    One match of the whole text keeps every repetition of its group.  Only a text
    of over ``UNITS_PER_MATCH`` units is matched in pieces of that many.
    """
    whole = pattern.fullmatch(text)
    if whole is not None:
        return np.array(whole.ends(1), dtype=np.int64)
    ends, at = [], 0
    while at < len(text):
        piece = pattern.match(text, at)
        if piece is None or piece.end() == at:
            return None
        ends.append(np.array(piece.ends(1), dtype=np.int64))
        at = piece.end()
    return np.concatenate(ends)


def rearranged(pattern: regex.Pattern, markers: tuple[str, str, str], seed: int, key: str, text: str) -> tuple:
    """One value for each of ``FIELDS``, the cuts and the form being drawn from a hash of ``seed`` and ``key``."""
    drawn = sha256(f"{seed}:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    ends = unit_ends(pattern, text)
    n = 0 if ends is None else len(ends)
    if not n or h3 % 100 >= 100 - PLAIN_PERCENT or any(m in text for m in markers):
        return n, "plain", None, None, text
    first, last = (int(ends[cut - 1]) if cut else 0 for cut in sorted((h1 % (n + 1), h2 % (n + 1))))
    before, after, between = markers
    prefix, middle, suffix = before + text[:first], between + text[first:last], after + text[last:]
    form, output = ("spm", suffix + prefix + middle) if h4 % 100 < SUFFIX_FIRST_PERCENT else ("psm", prefix + suffix + middle)
    return n, form, first, last - first, output


def with_middle_last(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                     unit: str = CHARACTER, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``df`` with each text cut in three and put together with its middle at the end, as ``output``.

    Cuts fall between units, which are matches of the regular expression ``unit``
    from left to right; it has no groups that capture.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` or
    ``plain``: a tenth of the texts, and all that are empty, hold a marker or are not
    made of units, stay as they are.  Further new columns are ``n_units`` (0 if the
    text is not made of units), ``prefix_chars`` and ``middle_chars`` (null if plain).

    The same id is always cut at the same share of its text, so repeated rows come
    out equal.  A null text is an empty one, a null id an empty string.  Columns of
    ``df`` with the name of a new one are replaced.
    """
    if any(b.startswith(a[i:]) for a in markers for b in markers for i in range(a == b, len(a))):
        raise ValueError("a marker must not begin with the end of one")
    keep = others(df, [f.name for f in FIELDS])
    schema = StructType([df.schema[c] for c in keep] + FIELDS)

    def run(batches):
        pattern = regex.compile(f"({unit}){{0,{UNITS_PER_MATCH}}}+")
        for batch in slices(batches):
            made = [rearranged(pattern, markers, seed, key.as_py() or "", text.as_py() or "")
                    for key, text in zip(*batch.columns[-2:])]
            columns = [pa.array([row[i] for row in made], type=pa.string() if f.dataType == StringType() else pa.int64())
                       for i, f in enumerate(FIELDS)]
            yield pa.RecordBatch.from_arrays(batch.columns[:-2] + columns, names=schema.names)

    return df.select(*[F.col(quoted(c)).alias(f"c{i}") for i, c in enumerate(keep)], F.col(quoted(id_col)).cast("string").alias("__id"),
                     F.col(quoted(text_col)).cast("string").alias("__text")).mapInArrow(run, schema)


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``output`` was made from."""
    before, after, between = map(F.lit, markers)
    opening, middle = F.split_part(output, between, F.lit(1)), F.split_part(output, between, F.lit(2))
    psm = F.concat(F.split_part(F.split_part(opening, after, F.lit(1)), before, F.lit(2)), middle,
                   F.split_part(opening, after, F.lit(2)))
    spm = F.concat(F.split_part(opening, before, F.lit(2)), middle,
                   F.split_part(F.split_part(opening, before, F.lit(1)), after, F.lit(2)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of the rearranged and of the restored text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    made = with_middle_last(documents)
    digest = [F.sha2(text.cast("binary"), 256) for text in (F.col("output"), restored(F.col("output"), F.col("form")))]
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       digest[0].alias("output_sha256"), digest[1].alias("restored_sha256"))
