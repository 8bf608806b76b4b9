"""Token counts per document by looking up the token count of each word.

No token of the vocabulary reaches from a non-blank into a following blank,
so a text's token count is the sum over its words (each with the blanks
before it).  Frequent words come from a small broadcast table; the rest are
encoded once per task and kept in a bounded cache.  Words are never shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from encore.config import checkpointed
from encore.llm.columns import most_frequent, quoted, slices, texts, with_text_columns

BLANK = "▁"                  # how the vocabulary writes a space
WORD = re.compile(" *[^ ]+| +")
TABLE_WORDS = 1 << 16
DISTINCT = 200_000                # words counted in a task before it passes their counts on
CACHED_WORDS = 300_000
CACHED_LENGTH = 64


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; the default is the 32k one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class Counts:
    """Token counts of texts under a sentencepiece model."""

    def __init__(self, model: bytes, frequent: dict[str, int] | None = None):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.by_word = not any(BLANK in p.lstrip(BLANK) for p in pieces)
        self.frequent = frequent or {}
        self.known: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        self.known = dict(self.frequent)
        self.known[" "] = 1  # a last blank; the encoder would take it for its own prefix

    def encode(self, values: list[str]) -> list[int]:
        return [len(ids) for ids in self.processor.encode(values, num_threads=1)]

    def count(self, values: list[str]) -> list[int]:
        if not self.by_word:
            return self.encode(values)
        known = self.known
        words = [WORD.findall(" " + v.replace(BLANK, " ")) if v else [] for v in values]
        missing = list(set().union(*words).difference(known))
        # The encoder puts one blank before what it is given, so each word leaves its first.
        counts = dict(zip(missing, self.encode([w[1:] for w in missing])))
        long = {w: counts.pop(w) for w in missing if len(w) > CACHED_LENGTH}
        known.update(counts)
        totals = [sum(map(known.__getitem__, ws)) if long.keys().isdisjoint(ws)
                  else sum([long[w] if w in long else known[w] for w in ws]) for ws in words]
        if len(known) > CACHED_WORDS:
            self._forget()
        return totals


def frequent_words(df: DataFrame, text_col: str, model: bytes,
                   words: int = TABLE_WORDS) -> dict[str, int]:
    """Token counts of the most frequent words of all texts, at most ``words`` of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def told() -> pa.RecordBatch:
            kept = {w: n for w, n in seen.items() if 1 < len(w) <= CACHED_LENGTH}
            return pa.RecordBatch.from_arrays([pa.array(list(kept), type=pa.string()),
                                               pa.array(list(kept.values()), type=pa.int64())], names=["word", "n"])
        for batch in slices(batches):
            for text in texts(batch.column(0)):
                seen.update(WORD.findall(" " + text.replace(BLANK, " ")))
                if len(seen) > DISTINCT:
                    yield told()
                    seen.clear()
        yield told()

    counts = (df.select(F.col(quoted(text_col)).cast("string")).mapInArrow(run, "word string, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))
    top = [r.word for r in most_frequent(checkpointed(counts), "n", words)]
    return dict(zip(top, Counts(model).encode([w[1:] for w in top])))


def with_token_counts(df: DataFrame, text_col: str = "text", model: str | None = None) -> DataFrame:
    """``df`` with ``n_tokens``, the length of each text under a sentencepiece model.

    ``model`` is the path of the model file.  Begin and end tokens are not
    counted.  A null or empty text has none; an input column named
    ``n_tokens`` is replaced.
    """
    source = read_model(model)
    table = df.sparkSession.sparkContext.broadcast((source, frequent_words(df, text_col, source)))

    def start():
        counts = Counts(*table.value)

        def step(column):
            return [counts.count(list(texts(column)))]
        return step

    return with_text_columns(df, text_col, [StructField("n_tokens", LongType())], start)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    sized = documents.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return with_token_counts(sized).select("doc_id", "n_bytes", "n_tokens",
                                           (F.col("n_tokens") > limit).alias("over_limit"))
