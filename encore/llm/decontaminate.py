"""Finding and cutting out benchmark passages with an FM-index per shard of documents.

Each task indexes a bounded shard of its documents' words and searches every
benchmark phrase backwards through it, so the cost of a phrase does not
depend on how often its words occur.  Only words that some phrase holds can
match; every other word becomes a separator, and stretches shorter than the
shortest phrase are left out of the index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType)

from encore.config import checkpointed
from encore.llm.columns import TEXT, others, quoted

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TO_LOWER = {u: u + 32 for u in range(65, 91)}
SAMPLE_EVERY = 8
SHARD_WORDS = 400_000
BLOCK_BYTES = 16_000_000     # benchmark text searched per pass


def words(text: str | None) -> list[str]:
    """Runs of digits, Latin letters and non-ASCII characters, A-Z in lower case."""
    if not text:
        return []
    return WORD.findall(text.lower() if text.isascii() else text.translate(TO_LOWER))


class WaveletTree:
    """Rank queries on a sequence of symbols: one bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for bit in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before position ``end``."""
        start = np.zeros_like(end)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position, and its rank there."""
        symbol, start, at = np.zeros_like(at), np.zeros_like(at), at.copy()
        for bit, before, zeros in self.levels:
            one = before[at + 1] - before[at] == 1
            symbol |= one.astype(symbol.dtype) << bit
            start = np.where(one, zeros + before[start], start - before[start])
            at = np.where(one, zeros + before[at], at - before[at])
        return symbol, at - start


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in order, by prefix doubling.

    ``text`` ends with a symbol that is smaller than all others.
    """
    order = np.argsort(text, kind="stable")
    rank, step = np.empty(len(text), dtype=np.int64), 1
    fresh = np.concatenate([[False], text[order][1:] != text[order][:-1]])
    rank[order] = np.cumsum(fresh)
    while rank[order[-1]] < len(text) - 1:
        following = np.zeros_like(rank)
        following[:-step] = rank[step:] + 1
        key = rank * (len(text) + 1) + following
        order = np.argsort(key, kind="stable")
        sorted_ = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(sorted_[1:] != sorted_[:-1])])
        step *= 2
    return order


class FmIndex:
    """Backward search and location of phrases in a sequence of symbols from 1 on; 0 separates."""

    def __init__(self, text: np.ndarray, alphabet: int):
        text = np.concatenate([text.astype(np.int64) + 1, [0]])  # one unique end
        order = suffix_order(text)
        last = text[order - 1]
        self.tree = WaveletTree(last, alphabet + 1)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet + 1))])
        sampled = (order % SAMPLE_EVERY == 0)
        self.sampled = np.concatenate([[0], np.cumsum(sampled)])
        self.samples = order[sampled]
        self.size = len(text)

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the index whose suffixes start with each phrase: (from, to).

        ``phrases`` holds one phrase per row, padded on the left.
        """
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.size, dtype=np.int64)
        width = phrases.shape[1]
        for back in range(1, width + 1):
            on = np.flatnonzero((lengths >= back) & (low < high))
            symbol = phrases[on, width - back] + 1
            low[on] = self.first[symbol] + self.tree.rank(symbol, low[on])
            high[on] = self.first[symbol] + self.tree.rank(symbol, high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of index rows: step back until a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        open_ = np.flatnonzero(self.sampled[rows + 1] == self.sampled[rows])
        while len(open_):
            symbol, rank = self.tree.access(rows[open_])
            rows[open_] = self.first[symbol] + rank
            steps[open_] += 1
            open_ = open_[self.sampled[rows[open_] + 1] == self.sampled[rows[open_]]]
        return self.samples[self.sampled[rows]] + steps


class Phrases:
    """Windows of ``width`` consecutive words of the items; a shorter item is one window."""

    def __init__(self, items: list[tuple[str, str | None]], width: int):
        self.vocabulary: dict[str, int] = {}
        number = self.vocabulary.setdefault
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [number(w, len(self.vocabulary) + 1) for w in words(text)]
            for i in range(max(1, len(ids) - width + 1) if ids else 0):
                windows.setdefault(tuple(ids[i:i + width]), set()).add(item)
        self.items = list(windows.values())
        self.lengths = np.array([len(w) for w in windows], dtype=np.int64)
        self.windows = np.zeros((len(windows), width), dtype=np.int64)
        for row, window in zip(self.windows, windows):
            row[width - len(window):] = window
        self.shortest = int(self.lengths.min(initial=width))

    def match(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences in the tokenized texts: window, and from/to position in all their words."""
        none = np.zeros(0, dtype=np.int64)
        get = self.vocabulary.get
        ids = np.zeros(sum(map(len, texts)) + len(texts), dtype=np.int64)
        start = 0
        for ws in texts:  # a separator follows every text
            ids[start:start + len(ws)] = [get(w, 0) for w in ws]
            start += len(ws) + 1
        edges = np.diff(np.concatenate([[0], ids != 0, [0]]).astype(np.int8))
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        long = end - begin >= self.shortest
        begin, end = begin[long], end[long]
        if not len(begin) or not len(self.windows):
            return none, none, none
        sizes = end - begin + 1
        places = np.repeat(begin - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        index = FmIndex(np.where(np.isin(np.arange(len(places)), np.cumsum(sizes) - 1), 0, ids[np.minimum(places, len(ids) - 1)]),
                        len(self.vocabulary) + 2)
        low, high = index.find(self.windows, self.lengths)
        found = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(found)), found)
        rows = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)
        at = places[index.locate(rows)]
        return which, at, at + self.lengths[which]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[str]]]]:
    """Slices of the batches, with their words, of about ``SHARD_WORDS`` words at most."""
    for batch in batches:
        begin, held, size = 0, [], 0
        for i, value in enumerate(batch.column(batch.num_columns - 1)):
            ws = words(value.as_py())
            if held and size + len(ws) > SHARD_WORDS:
                yield batch.slice(begin, i - begin), held
                begin, held, size = i, [], 0
            held.append(ws)
            size += len(ws)
        if held:
            yield batch.slice(begin), held


SPANS = ArrayType(StructType([StructField("first", IntegerType()), StructField("end", IntegerType())]))
ADDED = [StructField("n_words", LongType()), StructField("spans", SPANS),
         StructField("items", ArrayType(StringType()))]


def _merged(old: list[tuple[int, int]], new: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted([*old, *new]):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _search(df: DataFrame, text_col: str, items: list[tuple[str, str | None]], width: int) -> DataFrame:
    """One pass over ``df``, adding the spans and items of one block of the benchmark."""
    shared = df.sparkSession.sparkContext.broadcast(items)
    schema = StructType([*df.schema.fields])
    names = schema.names
    at = {n: names.index(n) for n in ("spans", "items", "n_words")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(shared.value, width)
        for batch, texts in _shards(batches):
            which, first, end = phrases.match(texts)
            starts = np.concatenate([[0], np.cumsum([len(ws) + 1 for ws in texts])])
            row = np.searchsorted(starts, first, side="right") - 1
            spans = [[(s["first"], s["end"]) for s in x.as_py()] for x in batch.column(at["spans"])]
            hits = [set(x.as_py()) for x in batch.column(at["items"])]
            order = np.argsort(row, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(row[order])) + 1) if len(row) else []:
                r = int(row[part[0]])
                pairs = np.unique(np.stack([first[part], end[part]], axis=1) - starts[r], axis=0)
                spans[r] = _merged(spans[r], [(a, b) for a, b in pairs.tolist()])
                hits[r].update(*[phrases.items[w] for w in np.unique(which[part]).tolist()])
            columns = batch.columns[:-1]
            columns[at["n_words"]] = pa.array([len(ws) for ws in texts], type=pa.int64())
            columns[at["spans"]] = pa.array([[{"first": a, "end": b} for a, b in s] for s in spans],
                                            type=batch.schema.field(at["spans"]).type)
            columns[at["items"]] = pa.array([sorted(h) for h in hits], type=pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return df.select("*", F.col(quoted(text_col)).cast("string").alias(TEXT)).mapInArrow(run, schema)


def find_passages(df: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", width: int = 10) -> DataFrame:
    """``df`` with the word positions where benchmark passages occur.

    Adds ``n_words``, ``spans`` (merged, from the first word to before the
    end) and ``items`` (the ids found, sorted as strings), replacing input
    columns of those names.  A passage is ``width`` consecutive words of an
    item, or all words of a shorter one.  Null and empty texts have no words
    and match nothing, on either side; a null item id is the text ``null``.

    The benchmark is read in blocks of about ``BLOCK_BYTES`` of text, each
    searched in one pass over ``df``; no documents are shuffled.
    """
    keep = others(df, [f.name for f in ADDED])
    found = df.select(*[F.col(quoted(c)) for c in keep], F.lit(0).cast("long").alias("n_words"),
                      F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    items = benchmark.select(F.coalesce(F.col(quoted(item_col)).cast("string"), F.lit("null")).alias("item"),
                             F.col(quoted(item_text_col)).cast("string").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        found = _search(found, text_col, [tuple(r) for r in part.collect()], width)
    return found


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in WORD.finditer(text.translate(TO_LOWER))]
    out, kept = [], 0
    for first, end in spans:
        out.append(text[kept:places[first][0]])
        kept = places[end - 1][1]
    return "".join([*out, text[kept:]])


def remove_passages(df: DataFrame, benchmark: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """``df`` with benchmark passages cut out of its texts; rows, other columns and clean texts stay.

    Settings are those of :func:`find_passages`.  Null texts stay null.  The
    words on both sides of a cut become neighbours; should they form a passage
    in turn, :func:`remove_every_passage` removes it.
    """
    return _cut_once(df, benchmark, text_col, **settings).select("row.*")


def remove_every_passage(df: DataFrame, benchmark: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """Like :func:`remove_passages`, repeated on the texts that changed until no passage is left."""
    made = checkpointed(_cut_once(df, benchmark, text_col, **settings))
    done = made.where("not changed")
    while not (changed := made.where("changed")).isEmpty():
        made = checkpointed(_cut_once(changed.select("row.*"), benchmark, text_col, **settings))
        done = done.union(made.where("not changed"))
    return done.select("row.*")


def _cut_once(df: DataFrame, benchmark: DataFrame, text_col: str, **settings) -> DataFrame:
    """``row``, a row of ``df`` without the passages found in its text, and whether that ``changed`` it."""
    @F.udf("string")
    def cut(text, spans):
        return text and cut_spans(text, [(s["first"], s["end"]) for s in spans])

    row = F.struct(*[F.col(quoted(c)) for c in df.columns]).alias("row")
    found = find_passages(df.select(row, F.col(quoted(text_col)).alias("text")), benchmark, "text", **settings)
    hit = F.size("spans") > 0
    clean = F.when(hit, cut(F.when(hit, F.col("text")), F.col("spans"))).otherwise(F.col("text"))
    columns = [clean.alias(c) if c == text_col else F.col("row." + quoted(c)).alias(c) for c in df.columns]
    return found.select(F.struct(*columns).alias("row"), hit.alias("changed"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
