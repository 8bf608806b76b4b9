"""Byte-level BPE as a streaming transducer.

Encoding needs only bounded lookahead: whether two symbols merge depends on
the text up to a fixed number of bytes to their right, and that number
follows from the merge list (:meth:`Merges.sufficient_lookahead`).  Pieces
longer than that are therefore encoded window by window, each token emitted
once no later text can change it, so working memory does not grow with the
piece.  Decoding feeds token bytes to an incremental UTF-8 state machine.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from encore.llm.columns import quoted, slices, texts, with_text_columns

# White space as the tokenizer's split pattern means it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Stretches that the split pattern never joins: words with one leading blank, and white space.
STRETCH = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# The split pattern of the byte-level pre-tokenizer within such a stretch.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                      rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+")
# Stretches of these characters need no further splitting when no merge joins two pieces.
LATIN = re.compile("[\x00-&(-\u024f]+")
NEVER = 1 << 62
NO_PAIR = np.int32(2**31 - 1)
SHORT_WIDTHS = (8, 16, 32)     # bytes; longer pieces are streamed
CACHED_STRETCHES = 300_000     # per task
CACHED_LENGTH = 64
IDS_PER_STEP = 1 << 16


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the rest take the code
    points from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


def one_latin_piece(data: bytes) -> bool:
    """Whether a token lies within one piece wherever it occurs in Latin text.

    Tokens that end inside a character count when that character, or the
    other one they touch, lies beyond the Latin blocks (lead byte over 0xC9).
    """
    try:
        return len(PIECE.findall(data.decode("utf-8"))) == 1
    except UnicodeDecodeError:
        leads = [b for b in data.removeprefix(b" ") if not 0x80 <= b < 0xC0]
        return len(data.removeprefix(b" ")) <= 1 or max(leads, default=0xFF) > 0xC9


class Merges:
    """A merge list over byte symbols: ``pairs`` maps two ids to (rank, merged id)."""

    def __init__(self, pieces: dict[int, bytes], merges: list[tuple[int, int, int]],
                 special: dict[str, int] | None = None):
        self.pieces = dict(pieces)
        self.special = special or {}
        self.first = [0] * 256
        for token, data in pieces.items():
            if len(data) == 1:
                self.first[data[0]] = token
        self.rank = {(a, b): r for r, (a, b, _) in enumerate(merges)}
        self.made = [c for _, _, c in merges]
        self.merges = merges
        self.lookahead = self.sufficient_lookahead()
        self.keeps_latin_pieces = all(map(one_latin_piece, pieces.values()))

    @classmethod
    def from_json(cls, source: str) -> Merges:
        """Read a ``tokenizers`` JSON document holding a byte-level BPE model."""
        doc = json.loads(source)
        vocab, letters = doc["model"]["vocab"], byte_alphabet()
        pieces = {i: bytes(letters[c] for c in word) for word, i in vocab.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in doc["model"]["merges"]]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        return cls(pieces, merges, {t["content"]: t["id"] for t in doc["added_tokens"]})

    def sufficient_lookahead(self) -> int:
        """Bytes of text after a token that can still change it.

        A merge fails to happen only when the last symbol of its right part
        was taken by an earlier merge with what follows.  ``reach`` of a merge
        is how far right such a chain of ever earlier merges can extend; it
        is computed in merge order, so every link of a chain is known.
        """
        size = {t: len(p) for t, p in self.pieces.items()}
        made_by: dict[int, int] = {}
        ranks: dict[int, list[int]] = defaultdict(list)  # by left symbol
        far: dict[int, list[int]] = defaultdict(list)    # running maximum beside ranks
        longest = 0
        for r, (_, b, c) in enumerate(self.merges):
            reach, symbol, before = 0, b, r
            while True:
                k = bisect_left(ranks[symbol], before)
                if k:
                    reach = max(reach, far[symbol][k - 1])
                if symbol not in made_by:
                    break
                before = made_by[symbol]
                symbol = self.merges[before][1]
            made_by[c] = r
            left = self.merges[r][0]
            reach += size[b]
            ranks[left].append(r)
            far[left].append(max(reach, far[left][-1] if far[left] else 0))
            longest = max(longest, reach)
        return longest

    def encode_window(self, data: bytes) -> list[int]:
        """Apply the merges to ``data`` in rank order, leftmost first."""
        parts = [self.first[b] for b in data]
        rank, made = self.rank.get, self.made
        ranks = list(map(rank, zip(parts, parts[1:]), repeat(NEVER)))
        while ranks:
            best = min(ranks)
            if best == NEVER:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NEVER)
        return parts

    def encode_stream(self, chunks: Iterable[bytes]) -> Iterator[list[int]]:
        """Ids of one piece that arrives in chunks; each is final when emitted."""
        window, full = b"", 2 * self.lookahead + 64
        for chunk in chunks:
            for start in range(0, len(chunk), self.lookahead + 64):
                window += chunk[start:start + self.lookahead + 64]
                if len(window) < full:
                    continue
                ids, end, kept = self.encode_window(window), 0, 0
                for token in ids:
                    if end + len(self.pieces[token]) > len(window) - self.lookahead:
                        break
                    end += len(self.pieces[token])
                    kept += 1
                yield ids[:kept]
                window = window[end:]
        yield self.encode_window(window)


class PairTable:
    """Ranks of symbol pairs, looked up for whole arrays: open addressing on 64-bit keys."""

    SLOTS = 1 << 18
    FACTOR = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, merges: Merges):
        slots = self.SLOTS
        while slots < 4 * len(merges.merges):
            slots *= 2
        self.shift = np.uint64(64 - slots.bit_length() + 1)
        self.keys = np.full(slots, -1, dtype=np.int64)
        self.ranks = np.full(slots, NO_PAIR, dtype=np.int32)
        keys = np.array([a << 32 | b for a, b, _ in merges.merges], dtype=np.int64)
        for rank, (key, slot) in enumerate(zip(keys.tolist(), self._slots(keys).tolist())):
            while self.keys[slot] != -1:
                slot = (slot + 1) % slots
            self.keys[slot], self.ranks[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * self.FACTOR) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        found, ranks = self.keys[slots], self.ranks[slots]
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self.keys)
            found = self.keys[slots[open_]]
            ranks[open_] = self.ranks[slots[open_]]
            open_ = open_[(found != keys[open_]) & (found != -1)]
        return np.where(keys < 0, NO_PAIR, ranks)


class Encoder:
    """Encodes texts to packed ids (unsigned 32-bit, little-endian)."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.pairs = PairTable(merges)
        self.first = np.array(merges.first, dtype=np.int32)
        self.made = np.array(merges.made, dtype=np.int32)
        self.known: dict[str, bytes] = {}
        special = sorted(merges.special, key=len, reverse=True)
        self.split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def encode_short(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Packed ids of many pieces of at most ``width`` bytes, merged side by side."""
        size = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        data = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), dtype=np.uint8)
        columns = np.arange(width)
        parts = self.first[data].reshape(-1, width)
        parts[columns >= size[:, None]] = -1
        ranks = np.full(parts.shape, NO_PAIR, dtype=np.int32)
        ranks[:, :-1] = self.pairs(parts[:, :-1].ravel(), parts[:, 1:].ravel()).reshape(-1, width - 1)
        ranks[columns >= size[:, None] - 1] = NO_PAIR
        done, rows = np.full(parts.shape, -1, dtype=np.int32), np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            best = ranks[every, at]
            live = best != NO_PAIR
            if not live.all():
                done[rows[~live]] = parts[~live]
                rows, parts, ranks, at, best = rows[live], parts[live], ranks[live], at[live], best[live]
                every = every[:len(rows)]
                if not len(rows):
                    break
            after = np.minimum(columns + (columns > at[:, None]), width - 1)
            parts = np.take_along_axis(parts, after, axis=1)
            ranks = np.take_along_axis(ranks, after, axis=1)
            parts[:, -1], ranks[:, -1] = -1, NO_PAIR
            parts[every, at] = self.made[best]
            following = parts[every, np.minimum(at + 1, width - 1)]
            ranks[every, at] = np.where(following < 0, NO_PAIR,
                                        self.pairs(parts[every, at], following))
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self.pairs(parts[inner, at[inner] - 1],
                                                     parts[inner, at[inner]])
        ends = (4 * np.cumsum((done >= 0).sum(axis=1))).tolist()
        packed = done[done >= 0].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        made: dict[str, bytes] = {}
        by_width: dict[int, list[tuple[str, bytes]]] = {w: [] for w in SHORT_WIDTHS}
        for piece in pieces:
            data = piece.encode("utf-8")
            if len(data) <= 8:
                by_width[8].append((piece, data))
            elif len(data) <= 16:
                by_width[16].append((piece, data))
            elif len(data) <= 32:
                by_width[32].append((piece, data))
            else:
                made[piece] = b"".join(np.array(ids, dtype="<u4").tobytes()
                                       for ids in self.merges.encode_stream([data]))
        for width, group in by_width.items():
            if group:
                made.update(zip([p for p, _ in group],
                                self.encode_short([d for _, d in group], width)))
        return made

    def _learn(self, stretches: set[str]) -> dict[str, bytes]:
        """Packed ids of each stretch of text between white space."""
        if not self.merges.keeps_latin_pieces:
            return self._learn_split(stretches)
        whole = {s for s in stretches if LATIN.fullmatch(s)}
        return self._encode_pieces(whole) | self._learn_split(stretches - whole)

    def _learn_split(self, stretches: set[str]) -> dict[str, bytes]:
        split = {s: PIECE.findall(s) for s in stretches}
        made = self._encode_pieces({p for pieces in split.values() for p in pieces})
        return {s: b"".join([made[p] for p in pieces]) for s, pieces in split.items()}

    def encode_all(self, values: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        if self.split is not None and any(map(self.split.search, values)):
            special = {w: np.array([i], dtype="<u4").tobytes()
                       for w, i in self.merges.special.items()}
            parts = [self.split.split(v) for v in values]
            plain = iter(self.encode_all_plain([p for ps in parts for p in ps if p not in special]))
            return [b"".join([special[p] if p in special else next(plain) for p in ps])
                    for ps in parts]
        return self.encode_all_plain(values)

    def encode_all_plain(self, values: list[str]) -> list[bytes]:
        known = self.known
        stretches = [STRETCH.findall(v) for v in values]
        made = self._learn(set().union(*stretches).difference(known))
        long = {s: made.pop(s) for s in [s for s in made if len(s) > CACHED_LENGTH]}
        known.update(made)
        packed = [b"".join(map(known.__getitem__, ss)) if long.keys().isdisjoint(ss)
                  else b"".join([long[s] if s in long else known[s] for s in ss])
                  for ss in stretches]
        if len(known) > CACHED_STRETCHES:
            known.clear()
        return packed


class Decoder:
    """Turns packed ids back into text; invalid UTF-8 becomes U+FFFD."""

    def __init__(self, merges: Merges):
        size = 1 + max([*merges.pieces, *merges.special.values()])
        self.pieces = [merges.pieces.get(i, b"") for i in range(size)]
        for word, i in merges.special.items():
            self.pieces[i] = word.encode("utf-8")

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, dtype="<u4")
        state, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        for start in range(0, len(ids), IDS_PER_STEP):
            step = ids[start:start + IDS_PER_STEP]
            step = step[step < len(self.pieces)].tolist()
            out.append(state.decode(b"".join(map(self.pieces.__getitem__, step))))
        out.append(state.decode(b"", True))
        return "".join(out)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; the default is the byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              encoding="utf-8") as file:
        return file.read()


def encode_texts(df: DataFrame, text_col: str = "text", tokenizer: str | None = None,
                 decoded: str | None = None) -> DataFrame:
    """``df`` with ``token_ids`` (binary: little-endian unsigned 32-bit ids) and ``n_tokens``.

    With ``decoded``, a column of that name holds the text that the ids decode to.
    It is made in the same pass, from the same copy of the vocabulary.

    ``tokenizer`` is the path of a byte-level BPE file in the ``tokenizers``
    JSON format, read once by the caller.  Special strings inside a text get
    their special id, as that library's default does.  A null or empty text
    has no tokens; repeated rows are encoded alike; input columns with the
    name of a new one are replaced.
    """
    source = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def start():
        merges = Merges.from_json(source.value)
        encoder, decoder = Encoder(merges), Decoder(merges) if decoded else None

        def step(column):
            packed = encoder.encode_all(list(texts(column)))
            made = [packed, [len(p) // 4 for p in packed]]
            return [*made, list(map(decoder.decode, packed))] if decoder else made
        return step

    fields = [StructField("token_ids", BinaryType()), StructField("n_tokens", LongType())]
    if decoded:
        fields.append(StructField(decoded, StringType()))
    return with_text_columns(df, text_col, fields, start)


def decode_ids(df: DataFrame, ids_col: str = "token_ids", into: str = "decoded",
               tokenizer: str | None = None) -> DataFrame:
    """``df`` with the text of its packed ids in ``into``; null ids give the empty text,
    ids outside the vocabulary give nothing."""
    source = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    keep = [c for c in df.columns if c.lower() != into.lower()]
    schema = StructType([df.schema[c] for c in keep] + [StructField(into, StringType())])

    def run(batches):
        decoder = Decoder(Merges.from_json(source.value))
        for batch in slices(batches):
            ids = batch.column(batch.num_columns - 1)
            made = pa.array([decoder.decode(x.as_py() or b"") for x in ids], type=pa.string())
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [made], names=schema.names)

    return df.select(*[F.col(quoted(c)) for c in keep],
                     F.col(quoted(ids_col)).alias("__ids")).mapInArrow(run, schema)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(documents, decoded="decoded").select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
