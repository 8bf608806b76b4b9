"""Token counts, BPE, line deduplication and decontamination against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from encore.llm import bpe, decontaminate, line_dedup, token_counts

ODD_TEXTS = [None, "", " ", "\n", "a", "A\nb\n\nA", "  two  blanks ", "tab\there\r\n", "é ß 中文 😀", "\x00\x1c\x85",
             "it's we'll 'so", "<|endoftext|> mid<|endoftext|>", "x" * 5000, "ab" * 3000 + " end", "- -- --- ----",
             "▁ ▁▁a", "1½² 3", "a b　c", "the the the"]


def frame(spark, texts, **more):
    rows = [(i, t, *[v for v in more.values()]) for i, t in enumerate(texts)]
    names = ["doc_id", "text", *more]
    return spark.createDataFrame(rows, ", ".join(
        [f"{n} {'long' if n == 'doc_id' else 'string'}" for n in names])).repartition(3)


def random_texts(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    parts = ["a", "the", "'s", "'S", " ", "  ", "\n", "\t", "\x1c", "　", "é", "ß", "1", "²", "_", "---",
             "<|endoftext|>", "😀", "́", "中文", "\r\n", "\xa0", "...", "ll", "ѝя", "▁", "<s>", "ﬁ"]
    return ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 16))) for _ in range(n)]


def test_ids_and_text_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ODD_TEXTS + random_texts(1, 2000)
    encoded = bpe.encode_texts(frame(spark, texts, n_tokens="clash"))
    for row in bpe.decode_ids(encoded).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_decoding_cut_characters_and_unknown_ids():
    merges = bpe.Merges.from_json(bpe.read_tokenizer())
    decoder = bpe.Decoder(merges)
    half = merges.first["é".encode()[0]]
    assert decoder.decode(np.array([half, merges.first[ord("a")], 2**31], "<u4").tobytes()) == "�a"


@pytest.mark.parametrize("seed", range(8))
def test_streamed_tokens_never_change(seed):
    """With random merge lists, windows of the computed lookahead equal one pass over everything."""
    rnd = random.Random(seed)
    pieces = {i: bytes([97 + i]) for i in range(3)}
    merges = []
    while len(merges) < 25:
        a, b = rnd.choice(list(pieces)), rnd.choice(list(pieces))
        if pieces[a] + pieces[b] not in pieces.values() and len(pieces[a] + pieces[b]) < 9:
            pieces[len(pieces)] = pieces[a] + pieces[b]
            merges.append((a, b, len(pieces) - 1))
    model = bpe.Merges(pieces, merges)
    for _ in range(20):
        data = bytes(rnd.choice(b"abc") for _ in range(1500))
        streamed = [t for ids in model.encode_stream([data[:700], data[700:]]) for t in ids]
        assert streamed == model.encode_window(data)


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ODD_TEXTS + random_texts(2, 2000)
    got = token_counts.with_token_counts(frame(spark, texts, N_Tokens="clash")).collect()
    assert len(got) == len(texts)
    for row in got:
        assert row.n_tokens == len(library.encode(texts[row.doc_id] or "")), repr(texts[row.doc_id])


def kept_lines(texts, least):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    split = [(t or "").split("\n") for t in texts]
    seen = Counter(k for lines in split for k in {key(x) for x in lines} if k)
    return [[x for x in lines if seen[key(x)] < least] for lines in split], split


def test_shared_lines_go_everywhere(spark, monkeypatch):
    rnd = random.Random(3)
    pool = ["Menu", " menu ", "MENU\r", "É", "é", "", " ", "x", "Y", "y\t", "only"] + [f"line {i}" for i in range(30)]
    texts = ODD_TEXTS + ["\n".join(rnd.choice(pool) for _ in range(rnd.randint(0, 12))) for _ in range(120)]
    texts += ["same text\nMenu"] * 5
    expected, split = kept_lines(texts, 5)
    for bound in (line_dedup.BROADCAST_LINES, 0):
        monkeypatch.setattr(line_dedup, "BROADCAST_LINES", bound)
        got = line_dedup.drop_shared_lines(frame(spark, texts, n_lines="clash"), min_documents=5).collect()
        assert len(got) == len(texts)
        for row in got:
            assert row.text == "\n".join(expected[row.doc_id])
            assert row.n_lines == len(split[row.doc_id])
            assert row.n_dropped == len(split[row.doc_id]) - len(expected[row.doc_id])


def test_identical_rows_keep_their_number(spark):
    rows = spark.createDataFrame([(1, "a\nb")] * 4 + [(None, None)] * 3, "doc_id long, text string")
    got = line_dedup.drop_shared_lines(rows, min_documents=4).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "")] * 3 + [(1, "")] * 4


def hit_words(text, items, width):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(
        chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    hit, found = set(), set()
    for item, windows in items:
        for w in windows:
            for i in range(len(words) - len(w) + 1):
                if words[i:i + len(w)] == w:
                    hit.update(range(i, i + len(w)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [10**7, 400])
def test_passages_are_found_and_cut(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontaminate, "SHARD_WORDS", 500)
    rnd = random.Random(4)
    vocabulary = ["one", "two", "Three", "é", "x1", "y", "z"]
    items = [(i, " ".join(rnd.choice(vocabulary) for _ in range(rnd.randint(1, 9)))) for i in range(40)]
    items += [(40, None), (41, ""), (42, "..."), (43, "three-é"), (3, items[3][1])]
    texts = ODD_TEXTS + [rnd.choice([" ", ", "]).join(rnd.choice([*vocabulary, "out", "side", "here"])
                                                      for _ in range(rnd.randint(0, 80))) for _ in range(150)]
    width = 5
    windows = []
    for item, text in items:
        ws = decontaminate.words(text)
        windows.append((item, [ws[i:i + width] for i in range(max(1, len(ws) - width + 1))] if ws else []))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = frame(spark, texts, spans="clash")
    got = decontaminate.find_passages(docs, benchmark, width=width).collect()
    assert len(got) == len(texts)
    for row in got:
        expected = hit_words(texts[row.doc_id], windows, width)
        assert (row.n_words, sum(s.end - s.first for s in row.spans), row["items"]) == expected
    for row in decontaminate.remove_passages(docs, benchmark, width=width).collect():
        n, hit, _ = hit_words(texts[row.doc_id], windows, width)
        assert row.spans == "clash"
        assert len(decontaminate.words(row.text)) == n - hit
        assert hit or row.text == texts[row.doc_id]


def test_empty_tables(spark):
    none = frame(spark, ["x"]).where("false")
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert bpe.decode_ids(bpe.encode_texts(none)).collect() == []
    assert token_counts.with_token_counts(none).collect() == []
    assert line_dedup.drop_shared_lines(none).collect() == []
    assert decontaminate.find_passages(none, benchmark).collect() == []
    some = frame(spark, ["a b"])
    assert decontaminate.find_passages(some, benchmark.where("false")).first().spans == []


def test_passages_that_a_cut_joins_are_removed(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e f"), (2, "u v w x y")], "item_id long, text string")
    texts = ["start a b c u v w x y d e f end", "a b c d", None, "out u v w x y"]
    got = {r.doc_id: r.text for r in decontaminate.remove_every_passage(frame(spark, texts), benchmark, width=5).collect()}
    assert decontaminate.words(got[0]) == ["start", "end"]
    assert (got[1], got[2], decontaminate.words(got[3])) == ("a b c d", None, ["out"])


def test_frequent_words_come_from_all_texts(spark):
    texts = ["first"] * 2_500 + ["x " * 15_000 + "late late late"] * 3
    found = token_counts.frequent_words(frame(spark, texts).coalesce(1), "text", token_counts.read_model(), words=3)
    assert set(found) == {" x", " first", " late"}
