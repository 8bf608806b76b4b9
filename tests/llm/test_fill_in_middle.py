"""Fill-in-the-middle texts against plain slicing, and their round trip.  All texts are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
import regex

from encore.llm import fill_in_middle as FIM


def sliced(key, text):
    drawn = sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    text, n = text or "", len(text or "")
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("units", [1 << 20, 7])
def test_equals_slicing_and_comes_back(spark, monkeypatch, units):
    monkeypatch.setattr(FIM, "UNITS_PER_MATCH", units)
    texts = [None, "", "a", "\n", "é́x\r\n😀" * 5, "holds <M> itself", "almost <P", "<", "S>", "x<<S", "ab " * 90]
    rows = [(i, t, "kept", i) for i, t in enumerate(texts * 12)] + [(None, "no id", None, None), (3, "twice", "", 0)] * 2
    df = spark.createDataFrame(rows, "doc_id int, text string, `odd.name` string, output int")
    made = FIM.with_middle_last(df)
    assert made.columns == ["doc_id", "text", "odd.name", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    got = made.withColumn("back", FIM.restored(made.output, made.form)).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for row in got:
        assert tuple(row)[3:8] == sliced(row.doc_id, row.text)
        assert row.back == (row.text or "")
    assert FIM.with_middle_last(df.where("false")).collect() == []


def test_a_very_long_text(spark):
    text = "long é " * 400_000
    row = FIM.with_middle_last(spark.createDataFrame([(5, text)], "doc_id int, text string")).first()
    assert tuple(row)[2:] == sliced(5, text)


def test_other_units_and_markers(spark):
    df = spark.createDataFrame([(i, "one two  three\nfour ") for i in range(60)] + [(60, " starts blank")],
                               "doc_id int, text string")
    made = FIM.with_middle_last(df, unit=r"\S+\s*", markers=("<|pre|>", "<|suf|>", "<|mid|>"))
    rows = made.withColumn("back", FIM.restored(made.output, made.form, ("<|pre|>", "<|suf|>", "<|mid|>"))).collect()
    assert all(r.back == r.text for r in rows)
    assert {r.prefix_chars for r in rows} == {None, 0, 4, 9, 15, 20}
    assert [(r.n_units, r.form) for r in rows if r.doc_id == 60] == [(0, "plain")]
    with pytest.raises(ValueError):
        FIM.with_middle_last(df, markers=("ab", "bc", "d"))


def test_units_are_found_in_one_match():
    assert FIM.unit_ends(regex.compile("(?s:(.)){0,9}+"), "añ\n").tolist() == [1, 2, 3]
    assert FIM.unit_ends(regex.compile("(a?){0,9}+"), "ab") is None
