"""Raw text exports: TSV play log in file order, cleaning of string ratings
and catalog rows, and recommendation documents read back."""

from __future__ import annotations

import os

from encore.plans import rank
from encore.sources import raw


def test_play_log_tsv_keeps_file_order(spark, scratch):
    folder = os.path.join(scratch, "tsv")
    os.makedirs(folder, exist_ok=True)
    # Made-up raw log lines; names keep commas and quotes, one key is empty.
    lines = [f"{'a' * 40}\tm{i % 3}\tName, \"{i}\"\t{i * 10}" for i in range(2000)]
    lines[5] = f"{'b' * 40}\t\tNo key\t7"
    with open(os.path.join(folder, "part-0.tsv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines[:1200]) + "\n")
    with open(os.path.join(folder, "part-1.tsv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines[1200:]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        plays, malformed = raw.read_play_log_tsv(spark, folder)
        got = plays.orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line_no for r in got] == list(range(2000))
    assert [r.plays for r in got][:5] == [0, 10, 20, 30, 40]
    assert got[5].artist_mbid is None and got[5].artist_name == "No key"
    assert got[1999].artist_name == 'Name, "1999"'
    assert malformed.count() == 0


def test_malformed_tsv_lines_are_kept_apart(spark, scratch):
    path = os.path.join(scratch, "malformed.tsv")
    # Made-up lines: good, three fields, five fields, no number, no count, empty, beyond 64 bits.
    lines = ["u\tm\t a \t-3", "u\tm\ta", "u\tm\ta\t1\t2", "u\tm\ta\t1.5", "u\t\t\t", "", "u\tm\ta\t99999999999999999999"]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines))
    plays, malformed = raw.read_play_log_tsv(spark, path)
    assert sorted(map(tuple, plays.collect())) == [(0, "u", "m", " a ", -3), (4, "u", None, "", None)]
    assert sorted(map(tuple, malformed.collect())) == [(i, lines[i]) for i in (1, 2, 3, 5, 6)]


def test_clean_ratings_and_artists(spark):
    rows = [("1", "2", "3.5"), (" 7 ", "2\n", "4\r"), ("", "2", "3"), ("1", "", "3"), ("1", "2", None),
            ("x", "2", "3"), ("7.0", "2", "3"), ("1", "2", "nan"), ("1", "2", "1e400")]
    df = spark.createDataFrame(rows, "user_id string, artist_id string, rating string")
    good, bad = raw.clean_ratings(df)
    assert sorted(map(tuple, good.collect())) == [(1, 2, 3.5), (7, 2, 4.0)]
    assert sorted(r.user_id for r in bad.collect()) == ["1", "1", "7.0", "x"]
    names = spark.createDataFrame([("1", " The Band "), ("", "x"), ("2", ""), ("z", "y")],
                                  "artist_id string, artist_name string")
    good, bad = raw.clean_artists(names)
    assert [tuple(r) for r in good.collect()] == [(1, " The Band ")]
    assert [r.artist_id for r in bad.collect()] == ["z"]


def test_recommendation_documents_round_trip(spark, small):
    ranked = rank.injected_top_k(spark, small)
    docs = rank.recommendation_documents(ranked)
    back = sorted(map(tuple, rank.parse_recommendation_documents(docs).collect()))
    expected = sorted(map(tuple, ranked.select("user_id", "artist_id", "artist_name", "score",
                                                "n_ratings", "rank").collect()))
    assert back == expected


def test_convert_play_log_tsv_round_trip(spark, scratch, small):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(small, "play_log.parquet")).sort_by("line_no").to_pylist()
    rows = [r for r in table if not any(c in (r["artist_name"] or "") for c in "\t\n\r")]
    folder = os.path.join(scratch, "tsv-log")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "log.tsv"), "w", encoding="utf-8") as f:
        for r in rows:
            plays = "" if r["plays"] is None else str(r["plays"])
            f.write(f"{r['user_sha1']}\t{r['artist_mbid'] or ''}\t{r['artist_name']}\t{plays}\n")
    out = os.path.join(scratch, "converted")
    raw.convert_play_log_tsv(spark, folder, out)
    back = spark.read.parquet(os.path.join(out, "play_log.parquet")).orderBy("line_no").collect()
    assert [r.line_no for r in back] == list(range(len(rows)))
    assert [(r.user_sha1, r.artist_mbid or None, r.artist_name, r.plays) for r in back] == \
        [(r["user_sha1"], r["artist_mbid"] or None, r["artist_name"], r["plays"]) for r in rows]
