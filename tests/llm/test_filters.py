"""URL lists and toxicity.  All rows, list entries and insults are made up for the tests."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from encore.llm import toxicity, url_filter


def test_captures_meet_the_entries_of_their_time(spark, monkeypatch):
    rnd = random.Random(1)
    day = lambda n: datetime(2026, 1, 1) + timedelta(days=n)
    domains = ["a.com", "b.a.com", "com", "x.org", "c.b.a.com", "A.com.", None, ""]
    entries = [(rnd.choice(domains), rnd.choice(["block", "allow", None]), rnd.choice([day(rnd.randrange(9)), None]))
               for _ in range(60)]
    hosts = ["a.com", "www.b.a.com", "B.A.com", "c.b.a.com:80", "u:p@x.org", "zcom", "q.net", "x.org."]
    captures = [(i, f"https://{rnd.choice(hosts)}/p?u=//a.com", day(rnd.randrange(10))) for i in range(200)]
    captures += [(200, None, day(3)), (201, "not a url", day(3)), (202, "http://a.com", None), (203, "//a.com#x", day(8))]

    def expected(url, at):
        host = url_filter_host(url)
        if host is None or at is None:
            return None
        labels = host.split(".")
        for k in range(len(labels)):
            name = ".".join(labels[k:])
            past = [(t, a is not None, a or "") for d, a, t in entries if t and t <= at and (d or "").lower().strip(". ") == name]
            if past and max(past)[1]:
                return max(past)[2]
        return None

    def url_filter_host(url):
        if not url or "//" not in url:
            return None
        host = url.split("//", 1)[1].split("/")[0].split("?")[0].split("#")[0]
        return host.split("@")[-1].split(":")[0].lower().rstrip(".")

    left = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp").withColumn("action", F.lit(1))
    right = spark.createDataFrame(entries, "domain string, action string, listed_at timestamp")
    for bound in (url_filter.BROADCAST_INTERVALS, 0):
        monkeypatch.setattr(url_filter, "BROADCAST_INTERVALS", bound)
        got = url_filter.with_list_action(left, right).collect()
        assert {r.page_id: r.action for r in got} == {i: expected(u, t) for i, u, t in captures}
        assert len(got) == len(captures)
    assert url_filter.with_list_action(left, right.where("false")).where("action is not null").count() == 0
    assert url_filter.with_list_action(left.where("false"), right).count() == 0


def test_features_equal_word_beginnings():
    texts = ["", "Idiot, an idiotic é", "x" * 20, "\x00", "no-one"]
    codes, rows = toxicity.features(texts)
    got = {(int(r), int(c).to_bytes(8, "little").rstrip(b"\0").decode(errors="ignore")) for c, r in zip(codes, rows)}
    assert got == {(1, "idiot"), (1, "idio"), (1, "an"), (1, "idiotic"), (1, "idioti"), (1, "é"),
                   (2, "x" * 4), (2, "x" * 5), (2, "x" * 6), (2, "x" * 8), (4, "no"), (4, "one")}


def test_toxic_documents_stand_out(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    scored = toxicity.document_toxicity(spark, data).join(spark.read.parquet(f"{data}/labels.parquet").drop("quality")
                                                          .withColumnRenamed("toxic", "label"), "doc_id")
    held = scored.where("crc32(cast(doc_id as string)) % 5 = 0 and label is not null").select("toxic", "label").toPandas()
    assert held.toxic[held.label == 1].mean() > 0.85
    assert held.toxic[held.label == 0].mean() < 0.01


def test_odd_rows_of_the_chain(spark):
    rows = [(i, "you zorp" if i % 3 == 0 else "fine day", int(i % 3 == 0), None) for i in range(60)] + [(60, None, 1, 1), (61, "", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rude int, toxic int")
    chain = toxicity.fit_chain(docs, ["toxic", "rude"])
    got = toxicity.with_toxicity(docs, chain).collect()
    assert all(len(r.toxicity) == 2 and np.isfinite(r.toxicity).all() for r in got)
    assert all((r.toxicity[1] > 0.5) == bool(r.rude) for r in got if r.doc_id < 60)
    empty = toxicity.fit_chain(docs.where("false"), ["toxic"])
    assert toxicity.with_toxicity(docs, empty).first().toxicity[0] < 0.1
