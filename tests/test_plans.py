"""Physical plans: filters reach the Parquet scans and scans read only the
columns a job uses."""

from __future__ import annotations

from encore.plans import catalog, feedback


def scans(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.split("\n") if "FileScan parquet" in line]


def test_click_filter_reaches_the_scan(spark, small):
    (scan,) = scans(feedback.feedback_to_rating(spark, small))
    assert "action#" in scan and "IN (like,dislike)" in scan.split("DataFilters:")[1]
    read = scan.split("ReadSchema: ")[1]
    assert "event_ts" not in read


def test_market_filter_and_pruning_on_track_tables(spark, small):
    lines = scans(catalog.resolve_track(spark, small))
    top = [s for s in lines if "top_tracks" in s][0]
    assert "EqualTo(country,US)" in top
    assert "track_name" not in top.split("ReadSchema: ")[1]
    albums = [s for s in lines if "album_tracks" in s][0]
    assert "duration_ms" not in albums.split("ReadSchema: ")[1]


def test_hashing_reads_two_columns(spark, small):
    (scan,) = scans(catalog.pseudonymize_accounts(spark, small))
    assert scan.split("ReadSchema: ")[1].startswith("struct<account_id:bigint,email:string>")
