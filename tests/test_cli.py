"""The command-line runner resolves jobs inside the package only and runs
them against a data folder."""

from __future__ import annotations

import os

import pytest

from encore.__main__ import main, resolve_job


def test_rejects_names_outside_the_jobs():
    with pytest.raises(SystemExit):
        resolve_job("os.system")
    with pytest.raises(SystemExit):
        resolve_job("plans.rank.no_such_job")


def test_runs_a_job_and_writes_parquet(spark, small, scratch, capsys):
    main(["plans.rank.artist_rating_stats", small])
    assert "rows" in capsys.readouterr().out
    out = os.path.join(scratch, "cli-out")
    main(["plans.rank.min_support_artists", small, "--out", out])
    assert spark.read.parquet(out).columns == ["artist_id", "n_ratings", "avg_rating"]
