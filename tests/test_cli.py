"""The command-line runner writes a job's result where it is told."""

from __future__ import annotations

import tempfile

from cohortlake.__main__ import main


def test_runs_a_job_and_writes_parquet(spark, sf_small):
    out = tempfile.mkdtemp(prefix="cli-") + "/conflicts"
    assert main(["campaign_status_conflicts", sf_small, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["campaign_id", "n_rows", "n_statuses", "n_names"]
    assert written.count() > 0
