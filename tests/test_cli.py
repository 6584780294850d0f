"""The command-line runner lists the jobs and stores a job's result."""

import os
import tempfile

from candlelake import cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "bronze_to_silver_batch" in listed and "final_candles" in listed
    assert all(not name.startswith("_") for name in listed)


def test_runs_a_job_into_a_table(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "skew")
    assert cli.main(["symbol_message_skew", odd, out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["symbol", "messages", "share", "rank"] and stored.count() > 0
