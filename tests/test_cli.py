"""The command line runs a job and writes its result."""

import os

from carelake import jobs


def test_cli_writes_a_job_result(spark, sf_small, scratch):
    out = os.path.join(scratch, "by_state")
    jobs.main(["providers_by_state", sf_small, "--output", out])
    written = spark.read.parquet(out)
    assert written.count() == jobs.providers_by_state_job(spark, sf_small).count()


def test_cli_lists_jobs(capsys):
    jobs.main(["list"])
    out = capsys.readouterr().out
    assert "providers_by_state" in out and "publish_marts" in out
