"""The command-line runner lists jobs and runs one."""

from petrolens.__main__ import jobs, main


def test_runs_a_job_into_a_folder(spark, sf_small, scratch):
    out = f"{scratch}/growth"
    assert main(["energy_consumption_growth", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
