"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import os

from farebox.__main__ import available_jobs, main
from tests.conftest import data_root


def test_every_job_is_listed_with_a_description(capsys):
    jobs = available_jobs()
    assert {"trips_report", "stage_trips", "check_suite", "ingest_trips", "zone_flow_rank"} <= set(jobs)
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs)
    assert all(len(line.split(None, 1)) == 2 for line in listed)


def test_runs_a_job_into_parquet(spark, tmp_path):
    out = str(tmp_path / "out")
    assert main(["keep_latest", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
