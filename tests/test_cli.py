"""The command-line runner lists the jobs and runs one into a folder."""

from __future__ import annotations

import glob

from cardiolens.__main__ import available, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "kpi_summary" in out and "ingest_raw_feed" in out
    assert len(available()) >= 60


def test_runs_a_job_to_csv(spark, small_dir, tmp_path):
    out = tmp_path / "kpi"
    assert main(["run", "kpi_summary", small_dir, str(out), "--format", "csv"]) == 0
    lines = open(glob.glob(f"{out}/*.csv")[0]).read().splitlines()
    assert lines[0] == "total_patients,disease_prevalence,avg_age,high_risk_patients"
    assert len(lines) == 2
