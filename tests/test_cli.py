"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import pytest

from cartwheel.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "rfm_scores" in listed and "model_set" not in listed and listed == job_names()


def test_runs_a_job_with_parameters(spark, sf0001, tmp_path):
    out = str(tmp_path / "trend")
    assert main(["revenue_trend", sf0001, out, "--param", "grain=week", "--param", "periods=4"]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["period", "revenue", "moving_avg"] and written.count() > 0


def test_unknown_job_is_refused(sf0001, tmp_path):
    with pytest.raises(SystemExit):
        main(["no_such_job", sf0001, str(tmp_path / "x")])
