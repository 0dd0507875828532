"""The command line lists every job and runs one into a new folder."""

from __future__ import annotations

from panelwash.__main__ import jobs, main

from conftest import source_dir


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert "clean_sales" in listed and "ranked_infection_rate" in listed
    assert len(jobs()) >= 80


def test_run_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "ranked")
    assert main(["run", "ranked_infection_rate", source_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_job_is_refused():
    assert main(["run", "no_such_job", "x", "y"]) == 2
