"""Shared-folder rules and the command-line runner."""

from __future__ import annotations

from meadow import __main__ as cli
from meadow.session import input_folder, job_folder, shared_folder


def test_shared_folder_comes_from_the_session(spark):
    folder = shared_folder(spark)
    assert folder == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    assert job_folder(spark, "x").startswith(f"{folder}/meadow/x/")
    assert job_folder(spark, "x") != job_folder(spark, "x")
    assert input_folder(spark, "x", "/data/a") == input_folder(spark, "x", "/data/a")
    assert input_folder(spark, "x", "/data/a") != input_folder(spark, "x", "/data/b")


def test_cli_lists_and_runs_jobs(spark, tiny_dir, tmp_path, capsys):
    jobs = cli.available_jobs()
    assert {"pagerank_ten_rounds", "word_length_average", "streaming_word_counts", "csv_tree_classifier"} <= set(jobs)
    assert "written" not in jobs and "split_usable" not in jobs
    cli.main(["--list"])
    assert "word_length_average:" in capsys.readouterr().out
    cli.main(["sepal_length_mean", tiny_dir, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
