"""The command line runs a job and writes its tables where asked."""

import pytest

from velocam.__main__ import main
from velocam.session import scratch_path


def test_cli_runs_batch_jobs(spark, sf0001, capsys):
    out = scratch_path(spark, "test-cli")
    assert main(["load-cameras", "--tables", sf0001, "--out", f"{out}/cams"]) == 0
    assert main(["detect", "--tables", sf0001, "--out", f"{out}/detect"]) == 0
    printed = capsys.readouterr().out
    assert "load-cameras: 48 rows" in printed and "detect: " in printed
    assert spark.read.parquet(f"{out}/cams/cameras").count() == 48
    assert spark.read.parquet(f"{out}/detect/daily").count() > 0


def test_cli_stream_needs_a_source(spark, sf0001):
    with pytest.raises(SystemExit):
        main(["stream", "--tables", sf0001, "--out", scratch_path(spark, "test-cli-stream")])
