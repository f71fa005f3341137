"""The command-line runner lists jobs and writes a job's result."""

import os
import tempfile

from quarry.__main__ import jobs, main
from tests.conftest import data_root


def test_cli_runs_a_job(spark):
    assert "songs_between_home_visits" in jobs()
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["top_artists", os.path.join(data_root(), "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() <= 10
    assert main(["no_such_job", "x", "y"]) == 2
