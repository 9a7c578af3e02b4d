"""The command-line runner."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from contrail.__main__ import find_job
from contrail.plans import flight_reports


def test_jobs_are_found_by_name():
    assert find_job("monthly_punctuality") is flight_reports.monthly_punctuality
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_runs_a_job_and_saves_it(small_dir, scratch):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = os.path.join(scratch, "counts")
    subprocess.run([sys.executable, "-m", "contrail", "count_by_month", small_dir, "--show", "0",
                    "--master", "local[2]", "--save", out], cwd=repo, check=True, timeout=600,
                   capture_output=True)
    import pyarrow.parquet as pq
    table = pq.read_table(out)
    assert table.column_names == ["month", "flights"] and table.num_rows == 12
