"""The command line lists jobs and runs one over a table folder."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(
        os.environ,
        PYTHONPATH=ROOT,
        PYSPARK_SUBMIT_ARGS="--conf spark.ui.enabled=false --conf spark.ui.showConsoleProgress=false pyspark-shell",
    )
    return subprocess.run(
        [sys.executable, "-m", "rowtide", *args], capture_output=True, text=True, env=env, timeout=600
    )


def test_list_names_every_job():
    from rowtide.plans import JOBS

    out = _run("list")
    assert out.returncode == 0
    names = {line.split()[0] for line in out.stdout.splitlines() if line.strip()}
    assert names == set(JOBS)


def test_run_writes_a_result(work):
    target = os.path.join(work, "latest")
    out = _run("run", "latest_version", os.path.join(data_dir(), "sf0.001"), "--out", target)
    assert out.returncode == 0, out.stderr[-2000:]
    assert any(f.endswith(".parquet") for f in os.listdir(target))
