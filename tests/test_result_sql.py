"""Every job with result SQL returns exactly the rows the SQL states.

Run on the smallest scale and on the deliberately dirty copy of the tables
(NULLs, repeated rows, repeated keys, gaps in consumer batches).
"""

from __future__ import annotations

import os

import pytest

from rowtide.plans import JOBS, jobs_with_sql, result_sql
from tests.conftest import data_dir, duck_for, rows_of

DATASETS = ("sf0.001", "odd")


def _folder(name: str) -> str:
    base = data_dir()
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(base.rstrip("/")), name)
    return path


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", jobs_with_sql())
def test_job_matches_result_sql(spark, dataset, name):
    folder = _folder(dataset)
    if not os.path.isdir(folder):
        pytest.skip(f"no {dataset} tables")
    got = rows_of(JOBS[name](spark, folder).collect())
    want = rows_of(duck_for(folder).execute(result_sql(name)).fetchall())
    assert got == want


def test_every_job_is_registered_once():
    assert len(JOBS) == len(set(JOBS))
    assert set(jobs_with_sql()) <= set(JOBS)
