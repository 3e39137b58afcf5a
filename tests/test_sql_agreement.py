"""Every job that has an expected-result query beside its code returns the same rows.

The ``.sql`` files state, in DuckDB SQL over the raw tables, what a job
returns with its default parameters.  Each job runs on Spark over the
smallest table folder and over the odd-rows folder, and both results must
agree row for row (as multisets).
"""

from __future__ import annotations

from pathlib import Path

import pytest

import tendero
from tendero import jobs
from frames import assert_same_rows, duckdb_rows, rows_of

PACKAGE = Path(tendero.__file__).resolve().parent
EXPECTED_SQL = {p.stem: p for p in sorted(PACKAGE.rglob("*.sql"))}


def test_every_expected_query_names_a_job():
    assert EXPECTED_SQL
    assert [n for n in EXPECTED_SQL if not hasattr(jobs, n)] == []


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_query(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, root)
    expected = duckdb_rows(root, EXPECTED_SQL[name].read_text(), df.columns)
    assert_same_rows(rows_of(df), expected)
