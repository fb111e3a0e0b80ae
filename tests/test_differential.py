"""Every job that has SQL stating its expected result, run on the smallest tables next
to DuckDB."""

from __future__ import annotations

import pytest

from compare import diff, duck, rows_of
from wikirank.plans import jobs
from wikirank.plans.sql import expected_result_sql

SQL = expected_result_sql()


@pytest.fixture(scope="module")
def tables(data_dir):
    root = f"{data_dir}/sf0.001"
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_expected_result_sql(spark, tables, name):
    root, con = tables
    got = rows_of(getattr(jobs, name)(spark, root))
    want = con.execute(SQL[name]).fetchall()
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
