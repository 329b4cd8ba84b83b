"""Test that every job with an equivalent SQL file matches the result of running that SQL in DuckDB."""

import pytest

from pointframe.jobs.registry import discover_jobs, load_equivalent_sql
from tests.support.archives import assert_same_rows

JOBS = {name: job for name, job in discover_jobs().items() if load_equivalent_sql(job)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_equivalent_sql(spark, archive, name):
    expected_columns, expected_rows = archive.query(load_equivalent_sql(JOBS[name]))
    result_df = JOBS[name](spark, archive.dir)
    assert result_df.columns == expected_columns
    assert expected_rows
    assert_same_rows(result_df, expected_rows)
