"""Tests that every job with a reference SQL query returns the same rows as that query."""

import pytest

from reelkeep.jobs import discover_jobs, get_reference_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    job = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)
