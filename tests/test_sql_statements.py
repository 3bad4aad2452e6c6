"""Tests that every job with a reference SQL statement matches that statement's result."""

import pytest

from graphweft.jobs.catalog import discover_jobs, get_job_sql
from tests.support.compare import assert_matches_sql
from tests.support.parallel import side_by_side

SQL_JOBS = [job for job in discover_jobs().values() if get_job_sql(job)]
REPORT_JOBS = [
    job
    for job in SQL_JOBS
    if job.__name__.endswith(("_report", "_from_files", "_export"))
]


def make_sql_check(network):
    return lambda session, job: assert_matches_sql(
        job(session, network.dir), job, network
    )


@pytest.fixture(scope="module")
def untidy_checks(request, spark, untidy, large_table_settings):
    with side_by_side(
        request, spark, make_sql_check(untidy), large_table_settings
    ) as checks:
        yield checks


@pytest.fixture(scope="module")
def small_checks(request, spark, small):
    with side_by_side(request, spark, make_sql_check(small)) as checks:
        yield checks


@pytest.mark.parametrize("job", SQL_JOBS)
def test_job_matches_sql_on_dirty_data_with_salted_joins(untidy_checks, job):
    untidy_checks[job].result()


@pytest.mark.parametrize("job", REPORT_JOBS)
def test_report_matches_sql_on_small_network(small_checks, job):
    small_checks[job].result()
