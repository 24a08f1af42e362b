"""Compare jobs with their reference SQL and check that no date default is hardcoded."""

import inspect

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql, bind_test_dates, settings
from tillwise.jobs import discover_jobs, load_reference_sql

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "data_dir" in inspect.signature(job).parameters
}
JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_reference_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql(spark, small_dir, name):
    assert_matches_sql(
        JOBS[name], bind_test_dates(JOBS[name])(spark, small_dir), small_dir
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcasts_in_non_utc_session(
    spark, awkward_dir, name
):
    with settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "Asia/Kathmandu"}
    ):
        rows = assert_matches_sql(
            JOBS[name], bind_test_dates(JOBS[name])(spark, awkward_dir), awkward_dir
        )
    assert rows


def test_job_date_parameters_default_to_none():
    signatures = map(inspect.signature, discover_jobs().values())
    parameters = [
        param for signature in signatures for param in signature.parameters.values()
    ]
    assert {
        param.default for param in parameters if "date" in str(param.annotation)
    } == {None}
