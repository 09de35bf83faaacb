"""Check each job that has a reference SQL query against that query on sample, edge-case and empty data."""

import pytest

from perplake.catalog import discover_batch_jobs
from perplake.crosscheck import get_job_sql
from tests.comparison import assert_table_equal, run_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_batch_jobs().items() if get_job_sql(job)
}
JOBS_REQUIRING_CALENDAR = {"competition_leaderboard", "cross_margin_leaderboard"}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, data, name):
    job = JOBS_WITH_SQL[name]
    data_dir = request.getfixturevalue(data)
    expected = run_sql(get_job_sql(job), data_dir)
    assert expected.num_rows > 0
    assert_table_equal(job(spark, data_dir), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_handles_empty_feeds(spark, empty_dir, name):
    job = JOBS_WITH_SQL[name]
    if name in JOBS_REQUIRING_CALENDAR:
        with pytest.raises(ValueError, match="needs two"):
            job(spark, empty_dir)
    else:
        assert_table_equal(job(spark, empty_dir), run_sql(get_job_sql(job), empty_dir))
