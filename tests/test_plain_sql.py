"""Every job with a reference SQL query returns exactly the same result as that query."""

from staylake.catalog import jobs, build_reference_sql, sql_files
from tests.support import assert_same_rows, parametrize_job_runs, run_sql


@parametrize_job_runs(*sorted(jobs().keys() & sql_files().keys()))
def test_job_output_matches_reference_sql(run):
    expected = run_sql(run.data_dir, build_reference_sql(run.job))
    assert run.result.column_names == expected.column_names
    assert_same_rows(run.rows, expected.to_pylist())
