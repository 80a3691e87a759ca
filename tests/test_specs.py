"""Compare each job's output with its SQL spec, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from axlewatch.jobs import all_jobs
from axlewatch.specs import spec_path
from tests.support import assert_meets_spec

JOBS_WITH_SPECS = {
    name: job for name, job in all_jobs().items() if spec_path(job).exists()
}
UNSPECIFIED_COLUMNS = {
    "bronze_telemetry_raw": ["ingested_at"],
    "silver_telemetry": ["ingested_at"],
    "silver_quarantine": ["ingested_at"],
    "compact_readings_by_date": ["file_count"],
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a job barely uses one core on small data."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    inputs = [
        (case["name"], request.getfixturevalue(case["data_dir"])) for case in cases
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (name, data_dir): pool.submit(
                assert_meets_spec,
                spark,
                JOBS_WITH_SPECS[name],
                data_dir,
                UNSPECIFIED_COLUMNS.get(name, ()),
            )
            for name, data_dir in inputs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_sql_spec(comparisons, name, data_dir):
    comparisons[name, data_dir].result()
