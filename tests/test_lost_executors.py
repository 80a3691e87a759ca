"""Tests that results, especially counts, stay correct when shuffle outputs are lost and stages are retried."""

import pytest

from axlewatch.jobs import all_jobs
from axlewatch.plans.vehicle_history import CurrentVehicles
from axlewatch.sources.recording import Recording
from tests.support import (
    assert_meets_spec,
    assert_rows,
    losing_executors,
    query_duckdb,
    to_sorted_tuples,
)


@pytest.fixture(autouse=True)
def unreliable_cluster(spark):
    with losing_executors(spark):
        yield


@pytest.mark.parametrize("name", ["late_data_report", "watermark_tuning"])
def test_job_matches_sql_spec_after_executor_loss(spark, sample_dir, name):
    assert_meets_spec(spark, all_jobs()[name], sample_dir)


def test_rule_totals_count_each_row_once(spark, warehouse, sample_dir):
    CurrentVehicles(warehouse).apply(Recording(spark, sample_dir).vehicles())
    expected = query_duckdb(
        sample_dir, "SELECT count(device_id), count(*) - count(device_id) FROM vehicles"
    )
    assert_rows(
        warehouse.rule_totals().select("passed", "failed"), to_sorted_tuples(expected)
    )
