"""Check the physical plan properties that determine whether a job scales to 1000x the data."""

import re
from itertools import takewhile

import pytest

from axlewatch.jobs import all_jobs
from axlewatch.storage.streams import session_settings

JOBS = all_jobs()
LOOKBACK_JOBS = [
    "driver_scorecard",
    "fuel_level_jumps",
    "position_jumps",
    "resample_to_minutes",
    "vehicle_daily_usage",
]
SEQUENCE_JOBS = [
    *LOOKBACK_JOBS,
    "trip_summaries",
    "overheat_episodes",
    "idle_periods",
    "rolling_temp_stats",
]
PARSING_JOBS = [
    "expectation_metrics",
    "message_outcomes",
    "approx_chatty_devices",
    "payload_field_drift",
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            JOBS[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def _extract_subtrees(plan, operator):
    """Yield the text of each plan subtree rooted at ``operator``."""
    nodes = [
        (len(line) - len(line.lstrip(" :+-")), line.lstrip(" :+-"))
        for line in plan.splitlines()
    ]
    for index, (depth, text) in enumerate(nodes):
        if text.startswith(operator):
            descendants = takewhile(
                lambda node, depth=depth: node[0] > depth, nodes[index + 1 :]
            )
            yield "\n".join([text, *[line for _, line in descendants]])


@pytest.mark.parametrize("name", SEQUENCE_JOBS)
def test_readings_are_partitioned_by_slice_before_windows_even_after_shuffle_join(
    spark, plan_of, name
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(name)
    windows = list(_extract_subtrees(plan, "Window ["))
    assert windows
    for window in windows:
        _, upstream_stage, *_ = window.split("Exchange hashpartitioning(")
        is_partitioned_by_slice = upstream_stage.startswith(("_slice", "_block"))
        assert is_partitioned_by_slice or re.search(
            r"Aggregate\(keys?=\[_slice", upstream_stage
        )
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


@pytest.mark.parametrize("name", LOOKBACK_JOBS)
def test_lookback_jobs_shuffle_by_slice_only_once(spark, sample_dir, capsys, name):
    result_df = JOBS[name](spark, sample_dir)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"- Exchange hashpartitioning\(_slice", final_plan)) == 1


@pytest.mark.parametrize("name", PARSING_JOBS)
def test_payload_is_parsed_once(plan_of, name):
    assert len(re.findall(r"from_json\(|parseJson\(", plan_of(name))) == 1


@pytest.mark.parametrize(
    "name", ["top_overheating_vehicles", "sample_readings_per_device"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    ("name", "unused"),
    [
        ("offset_gaps", "payload"),
        ("rolling_temp_stats", "latitude"),
        ("trip_summaries", "fuel_pct"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unused):
    assert unused not in plan_of(name)


def test_time_filter_is_pushed_down_through_deduplication(plan_of):
    assert re.search(
        r"PushedFilters: \[[^\]]*LessThan\(ts,", plan_of("silent_vehicles")
    )
