from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from axlewatch.storage.scratch import materialize, scratch_scope, shared_folder
from axlewatch.storage.streams import default_stream_settings, session_settings
from axlewatch.storage.tables import (
    BatchAppendTable,
    DatePartitionedTable,
    SnapshotTable,
    Warehouse,
)
from tests.support import STATE_ON_HEAP, assert_rows, make_df

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (10, 11, 12))


def _build_failing_df(spark):
    """Return a DataFrame that raises an error when its last partition is evaluated."""
    return spark.range(9, numPartitions=3).filter(
        (F.col("id") < 8) | F.raise_error(F.lit("broke off")).isNull()
    )


def _with_empty_catalog(warehouse):
    return Warehouse(
        warehouse.spark, warehouse.root, f"{warehouse.schema_prefix}again_"
    )


def test_labelled_batch_append_is_idempotent_and_atomic(spark, warehouse):
    table = BatchAppendTable(warehouse, "silver.numbers", "It's a test.", "silver")
    assert table.append(spark.range(2), "first") == 2
    assert table.append(spark.range(5), "first") == 0
    with pytest.raises(Exception, match="broke off"):
        table.append(_build_failing_df(spark), "second")
    assert table.append(spark.range(1), "second") == 1
    assert_rows(table.read_labelled(), [(0, "first"), (1, "first"), (0, "second")])
    assert spark.catalog.getTable(table.catalog_name).description == "It's a test."
    assert table.stored_property("quality") == "silver"


def test_each_append_is_visible_to_sql_queries(spark, warehouse):
    table = BatchAppendTable(warehouse, "silver.numbers", "Numbers.")
    for expected_count, label in enumerate("abc", start=1):
        table.append(spark.range(1), label)
        assert_rows(
            spark.sql(f"SELECT count(*) FROM {table.catalog_name}"), [(expected_count,)]
        )


def test_failed_replace_preserves_previous_snapshot(spark, warehouse):
    table = SnapshotTable(warehouse, "gold.numbers", "Numbers.", "gold")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="broke off"):
        table.replace(_build_failing_df(spark))
    reopened = SnapshotTable(
        _with_empty_catalog(warehouse), "gold.numbers", "Numbers.", "gold"
    )
    assert_rows(reopened.read(), [(0,), (1,)])
    reopened.merge(spark.range(1, 3), lambda df: df.distinct())
    assert_rows(table.read(), [(0,), (1,), (2,)])
    assert table.stored_property("quality") == "gold"


def test_cleanup_deletes_only_snapshots_from_current_run(spark, warehouse):
    previous_run_table = SnapshotTable(warehouse, "gold.numbers", "Numbers.")
    previous_run_table.replace(spark.range(1))
    first_version = previous_run_table.version()
    table = SnapshotTable(_with_empty_catalog(warehouse), "gold.numbers", "Numbers.")
    for num_rows in range(5):
        table.replace(spark.range(num_rows))
    retained_versions = sorted(
        folder.name
        for folder in (
            Path(urlparse(warehouse.root).path) / "gold" / "numbers"
        ).iterdir()
    )
    assert len(retained_versions) == 4 and retained_versions[0] == first_version


def test_replace_dates_overwrites_only_specified_partitions(spark, warehouse):
    table = DatePartitionedTable(warehouse, "gold.days", "Days.")
    table.append(
        make_df(
            spark, [(1, MONDAY), (2, TUESDAY), (3, WEDNESDAY)], "value int, date date"
        )
    )
    monday_files = {path for path in table.read().inputFiles() if str(MONDAY) in path}
    reopened = DatePartitionedTable(
        _with_empty_catalog(warehouse), "gold.days", "Days."
    )
    reopened.replace_dates(
        make_df(spark, [(TUESDAY, 20)], "date date, value int"), [TUESDAY, WEDNESDAY]
    )
    assert_rows(reopened.read(), [(1, MONDAY), (20, TUESDAY)])
    assert monday_files and monday_files <= set(reopened.read().inputFiles())


def test_table_name_conflict_across_warehouses_raises(spark, warehouse, tmp_path):
    SnapshotTable(warehouse, "gold.numbers", "Numbers.").replace(spark.range(1))
    with pytest.raises(ValueError, match="names another table"):
        SnapshotTable(
            Warehouse(spark, tmp_path, warehouse.schema_prefix), "gold.numbers", ""
        ).replace(spark.range(2))


def test_materialized_files_stay_in_checkpoint_dir_until_scope_exit(spark):
    with scratch_scope():
        files = [
            Path(urlparse(uri).path) for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert not any(file.exists() for file in files)


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_session_settings_are_restored_on_exit(spark):
    original_conf = spark.conf.getAll
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "99",
            "spark.sql.files.maxRecordsPerFile": "5",
        },
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "99"
    assert spark.conf.getAll == original_conf


def test_session_conf_overrides_default_stream_settings(spark, tmp_path):
    (provider_key,) = STATE_ON_HEAP
    assert "RocksDB" in Warehouse(spark, tmp_path).stream_settings[provider_key]
    with session_settings(spark, STATE_ON_HEAP):
        assert (
            Warehouse(spark, tmp_path).stream_settings[provider_key]
            == STATE_ON_HEAP[provider_key]
        )
    assert not any(
        "checkpointFileManager" in key
        for key in default_stream_settings(spark, "hdfs://cluster/tables")
    )
