"""Load the vehicle and driver dimensions from CSV files, handling schema drift and malformed values without data loss.

Columns are matched by name. New columns are added to the table, and values that do not fit the schema are saved in
``ops.rescued_values``. Every stored record has an ``ORIGIN_COLUMN``, by which the latest record for a key sorts last.
"""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from axlewatch.fleet.dimensions import Dimension
from axlewatch.operators.csv_records import (
    header_names,
    infer_column_types,
    read_by_header,
)
from axlewatch.operators.dedup import last_per_key
from axlewatch.plans.rule_log import checked
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.storage.tables import SchemaEvolvingTable

ORIGIN_COLUMN = "_origin"
# Beyond this limit, values in new columns are rescued, so a malformed file cannot make the table unusable.
MAX_COLUMNS = 1000

_ORIGIN_TYPE = (
    "struct<load: string, landed_at: timestamp, file_name: string, line: bigint>"
)


def _origin(batch_label: str, file_name: Column, position_column: str) -> Column:
    return (
        F.struct(F.lit(batch_label), "landed_at", file_name, position_column)
        .cast(_ORIGIN_TYPE)
        .alias(ORIGIN_COLUMN)
    )


def _ensure_dimension_table(
    warehouse: FleetWarehouse, dimension: Dimension
) -> SchemaEvolvingTable:
    table = warehouse.dimension(dimension)
    table.create(
        StructType.fromDDL(
            ", ".join(
                map(" ".join, {**dimension.types, ORIGIN_COLUMN: _ORIGIN_TYPE}.items())
            )
        )
    )
    return table


def _infer_new_columns(
    files: DataFrame, known_columns: Collection[str]
) -> dict[str, str]:
    """Map each new column in the headers of ``files`` to the narrowest type that fits its values.

    Column names are case-insensitive, so only the first of any names that differ only by case is added.
    """
    files_with_new_columns = files.filter(
        F.size(F.array_except(header_names(), F.lit(["", *known_columns]))) > 0
    )
    if files_with_new_columns.isEmpty():
        return {}
    inferred = infer_column_types(files_with_new_columns).filter(
        ~F.col("column_name").isin(*known_columns)
    )
    most_populated = inferred.orderBy(F.desc("value_count"), "column_name").limit(
        MAX_COLUMNS - len(known_columns)
    )
    seen_names = {name.upper().lower() for name in known_columns}
    types = {}
    for column in most_populated.collect():
        if (normalized_name := column.column_name.upper().lower()) not in seen_names:
            seen_names.add(normalized_name)
            types[column.column_name] = column.inferred_type
    return types


def start_dimension_load(
    warehouse: FleetWarehouse,
    dimension: Dimension,
    uploads: DataFrame,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append new files from a stream of ``uploads``, e.g. from a ``LandingArea``. Column types never change."""
    table = _ensure_dimension_table(warehouse, dimension)

    def load_batch(files: DataFrame, batch_label: str) -> None:
        table.add_columns(_infer_new_columns(files, table.read().columns))
        parsed = read_by_header(
            files,
            dict(table.read().drop(ORIGIN_COLUMN).dtypes),
            "file_name",
            "landed_at",
        )
        rescued_metrics = Observation()
        records = parsed.observe(
            rescued_metrics, F.count_if(F.size("rescued_values") > 0).alias("records")
        ).select("line.*", _origin(batch_label, F.col("file_name"), "record_no"))
        with checked(
            warehouse, table, records, dimension.expectations(), batch_label
        ) as valid:
            table.append(valid, batch_label)
        if rescued_metrics.get["records"]:
            source_columns = (
                F.lit(table.name).alias("table_name"),
                "file_name",
                F.col("line")[dimension.key].alias("id"),
            )
            warehouse.rescued.append(
                parsed.select(*source_columns, F.inline("rescued_values")),
                f"{table.name}-{batch_label}",
            )

    return table.follow(
        uploads.withColumn("csv_text", F.make_valid_utf8("csv_text")), load_batch, every
    )


def append_dimension(
    warehouse: FleetWarehouse,
    dimension: Dimension,
    records: DataFrame,
    batch_label: str,
) -> None:
    """Append already parsed ``records`` to the dimension table as if they were loaded from their files."""
    table = _ensure_dimension_table(warehouse, dimension)
    loaded = dimension.as_loaded(records, _origin(batch_label, F.lit(None), "row_id"))
    with checked(
        warehouse, table, loaded, dimension.expectations(), batch_label
    ) as valid:
        table.append(valid, batch_label)


def read_dimension_records(
    warehouse: FleetWarehouse, dimension: Dimension, latest_only: bool = False
) -> DataFrame:
    """Read the dimension's declared columns for all records, or for the latest record per key if ``latest_only``.

    Records are ordered by load; within a load, files are ordered by landing time and then by name.
    """
    records = (
        warehouse.dimension(dimension).read().select(*dimension.columns, ORIGIN_COLUMN)
    )
    return (
        last_per_key(records, [dimension.key], [ORIGIN_COLUMN])
        if latest_only
        else records
    ).drop(ORIGIN_COLUMN)


def count_stored_and_rescued_values(
    warehouse: FleetWarehouse, dimension: Dimension
) -> DataFrame:
    """Count the non-null stored values and the occurrences of each ``rescued_value`` per file and column."""
    table = warehouse.dimension(dimension)
    types = dict(table.read().drop(ORIGIN_COLUMN).dtypes)
    records = table.read().select(
        F.col(ORIGIN_COLUMN)["file_name"].alias("file_name"),
        F.struct("*").alias("line"),
    )
    non_null_columns = F.array_compact(
        F.array(*[F.when(F.col("line")[name].isNotNull(), name) for name in types])
    )
    stored = records.select("file_name", F.explode(non_null_columns).alias("column"))
    rescued = warehouse.rescued_values().filter(
        (F.col("table_name") == table.name) & F.col("id").isNotNull()
    )
    counts = (
        stored.unionByName(rescued, allowMissingColumns=True)
        .groupBy("file_name", "column", "value")
        .count()
    )
    type_by_name = F.map_from_arrays(F.lit(list(types)), F.lit(list(types.values())))
    return counts.select(
        F.lit(dimension.name).alias("folder"),
        "file_name",
        F.col("column").alias("column_name"),
        type_by_name[F.col("column")].alias("column_type"),
        F.col("value").alias("rescued_value"),
        F.col("count").alias("value_count"),
    )
