"""Parsing of whole CSV files stored in a ``csv_text`` column, where each file has its own header."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewatch.functions.csv_text import (
    TYPE_PATTERNS,
    first_record,
    split_fields,
    split_records,
    cast_field,
)


def header_names() -> Column:
    """Return the column names from the header of a file's ``csv_text``."""
    return split_fields(first_record(F.col("csv_text")))


def explode_csv_records(files: DataFrame, *columns: str) -> DataFrame:
    """Explode each file's ``csv_text`` into one row per ``record``, with the file's ``columns`` and ``header``.

    ``names`` holds the header's fields. The header is also emitted as a record, with ``record_no`` 0.
    """
    with_records = files.select(
        *columns, split_records(F.col("csv_text")).alias("records")
    )
    with_header = with_records.withColumn("header", F.get("records", 0)).withColumn(
        "names", split_fields(F.col("header"))
    )
    return with_header.select(
        *columns,
        "header",
        "names",
        F.posexplode_outer("records").alias("record_no", "record")
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values across files, per ``folder`` and column name."""
    records = explode_csv_records(files, "folder").withColumn(
        "fields", split_fields(F.col("record"))
    )
    cells = records.select("*", F.posexplode("names").alias("index", "column_name"))
    is_first_occurrence = (
        F.array_position("names", F.col("column_name")) == F.col("index") + 1
    )
    cells = cells.filter((F.col("column_name") != "") & is_first_occurrence).select(
        "folder",
        "column_name",
        "record_no",
        F.when(
            F.col("record_no") > 0, cast_field(F.get("fields", "index"), "string")
        ).alias("value"),
    )
    value_count = F.count("value")
    candidate_types = [
        F.when(F.count(cast_field(F.col("value"), dtype)) == value_count, dtype)
        for dtype in TYPE_PATTERNS
    ]
    return cells.groupBy("folder", "column_name").agg(
        F.coalesce(
            F.when(value_count == 0, "string"), *candidate_types, F.lit("string")
        ).alias("inferred_type"),
        F.count_if(F.col("record_no") == 0).alias("file_count"),
        value_count.alias("value_count"),
    )


def read_by_header(
    files: DataFrame, schema: Mapping[str, str], *columns: str
) -> DataFrame:
    """Parse each record into a ``line`` struct, matching ``schema`` by name and keeping ``columns`` and ``record_no``.

    No data is dropped: values in unknown columns or that fail to cast go into ``rescued_values``, with their
    position and column name. Values beyond the last header field, or under an empty or duplicate name, are
    rescued without a column name.
    """

    def build_field_struct(value: Column, index: Column) -> Column:
        name = F.get("names", index)
        column = F.when(
            (name != "") & (F.array_position("names", name) == index + 1), name
        )
        return F.struct(
            index.alias("position"), column.alias("column"), value.alias("value")
        )

    indexes = {name: F.array_position("names", name).cast("int") - 1 for name in schema}
    records = explode_csv_records(files, *columns).filter(F.col("record_no") > 0)
    with_fields = records.withColumn("fields", split_fields(F.col("record")))
    line = F.struct(
        *[
            cast_field(F.get("fields", indexes[name]), dtype).alias(name)
            for name, dtype in schema.items()
        ]
    )
    # The generator blocks predicate pushdown, which could otherwise make Spark split each record twice.
    parsed = with_fields.select(
        *columns, "record_no", "names", "fields", F.explode(F.array(line)).alias("line")
    )
    parsed_indexes = F.array(
        *[
            F.when(F.col("line")[name].isNotNull(), index).otherwise(-1)
            for name, index in indexes.items()
        ]
    )
    unparsed_fields = F.filter(
        F.transform("fields", build_field_struct),
        lambda field: (field["value"] != "")
        & ~F.array_contains("used", field["position"]),
    )
    all_parsed = F.size(F.array_remove("fields", "")) == F.size(
        F.array_remove("used", -1)
    )
    rescued = F.when(all_parsed, F.array()).otherwise(unparsed_fields)
    return parsed.withColumn("used", parsed_indexes).select(
        *columns, "record_no", "line", rescued.alias("rescued_values")
    )
