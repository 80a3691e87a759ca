"""Tests for loading hand-edited CSV files, using Python's CSV reader as the reference."""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import groupby

from axlewatch.fleet.dimensions import DIMENSIONS, VEHICLES
from axlewatch.plans.csv_files import (
    CsvDimensionLoader,
    csv_incremental_load,
    csv_inferred_types,
    refresh_with_new_columns,
)
from axlewatch.sources.recording import SCHEMAS
from axlewatch.storage.streams import await_queries
from tests.support import assert_rows, at, make_df, query_duckdb, records


def _parse_csv(text):
    # Mask lone carriage returns, which Python's reader would treat as line terminators.
    masked_text = re.sub("\r(?!\n)", "\N{SYMBOL FOR CARRIAGE RETURN}", text)
    rows = [row for row in csv.reader(io.StringIO(masked_text, newline="")) if row]
    header, *body = [
        [field.replace("\N{SYMBOL FOR CARRIAGE RETURN}", "\r") for field in row]
        for row in rows
    ] or [[]]
    return header, body


def _is_integer(text, bits):
    return bool(re.fullmatch(r"[+-]?[0-9]+", text)) and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)


def _is_date(text):
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


TYPE_CHECKS = {
    "int": lambda text: _is_integer(text, 32),
    "bigint": lambda text: _is_integer(text, 64),
    "double": lambda text: re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text),
    "date": _is_date,
    "boolean": lambda text: text.lower() in ("true", "false"),
}


def _infer_type(values):
    return next(
        (
            name
            for name, type_check in TYPE_CHECKS.items()
            if values and all(map(type_check, values))
        ),
        "string",
    )


def test_inferred_types(spark, data_dir):
    file_counts, values = Counter(), defaultdict(list)
    for upload in records(query_duckdb(data_dir, "FROM landing_files")):
        header, body = _parse_csv(upload.csv_text)
        for name in set(header) - {""}:
            index = header.index(name)
            file_counts[upload.folder, name] += 1
            values[upload.folder, name] += [
                row[index] for row in body if index < len(row) and row[index]
            ]

    expected = [
        (*column, _infer_type(values[column]), count, len(values[column]))
        for column, count in file_counts.items()
    ]
    assert_rows(csv_inferred_types(spark, data_dir), expected)


def test_incremental_load(spark, data_dir):
    first_uploads_sql = """FROM landing_files WHERE folder = 'vehicles'
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at, file_id) = 1"""
    expected = []
    for upload in records(query_duckdb(data_dir, first_uploads_sql)):
        header, body = _parse_csv(upload.csv_text)
        columns_by_index = {
            header.index(name): name for name in VEHICLES.columns if name in header
        }
        for row in body:
            record = dict.fromkeys(VEHICLES.columns)
            has_rescued_values = False
            for index, text in enumerate(row):
                data_type = VEHICLES.types.get(columns_by_index.get(index))
                if text and data_type == "string":
                    record[columns_by_index[index]] = text
                elif data_type == "int" and _is_integer(text, 32):
                    record[columns_by_index[index]] = int(text)
                elif text:
                    has_rescued_values = True
            if record["device_id"]:
                expected.append(
                    (upload.file_name, *record.values(), has_rescued_values)
                )
    assert_rows(csv_incremental_load(spark, data_dir), expected)


def test_skips_already_loaded_file_name_after_restart(spark, warehouse, tmp_path):
    runs = [
        [(1, "vehicles", "a.csv", at(0), "year,device_id,colour\nold,x,red,extra")],
        [
            (2, "vehicles", "a.csv", at(1), "device_id\ny"),
            (3, "vehicles", "b.csv", at(1), 'device_id\nz\n"unclosed'),
        ],
    ]
    for uploads in runs:
        make_df(spark, uploads, SCHEMAS["landing_files"]).write.mode("append").parquet(
            str(tmp_path)
        )
        loader = CsvDimensionLoader(warehouse, VEHICLES)
        await_queries(
            loader.start_loading(
                spark.readStream.schema(SCHEMAS["landing_files"]).parquet(str(tmp_path))
            )
        )
    assert_rows(
        loader.table.read().select("file_name", "device_id", "rescued_values"),
        [
            (
                "a.csv",
                "x",
                ((0, "year", "old"), (2, "colour", "red"), (3, None, "extra")),
            ),
            ("b.csv", "z", ()),
            ("b.csv", '"unclosed', ()),
        ],
    )


def test_daily_loads_store_or_rescue_every_value(spark, data_dir):
    first_uploads_sql = """FROM landing_files
        QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY landed_at, file_id) = 1 ORDER BY landed_at"""
    uploads = records(query_duckdb(data_dir, first_uploads_sql))
    expected = Counter()
    for dimension in DIMENSIONS:
        types = dict(dimension.types)
        dimension_uploads = [
            upload for upload in uploads if upload.folder == dimension.name
        ]
        for _, daily_uploads in groupby(
            dimension_uploads, key=lambda upload: upload.landed_at.date()
        ):
            fields, values = [], defaultdict(list)
            for upload in daily_uploads:
                header, body = _parse_csv(upload.csv_text)
                columns_by_index = {header.index(name): name for name in header if name}
                for index, name in columns_by_index.items():
                    values[name] += [
                        row[index] for row in body if index < len(row) and row[index]
                    ]
                for row in body:
                    non_empty_fields = [
                        (upload.file_name, columns_by_index.get(index), text)
                        for index, text in enumerate(row)
                        if text
                    ]
                    fields += (
                        non_empty_fields
                        if any(name == dimension.key for _, name, _ in non_empty_fields)
                        else []
                    )
            types = {
                name: _infer_type(column_values)
                for name, column_values in values.items()
            } | types
            for file_name, name, text in fields:
                is_stored = name is not None and TYPE_CHECKS.get(types[name], bool)(
                    text
                )
                expected[
                    dimension.name,
                    file_name,
                    name,
                    types.get(name),
                    None if is_stored else text,
                ] += 1
    assert_rows(
        refresh_with_new_columns(spark, data_dir),
        [(*key, count) for key, count in expected.items()],
    )
