"""Expressions for parsing CSV stored in a string column.

Spark's CSV reader assumes that all files in a directory share a column order. Hand-edited files may not,
so these expressions split them into records and fields and leave header mapping to the caller.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"

# The regex a value must match for each type, ordered from narrowest type to widest.
TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
}


def split_records(text: Column) -> Column:
    """Split CSV text into non-empty records without line endings, preserving quoted line breaks."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1), "")


def first_record(text: Column) -> Column:
    """Return the first non-empty record without parsing the rest, or an empty string if there is none."""
    return F.regexp_extract(text, rf"\A(?:\r?\n)*+{_RECORD_PATTERN}", 1)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""

    def unquote(field: Column) -> Column:
        content = F.substr(field, F.lit(2), F.length(field) - 2)
        is_quoted = field.startswith('"') & field.rlike(rf"^{_QUOTED_PATTERN}\z")
        return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def cast_field(field: Column, type_name: str) -> Column:
    """Cast ``field`` to ``type_name``, returning null if it is empty or invalid for that type."""
    if type_name not in TYPE_PATTERNS:
        return F.when(field != "", field.try_cast(type_name))
    return F.when(
        field.rlike(rf"^{TYPE_PATTERNS[type_name]}\z"), field.try_cast(type_name)
    )
