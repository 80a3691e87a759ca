"""Strict parsing of JSON objects from untrusted text."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
# JSON type by a value's first character, after strings are prefixed with the marker. Anything else is a number.
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
# The sentinel is random so that a payload cannot forge it to close its wrapper early and hide trailing content.
_END_SENTINEL = uuid4().hex[:16]


def parse_with_sentinel(
    text: Column, object_type: str, sentinel_field: str = _STRING_MARKER
) -> Column:
    """Parse ``text`` and a trailing sentinel as an array of ``object_type``, for ``extract_single_object``.

    ``from_json`` ignores anything after the first object. Wrapping the input in an array forces it to
    continue, so trailing garbage and concatenated messages are detected as malformed. The sentinel is
    stored in ``sentinel_field``, which must be a string field of ``object_type``.
    """
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f',{{"{sentinel_field}":"{_END_SENTINEL}"}}]')
    )
    return F.from_json(
        wrapped_json, f"array<{object_type}>", {"allowSingleQuotes": "false"}
    )


def extract_single_object(
    parsed_array: Column, sentinel_field: str = _STRING_MARKER
) -> Column:
    """Return the object from ``parse_with_sentinel``, or null unless the input was exactly one JSON object."""
    return F.when(
        F.get(parsed_array, 1)[sentinel_field] == _END_SENTINEL, F.get(parsed_array, 0)
    )


def nullify_nonstandard_infinities(
    text: Column, numeric_fields: Sequence[str]
) -> Column:
    """Replace ``"+INF"``, ``"-INF"`` and ``"+Infinity"`` in ``numeric_fields`` with null.

    Spark would otherwise parse these strings as numbers.
    """
    infinity_pattern = (
        rf'("(?:{"|".join(numeric_fields)})"\s*:\s*)"(?:[+-]INF|\+Infinity)"'
    )
    may_contain_infinity = text.contains('INF"') | text.contains('+Infinity"')
    return F.when(
        may_contain_infinity, F.regexp_replace(text, infinity_pattern, "$1null")
    ).otherwise(text)


def json_schema_signature(text: Column) -> Column:
    """Return a signature shared only by JSON values with the same field names and types, or null if unknown.

    A randomly named sentinel field follows the value, so trailing garbage changes the signature.
    """
    wrapped_json = F.concat(
        F.lit('{"value":'), text, F.lit(f',"end_{_END_SENTINEL}":0}}')
    )
    return F.schema_of_variant(F.try_parse_json(wrapped_json))


def parse_untyped(text: Column) -> Column:
    """Parse like ``parse_with_sentinel`` but without a schema, for use with ``field_name`` and ``field_type``.

    ``"5"`` and ``5`` are indistinguishable in a string map, so every string is first prefixed with a marker.
    """
    marked_json = F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')
    return parse_with_sentinel(marked_json, "map<string,string>")


def deduplicate_entries(untyped_object: Column) -> Column:
    """Return the ``key`` and ``value`` of each top-level field, keeping the last value for duplicate keys."""
    keys = F.map_keys(untyped_object)
    entries = F.map_entries(untyped_object)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def field_name(key: Column) -> Column:
    """Return the original field name by stripping the marker from a ``parse_untyped`` key."""
    return F.substr(key, F.lit(len(_STRING_MARKER) + 1))


def field_type(value: Column) -> Column:
    """Return the JSON type of a value from ``parse_untyped``."""
    json_type = F.when(value.isNull(), "null")
    for first_character, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(value.startswith(first_character), type_name)
    return json_type.otherwise("number")
