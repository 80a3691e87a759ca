"""Helpers for wrapping rows in a struct, mapping partitions in Python, and Bloom filtering before a join."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 256
_MAX_BLOOM_FILTER_WORDS = 2**20


def wrap(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``extra_columns`` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )


def unwrap(wrapped: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, which replace wrapped columns of the same name."""
    names = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return wrapped.select(
        *[F.col("row")[name].alias(name) for name in names], *result_columns
    )


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``function`` as tuples. Input and output are serialized as Arrow batches."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from zip(
                    *[
                        column.to_pylist()
                        for column in batch.slice(start, _ROWS_PER_BATCH).columns
                    ]
                )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(function(iter_tuples(batches)))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*chunk), fields)
                ],
                fields,
            )

    return df.mapInArrow(map_partition, schema)


class BloomFilterSplit(NamedTuple):
    """Rows whose key ``may_match`` a key in the Bloom filter, and the ``others``, whose key definitely does not."""

    may_match: DataFrame
    others: DataFrame


def split_by_bloom_filter(df: DataFrame, keys: DataFrame) -> BloomFilterSplit:
    """Split ``df`` by a Bloom filter of ``keys``, a single join key column, so that a join shuffles fewer wide rows.

    The broadcast filter has at most ``_MAX_BLOOM_FILTER_WORDS`` longs. It saturates at tens of millions of keys,
    at which point every row may match.
    """
    (key,) = keys.columns
    word_index = F.pmod(F.xxhash64(key), F.lit(_MAX_BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(key), F.lit(64))
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return BloomFilterSplit(
        *[
            probed.where(condition).drop("_word", "_bits")
            for condition in (is_set, ~is_set)
        ]
    )
