"""Shard assignment using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards take turns
claiming their next free slot. This balances slots as evenly as possible, and adding or removing a shard moves
few rows between the other shards. Assigning a row takes one hash and one lookup.
"""

import heapq
import math
from collections.abc import Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.llm.corpus import read_table
from axlewatch.llm.rows import unwrap, wrap
from axlewatch.storage.scratch import create_scratch_folder

NUM_SHARDS = 64
TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**21

ShardSpec = int | Mapping[int, float]


def build_lookup_table(shards: ShardSpec, size: int = TABLE_SIZE) -> list[int]:
    """Build the lookup table that maps each of ``size`` slots to a shard.

    ``shards`` is either a count of equally weighted shards or a mapping of shard ids to weights, with slots
    allocated proportionally. Keep ``size`` fixed when adding or removing shards, and at least 100 times their count.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )
    if not max(2, len(weights)) <= size <= MAX_TABLE_SIZE or any(
        size % d == 0 for d in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime from the number of shards to {MAX_TABLE_SIZE}"
        )

    # The size is prime, so probing with any stride visits every slot.
    next_slot = {
        shard: xxhash.xxh64_intdigest(str(shard).encode(), 1) % size
        for shard in weights
    }
    stride = {
        shard: xxhash.xxh64_intdigest(str(shard).encode(), 2) % (size - 1) + 1
        for shard in weights
    }
    turn_heap = sorted((1 / weight, shard, 1) for shard, weight in weights.items())
    table: list[int | None] = [None] * size
    for _ in range(size):
        _, shard, turn = turn_heap[0]
        while table[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + stride[shard]) % size
        table[next_slot[shard]] = shard
        heapq.heapreplace(turn_heap, ((turn + 1) / weights[shard], shard, turn + 1))
    return table


def assign_shards(
    df: DataFrame,
    shards: ShardSpec = NUM_SHARDS,
    key: str = "doc_id",
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the ``slot`` that each row's ``key`` hashes to and that slot's ``shard``, without a shuffle.

    Rows with equal keys share a shard, as do rows with null keys. No rows are dropped. Existing ``slot`` and
    ``shard`` columns are replaced. The broadcast lookup table has at most ``MAX_TABLE_SIZE`` rows.
    """
    columns = {
        "slot": pa.array(range(size), pa.int32()),
        "shard": pa.array(build_lookup_table(shards, size), pa.int32()),
    }
    lookup_table = df.sparkSession.createDataFrame(pa.table(columns))
    with_slots = wrap(df, slot=F.pmod(F.xxhash64(key), F.lit(size)).cast("int"))
    return unwrap(with_slots.join(F.broadcast(lookup_table), "slot"), "slot", "shard")


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write the result of ``assign_shards`` to the new directory ``path``, partitioned by shard, and read it back.

    A large shard is split across multiple tasks and files.
    """
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 64 balanced shards and return their assignments, as read from the output files."""
    scratch_dir = create_scratch_folder(spark, "shards")
    scratch_dir.remove_at_exit()
    written = write_shards(
        assign_shards(read_table(spark, data_dir, "documents")),
        str(scratch_dir / "documents"),
    )
    return written.select(
        "doc_id",
        "slot",
        "shard",
        F.octet_length("text").cast("long").alias("text_bytes"),
    )
