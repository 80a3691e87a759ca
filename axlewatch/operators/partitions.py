"""Repartitioning that scales the partition count with input size.

Adaptive execution sizes a task by its compressed shuffle bytes, and never uses more tasks than the session has
shuffle partitions. A stage that widens its rows, or holds them in several sorts and hash tables at once, needs
many times those bytes in memory.
"""

import math

from pyspark.sql import DataFrame

INPUT_BYTES_PER_TASK = 8 * 2**20
# The size Spark reports for an input without statistics.
_UNKNOWN_SIZE = 2**63 - 1


def _estimate_input_bytes(rows: DataFrame) -> int:
    inputs = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(inputs.apply(index).stats().sizeInBytes()))
        for index in range(inputs.size())
    )


def repartition_by_input_size(
    rows: DataFrame, *keys: str, growth: float = 1
) -> DataFrame:
    """Repartition ``rows`` by ``keys``, with one partition per ``INPUT_BYTES_PER_TASK`` of source files.

    ``growth`` scales the partition count for data that expands after the shuffle or was reduced before it.
    Small inputs and inputs of unknown size are left to adaptive execution.
    """
    input_bytes = _estimate_input_bytes(rows)
    num_partitions = math.ceil(input_bytes * growth / INPUT_BYTES_PER_TASK)
    if num_partitions <= 1 or input_bytes >= _UNKNOWN_SIZE:
        return rows.repartition(*keys)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )
