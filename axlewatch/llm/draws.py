"""Deterministic pseudorandom row ordering that can be processed in range buckets."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from axlewatch.functions.clock import floor_div

_DRAW_BITS = 62


def draw(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed non-negative integer."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _DRAW_BITS)


def draw_bucket_index(draw_col: Column, n_rows: int) -> Column:
    """Return a draw's range bucket index, giving about sqrt(``n_rows``) buckets of about sqrt(``n_rows``) rows."""
    return floor_div(draw_col, 2**_DRAW_BITS // (math.isqrt(n_rows) + 1))
