"""Boolean expression helpers for SQL's three-valued logic."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Return true if all conditions are true, false if any is false, and null otherwise."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return condition.eqNullSafe(True)


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first failed check, or null if none fails. A null result is not a failure."""
    return F.coalesce(*[F.when(~condition, name) for name, condition in checks.items()])
