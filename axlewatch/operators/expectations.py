"""Named data quality rules that report pass/fail counts and either drop or warn about failing rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewatch.functions.logic import all_of


@dataclass(frozen=True)
class Expectation:
    """A data quality rule. A row passes if ``condition`` is true, and fails if it is false or null."""

    name: str
    condition: Column
    action: Literal["drop", "warn"]


def enforce_expectations(
    df: DataFrame, expectations: Sequence[Expectation]
) -> DataFrame:
    """Return the rows that pass every expectation whose action is ``drop``."""
    return df.filter(
        all_of(rule.condition for rule in expectations if rule.action == "drop")
    )


def verdicts(expectations: Sequence[Expectation]) -> Column:
    """Aggregate to an array with the ``rule``, ``action``, and ``passed`` and ``failed`` counts of each expectation."""

    def build_result(rule: Expectation) -> Column:
        passed_count = F.count_if(rule.condition)
        return F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.action).alias("action"),
            passed_count.alias("passed"),
            (F.count("*") - passed_count).alias("failed"),
        )

    return F.array(*map(build_result, expectations))


def count_expectation_results(
    df: DataFrame, expectations: Sequence[Expectation]
) -> DataFrame:
    """Return one row of pass/fail counts per expectation, computed in a single pass over ``df``."""
    return df.agg(verdicts(expectations).alias("verdicts")).select(F.inline("verdicts"))
