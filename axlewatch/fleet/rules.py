"""Data quality rules shared by validation, quarantine and metrics."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from axlewatch.functions.clock import is_within_interval
from axlewatch.functions.geo import is_located
from axlewatch.functions.logic import all_of, first_failed_check
from axlewatch.operators.expectations import Expectation

TOP_SPEED_KMH = 220
MAX_CLOCK_SKEW = timedelta(minutes=5)


@dataclass(frozen=True)
class Bounds:
    """Inclusive valid ranges for a reading's speed (km/h) and engine temperature (degrees Celsius).

    With ``validate_first``, a message must pass ``strict_checks`` before deduplication. Invalid rows then
    cannot suppress valid duplicates, far-future timestamps cannot advance the watermark, and every invalid
    message is quarantined.
    """

    speed: tuple[float, float] = (0, TOP_SPEED_KMH)
    engine_temp: tuple[float, float] = (40, 200)
    validate_first: bool = False

    def checks(self) -> dict[str, Column]:
        """Return the validation checks in order of precedence, keyed by reject reason."""
        return {
            "null_device_id": F.col("device_id").isNotNull(),
            "bad_timestamp": F.col("ts").isNotNull(),
            "speed_out_of_range": F.col("speed").between(*self.speed),
            "temp_out_of_range": F.col("engine_temp").between(*self.engine_temp),
        }

    def strict_checks(self) -> dict[str, Column]:
        """Return ``checks`` plus checks for missing measurements and future timestamps.

        These prevent null validation results and protect the watermark from excessive clock skew.
        """
        return {
            **self.checks(),
            "missing_measurement": has_measurements(),
            "future_timestamp": is_within_interval("broker_ts", "ts", MAX_CLOCK_SKEW),
        }

    def is_valid(self) -> Column:
        """Return whether all checks pass, or null if a measurement is missing and no check fails."""
        return all_of(self.checks().values())

    def admits(self) -> Column:
        """Return whether a message is eligible for deduplication and can therefore advance the watermark."""
        return all_of(self.strict_checks().values() if self.validate_first else ())

    def reject_reason(self) -> Column:
        """Return the first failed check's name. Without ``validate_first``, a missing measurement alone yields null."""
        return first_failed_check(
            self.strict_checks() if self.validate_first else self.checks()
        )

    def expectations(self) -> list[Expectation]:
        """Return the expectations for deduplicated readings, which are already valid with ``validate_first``."""
        drop_expectations = (
            []
            if self.validate_first
            else [Expectation("valid_record", self.is_valid(), "drop")]
        )
        return [
            *drop_expectations,
            Expectation("plausible_location", is_located(), "warn"),
        ]

    def __str__(self) -> str:
        ranges = [
            f"{name} in {[float(bound) for bound in getattr(self, name)]}"
            for name in ("speed", "engine_temp")
        ]
        return ", ".join(
            [
                *ranges,
                "validating first" if self.validate_first else "deduplicating first",
            ]
        )


DEFAULT_BOUNDS = Bounds()


def has_measurements() -> Column:
    """Return whether both range-checked measurements, ``speed`` and ``engine_temp``, are non-null."""
    return F.col("speed").isNotNull() & F.col("engine_temp").isNotNull()


def has_fuel_level(column: str = "fuel_pct") -> Column:
    """Return whether the fuel level is between 0 and 100. This is not required for a reading to be valid."""
    return F.col(column).between(0, 100)
