"""Vehicle and driver dimensions, and the joins that enrich readings with them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewatch.operators.dedup import last_per_key
from axlewatch.operators.expectations import Expectation
from axlewatch.operators.joins import enrich

UPLOAD_ORDER = ("landed_at", "row_id")


@dataclass(frozen=True)
class Dimension:
    """A dimension table uploaded as CSV files to the landing directory ``name``."""

    name: str
    key: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        """All columns, in file order."""
        return list(self.types)

    @property
    def attributes(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.types if name != self.key]

    def expectations(self) -> list[Expectation]:
        """Return the dimension's only expectation, which drops rows with a null key."""
        return [Expectation(f"has_{self.key}", F.col(self.key).isNotNull(), "drop")]

    def as_loaded(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Select the dimension columns, with empty strings as null to match a CSV load, plus ``extra_cols``."""
        string_cols = [
            name for name, type_name in self.types.items() if type_name == "string"
        ]
        return df.select(*self.columns, *extra_cols).replace("", None, string_cols)

    def current(self, df: DataFrame) -> DataFrame:
        """Return the most recently uploaded row for each non-null key."""
        return last_per_key(
            df.filter(F.col(self.key).isNotNull()), [self.key], UPLOAD_ORDER
        )


# Dimension schemas, with columns in CSV file order.
VEHICLES = Dimension(
    "vehicles",
    "device_id",
    {
        "device_id": "string",
        "make": "string",
        "model": "string",
        "vehicle_class": "string",
        "year": "int",
        "depot": "string",
        "driver_id": "string",
        "max_safe_temp": "int",
    },
)
DRIVERS = Dimension(
    "drivers",
    "driver_id",
    {
        "driver_id": "string",
        "name": "string",
        "license_category": "string",
        "hired_date": "date",
    },
)
DIMENSIONS = (VEHICLES, DRIVERS)


def current_vehicles(vehicles: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per ``device_id`` with the given ``attributes`` from its latest record."""
    return VEHICLES.current(
        vehicles.select("device_id", *attributes, *UPLOAD_ORDER)
    ).drop(*UPLOAD_ORDER)


def with_vehicle_attributes(
    readings: DataFrame, vehicles: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Enrich readings with current vehicle ``attributes``. An inner join drops unmatched devices."""
    return enrich(
        readings, current_vehicles(vehicles, *attributes), ["device_id"], "ts", how
    )


def is_overheating() -> Column:
    """Return whether the engine temperature exceeds the vehicle's limit, or null if the limit is missing."""
    return F.col("engine_temp") > F.col("max_safe_temp")
