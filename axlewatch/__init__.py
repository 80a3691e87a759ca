"""Vehicle telemetry on Apache Spark: ingestion, data quality checks, live tables, analytics and models."""

__version__ = "0.2.0"
