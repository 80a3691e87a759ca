"""Build a Spark session tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each streaming query runs in a cloned session. These settings let the clones share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode the data is small, and allocating large memory pages would dominate task time.
LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "2m",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session on the cluster set by ``spark-submit``, or in local mode if ``local_cores`` is given."""
    conf = dict(COMMON_SETTINGS)
    if local_cores is not None:
        local_conf = {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
        conf |= LOCAL_SETTINGS | local_conf
    return (
        SparkSession.builder.appName("axlewatch")
        .config(map={**conf, **(settings or {})})
        .getOrCreate()
    )
