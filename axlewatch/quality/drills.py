"""Test ingestion by replaying stored readings as messages, with or without fault injection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.fleet.readings import (
    ARCHIVE_ORDER,
    READING_COLUMNS,
    clean,
    decode_messages,
    encode_readings,
    parse_messages,
    with_serialized_timestamp,
)
from axlewatch.fleet.rules import DEFAULT_BOUNDS, Bounds
from axlewatch.sources.messages import MessageFolder, MessageLog
from axlewatch.sources.recording import Recording
from axlewatch.storage.scratch import create_scratch_folder, materialize

FAULT_RATIO = 0.05
FAULT_SEED = 42
NO_FAULT = "none"

_HASH_BUCKETS = 10**12


def get_fault_definitions() -> dict[str, tuple[str, Column]]:
    """Map each known device fault to the column it corrupts and the replacement value."""
    return {
        "null_device": ("device_id", F.lit(None)),
        "negative_speed": ("speed", -F.abs("speed") - 1),
        "sensor_max": ("engine_temp", F.lit(999.0)),
        "bad_ts": ("ts", F.lit("not-a-timestamp")),
        "null_temp": ("engine_temp", F.lit(None)),
    }


def with_faults(
    readings: DataFrame, ratio: float = FAULT_RATIO, seed: int = FAULT_SEED
) -> DataFrame:
    """Inject a fault from ``get_fault_definitions`` into a fraction ``ratio`` of batch or streaming readings.

    The ``fault`` column names the fault, and ``ts`` becomes a string so that it can be made unparseable.
    Sampling hashes the seed and ``reading_id``, so task retries and reruns corrupt the same readings.
    """
    if not 0 <= ratio <= 1:
        raise ValueError(f"ratio must be between 0 and 1, not {ratio}")
    faults = get_fault_definitions()
    is_sampled = F.pmod(
        F.xxhash64(F.lit(seed), F.lit("hit"), "reading_id"), F.lit(_HASH_BUCKETS)
    ) < round(ratio * _HASH_BUCKETS)
    fault_index = F.pmod(
        F.xxhash64(F.lit(seed), F.lit("kind"), "reading_id"), F.lit(len(faults))
    ).cast("int")
    labeled = with_serialized_timestamp(readings).withColumn(
        "fault", F.when(is_sampled, F.get(F.lit(list(faults)), fault_index))
    )
    overrides: dict[str, Column] = {}
    for name, (column, value) in faults.items():
        overrides[column] = F.when(F.col("fault") == name, value).otherwise(
            overrides.get(column, F.col(column))
        )
    return labeled.withColumns(overrides)


def count_faults(corrupted: DataFrame) -> DataFrame:
    """Summarize ``with_faults`` output in one row: total readings, corrupted readings and the fault ratio."""
    total, faulty = F.count("*"), F.count("fault")
    return corrupted.agg(
        total.alias("sent"),
        faulty.alias("dirty"),
        (faulty / F.greatest(total, F.lit(1))).alias("ratio"),
    )


def trace_faults(corrupted: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Serialize, parse and validate ``corrupted`` readings, and count the outcomes for each fault type."""
    sent = corrupted.select(
        "reading_id",
        *READING_COLUMNS,
        F.coalesce("fault", F.lit(NO_FAULT)).alias("fault"),
    )
    received = materialize(parse_messages(encode_readings(sent)).drop("payload"))
    received_counts = received.groupBy("fault").agg(
        F.count("*").alias("sent"), F.count(bounds.reject_reason()).alias("quarantined")
    )
    clean_counts = (
        clean(received, ARCHIVE_ORDER, bounds)
        .groupBy("fault")
        .agg(F.count("*").alias("kept"))
    )
    fault_types = corrupted.sparkSession.range(1).select(
        F.explode(F.lit([NO_FAULT, *get_fault_definitions()])).alias("fault")
    )
    counts = (
        fault_types.join(received_counts, "fault", "left")
        .join(clean_counts, "fault", "left")
        .fillna(0)
    )
    lost_count = F.col("sent") - F.col("kept") - F.col("quarantined")
    return counts.select(
        "fault", "sent", "kept", "quarantined", lost_count.alias("lost")
    )


def publish(readings: DataFrame, destination: MessageLog) -> None:
    """Publish each reading, valid or not, as one message in the ingestion wire format."""
    destination.publish(encode_readings(readings.select(*READING_COLUMNS)))


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a message folder, then read back each message with its decoded fields."""
    folder = MessageFolder(str(create_scratch_folder(spark, "messages")))
    publish(Recording(spark, data_dir).archive(), folder)
    return decode_messages(folder.read(spark)).select(
        F.col("payload").cast("string"), *READING_COLUMNS
    )


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archived readings and inject faults into about 5% of them."""
    readings = (
        Recording(spark, data_dir).archive().select("reading_id", *READING_COLUMNS)
    )
    return with_faults(readings.dropDuplicates(["reading_id", "device_id"]))


def fault_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many readings ``inject_faults`` emits and how many it corrupts."""
    return count_faults(inject_faults(spark, data_dir))


def fault_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the quality rules: inject faults into clean readings and report which are kept, quarantined or lost."""
    return trace_faults(with_faults(Recording(spark, data_dir).clean_archive()))
