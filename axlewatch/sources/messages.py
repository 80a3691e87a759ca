"""Message transports: a Kafka topic, or a directory of Parquet files for running without a broker."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.storage.files import Location, ManagedFolder
from axlewatch.storage.streams import UNLIMITED_FILE_AGE_OPTIONS

MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_partition int, broker_ts timestamp, payload binary"
)

_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"
# Maps Spark's Kafka source columns to their MESSAGE_SCHEMA names.
_KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "timestamp": "broker_ts",
    "value": "payload",
}
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROW_NUMBER_MASK = 2**33 - 1


def _quote_jaas_value(value: str) -> str:
    escapes = str.maketrans({"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"})
    return f'"{value.translate(escapes)}"'


@dataclass(frozen=True)
class Topic:
    """A topic on a Kafka-compatible broker, accessed over TLS with SASL/PLAIN authentication.

    Requires Spark's ``spark-sql-kafka-0-10`` package. The password is excluded from ``repr``, and Spark
    redacts the JAAS config in plans and event logs because its value contains the word "password".
    ``min_partitions`` increases read parallelism for topics with few partitions; ``max_per_batch`` limits
    the number of messages per micro-batch.
    """

    servers: str
    name: str
    username: str
    password: str = field(repr=False)
    request_timeout_ms: int = 60_000
    session_timeout_ms: int = 30_000
    min_partitions: int | None = None
    max_per_batch: int | None = None

    @classmethod
    def from_environment(cls, env: Mapping[str, str]) -> "Topic | None":
        """Build a topic from ``AXLEWATCH_BROKER_SERVERS``, ``_TOPIC``, ``_USERNAME`` and ``_PASSWORD``.

        Return ``None`` if ``AXLEWATCH_BROKER_SERVERS`` is unset. A secret store can populate these variables,
        which keeps credentials out of command lines and the Spark configuration.
        """
        if "AXLEWATCH_BROKER_SERVERS" not in env:
            return None
        return cls(
            *[
                env[f"AXLEWATCH_BROKER_{suffix}"]
                for suffix in ("SERVERS", "TOPIC", "USERNAME", "PASSWORD")
            ]
        )

    def client_options(self) -> dict[str, str]:
        """Return the connection and authentication options for Spark's Kafka source and sink."""
        credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
        client_config = {
            "bootstrap.servers": self.servers,
            "security.protocol": "SASL_SSL",
            "sasl.mechanism": "PLAIN",
            "sasl.jaas.config": f"{_LOGIN_MODULE} required {credentials};",
            "request.timeout.ms": str(self.request_timeout_ms),
        }
        return {f"kafka.{key}": value for key, value in client_config.items()}

    def read_options(self) -> dict[str, str]:
        """Return source options that start new queries at the earliest offset and tolerate expired offsets."""
        options = {
            "subscribe": self.name,
            "kafka.session.timeout.ms": self.session_timeout_ms,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": self.min_partitions,
            "maxOffsetsPerTrigger": self.max_per_batch,
        }
        return self.client_options() | {
            key: str(value) for key, value in options.items() if value is not None
        }

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the earliest offset, with the columns of ``MESSAGE_SCHEMA``."""
        kafka_df = spark.readStream.load(format="kafka", **self.read_options())
        return kafka_df.select(*_KAFKA_COLUMNS).withColumnsRenamed(_KAFKA_COLUMNS)

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish each ``payload`` without a key to avoid partition skew from high-volume devices."""
        values_df = payloads_df.select(F.col("payload").alias("value"))
        values_df.write.save(
            format="kafka", mode="append", topic=self.name, **self.client_options()
        )


@dataclass(frozen=True)
class MessageFolder:
    """A directory of Parquet files with ``MESSAGE_SCHEMA``, read recursively."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the directory as a batch."""
        Location(spark, self.path).make_folder()
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all existing and new messages, with the columns of ``MESSAGE_SCHEMA``."""
        Location(spark, self.path).make_folder()
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def deliver(self, messages_df: DataFrame) -> None:
        """Atomically append messages that already have a broker partition and offset."""
        target_dir = Location(messages_df.sparkSession, self.path)
        staging_dir = ManagedFolder(target_dir, "_delivery")
        messages_df.write.mode("append").parquet(str(staging_dir))
        staging_dir.move_to(target_dir / staging_dir.name.removeprefix("_"))

    def publish(self, payloads_df: DataFrame) -> None:
        """Append one message per ``payload``, using its Spark partition ID and an offset above the current maximum."""
        max_offset = (
            self.read(payloads_df.sparkSession).agg(F.max("msg_offset")).first()[0]
        )
        row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
        self.deliver(
            payloads_df.select(
                (row_number + (0 if max_offset is None else max_offset + 1)).alias(
                    "msg_offset"
                ),
                F.spark_partition_id().alias("msg_partition"),
                F.date_trunc("millisecond", F.current_timestamp()).alias("broker_ts"),
                F.col("payload").cast("binary"),
            )
        )


MessageLog = Topic | MessageFolder
