"""Quality reports on the broker log: offset gaps, out-of-order messages and excessive traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.fleet.readings import BROKER_ORDER, RESEND_DELAY, has_key
from axlewatch.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    period_start,
    utc_date,
)
from axlewatch.operators.joins import enrich
from axlewatch.operators.sequences import (
    Series,
    with_global_order,
    with_previous,
    with_running_totals,
)
from axlewatch.operators.totals import max_of
from axlewatch.sources.recording import Recording
from axlewatch.storage.scratch import materialize

CANDIDATE_DELAY_MINUTES = (1, 5, 10, 15, 60, 1440)
HEAVY_HITTER_SHARE = 0.01

_OFFSETS_PER_BLOCK = 2**14
# A frequent-items sketch of this size has a count error below 0.04% of the day's messages.
_MAX_TRACKED_DEVICES = 10_000


def offset_block() -> Column:
    """Return the index of a message's block of consecutive offsets within its partition."""
    return floor_div(F.col("msg_offset"), _OFFSETS_PER_BLOCK)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between the messages of each partition. Offsets must be unique per partition.

    Contiguous blocks collapse to one range before any shuffle. Only blocks with gaps are checked row by row.
    """
    offsets = messages.select(*BROKER_ORDER, offset_block().alias("block"))
    blocks = materialize(
        offsets.groupBy("msg_partition", "block").agg(
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
            F.min_by("broker_ts", "msg_offset").alias("first_ts"),
            F.max_by("broker_ts", "msg_offset").alias("last_ts"),
            (F.max("msg_offset") - F.min("msg_offset") >= F.count("*")).alias(
                "has_hole"
            ),
        )
    )
    contiguous = blocks.filter("NOT has_hole").drop("block", "has_hole")
    gapped_blocks = blocks.filter("has_hole").select("msg_partition", "block")
    gapped_rows = enrich(offsets, gapped_blocks, gapped_blocks.columns, "msg_offset")
    ranges = contiguous.union(
        gapped_rows.select(
            "msg_partition", "msg_offset", "msg_offset", "broker_ts", "broker_ts"
        )
    )
    offset_series = Series(
        ["msg_partition"], F.col("first"), floor_div(F.col("first"), _OFFSETS_PER_BLOCK)
    )
    prev_end = F.col("previous.last")
    next_start = F.col("first")
    return (
        with_previous(ranges, offset_series, ["last", "last_ts"])
        .filter(next_start - prev_end > 1)
        .select(
            "msg_partition",
            (prev_end + 1).alias("first_missing"),
            (next_start - 1).alias("last_missing"),
            (next_start - prev_end - 1).alias("missing"),
            F.col("previous.last_ts").alias("before_ts"),
            F.col("first_ts").alias("after_ts"),
        )
    )


def count_late_readings(
    readings: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """For each delay, count the clean ``readings`` at least that far behind the maximum event time seen so far.

    This is an upper bound on what a watermark with that delay drops, reached if it advances after every message.
    """
    arrivals, arrival_order = with_global_order(
        readings.select("ts", *BROKER_ORDER), BROKER_ORDER
    )
    with_max_ts = with_running_totals(
        arrivals, arrival_order, {"newest": max_of("ts")}, include_current=False
    )

    def summarize_lateness(minutes: int) -> Column:
        late_count = F.count_if(
            micros_between("ts", "newest") >= to_micros(minutes * MINUTE)
        )
        return F.struct(
            F.lit(minutes).alias("delay_minutes"),
            F.count("*").alias("readings"),
            late_count.alias("late"),
            (late_count / F.greatest(F.count("*"), F.lit(1))).alias("late_share"),
        )

    return with_max_ts.agg(
        F.array(*map(summarize_lateness, delay_minutes)).alias("delays")
    ).select(F.inline("delays"))


def find_heavy_hitter_devices(
    parsed: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find devices that sent at least ``min_share`` of a broker date's messages, plus some just below it.

    Each task shuffles one fixed-size sketch per date, regardless of device cardinality.
    """
    cutoff = 0.75 * min_share
    by_date = parsed.filter(F.col("device_id").isNotNull()).groupBy(
        utc_date("broker_ts").alias("date")
    )
    top_devices = by_date.agg(
        F.count("*").alias("day_messages"),
        F.expr(
            f"approx_top_k(device_id, {int(2 / min_share)}, {_MAX_TRACKED_DEVICES})"
        ).alias("devices"),
    )
    candidates = top_devices.select(
        "date", F.inline("devices").alias("device_id", "messages"), "day_messages"
    )
    return candidates.filter(F.col("messages") >= cutoff * F.col("day_messages"))


def measure_load(messages: DataFrame) -> DataFrame:
    """Compute message and byte totals, per-second peaks and the maximum payload size per hour and partition."""
    payload_size = F.coalesce(F.octet_length("payload"), F.lit(0))
    per_second = messages.groupBy(
        period_start("broker_ts", SECOND).alias("second"), "msg_partition"
    ).agg(
        F.count("*").alias("messages"),
        F.sum(payload_size).alias("bytes"),
        F.max(payload_size).alias("largest"),
    )
    return per_second.groupBy(
        period_start("second", HOUR).alias("hour_start"), "msg_partition"
    ).agg(
        F.sum("messages").alias("messages"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("messages").alias("peak_messages_per_second"),
        F.max("bytes").alias("peak_bytes_per_second"),
        F.max("largest").alias("largest_payload_bytes"),
    )


def find_fast_clocks(parsed: DataFrame) -> DataFrame:
    """Find devices with any message, valid or not, whose event time is ahead of its broker timestamp.

    A message whose clock skew is at least the watermark delay is ``disruptive``: it causes the cleaning stream
    to drop other devices' on-time readings as late.
    """
    skew_micros = micros_between("broker_ts", "ts")
    skew_seen_at = F.when(skew_micros > 0, F.col("broker_ts"))
    device_stats = (
        parsed.filter(has_key())
        .groupBy("device_id")
        .agg(
            F.count("*").alias("messages"),
            F.count(skew_seen_at).alias("ahead"),
            F.count_if(skew_micros >= to_micros(RESEND_DELAY)).alias("disruptive"),
            (F.max(skew_micros) / to_micros(SECOND)).alias("max_lead_seconds"),
            F.min(skew_seen_at).alias("first_seen"),
            F.max(skew_seen_at).alias("last_seen"),
        )
    )
    return device_stats.filter(F.col("ahead") > 0)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message loss, which is otherwise silent because ingestion does not fail on expired offsets."""
    return find_offset_gaps(Recording(spark, data_dir).table("telemetry_messages"))


def watermark_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many clean readings each candidate watermark delay would drop in the worst case."""
    return count_late_readings(Recording(spark, data_dir).clean_messages())


def approx_chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's heavy-hitter devices by approximate message count."""
    return find_heavy_hitter_devices(Recording(spark, data_dir).parsed_messages())


def broker_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly and peak throughput per partition, for sizing broker capacity and partition count."""
    return measure_load(Recording(spark, data_dir).table("telemetry_messages"))


def device_clock_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report devices whose clocks run ahead and so advance the watermark past other devices' readings."""
    return find_fast_clocks(Recording(spark, data_dir).parsed_messages())
