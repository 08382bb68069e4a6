"""Streaming sources of raw vehicle messages, as ``(event_id, vin, ts, received_at, payload)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.functions.times import to_utc_ntz
from zonecover.operators.strict_json import Member, read_members
from zonecover.sources.tables import SCHEMAS
from zonecover.storage.folder import Location

# An event id packs the Kafka partition into the high bits and the offset into this many low bits.
# Ids within a partition are therefore consecutive, which keeps id sets compact.
_OFFSET_BITS = 48
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int = 50_000_000,
) -> DataFrame:
    """Stream a topic from its earliest offsets. Requires the Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    )
    records = reader.load(
        subscribe=topic,
        startingOffsets="earliest",
        maxOffsetsPerTrigger=max_offsets_per_trigger,
    )
    return ingest_telemetry(records)


def read_message_files(
    spark: SparkSession, folder: Location, max_bytes_per_trigger: int = 64 << 30
) -> DataFrame:
    """Stream messages from Parquet files as they arrive in a folder."""
    reader = spark.readStream.schema(SCHEMAS["telemetry_messages"])
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(
        str(folder)
    )


def ingest_telemetry(
    records: DataFrame, vin_path: str = "vin", ts_path: str = "ts"
) -> DataFrame:
    """Convert one topic's Kafka records to messages, keeping the full value as the payload.

    The VIN comes from the payload, falling back to the record key. The timestamp must be ISO 8601
    with a time zone.
    """
    envelope = {"vin": Member(vin_path, "string"), "ts": Member(ts_path, "string")}
    event_time = F.when(
        F.col("ts").rlike(_ISO_TIMESTAMP_PATTERN), F.col("ts").try_cast("timestamp_ltz")
    )
    with_payload = records.withColumn(
        "payload", F.make_valid_utf8(F.col("value").cast("string"))
    )
    partition_base_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS)
    return read_members(with_payload, "payload", envelope).select(
        (partition_base_id + F.col("offset")).alias("event_id"),
        F.coalesce("vin", F.make_valid_utf8(F.col("key").cast("string"))).alias("vin"),
        to_utc_ntz(event_time).alias("ts"),
        to_utc_ntz(F.col("timestamp")).alias("received_at"),
        "payload",
    )
