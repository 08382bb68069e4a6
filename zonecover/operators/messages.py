"""Validate, deduplicate and parse raw vehicle messages in batch or streaming DataFrames.

A message is ``(event_id, vin, ts, received_at, payload)``. ``ts`` is the vehicle's event time and
``received_at`` is the broker's arrival time. Rows with the same ``event_id`` are identical
deliveries of one message.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecover.functions.signals import SIGNAL_TYPES
from zonecover.operators.plain_json import PlainJsonParser
from zonecover.operators.strict_json import Member, read_members

VIN_PATTERN = r"\A[A-Z0-9]{17}\z"

# JSON path of each signal within the payload.
SIGNAL_PATHS = {name: name for name in SIGNAL_TYPES} | {
    "lat": "gps.lat",
    "lon": "gps.lon",
}

_ARRIVAL_COLUMN = "_arrival"


def rejection_reason() -> Column:
    """Return the reason a message cannot be keyed by vehicle and day, or null if it can."""
    vin = F.col("vin")
    return (
        F.when(vin.isNull() | (vin == ""), "no_vin")
        .when(~vin.rlike(VIN_PATTERN), "bad_vin")
        .when(F.col("ts").isNull(), "no_ts")
    )


def filter_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep deliveries with a non-null ``ts`` and a well-formed VIN, including duplicates."""
    return deliveries.filter(F.col("ts").isNotNull() & F.col("vin").rlike(VIN_PATTERN))


def distinct_messages(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return one row per valid message, with ``event_id`` and the given columns."""
    if not deliveries.isStreaming:
        return (
            filter_valid_deliveries(deliveries).select("event_id", *columns).distinct()
        )
    dedup_key = [
        name for name in ("event_id", _ARRIVAL_COLUMN) if name in deliveries.columns
    ]
    return (
        filter_valid_deliveries(deliveries)
        .select(*dedup_key, *columns)
        .dropDuplicates(dedup_key)
        .drop(_ARRIVAL_COLUMN)
    )


def deduplicate_by_content(deliveries: DataFrame) -> DataFrame:
    """Deduplicate valid deliveries by ``vin``, ``ts`` and ``payload``, ignoring event ids.

    Streaming state stores a digest because payloads can be arbitrarily long. State is retained
    indefinitely unless ``with_redelivery_watermark`` was applied, in which case a duplicate
    arriving after the watermark delay may be emitted again.
    """
    content_cols = ["vin", "ts", "payload"]
    dedup_key = ["vin", "ts", "digest"]
    hashed = filter_valid_deliveries(deliveries).withColumn(
        "digest", F.unhex(F.sha2("payload", 256))
    )
    if deliveries.isStreaming and has_redelivery_watermark(deliveries):
        return hashed.dropDuplicatesWithinWatermark(dedup_key).select(*content_cols)
    return (
        hashed.select(*content_cols, "digest")
        .dropDuplicates(dedup_key)
        .select(*content_cols)
    )


def with_redelivery_watermark(deliveries: DataFrame, delay: timedelta) -> DataFrame:
    """Add a watermark so deduplication can evict messages received more than ``delay`` ago.

    This bounds streaming state. The watermark uses broker arrival time, so it is unaffected by
    backlogs and vehicle clock skew. The source must never be out of order by ``delay`` or more,
    or late rows are dropped.
    """
    arrival_time = F.concat(F.col("received_at").cast("string"), F.lit("Z")).cast(
        "timestamp_ltz"
    )
    delay_threshold = f"{delay.total_seconds()} seconds"
    return deliveries.withColumn(_ARRIVAL_COLUMN, arrival_time).withWatermark(
        _ARRIVAL_COLUMN, delay_threshold
    )


def has_redelivery_watermark(deliveries: DataFrame) -> bool:
    return _ARRIVAL_COLUMN in deliveries.columns


def with_signals(messages: DataFrame, *, in_bulk: bool = False) -> DataFrame:
    """Add ``payload_ok`` and one typed column per signal. Values are not validated or corrected.

    ``in_bulk`` produces the same values using Python workers, whose overhead pays off on large
    inputs.
    """
    members = {
        name: Member(SIGNAL_PATHS[name], data_type)
        for name, data_type in SIGNAL_TYPES.items()
    }
    if in_bulk:
        messages = messages.withColumn("_plain", PlainJsonParser(members).of("payload"))
    return read_members(
        messages, "payload", members, "payload_ok", "_plain" if in_bulk else None
    )


def get_rejected_messages(deliveries: DataFrame) -> DataFrame:
    """Return one row per invalid message, with its rejection ``reason``.

    A message whose only error is an unparseable payload is still flagged as ``landed``.
    """
    reason = F.coalesce(rejection_reason(), F.when(~F.col("payload_ok"), "bad_payload"))
    return (
        with_signals(deliveries)
        .withColumns({"reason": reason, "landed": rejection_reason().isNull()})
        .filter(F.col("reason").isNotNull())
        .groupBy("event_id", "reason", "landed", "vin", "received_at", "payload")
        .agg(F.count("*").alias("n_deliveries"))
        .select(
            "event_id",
            "reason",
            "landed",
            "n_deliveries",
            "vin",
            "received_at",
            "payload",
        )
    )
