"""Streaming queries over raw vehicle messages.

No watermark is applied: vehicle clocks can be off by years and backlogs arrive days late, so one
would drop valid messages. Redeliveries are detected using bitmaps of all event IDs seen so far.
Streams that maintain these bitmaps pass obsolete bitmap files to ``delete``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecover.functions.signals import SIGNALS, last_non_null, complete_position
from zonecover.functions.times import interval as time_span
from zonecover.operators.intake import BUFFER_SIZE, FLUSH_INTERVAL
from zonecover.operators.messages import (
    filter_valid_deliveries,
    deduplicate_by_content,
    distinct_messages,
    has_redelivery_watermark,
    with_signals,
)
from zonecover.operators.timeline import aggregate_activity_slots
from zonecover.session import ensure_min_partitions
from zonecover.storage.batches import as_appended, latest_by
from zonecover.storage.folder import Delete, Location
from zonecover.storage.landing import LandingArea
from zonecover.streaming.seen_ids import SEEN_BEFORE
from zonecover.streaming.sinks import (
    RunningStream,
    append_to_table,
    write_with_deduplication,
    start,
    upsert_to_table,
)

# An inactivity gap of at least this duration ends a session.
SESSION_GAP = timedelta(minutes=30)

get_latest_states = latest_by("vin")


def write_messages_to_landing(
    deliveries: DataFrame,
    landing: Location,
    buffer_size: int = BUFFER_SIZE,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> RunningStream:
    """Write deliveries as JSON to per-vehicle landing folders, quarantining unroutable ones."""
    landing_area = LandingArea(deliveries.sparkSession, landing)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        landing_area.land_by_vehicle(batch_df, f"batch{batch_id}", buffer_size)

    def read_landed_messages() -> DataFrame:
        day = F.to_date("ts").alias("day")
        return (
            landing_area.lines()
            .filter("sound")
            .select("event_id", "vin", day, "ts", "payload")
        )

    writer = deliveries.writeStream.foreachBatch(write_batch)
    return RunningStream(start(writer, landing, flush_interval), read_landed_messages)


def parse_messages(
    deliveries: DataFrame,
    folder: Location,
    trigger_interval: timedelta | None = None,
    delete: Delete | None = None,
) -> RunningStream:
    """Write valid, deduplicated messages with their signals parsed into typed columns.

    Bitmaps save no space for randomly generated IDs. Apply ``with_redelivery_watermark`` to such
    deliveries to keep only recent IDs in Spark's state store instead.
    """

    def parse_and_deduplicate(df: DataFrame) -> DataFrame:
        # Parse first to keep raw payloads out of the shuffle, unless that would leave cores idle.
        parsed_df = with_signals(ensure_min_partitions(df, "event_id"))
        return distinct_messages(parsed_df, "vin", "ts", "payload_ok", *SIGNALS)

    if has_redelivery_watermark(deliveries):
        return append_to_table(
            parse_and_deduplicate(deliveries), folder, trigger_interval
        )
    valid_df = filter_valid_deliveries(deliveries).select(
        "event_id", "vin", "ts", "payload"
    )
    return write_with_deduplication(
        valid_df,
        lambda df: parse_and_deduplicate(_filter_unseen(df)),
        as_appended,
        folder,
        trigger_interval,
        delete,
    )


def deduplicate_messages(
    deliveries: DataFrame, folder: Location, trigger_interval: timedelta | None = None
) -> RunningStream:
    """Write messages deduplicated on ``vin``, ``ts`` and ``payload``, regardless of event ID.

    A resent message has a new ID, so bitmaps cannot detect it and the state store holds one row
    per message. Apply ``with_redelivery_watermark`` to the deliveries to bound the state size.
    """
    return append_to_table(deduplicate_by_content(deliveries), folder, trigger_interval)


def count_daily_messages(
    deliveries: DataFrame,
    folder: Location,
    trigger_interval: timedelta | None = None,
    delete: Delete | None = None,
) -> RunningStream:
    """Count deliveries, distinct messages and late messages per day and vehicle.

    A message is late if it arrives after its event date and so misses the midnight job.
    """
    is_new = ~F.col(SEEN_BEFORE)
    is_late = F.to_date("received_at") > F.col("day")

    def aggregate_counts(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy(*batch_df.columns)
            .count()
            .groupBy("day", "vin")
            .agg(
                F.sum("count").alias("n_deliveries"),
                F.count_if(is_new).alias("n_messages"),
                F.count_if(is_new & is_late).alias("n_late"),
                F.max("received_at").alias("last_received"),
            )
        )

    day = F.to_date("ts").alias("day")
    valid_df = filter_valid_deliveries(deliveries).select(
        "event_id", "vin", day, "received_at"
    )
    return write_with_deduplication(
        valid_df, aggregate_counts, total_intake, folder, trigger_interval, delete
    )


def total_intake(batches: DataFrame) -> DataFrame:
    """Merge the per-batch counts from ``count_daily_messages`` by day and vehicle."""
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_deliveries", "n_messages", "n_late")
    )
    return batches.groupBy("day", "vin").agg(
        *sum_exprs, F.max("last_received").alias("last_received")
    )


def track_latest_state(
    deliveries: DataFrame, folder: Location, trigger_interval: timedelta | None = None
) -> RunningStream:
    """Track each vehicle's last known charge, odometer and position by event time.

    Duplicates cannot change a maximum, so the state holds one row per vehicle and none per message.
    """
    state_cols = {
        "last_ts": F.col("ts"),
        "last_event_id": F.col("event_id"),
        **{name: F.col(name) for name in ("soc", "odometer_km", "charging")},
        "position": complete_position(),
    }
    agg_exprs = (
        last_non_null(column, "ts", "event_id").alias(name)
        for name, column in state_cols.items()
    )
    state = (
        with_signals(filter_valid_deliveries(deliveries))
        .groupBy("vin")
        .agg(*agg_exprs)
        .select("*", "position.*")
    )
    return upsert_to_table(
        state.drop("position"), get_latest_states, folder, trigger_interval
    )


def track_activity_sessions(
    deliveries: DataFrame,
    folder: Location,
    trigger_interval: timedelta | None = None,
    delete: Delete | None = None,
) -> RunningStream:
    """Sessionize each vehicle's messages, splitting on gaps of at least ``SESSION_GAP``.

    The stream stores one row per vehicle and time slot of that length, and slots are merged into
    sessions on read. A late message that bridges two sessions therefore updates only one row.
    """

    def aggregate_slots(batch_df: DataFrame) -> DataFrame:
        return aggregate_activity_slots(
            _filter_unseen(batch_df).distinct(), SESSION_GAP
        )

    valid_df = filter_valid_deliveries(deliveries).select("event_id", "vin", "ts")
    query, read_slots = write_with_deduplication(
        valid_df, aggregate_slots, total_activity, folder, trigger_interval, delete
    )
    return RunningStream(query, lambda: _merge_slots_into_sessions(read_slots()))


def total_activity(batches: DataFrame) -> DataFrame:
    """Merge the per-batch aggregates from ``track_activity_sessions`` by vehicle and slot."""
    return batches.groupBy("vin", "slot").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_rows").alias("n_rows"),
    )


def _filter_unseen(batch_df: DataFrame) -> DataFrame:
    return batch_df.filter(~F.col(SEEN_BEFORE))


def _merge_slots_into_sessions(slots: DataFrame) -> DataFrame:
    vehicle_window = Window.partitionBy("vin").orderBy("slot")
    is_same_session = F.col("first_ts") < F.lag("last_ts").over(
        vehicle_window
    ) + time_span(SESSION_GAP)
    return (
        slots.withColumn(
            "opened_at", F.when(is_same_session, None).otherwise(F.col("first_ts"))
        )
        .withColumn("started_at", F.max("opened_at").over(vehicle_window))
        .groupBy("vin", "started_at")
        .agg(F.max("last_ts").alias("ended_at"), F.sum("n_rows").alias("n_messages"))
    )
