"""Monitor ingestion from the message broker."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecover.functions.sketches import distinct_sketch, merged_estimate
from zonecover.functions.times import (
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from zonecover.operators.joins import lookup, restrict
from zonecover.operators.messages import filter_valid_deliveries, distinct_messages
from zonecover.operators.ordering import number_rows
from zonecover.operators.strict_json import explode_members

# Capacity (in messages) and flush interval of each vehicle's buffer.
BUFFER_SIZE = 1000
FLUSH_INTERVAL = timedelta(seconds=30)

DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def buffer_by_vehicle(
    deliveries: DataFrame,
    buffer_size: int = BUFFER_SIZE,
    flush_interval: timedelta = FLUSH_INTERVAL,
) -> DataFrame:
    """Return the batches that per-vehicle buffers flush when full and at the end of each interval.

    Nearly every interval fits in one buffer and needs only an aggregation. Messages are sorted and
    numbered only for intervals that overflow, such as when a backlog arrives in one burst.
    """
    buffer_key = ["vin", "slot"]
    order_by = ["received_at", "event_id"]
    messages = distinct_messages(deliveries, "vin", "received_at").withColumn(
        "slot", time_bucket_index(F.col("received_at"), flush_interval)
    )

    def aggregate_batches(df: DataFrame) -> DataFrame:
        return df.groupBy(*buffer_key, "batch_no").agg(
            F.count("*").alias("n_messages"),
            F.min(F.struct(*order_by))["event_id"].alias("first_event_id"),
            F.max(F.struct(*order_by))["event_id"].alias("last_event_id"),
        )

    unsplit_batches = aggregate_batches(
        messages.withColumn("batch_no", F.lit(0).cast("long"))
    )
    exceeds_buffer = F.col("n_messages") > buffer_size
    overflow_messages = restrict(
        messages, unsplit_batches.filter(exceeds_buffer), buffer_key, bulky=True
    )
    rebatched_messages = number_rows(
        overflow_messages, buffer_key, order_by
    ).withColumn("batch_no", F.floor((F.col("position") - 1) / buffer_size))
    return (
        unsplit_batches.filter(~exceeds_buffer)
        .unionByName(aggregate_batches(rebatched_messages))
        .select(
            "vin",
            time_bucket_start(F.col("slot"), flush_interval).alias("window_start"),
            "batch_no",
            "n_messages",
            "first_event_id",
            "last_event_id",
            (F.col("n_messages") == buffer_size).alias("is_full"),
        )
    )


def build_signal_catalog(deliveries: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Profile payload fields by make and JSON type, with counts and first and last arrival times."""
    messages = distinct_messages(deliveries, "vin", "received_at", "payload")
    field_key = ["field_name", "json_type"]
    return (
        explode_members(messages, "payload")
        .groupBy("vin", *field_key)
        .agg(
            F.count("*").alias("n_messages"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .join(vehicles, "vin", "left")
        .groupBy(F.coalesce("make", F.lit("unknown")).alias("make"), *field_key)
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.count("*").alias("n_vehicles"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
    )


def audit_activations(deliveries: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Reconcile messages with activation records for each VIN that is listed or has messages."""
    received_at = F.col("received_at")
    is_deactivated = F.coalesce(received_at >= F.col("deactivated_at"), F.lit(False))
    is_active = (received_at >= F.col("activated_at")) & ~is_deactivated
    message_stats = (
        distinct_messages(deliveries, "vin", "received_at")
        .transform(lookup, vehicles, "vin", "left")
        .groupBy("vin")
        .agg(
            F.count("*").alias("n_messages"),
            (F.count("*") - F.count_if(is_active)).alias("n_inactive"),
            F.max(received_at).alias("last_received"),
        )
    )
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("n_messages") == 0, "silent")
        .when(F.col("n_inactive") > 0, "sends_while_inactive")
        .otherwise("ok")
    )
    return (
        message_stats.join(
            vehicles.select("vin", F.lit(True).alias("listed")), "vin", "full"
        )
        .fillna(0, ["n_messages", "n_inactive"])
        .select(
            "vin", status.alias("status"), "n_messages", "n_inactive", "last_received"
        )
    )


def estimate_active_vehicles(readings: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day distinct vehicle counts for each day with readings.

    The input is scanned once to build daily sketches, which are merged for the weekly counts.
    """
    current_day_sketch = F.when(F.col("age") == 0, F.col("vehicles"))
    return (
        readings.groupBy(F.to_date("ts").alias("day"))
        .agg(distinct_sketch(F.col("vin")).alias("vehicles"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            merged_estimate(current_day_sketch).alias("n_day"),
            merged_estimate(F.col("vehicles")).alias("n_week"),
        )
        .filter(F.col("n_day") > 0)
    )


def estimate_delays(deliveries: DataFrame) -> DataFrame:
    """Estimate quantiles of the event-to-broker latency, in seconds, per arrival day."""
    delay = seconds_between(F.col("ts"), F.col("received_at"))
    quantiles = F.percentile_approx(delay, list(DELAY_QUANTILES.values()))
    return (
        distinct_messages(deliveries, "ts", "received_at")
        .groupBy(F.to_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("n_messages"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def find_heavy_hitters(deliveries: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return exact counts for vehicles with at least ``min_percent`` of a day's deliveries.

    Partial aggregation leaves one row per task, day and vehicle, so a sketch would save little.
    """
    counts_by_vehicle = (
        filter_valid_deliveries(deliveries)
        .groupBy(F.to_date("received_at").alias("day"), "vin")
        .agg(F.count("*").alias("n_deliveries"))
    )
    daily_totals = counts_by_vehicle.groupBy("day").agg(
        F.sum("n_deliveries").alias("n_total")
    )
    is_heavy_hitter = F.col("n_deliveries") * 100 >= F.col("n_total") * min_percent
    return lookup(counts_by_vehicle, daily_totals, "day").filter(is_heavy_hitter)
