"""Clean, resample and aggregate the stored history into per-vehicle time series."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecover.functions.signals import (
    SIGNALS,
    has_position,
    null_if_implausible,
    positive_odometer,
    with_sort_key,
)
from zonecover.functions.times import (
    hours_between,
    interval,
    time_bucket_index,
    time_bucket_start,
)
from zonecover.operators.timeline import (
    aggregate_activity_slots,
    deduplicate_readings,
    with_preceding_max,
)

MAX_SILENCE = timedelta(hours=12)
CARRY_HOURS = 6

VEHICLE_DAY_KEY = ["vin", "day"]

_HOUR = timedelta(hours=1)


def get_vehicle_days(readings: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``vin`` and UTC ``day`` in the readings."""
    return readings.select("vin", F.to_date("ts").alias("day")).distinct()


def get_max_odometer(history: DataFrame) -> DataFrame:
    """Return each vehicle's maximum positive ``odometer_km``, or null if it has none."""
    readings = deduplicate_readings(
        history.select("event_id", "vin", "ts", "odometer_km")
    )
    return readings.groupBy("vin").agg(F.max(positive_odometer()).alias("odometer_km"))


def with_valid_odometer(readings: DataFrame) -> DataFrame:
    """Add ``sound_odometer_km``: the odometer, or null if non-positive or below an earlier value."""
    odometer = positive_odometer()
    valid_odometer = F.when(odometer >= F.coalesce("_highest", odometer), odometer)
    return with_preceding_max(readings, "odometer_km", "_highest").select(
        *readings.columns, valid_odometer.alias("sound_odometer_km")
    )


def clean_series(history: DataFrame) -> DataFrame:
    """Deduplicate readings, set implausible values to null and count those in ``n_removed``."""
    cleaned_cols = {
        name: null_if_implausible(name) for name in ("soc", "speed_kmh", "temp_c")
    }
    cleaned_cols |= {
        name: F.when(has_position(), F.col(name)) for name in ("lat", "lon")
    }
    cleaned_cols["odometer_km"] = F.col("sound_odometer_km")
    n_removed = sum(
        (F.col(name).isNotNull() & value.isNull()).cast("long")
        for name, value in cleaned_cols.items()
    )
    return (
        with_valid_odometer(deduplicate_readings(history))
        .withColumns({**cleaned_cols, "n_removed": n_removed})
        .select("vin", "ts", "event_id", *SIGNALS, "n_removed")
    )


def reporting_gaps(history: DataFrame, max_gap: timedelta = MAX_SILENCE) -> DataFrame:
    """Find periods longer than ``max_gap`` in which a vehicle reported no data.

    A gap that extends to the end of the history has a null ``silent_until``.
    """
    next_ts = F.lead("first_ts").over(Window.partitionBy("vin").orderBy("slot"))
    gap_end = F.coalesce("silent_until", history.agg(F.max("ts")).scalar())
    return (
        aggregate_activity_slots(history, max_gap)
        .select(
            "vin", F.col("last_ts").alias("silent_from"), next_ts.alias("silent_until")
        )
        .filter(gap_end > F.col("silent_from") + interval(max_gap))
        .withColumn("silent_hours", hours_between(F.col("silent_from"), gap_end))
    )


def resample_hourly(history: DataFrame, max_fill_hours: int = CARRY_HOURS) -> DataFrame:
    """Resample each vehicle hourly, forward-filling valid values less than ``max_fill_hours`` old."""
    value_cols = {
        "last_ts": F.col("ts"),
        "soc": null_if_implausible("soc"),
        "odometer_km": positive_odometer(),
        "charging": F.col("charging"),
    }
    hour_ceiling = (
        time_bucket_index(F.col("ts") - interval(timedelta.resolution), _HOUR) + 1
    )
    hours_to_fill = F.sequence(F.col("hour"), F.col("hour") + max_fill_hours - 1)
    return (
        deduplicate_readings(history)
        .groupBy("vin", hour_ceiling.alias("hour"))
        .agg(
            *(
                F.max(with_sort_key(value, "ts")).alias(name)
                for name, value in value_cols.items()
            )
        )
        # At one row per hour, each vehicle's data is small enough to explode after the shuffle.
        .repartition("vin")
        .withColumn("hour", F.explode(hours_to_fill))
        .groupBy("vin", "hour")
        .agg(*(F.max(name)["value"].alias(name) for name in value_cols))
        .select(
            "vin", time_bucket_start(F.col("hour"), _HOUR).alias("grid_ts"), *value_cols
        )
    )


def compute_daily_metrics(history: DataFrame) -> DataFrame:
    """Compute the metrics per vehicle and UTC day that depend only on that day's readings."""
    return (
        deduplicate_readings(history)
        .groupBy("vin", F.to_date("ts").alias("day"))
        .agg(
            F.count("*").alias("n_readings"),
            F.min(null_if_implausible("soc")).alias("soc_min"),
            F.max(null_if_implausible("soc")).alias("soc_max"),
            F.max(positive_odometer()).alias("day_odometer_km"),
        )
    )


def with_distances(daily_metrics: DataFrame) -> DataFrame:
    """Add the running maximum odometer and its increase since the previous row.

    Expects the output of ``compute_daily_metrics``, so the window holds one row per day regardless
    of how many readings a vehicle sends.
    """
    vehicle_window = Window.partitionBy("vin").orderBy("day")
    return daily_metrics.withColumn(
        "odometer_km", F.max("day_odometer_km").over(vehicle_window)
    ).withColumn(
        "distance_km", F.col("odometer_km") - F.lag("odometer_km").over(vehicle_window)
    )
