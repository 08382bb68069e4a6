"""Sessionize readings into phases, trips and charging sessions, and estimate battery health."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecover.functions.labels import percentage
from zonecover.functions.signals import (
    is_moving,
    is_plausible,
    null_if_implausible,
    with_sort_key,
)
from zonecover.functions.times import exact_seconds_between
from zonecover.operators.ordering import number_rows
from zonecover.operators.series import with_valid_odometer
from zonecover.operators.timeline import (
    Measure,
    deduplicate_readings,
    sessionize_by_state,
)

MAX_PHASE_GAP = timedelta(minutes=30)
MAX_TRIP_STOP = timedelta(minutes=15)

# Minimum total state of charge (SoC) gain, in percentage points, required to estimate capacity.
MIN_CHARGE_GAIN = 10

_RUN_COLUMNS = ["vin", "started_at", "ended_at", "n_readings"]


def detect_vehicle_phases(history: DataFrame) -> DataFrame:
    """Return each vehicle's charging, driving and parked phases, numbered chronologically."""
    phases = sessionize_by_state(
        deduplicate_readings(history),
        _vehicle_state(),
        MAX_PHASE_GAP,
        _soc_endpoint_measures(),
    ).withColumns({name: F.col(name)["value"] for name in _soc_endpoint_measures()})
    return number_rows(phases, ["vin"], ["started_at"], "phase_no").select(
        "vin",
        "phase_no",
        "state",
        "started_at",
        "ended_at",
        "n_readings",
        "soc_start",
        "soc_end",
    )


def compute_phase_distances(cleaned_readings: DataFrame) -> DataFrame:
    """Split ``clean_series`` output into phases, with the odometer delta as ``distance_km``."""
    # A cleaned odometer is non-decreasing, so its min and max are its first and last values.
    measures = {
        "from_km": (F.min, F.col("odometer_km")),
        "to_km": (F.max, F.col("odometer_km")),
    }
    distance = F.coalesce(F.col("to_km") - F.col("from_km"), F.lit(0.0)).alias(
        "distance_km"
    )
    phases = sessionize_by_state(
        deduplicate_readings(cleaned_readings),
        _vehicle_state(),
        MAX_PHASE_GAP,
        measures,
    )
    return phases.select(*_RUN_COLUMNS, "state", distance)


def aggregate_fleet_usage(phases: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate ``compute_phase_distances`` output for ``vehicles`` by fleet, state and start date.

    Pre-aggregating per vehicle avoids skew from high-volume vehicles and large fleets.
    """
    duration_s = exact_seconds_between(F.col("started_at"), F.col("ended_at"))
    return (
        phases.groupBy("vin", F.to_date("started_at").alias("day"), "state")
        .agg(
            F.count("*").alias("n_phases"),
            F.sum(duration_s).alias("duration_s"),
            F.sum("distance_km").alias("distance_km"),
        )
        .join(vehicles.select("vin", "fleet_id"), "vin")
        .groupBy("fleet_id", "day", "state")
        .agg(
            F.sum("n_phases").alias("n_phases"),
            F.count("*").alias("n_vehicles"),
            F.sum("duration_s").cast("double").alias("duration_s"),
            F.round(F.sum("distance_km"), 3).alias("distance_km"),
        )
    )


def vehicle_trips(history: DataFrame) -> DataFrame:
    """Return trips with their top speed and distance, allowing stops of up to ``MAX_TRIP_STOP``."""
    measures = {
        "top_speed_kmh": (F.max, F.col("speed_kmh")),
        "from_km": (F.min, F.col("sound_odometer_km")),
        "to_km": (F.max, F.col("sound_odometer_km")),
    }
    readings = with_valid_odometer(deduplicate_readings(history))
    trips = sessionize_by_state(
        readings, F.when(is_moving(), True), MAX_TRIP_STOP, measures
    )
    distance = F.col("to_km") - F.col("from_km")
    return trips.select(*_RUN_COLUMNS, "top_speed_kmh", distance.alias("distance_km"))


def charging_sessions(history: DataFrame) -> DataFrame:
    """Return charging sessions with their SoC gain, peak power and energy charged."""
    power = F.col("power_kw")
    measures = {**_soc_endpoint_measures(), "peak_kw": (F.max, power)}
    return (
        sessionize_by_state(
            deduplicate_readings(history),
            F.col("charging"),
            MAX_PHASE_GAP,
            measures,
            power,
        )
        .filter("state")
        .select(*_RUN_COLUMNS, _soc_gain().alias("soc_gain"), "peak_kw", "integral")
        .withColumnRenamed("integral", "energy_kwh")
    )


def estimate_battery_health(history: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Estimate usable capacity for each of ``vehicles`` from energy charged per SoC point gained.

    Only intervals between consecutive charging readings that both have power and SoC are used.
    """
    power = F.col("power_kw")
    is_metered = F.coalesce(
        F.col("charging") & power.isNotNull() & is_plausible("soc"), F.lit(False)
    )
    total_gain = F.sum(_soc_gain())
    capacity = F.when(
        F.round(total_gain, 6) >= MIN_CHARGE_GAIN, 100 * F.sum("integral") / total_gain
    )
    capacity_estimates = (
        sessionize_by_state(
            deduplicate_readings(history),
            is_metered,
            MAX_PHASE_GAP,
            _soc_endpoint_measures(),
            power,
        )
        .filter("state")
        .groupBy("vin")
        .agg(
            F.sum(F.col("n_readings") - 1).alias("n_intervals"),
            capacity.alias("capacity_kwh"),
        )
    )
    nominal_capacity = F.when(F.col("battery_kwh") > 0, F.col("battery_kwh"))
    return (
        vehicles.join(capacity_estimates, "vin", "left")
        .fillna(0, ["n_intervals"])
        .withColumn("soh_pct", percentage(F.col("capacity_kwh"), nominal_capacity))
        .select("vin", "n_intervals", "capacity_kwh", "soh_pct")
    )


def _vehicle_state() -> Column:
    return (
        F.when(F.col("charging"), "charging")
        .when(is_moving(), "driving")
        .when(F.col("speed_kmh") == 0, "parked")
    )


def _soc_endpoint_measures() -> dict[str, Measure]:
    soc = with_sort_key(null_if_implausible("soc"), "ts")
    return {"soc_start": (F.min, soc), "soc_end": (F.max, soc)}


def _soc_gain() -> Column:
    return F.col("soc_end.value") - F.col("soc_start.value")
