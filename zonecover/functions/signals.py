"""Vehicle telemetry signal definitions and validity checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNAL_TYPES = {
    "soc": "double",
    "odometer_km": "double",
    "speed_kmh": "double",
    "power_kw": "double",
    "charging": "boolean",
    "temp_c": "double",
    "lat": "double",
    "lon": "double",
}
SIGNALS = list(SIGNAL_TYPES)

# Inclusive (min, max) bounds for each signal.
PLAUSIBLE_RANGES = {
    "soc": (0, 100),
    "speed_kmh": (0, 300),
    "temp_c": (-60, 70),
    "lat": (-90, 90),
    "lon": (-180, 180),
}


def is_plausible(signal: str) -> Column:
    """Return whether the signal is within its plausible range, or null if it is null."""
    return F.col(signal).between(*PLAUSIBLE_RANGES[signal])


def null_if_implausible(signal: str) -> Column:
    """Return the signal value, or null if it is outside its plausible range."""
    return F.when(is_plausible(signal), F.col(signal))


def positive_odometer() -> Column:
    """Return the odometer value if positive, else null. Devices send 0 before their first reading."""
    return F.when(F.col("odometer_km") > 0, F.col("odometer_km"))


def has_position() -> Column:
    """Return whether ``lat`` and ``lon`` are valid. A GPS receiver without a fix sends (0, 0)."""
    no_fix = (F.col("lat") == 0) & (F.col("lon") == 0)
    return is_plausible("lat") & is_plausible("lon") & ~no_fix


def complete_position() -> Column:
    """Return ``struct(lat, lon)``, or null if either is null, so they never mix across rows."""
    return F.when(
        F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon")
    )


def is_moving() -> Column:
    """Return whether the speed is plausible and positive, or null if it is null."""
    return is_plausible("speed_kmh") & (F.col("speed_kmh") > 0)


def with_sort_key(value: Column, *order_by: str) -> Column:
    """Return ``struct(order_by..., value)``, or null if ``value`` is null.

    Its ``min`` and ``max`` give the first and last non-null value. Unlike ``first`` and ``last``,
    they do not require sorted input, so partial aggregates can be merged in any order.
    """
    return F.when(value.isNotNull(), F.struct(*order_by, value.alias("value")))


def last_non_null(value: Column, *order_by: str) -> Column:
    """Return the last non-null value in a group, ordered by ``order_by``."""
    return F.max(with_sort_key(value, *order_by))["value"]
