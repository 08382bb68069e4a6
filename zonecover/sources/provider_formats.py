"""Parsers for each vehicle data provider's response format.

A *format* is a function that parses responses with a JSON ``body`` into one row per *entry*. Each
row has the response's columns, whether its body ``is_object``, the entry's position in the body
(``place``), ``vin``, ``ts`` and its signals in normalized units. A response without entries
produces one empty row. A value with an unexpected JSON type, format, unit or enum value becomes
null without affecting other values.
"""

from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecover.functions.signals import SIGNAL_TYPES
from zonecover.functions.times import interval, midnight, to_utc_ntz
from zonecover.operators.strict_json import Member, read_members

Format = Callable[[DataFrame], DataFrame]

KM_PER_MILE = 1.609344

_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)
_EPOCH = date(1970, 1, 1)


def last_known_state(responses: DataFrame) -> DataFrame:
    """Parse one vehicle's state: an object per signal, with a ``value`` and timestamp ``at``."""
    signal_specs = {
        "level": ("battery.level", "double"),
        "power": ("battery.power", "double"),
        "state": ("battery.state", "string"),
        "odometer": ("travel.odometer", "double"),
        "speed": ("travel.speed", "double"),
        "outside": ("travel.outside", "double"),
    }
    members = {
        "vin": Member("vin", "string"),
        **{
            name: Member(f"{path}.value", data_type)
            for name, (path, data_type) in signal_specs.items()
        },
        **{
            f"{name}_at": Member(f"{path}.at", "string")
            for name, (path, _) in signal_specs.items()
        },
        "odometer_unit": Member("travel.odometer.unit", "string"),
        "speed_unit": Member("travel.speed.unit", "string"),
        "latitude": Member("travel.position.value.latitude", "double"),
        "longitude": Member("travel.position.value.longitude", "double"),
        "position_at": Member("travel.position.at", "string"),
    }

    def build_entry(name: str, **signals: Column) -> Column:
        null_signals = {
            signal: F.lit(None).cast(data_type)
            for signal, data_type in SIGNAL_TYPES.items()
        }
        fields = {"at": F.col(f"{name}_at")} | null_signals | signals
        return F.struct(*(value.alias(field) for field, value in fields.items()))

    def to_metric(name: str, metric_unit: str, imperial_unit: str) -> Column:
        return F.col(name) * _map_values(
            F.col(f"{name}_unit"), {metric_unit: 1.0, imperial_unit: KM_PER_MILE}
        )

    charging_by_state = {
        "charging": True,
        "boost": True,
        "idle": False,
        "unplugged": False,
    }
    entries = F.array(
        build_entry("level", soc=F.col("level") * 100),
        build_entry("power", power_kw=F.col("power")),
        build_entry("state", charging=_map_values(F.col("state"), charging_by_state)),
        build_entry("odometer", odometer_km=to_metric("odometer", "km", "mi")),
        build_entry("speed", speed_kmh=to_metric("speed", "km/h", "mph")),
        build_entry("outside", temp_c=F.col("outside")),
        build_entry("position", lat=F.col("latitude"), lon=F.col("longitude")),
    )
    event_time = F.when(
        F.col("at").rlike(_ISO_TIMESTAMP_PATTERN), F.col("at").try_cast("timestamp_ltz")
    )
    return (
        read_members(responses, "body", members, valid="is_object")
        .select("*", F.inline(entries))
        .withColumns({"place": F.array(F.lit(0)), "ts": to_utc_ntz(event_time)})
    )


def pushed_items(responses: DataFrame) -> DataFrame:
    """Parse one vehicle's ``items``, each with a ``key``, time and string value in US units."""
    envelope = {
        "vin": Member("vehicle.id", "string"),
        "items": Member("items", "array"),
    }
    item_members = _build_members({"key": "string", "t": "long", "value": "string"})

    def get_value(key: str) -> Column:
        return F.when(F.col("key") == key, F.col("value"))

    def parse_number(key: str, pattern: str = f"({_NUMBER})") -> Column:
        return F.nullif(
            F.regexp_extract(get_value(key), rf"\A{pattern}\z", 1), F.lit("")
        ).cast("double")

    items = _explode_elements(
        read_members(responses, "body", envelope, valid="is_object"), "items"
    )
    return read_members(items, "items", item_members).withColumns(
        {
            "place": F.array("items_no"),
            "ts": _epoch_to_timestamp(F.col("t"), timedelta(milliseconds=1)),
            "soc": parse_number("CHARGE_PCT"),
            "odometer_km": parse_number("ODO_MI") * KM_PER_MILE,
            "speed_kmh": parse_number("SPEED_MPH") * KM_PER_MILE,
            "power_kw": parse_number("PACK_KW"),
            "charging": _map_values(
                get_value("PLUG"), {"ACTIVE": True, "INACTIVE": False, "DONE": False}
            ),
            "temp_c": (parse_number("AIR_F") - 32) / 1.8,
            "lat": parse_number("GEO", f"({_NUMBER});{_NUMBER}"),
            "lon": parse_number("GEO", f"{_NUMBER};({_NUMBER})"),
        }
    )


def fleet_samples(responses: DataFrame) -> DataFrame:
    """Parse a list of ``cars`` whose ``samples`` each hold all signals at one time, in SI units."""
    car_members = _build_members({"vin": "string", "samples": "array"})
    sample_types = {"time": "long", "plug": "string", "pos": "array"}
    sample_types |= dict.fromkeys(
        ["soc_permille", "odo_m", "speed_ms", "draw_w", "air_c"], "double"
    )

    def get_coordinate(index: int) -> Column:
        return F.when(F.array_size("pos") == 2, F.get("pos", index).try_cast("double"))

    fleets = read_members(
        responses, "body", _build_members({"cars": "array"}), valid="is_object"
    )
    samples = _explode_elements(
        read_members(_explode_elements(fleets, "cars"), "cars", car_members), "samples"
    )
    return read_members(samples, "samples", _build_members(sample_types)).withColumns(
        {
            "place": F.array("cars_no", "samples_no"),
            "ts": _epoch_to_timestamp(F.col("time"), timedelta(seconds=1)),
            "soc": F.col("soc_permille") / 10,
            "odometer_km": F.col("odo_m") / 1000,
            "speed_kmh": F.col("speed_ms") * 3.6,
            "power_kw": 0 - F.col("draw_w") / 1000,
            "charging": _map_values(F.col("plug"), {"oui": True, "non": False}),
            "temp_c": F.col("air_c"),
            "lat": get_coordinate(1),
            "lon": get_coordinate(0),
        }
    )


FORMATS: Mapping[str, Format] = {
    "relais_a": last_known_state,
    "relais_b": pushed_items,
    "relais_c": fleet_samples,
}


def _build_members(field_types: Mapping[str, str]) -> dict[str, Member]:
    return {name: Member(name, data_type) for name, data_type in field_types.items()}


def _explode_elements(df: DataFrame, array_col: str) -> DataFrame:
    """Outer-explode ``array_col`` under the same name, with the index in ``<array_col>_no``."""
    other_cols = df.drop(array_col).columns
    return df.select(
        *other_cols, F.posexplode_outer(array_col).alias(f"{array_col}_no", array_col)
    )


def _map_values(column: Column, mapping: Mapping[str, object]) -> Column:
    return F.coalesce(*(F.when(column == key, value) for key, value in mapping.items()))


def _epoch_to_timestamp(epoch_time: Column, unit: timedelta) -> Column:
    in_range = epoch_time.between(
        (date.min - _EPOCH) // unit, (date.max - _EPOCH) // unit
    )
    return midnight(_EPOCH) + interval(unit) * F.when(in_range, epoch_time)
