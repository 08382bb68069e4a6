"""Operators for zones, the distinct keys of a layer's features in a given mode.

A zone can consist of many features, and every layer has one set of zones per mode. All operators
work on any number of layers at once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecover.functions.codes import (
    DEPT,
    MODES,
    POSTAL,
    code_to_string,
    pad_postal_code,
)
from zonecover.operators.ordering import number_rows

LAYER_KEY = ["layer_id", "map_mode"]
ZONE = [*LAYER_KEY, "code"]
MAP_KEY = ["map_id", *LAYER_KEY]

# The key column of a stored feature table for each mode.
KEY_COLUMNS = {POSTAL: "code_post", DEPT: "dep"}


def select_zone_key(
    features: DataFrame, key_columns: Mapping[str, str] = KEY_COLUMNS
) -> DataFrame:
    """Return a row per feature and mode in ``key_columns``, keyed by ``map_mode`` and ``code``."""
    other_columns = [
        f"`{name}`"
        for name in features.columns
        if name.lower() not in ("map_mode", "code")
    ]
    return features.select(*other_columns, F.inline(zone_keys(features, key_columns)))


def zone_keys(
    features: DataFrame, key_columns: Mapping[str, str] = KEY_COLUMNS
) -> Column:
    """Return a feature's keys as an array of ``(map_mode, code)`` structs.

    Column names are matched case-sensitively, although Spark itself is case-insensitive.
    """
    keys = []
    for mode, name in key_columns.items():
        if mode not in MODES:
            raise ValueError(f"Unknown mode {mode!r}; use one of: {', '.join(MODES)}")
        if name not in features.columns:
            raise ValueError(
                f"No column {name!r}; available: {', '.join(features.columns)}"
            )
        code_text = code_to_string(F.col(f"`{name}`"), features.schema[name].dataType)
        code = pad_postal_code(code_text) if mode == POSTAL else code_text
        keys.append(F.struct(F.lit(mode).alias("map_mode"), code.alias("code")))
    return F.array(*keys)


def select_postal_features(features: DataFrame) -> DataFrame:
    """Return stored features keyed by postal code only."""
    return select_zone_key(features, {POSTAL: KEY_COLUMNS[POSTAL]})


def build_zone_domain(keyed_features: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per zone with ``n_features`` and any extra aggregates, excluding null keys."""
    return (
        keyed_features.filter(F.col("code").isNotNull())
        .groupBy(*ZONE)
        .agg(F.count("*").alias("n_features"), *aggregates)
    )


def with_zone_position(domain: DataFrame) -> DataFrame:
    """Add each zone's ``position`` in lexicographic order, where ``10`` < ``2`` < ``2A``."""
    return number_rows(domain, LAYER_KEY, ["code"])


def count_zones(domain: DataFrame) -> DataFrame:
    """Return ``n_zones`` for each layer and mode with at least one zone."""
    return domain.groupBy(*LAYER_KEY).agg(F.count("*").alias("n_zones"))
