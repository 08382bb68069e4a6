"""Match user-entered codes to zones.

``maps`` has one row per map, with its layer and mode. *Cells* are a map's raw input values, as
``(map_id, cell, place)``, where ``place`` is the position in the input. Matching is exact and
case-sensitive, with no trimming.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecover.functions.codes import unless_missing, zone_code
from zonecover.operators.joins import PairAnnotations, salted_join, lookup
from zonecover.operators.zones import LAYER_KEY, MAP_KEY, ZONE


def extract_request_cells(
    df: DataFrame, cell_col: str = "cp", position_col: str = "row_id"
) -> DataFrame:
    """Extract cells from imported CSV rows. Missing-value markers such as ``NA`` become null."""
    return df.select(
        "map_id",
        unless_missing(F.col(cell_col)).alias("cell"),
        F.col(position_col).alias("place"),
    )


def explode_zone_list(maps: DataFrame) -> DataFrame:
    """Explode each map's comma-separated ``zone_list`` into non-empty cells with a ``code``."""
    cells = maps.select(
        *MAP_KEY, F.posexplode(F.split("zone_list", ",")).alias("place", "cell")
    )
    return cells.filter(F.col("cell") != "").withColumns(
        {
            "place": F.col("place").cast("long"),
            "code": zone_code(F.col("cell"), F.col("map_mode")),
        }
    )


def drop_null_codes(cells: DataFrame) -> DataFrame:
    """Leave out the missing cells."""
    return cells.filter(F.col("cell").isNotNull())


def deduplicate_cells(maps: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per map and raw cell value, with ``code``, ``first_place`` and ``n_rows``.

    Duplicates are aggregated before the join, so a large request is reduced before it is shuffled.
    Cells of unknown maps are dropped.
    """
    return (
        cells.groupBy("map_id", "cell")
        .agg(F.min("place").alias("first_place"), F.count("*").alias("n_rows"))
        .transform(lookup, maps.select(*MAP_KEY), "map_id")
        .withColumn("code", zone_code(F.col("cell"), F.col("map_mode")))
    )


def deduplicate_codes(maps: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per map and ``code``, with ``first_place`` and ``n_rows``.

    Values that pad to the same code are merged. Null cells are grouped under a null code.
    """
    return (
        deduplicate_cells(maps, cells)
        .groupBy(*MAP_KEY, "code")
        .agg(F.min("first_place").alias("first_place"), F.sum("n_rows").alias("n_rows"))
    )


def match_codes(codes: DataFrame, domain: DataFrame) -> DataFrame:
    """Left join codes to their zones and add a ``found`` flag."""
    is_matched = F.col("n_features").isNotNull()
    return lookup(codes, domain, ZONE, "left").withColumn("found", is_matched)


def get_matched_codes(codes: DataFrame, domain: DataFrame) -> DataFrame:
    """Inner join codes to the zones of their map's layer, producing a *selection*."""
    return lookup(codes, domain, ZONE)


def get_unmatched_codes(codes: DataFrame, domain: DataFrame) -> DataFrame:
    """Return the codes with no matching zone in their map's layer."""
    return lookup(codes, domain, ZONE, "left_anti")


def semi_join_maps(maps: DataFrame, df: DataFrame) -> DataFrame:
    """Return the maps whose ``map_id`` appears in ``df``."""
    return maps.join(df.select("map_id").distinct(), "map_id")


def flag_presence(
    maps: DataFrame, keyed_features: DataFrame, codes: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per map and feature of its layer, flagged ``present`` if the map has its code.

    ``codes`` must be distinct per map. The output keeps all columns of ``maps`` and the feature
    columns listed in ``extra_cols``.
    """
    features = keyed_features.select(*ZONE, "feature_id", *extra_cols)
    flagged = salted_join(
        maps,
        features,
        LAYER_KEY,
        "map_id",
        "feature_id",
        marks=build_presence_annotations(codes),
    )
    return flagged.withColumn("present", F.col("present").isNotNull())


def build_presence_annotations(codes: DataFrame) -> PairAnnotations:
    """Build join annotations that set ``present`` for each map's distinct codes."""
    return PairAnnotations(
        codes.select(*MAP_KEY, "code", F.lit(True).alias("present")), "code", "present"
    )


def present_zones(codes: DataFrame, domain: DataFrame) -> DataFrame:
    """Return the distinct codes of each map's present features, i.e. its codes that match a zone."""
    return get_matched_codes(codes, domain).select("map_id", "code")
