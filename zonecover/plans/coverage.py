"""Reports on layer coverage by maps and fleets, and on the contiguity of that coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.functions.labels import format_coverage
from zonecover.operators import coverage, demand, matching, neighbours
from zonecover.operators.joins import restrict
from zonecover.operators.zones import select_postal_features, build_zone_domain
from zonecover.plans.inputs import MapTables


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map's code match counts and the percentage of zones covered."""
    tables = MapTables(spark, data_dir)
    codes = matching.deduplicate_codes(
        tables.maps, matching.extract_request_cells(tables["request_rows"])
    )
    summary = coverage.match_summary(matching.match_codes(codes, tables.domain))
    return coverage.with_coverage(summary, tables.domain, "n_matched").select(
        "map_id",
        "n_rows",
        "n_requested",
        "n_matched",
        "n_unmatched",
        "n_zones",
        "n_present_features",
        "coverage_pct",
        format_coverage(F.col("coverage_pct")).alias("coverage_text"),
    )


def flag_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every feature of each map's layer as present or absent."""
    tables = MapTables(spark, data_dir)
    flagged = matching.flag_presence(tables.maps_with_rows, tables.keyed, tables.codes)
    return flagged.select("map_id", "feature_id", "code", "present")


def present_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones that each map shows as present."""
    tables = MapTables(spark, data_dir)
    return matching.present_zones(tables.codes, tables.domain)


def present_feature_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each map's present features and the zones they belong to."""
    tables = MapTables(spark, data_dir)
    maps_with_features = restrict(
        tables.maps_with_rows, tables["zone_features"], "layer_id"
    )
    return coverage.present_feature_count(maps_with_features, tables.selection)


def coverage_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each postal map's coverage by department."""
    tables = MapTables(spark, data_dir)
    postal_features = select_postal_features(tables["zone_features"])
    return coverage.coverage_by(
        tables.maps_with_rows, tables.codes, postal_features, "dep"
    )


def weighted_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each map's coverage weighted by land area and by population."""
    tables = MapTables(spark, data_dir)
    return coverage.weighted_coverage(
        tables.maps_with_rows, tables.codes, tables["zone_features"]
    )


def fleet_home_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's coverage from its vehicles' home postal codes."""
    tables = MapTables(spark, data_dir)
    domain = build_zone_domain(select_postal_features(tables["zone_features"]))
    return demand.compute_fleet_home_coverage(tables["vehicles"], domain).select(
        "fleet_id",
        "layer_id",
        "n_vehicles",
        "n_no_code",
        "n_unknown",
        "n_selected",
        "n_zones",
        "coverage_pct",
    )


def contiguous_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each map's selected zones into connected components to identify isolated areas."""
    tables = MapTables(spark, data_dir)
    return neighbours.find_service_areas(tables.selection, tables.keyed)


def hops_to_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's hop distance to a map's coverage to identify expansion candidates."""
    tables = MapTables(spark, data_dir)
    return neighbours.compute_hops_to_coverage(tables.selection, tables.keyed)
