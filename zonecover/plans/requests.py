"""Reports on map requests: requested codes, their zone matches and the resulting selections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.functions.codes import POSTAL
from zonecover.operators import (
    demand,
    diagnostics,
    editions,
    matching,
    selection,
    similarity,
)
from zonecover.operators.joins import lookup, restrict
from zonecover.operators.ordering import number_rows
from zonecover.operators.zones import LAYER_KEY, ZONE, build_zone_domain
from zonecover.plans.inputs import MapTables


def explode_zone_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each map's comma-separated zone list into one normalised code per row."""
    items = matching.explode_zone_list(MapTables(spark, data_dir).maps)
    return items.select(
        "map_id", F.col("place").alias("pos"), F.col("cell").alias("item"), "code"
    )


def distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each map's imported codes without repeats and missing cells, in request order."""
    return _number_in_request_order(MapTables(spark, data_dir).codes)


def matched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map's imported codes that exist in its layer, in request order."""
    return _number_in_request_order(MapTables(spark, data_dir).selection, "n_features")


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map's imported codes that do not exist in its layer, in request order."""
    tables = MapTables(spark, data_dir)
    return _number_in_request_order(
        matching.get_unmatched_codes(tables.codes, tables.domain)
    )


def diagnose_unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why imported cells are unmatched, and which zone a simple correction would match."""
    tables = MapTables(spark, data_dir)
    cells = matching.deduplicate_cells(tables.maps, tables.cells)
    return diagnostics.diagnose_unmatched(cells, tables.domain).withColumnRenamed(
        "cell", "cp"
    )


def suggest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an existing postal zone for each unmatched code that differs from it by one typo."""
    tables = MapTables(spark, data_dir)
    is_postal = F.col("map_mode") == POSTAL
    codes = tables.codes.filter(is_postal)
    domain = tables.domain.filter(is_postal)
    return diagnostics.suggest_codes(codes, domain).drop("map_mode")


def rematch_on_newest_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imported codes whose match would change on the territory's latest edition."""
    tables = MapTables(spark, data_dir)
    return editions.rematch_on_latest_edition(
        tables.codes, tables["zone_layers"], tables.domain
    )


def selected_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually picked codes that match no feature on their map."""
    tables = MapTables(spark, data_dir)
    unmatched_picks = selection.find_unmatched_picks(tables.maps, tables.domain)
    return unmatched_picks.select("map_id", "code", "position")


def search_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones matching each map's search, flagging those in the default selection."""
    tables = MapTables(spark, data_dir)
    is_default = F.col("position") <= selection.DEFAULT_SELECTION_SIZE
    hits = selection.search_zones(tables.maps, tables.domain)
    return hits.select("map_id", "code", "position", is_default.alias("is_default"))


def default_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five zones preselected in each map's picker, based on its search."""
    tables = MapTables(spark, data_dir)
    return selection.default_selection(tables.maps, tables.domain).drop(*LAYER_KEY)


def invert_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones not covered by each map's imported codes."""
    tables = MapTables(spark, data_dir)
    uncovered = selection.invert_selection(
        tables.maps_with_rows, tables.codes, tables.domain
    )
    return uncovered.drop(*LAYER_KEY)


def resolve_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each map's selection by precedence: manual picks, imported codes, then default."""
    tables = MapTables(spark, data_dir)
    resolved = selection.resolve_selection(tables.maps, tables.selection, tables.domain)
    return resolved.select("map_id", "code", "origin")


def quick_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selection after applying select all, select none or invert to a map's picks."""
    tables = MapTables(spark, data_dir)
    maps = tables.maps.filter(F.col("quick_action").isin(*selection.QUICK_ACTIONS))
    picked_zones = selection.get_picked_zones(maps, tables.domain)
    selected_zones = selection.apply_quick_action(maps, picked_zones, tables.domain)
    return lookup(selected_zones, maps, "map_id").select(
        "map_id", "code", "quick_action"
    )


def top_requested_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zones by number of requesting accounts, per layer and mode."""
    tables = MapTables(spark, data_dir)
    top_zones = demand.find_top_requested_zones(tables.maps, tables.selection)
    return top_zones.select(*ZONE, "position", "n_accounts", "n_maps", "n_rows")


def never_requested_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones of layers in use that appear in no import, zone list or manual pick."""
    tables = MapTables(spark, data_dir)
    requested_zones = (
        tables.codes.select(*ZONE)
        .union(matching.explode_zone_list(tables.maps).select(*ZONE))
        .union(selection.manual_picks(tables.maps).select(*ZONE))
    )
    return (
        build_zone_domain(tables.keyed, F.sum("population").alias("population"))
        .join(requested_zones.distinct(), ZONE, "left_anti")
        .transform(restrict, tables.maps, LAYER_KEY)
    )


def approx_requested_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct requested codes and requesting accounts per layer."""
    tables = MapTables(spark, data_dir)
    return demand.estimate_demand(tables.maps, tables.cells)


def selection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones added and removed between an account's consecutive maps."""
    tables = MapTables(spark, data_dir)
    maps = matching.semi_join_maps(tables.maps, tables["request_rows"])
    return demand.compute_selection_changes(maps, tables.selection)


def similar_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of maps with nearly identical zone selections."""
    return similarity.find_similar_maps(MapTables(spark, data_dir).selection)


def _number_in_request_order(codes: DataFrame, *extra_cols: str) -> DataFrame:
    columns = ["map_id", "code", "first_row_id", "n_rows"]
    rows = codes.withColumnRenamed("first_place", "first_row_id").select(
        *columns, *extra_cols
    )
    return number_rows(rows, ["map_id"], ["first_row_id"]).select(
        *columns, "position", *extra_cols
    )
