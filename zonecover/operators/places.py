"""Zone presence and charging sites derived from vehicle position history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecover.functions.digests import set_digest, value_digest
from zonecover.functions.signals import has_position
from zonecover.operators.containment import locate_points
from zonecover.operators.graphs import connected_components
from zonecover.operators.joins import lookup, restrict
from zonecover.operators.shapes import drawable
from zonecover.storage.scratch import materialize

CELLS_PER_DEGREE = 1000

# Cell IDs are row-major. A row spans more than 360 degrees, so nothing wraps at the antimeridian.
_GRID_ROW_WIDTH = 400 * CELLS_PER_DEGREE
_FORWARD_NEIGHBOUR_OFFSETS = [
    1,
    _GRID_ROW_WIDTH - 1,
    _GRID_ROW_WIDTH,
    _GRID_ROW_WIDTH + 1,
]


def vehicle_zone_presence(
    history: DataFrame, vehicles: DataFrame, keyed_features: DataFrame
) -> DataFrame:
    """Aggregate point count, vehicle count and latest timestamp per fleet and zone of its layer."""
    # Parked vehicles repeat their position, so pre-aggregate to locate each position only once.
    points = (
        history.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("vin", F.col("lon").alias("x"), F.col("lat").alias("y"))
        .agg(F.count("*").alias("n_points"), F.max("ts").alias("last_ts"))
        .transform(lookup, vehicles.select("vin", "fleet_id", "layer_id"), "vin")
    )
    # Likewise, deduplicate shapes so each is tested once, however many features and codes share it.
    rings = F.col("rings")
    shape_id = value_digest(F.col("layer_id"), F.transform(rings, F.size), rings)
    fleet_features = restrict(
        keyed_features.filter(F.col("code").isNotNull()),
        vehicles,
        "layer_id",
        bulky=True,
    )
    features = drawable(fleet_features).withColumn("shape_id", shape_id)

    # Group a vehicle's points by the set of shapes containing them (``patch``). Each group counts
    # once per zone, which avoids double counting where several of the zone's shapes overlap.
    visit_key = ["fleet_id", "layer_id", "vin", "patch"]
    return (
        locate_points(points, features.dropDuplicates(["shape_id"]))
        .withColumn(
            "patch", set_digest("shape_id", Window.partitionBy("vin", "x", "y"))
        )
        .groupBy(*visit_key, "shape_id")
        .agg(F.sum("n_points").alias("n_points"), F.max("last_ts").alias("last_ts"))
        .transform(lookup, features.select("shape_id", "code").distinct(), "shape_id")
        .select(*visit_key, "code", "n_points", "last_ts")
        .distinct()
        .groupBy("fleet_id", "layer_id", "code")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.count_distinct("vin").alias("n_vehicles"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def charging_sites(history: DataFrame) -> DataFrame:
    """Cluster adjacent grid cells with charging activity into sites, keyed by their lowest cell."""
    cell_cols = {
        f"cell_{axis}": F.floor(F.col(axis) * CELLS_PER_DEGREE)
        for axis in ("lat", "lon")
    }
    visits = materialize(
        history.filter(F.col("charging") & has_position())
        .withColumns(cell_cols)
        .groupBy(*cell_cols, "vin")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("lat").alias("lat"),
            F.sum("lon").alias("lon"),
        )
        .withColumn("node", F.col("cell_lat") * _GRID_ROW_WIDTH + F.col("cell_lon"))
    )
    occupied_cells = visits.select("node").distinct()
    neighbour_ids = F.array(
        *(F.col("node") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS)
    )
    edges = occupied_cells.select(
        F.lit(0).alias("graph"),
        F.col("node").alias("a"),
        F.explode(neighbour_ids).alias("b"),
    ).join(occupied_cells.toDF("b"), "b")
    return (
        lookup(visits, connected_components(materialize(edges)), "node", "left")
        .groupBy(F.coalesce("component", "node"))
        .agg(
            *(F.min_by(axis, "node").alias(axis) for axis in cell_cols),
            F.count_distinct("node").alias("n_cells"),
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("vin").alias("n_vehicles"),
            *((F.sum(axis) / F.sum("n_rows")).alias(axis) for axis in ("lat", "lon")),
        )
        .select(*cell_cols, "n_cells", "n_rows", "n_vehicles", "lat", "lon")
    )
