"""Point-in-polygon spatial join using only equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecover.functions.geometry import BOUNDS, bounds, point_count
from zonecover.operators.joins import broadcast_if_small, lookup
from zonecover.operators.shapes import ring_edges
from zonecover.storage.scratch import materialize


def locate_points(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return one row per point and containing shape in the same layer, with its ``shape_id``.

    ``points`` must have distinct rows with ``layer_id``, ``x`` and ``y``. ``shapes`` must have
    ``layer_id``, ``rings`` and a unique ``shape_id``. Containment uses ray casting: a point is
    inside if an eastward ray crosses an odd number of edges. A point exactly on an edge is treated
    as just east of it, or just north if the edge is horizontal.

    A grid index finds the shapes whose bounding box contains the point. Each shape is also split
    into horizontal bands, so a point is tested only against the edges in its band.
    """
    shapes = materialize(
        shapes.select("layer_id", "shape_id", "rings")
        .withColumns(bounds(F.col("rings")))
        .withColumn("n_bands", F.floor(F.sqrt(point_count(F.col("rings")))))
    ).filter((F.col("xmin") < F.col("xmax")) & (F.col("ymin") < F.col("ymax")))
    x = F.col("x")
    y = F.col("y")
    south = F.col("south")
    north = F.col("north")
    edge_x = (north["x"] - south["x"]) * (y - south["y"]) / (
        north["y"] - south["y"]
    ) + south["x"]
    return (
        _join_bounding_boxes(points, shapes.drop("rings"))
        .select(*points.columns, "shape_id", _band_index(y).alias("band"))
        .transform(
            lookup,
            broadcast_if_small(_explode_edges_by_band(shapes)),
            ["shape_id", "band"],
        )
        .filter((south["y"] <= y) & (y < north["y"]) & (x < edge_x))
        .groupBy(*points.columns, "shape_id")
        .agg(F.count("*").alias("n_crossings"))
        .filter(F.col("n_crossings").bitwiseAND(1) == 1)
        .drop("n_crossings")
    )


def _join_bounding_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join points to the bounding boxes that contain them, using a hierarchical grid.

    Each box is indexed at a cell size equal to its longest side rounded up to a power of two, so it
    overlaps at most four cells. Each point probes one cell per grid level used by its layer.
    """
    longest_side = F.greatest(
        F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")
    )
    with_cell_size = boxes.withColumn(
        "cell_size", F.pow(2.0, F.ceil(F.log2(longest_side)))
    )

    def cell_index(coordinate: str) -> Column:
        return F.floor(F.col(coordinate) / F.col("cell_size"))

    grid_cols = F.sequence(cell_index("xmin"), cell_index("xmax"))
    grid_rows = F.sequence(cell_index("ymin"), cell_index("ymax"))
    cells = with_cell_size.withColumn("column", F.explode(grid_cols)).withColumn(
        "row", F.explode(grid_rows)
    )
    xmin, ymin, xmax, ymax = map(F.col, BOUNDS)
    return (
        lookup(
            points,
            with_cell_size.select("layer_id", "cell_size").distinct(),
            "layer_id",
        )
        .withColumns({"column": cell_index("x"), "row": cell_index("y")})
        .transform(
            lookup,
            broadcast_if_small(cells),
            ["layer_id", "cell_size", "column", "row"],
        )
        .filter(F.col("x").between(xmin, xmax) & F.col("y").between(ymin, ymax))
    )


def _explode_edges_by_band(shapes: DataFrame) -> DataFrame:
    """Return each non-horizontal edge's ``south`` and ``north`` endpoints per band it spans."""
    endpoints = [
        F.struct(F.col(f"y{n}").alias("y"), F.col(f"x{n}").alias("x")) for n in (1, 2)
    ]
    bands = F.sequence(
        _band_index(F.least("y1", "y2")), _band_index(F.greatest("y1", "y2"))
    )
    return (
        ring_edges(shapes, ["shape_id", "ymin", "ymax", "n_bands"])
        .filter(F.col("y1") != F.col("y2"))
        .select(
            "shape_id",
            F.least(*endpoints).alias("south"),
            F.greatest(*endpoints).alias("north"),
            F.explode(bands).alias("band"),
        )
    )


def _band_index(y: Column) -> Column:
    normalized_y = F.try_divide(y - F.col("ymin"), F.col("ymax") - F.col("ymin"))
    return F.floor(normalized_y * F.col("n_bands"))
