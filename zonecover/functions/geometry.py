"""Planar geometry measurements.

A shape is an array of rings, and a ring is an array of ``struct<x, y>``. Exterior rings are
clockwise and holes counter-clockwise. A ring whose endpoints differ is implicitly closed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Geometry types. Line parts are also stored as rings but are not closed, and each point of a
# point geometry is stored as a single-point ring.
POLYGON, LINE, POINT = "Polygon", "Line", "Point"

RINGS_TYPE = "array<array<struct<x:double,y:double>>>"
GEOMETRY_TYPE = f"struct<kind:string,rings:{RINGS_TYPE}>"
BOUNDS = ["xmin", "ymin", "xmax", "ymax"]


def polygon(rings: Column) -> Column:
    """Build a polygon geometry from ``rings``, or return null if ``rings`` is null."""
    return F.when(rings.isNotNull(), F.struct(F.lit(POLYGON), rings)).cast(
        GEOMETRY_TYPE
    )


def ring_count(rings: Column) -> Column:
    """Return the number of rings, or 0 for a null shape."""
    return F.coalesce(F.array_size(rings), F.lit(0)).cast("long")


def has_rings(rings: Column) -> Column:
    """Return whether the shape has at least one ring. Never null."""
    return ring_count(rings) > 0


def point_count(rings: Column) -> Column:
    """Return the number of stored points, or 0 for a null shape."""
    return F.coalesce(F.array_size(F.flatten(rings)), F.lit(0)).cast("long")


def bounds(rings: Column) -> dict[str, Column]:
    """Return the bounding box columns, keyed by name. They are null if the shape has no points."""
    points = F.flatten(rings)
    return {
        "xmin": F.array_min(points["x"]),
        "ymin": F.array_min(points["y"]),
        "xmax": F.array_max(points["x"]),
        "ymax": F.array_max(points["y"]),
    }


def next_points(ring: Column) -> Column:
    """Return the successor of each point in a ring, wrapping from the last to the first."""
    return F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))


def signed_area(rings: Column) -> Column:
    """Sum the signed ring areas (counter-clockwise is positive). Returns 0 for a null shape."""

    def compute_shoelace_sum(ring: Column) -> Column:
        # Use the first point as the origin to keep precision when coordinates are in the millions.
        x0, y0 = F.get(ring, 0)["x"], F.get(ring, 0)["y"]
        return _array_sum(
            F.zip_with(
                ring,
                next_points(ring),
                lambda p, q: (p["x"] - x0) * (q["y"] - y0)
                - (q["x"] - x0) * (p["y"] - y0),
            )
        )

    return F.coalesce(
        _array_sum(F.transform(rings, compute_shoelace_sum)) / 2, F.lit(0.0)
    )


def area(rings: Column) -> Column:
    """Return the area of a shape, excluding its holes."""
    return F.abs(signed_area(rings))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
