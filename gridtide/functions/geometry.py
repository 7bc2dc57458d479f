"""Helpers for polygons stored as arrays of rings, outer ring first. A ring lists [longitude, latitude] points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LONGITUDE, LATITUDE = 0, 1


def outer_ring(coordinates: Column) -> Column:
    """Return a polygon's outer (first) ring, or null if it is missing or empty."""
    ring = F.get(coordinates, 0)
    return F.when(F.array_size(ring) > 0, ring)


def axis_values(ring: Column, axis: int) -> Column:
    """Return a ring's longitudes or latitudes, in order."""
    return F.transform(ring, lambda point: point[axis])


def point_mean(ring: Column, axis: int) -> Column:
    """Return the mean of a ring's points along one axis, including the duplicate closing point."""
    return F.aggregate(
        ring, F.lit(0.0), lambda acc, point: acc + point[axis]
    ) / F.array_size(ring)


def centroid_columns(ring: Column) -> dict[str, Column]:
    return {
        "centroid_latitude": point_mean(ring, LATITUDE),
        "centroid_longitude": point_mean(ring, LONGITUDE),
    }


def box_centre(ring: Column, axis: int) -> Column:
    """Return the midpoint of a ring's bounding box along one axis."""
    values = axis_values(ring, axis)
    return (F.array_min(values) + F.array_max(values)) / 2
