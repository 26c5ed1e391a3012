"""Great-circle distances and planar polygons. A point is a struct with ``x`` and ``y`` fields."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.numbers import ColumnOrName, clip, finite_or_default

EARTH_RADIUS_KM = 6373.0


def haversine_km(
    latitude: ColumnOrName, longitude: ColumnOrName, centre: tuple[float, float]
) -> Column:
    """Return the great-circle distance to ``centre`` (latitude, longitude), or null if a coordinate is not finite."""
    lat = F.radians(finite_or_default(latitude))
    lon = F.radians(finite_or_default(longitude))
    centre_lat, centre_lon = map(math.radians, centre)
    lat_term = F.sin((lat - centre_lat) / 2) ** 2
    lon_term = F.cos(lat) * math.cos(centre_lat) * F.sin((lon - centre_lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clip(lat_term + lon_term, 0.0, 1.0)))


def ring_edges(points: Column) -> Column:
    """Return the edges ``(x1, y1, x2, y2)`` of a ring, including the closing edge from the last point to the first."""
    ends = F.concat(F.slice(points, 2, F.array_size(points)), F.slice(points, 1, 1))
    return F.arrays_zip(
        points.x.alias("x1"),
        points.y.alias("y1"),
        ends.x.alias("x2"),
        ends.y.alias("y2"),
    )
