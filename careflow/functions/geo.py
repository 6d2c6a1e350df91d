"""Geospatial column expressions using a spherical Earth model.

Locations are converted to Earth-centred Cartesian coordinates in kilometres. Chord length is
monotonic in great-circle distance and needs no special handling at the poles or the antimeridian.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that latitude and longitude, in degrees, are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> list[Column]:
    """Convert latitude and longitude in degrees to ``x``, ``y`` and ``z`` columns."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return [
        (component * EARTH_RADIUS_KM).alias(axis)
        for component, axis in zip(unit_vector, AXES)
    ]


def length(components: Iterable[Column]) -> Column:
    """Return the Euclidean norm of a vector given its components."""
    return F.sqrt(
        reduce(operator.add, (component * component for component in components))
    )


def chord_to_great_circle_km(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in kilometres."""
    sin_half_angle = chord_km / (2 * EARTH_RADIUS_KM)
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.when(sin_half_angle > 1, 1.0).otherwise(sin_half_angle))
    )
