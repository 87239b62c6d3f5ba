"""Great-circle distance on a sphere, in miles, from coordinates in degrees."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in miles used by every distance in the reports.
EARTH_RADIUS_MILES = 3958.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_term(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """sin²(Δφ/2) + cos φ1·cos φ2·sin²(Δλ/2), which grows with the distance and is cheaper to compare."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    north = F.sin(F.radians(lat2 - lat1) / 2)
    east = F.sin(F.radians(lon2 - lon1) / 2)
    return north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * (east * east)


def miles_of_term(term: Column | str, radius: float = EARTH_RADIUS_MILES) -> Column:
    """The distance 2R·asin(√term).

    Rounding can push the term just above 1 for near-antipodal points, where asin gives NaN;
    ``nanvl`` maps that to the half circumference.
    """
    return F.lit(2.0 * radius) * F.nanvl(F.asin(F.sqrt(_col(term))), F.lit(math.pi / 2))


def haversine_miles(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    radius: float = EARTH_RADIUS_MILES,
) -> Column:
    """Distance between two points; NULL when an input is NULL."""
    return miles_of_term(haversine_term(lat1, lon1, lat2, lon2), radius)


def _on_unit_sphere(latitude: float, longitude: float) -> tuple[float, float, float]:
    north, east = math.radians(latitude), math.radians(longitude)
    ring = math.cos(north)
    return ring * math.cos(east), ring * math.sin(east), math.sin(north)


def haversine_python(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_MILES):
    """The same distance for plain Python floats, from the straight line between the two points
    on a unit sphere; None when an input is None."""
    if None in (lat1, lon1, lat2, lon2):
        return None
    line = math.dist(_on_unit_sphere(lat1, lon1), _on_unit_sphere(lat2, lon2))
    return 2.0 * radius * math.asin(min(line / 2.0, 1.0))


def haversine_arrays(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_MILES) -> np.ndarray:
    """The same distances for arrays of coordinates, NaN where one is NaN."""
    north1, east1, north2, east2 = map(np.radians, (lat1, lon1, lat2, lon2))
    ring1, ring2 = np.cos(north1), np.cos(north2)
    line = np.sqrt(
        (ring1 * np.cos(east1) - ring2 * np.cos(east2)) ** 2
        + (ring1 * np.sin(east1) - ring2 * np.sin(east2)) ** 2
        + (np.sin(north1) - np.sin(north2)) ** 2
    )
    return 2.0 * radius * np.arcsin(np.minimum(line / 2.0, 1.0))
