"""Routes for caller-supplied Python logic.

Native expressions are the default everywhere. These wrappers exist for users who bring
their own Python: a labelling function of the integer time, or a distance function over arrays
of coordinates. Both run Arrow-batched, never row by row over pickled tuples, and both are built
as closures so that worker processes receive them by value.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Distances of points (lat1, lon1) from points (lat2, lon2), given as four arrays of one length.
ArrayDistance = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def ship_by_value(fn):
    """Returns ``fn`` after arranging that functions of this package travel to Python
    workers by value, so executors need not have the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
    return fn


def label_udf(fn: Callable[[int | None], str | None]) -> Callable[..., Column]:
    """Wraps ``fn(int | None) -> str | None`` as a vectorised string UDF."""

    def apply(times: pd.Series) -> pd.Series:
        out = [fn(None if pd.isna(t) else int(t)) for t in times]
        return pd.Series(out, dtype=object)

    # Nondeterministic keeps the optimizer from duplicating the call when the label is
    # filtered on before an aggregate.
    return F.pandas_udf(ship_by_value(apply), "string").asNondeterministic()


def pairwise(fn: Callable[[float, float, float, float], float | None]) -> ArrayDistance:
    """Makes a function over arrays from one of two points, which is then called for every pair."""

    def over_arrays(*coordinates: np.ndarray) -> np.ndarray:
        return np.array([fn(*map(float, pair)) for pair in zip(*coordinates)], dtype="float64")

    return over_arrays


def distance_udf(fn: ArrayDistance) -> Callable[..., Column]:
    """Wraps ``fn(lat1, lon1, lat2, lon2)`` over arrays as a double UDF; NaN becomes NULL."""

    def apply(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
        return pd.Series(fn(*(c.to_numpy("float64") for c in (lat1, lon1, lat2, lon2))), dtype="float64")

    return F.pandas_udf(ship_by_value(apply), "double")


def nearest_place_udf(fn: ArrayDistance, places: Sequence[tuple[float, float]]) -> Callable[..., Column]:
    """UDF of (lat, lon) that gives the nearest of a few ``places`` (lat, lon) and its distance.

    ``fn`` is called once per batch and place. Equal distances go to the earlier place, a NaN
    distance never wins, and a point without any other distance gets NULLs.
    """

    def apply(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
        lats, lons = lat.to_numpy("float64"), lon.to_numpy("float64")
        least, place = np.full(len(lats), np.nan), np.full(len(lats), -1)
        for i, (place_lat, place_lon) in enumerate(places):
            found = np.asarray(fn(lats, lons, np.full(len(lats), place_lat), np.full(len(lats), place_lon)), dtype="float64")
            nearer = (found < least) | (np.isnan(least) & ~np.isnan(found))
            least[nearer], place[nearer] = found[nearer], i
        return pd.DataFrame({"distance": least, "place": pd.Series(place, dtype="Int32").mask(place < 0)})

    return F.pandas_udf(ship_by_value(apply), "distance double, place int")
