"""Series of crimes of one kind that follow each other closely in place and time.

The map and the calendar are cut into large tiles. A crime near the border of a tile also goes to the tile
behind it, so every close pair meets in some tile, where one task links its crimes of one kind. Only crimes that
are in several tiles, or have rows far apart, then join series of different tiles, so few links cross the network.

Comparing all pairs of a tile would cost the square of a busy corner's crimes. Instead, places and days are cut into boxes
so small that all crimes within a box are linked anyway. Only different boxes are compared, by their distinct
places, and a single close pair settles it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.functions.geo import EARTH_RADIUS_MILES, haversine_arrays
from patrolstat.functions.parsing import report_date
from patrolstat.operators.components import connected_groups
from patrolstat.plans import common
from patrolstat.sources.sinks import write_parquet
from patrolstat.sources.workspace import work_dir

MAX_MILES, MAX_DAYS = 0.25, 14
#: Pairs of places that are compared in one go.
CHUNK = 2**18
#: Boxes along each side of a tile, and in its days.
TILE, TILE_SPANS = 64, 32
MILES_PER_DEGREE = EARTH_RADIUS_MILES * math.pi / 180
#: Boxes are this much smaller, and searches this much wider, than exact geometry on a sphere asks for.
SPARE = 1e-3


class _Grid:
    """Boxes whose crimes are all within ``miles`` and ``days`` of each other, and tiles of many boxes."""

    def __init__(self, miles: float, days: int) -> None:
        self.miles, self.days, self.reach = miles, days, max(miles, 1e-9) / MILES_PER_DEGREE * (1 + SPARE)
        self.height = self.reach / math.sqrt(2) * (1 - 3 * SPARE)
        self.side, self.term, self.chunk = self.height * TILE, (days + 1) * TILE_SPANS, CHUNK

    def tiles(self, crimes: DataFrame) -> DataFrame:
        """Each crime with every ``tile`` within half the distance and days that may link it.

        A tile goes by a hash; two tiles of one hash would only be searched together.
        """
        farthest = F.least(F.abs("lat") + self.reach, F.lit(89.9))
        sideways = F.lit(self.reach * (1 + SPARE)) / F.cos(F.radians(farthest))
        around = lambda at, reach, size: F.explode(F.sequence(F.floor((at - reach / 2) / size), F.floor((at + reach / 2) / size)))
        found = crimes.withColumn("tile_row", around(F.col("lat"), F.lit(self.reach), self.side))
        found = found.withColumn("tile_column", around(F.col("lon"), sideways, self.side))
        found = found.withColumn("tile_term", around(F.col("day"), F.lit(self.days), self.term))
        return found.select(F.xxhash64("tile_row", "tile_column", "tile_term").alias("tile"), *crimes.columns)

    def link(self, number: np.ndarray, lat: np.ndarray, lon: np.ndarray, day: np.ndarray) -> np.ndarray:
        """For each of the numbers 0, 1, ... the smallest one that links lead to."""
        widest, farthest = np.abs(lat).min(), min(np.abs(lat).max() + self.reach, 89.9)
        width = min(self.height / max(math.cos(math.radians(widest)), 1e-6), 360.0)
        aside = math.ceil(self.reach * (1 + SPARE) / math.cos(math.radians(farthest)) / width)
        up = math.ceil(self.reach / self.height)
        row, column = (np.floor((v - v.min()) / size).astype(np.int64) for v, size in ((lat, self.height), (lon, width)))
        # Steps to a box around never lead past the free boxes at the end of a row to one of another row.
        columns, rows = column.max() + 1 + 2 * aside, row.max() + 1 + 2 * up
        box = ((day - day.min()) // (self.days + 1) * rows + row) * columns + column

        order = np.lexsort((lon, lat, box))
        number, lat, lon, day, box = (v[order] for v in (number, lat, lon, day, box))
        same = box[1:] == box[:-1]
        group = _merge(np.arange(number.max() + 1), number[1:][same], number[:-1][same])
        place = np.flatnonzero(np.r_[True, ~same | (lat[1:] != lat[:-1]) | (lon[1:] != lon[:-1])])
        first, last = np.minimum.reduceat(day, place), np.maximum.reduceat(day, place)
        number, lat, lon = number[place], lat[place], lon[place]
        boxes, start, size = np.unique(box[place], return_index=True, return_counts=True)
        own = np.repeat(np.arange(len(boxes)), size)
        # One place of every box comes first: it often settles what the others would be compared for.
        by_turn = np.argsort(np.arange(len(own)) - start[own], kind="stable")
        steps = [(s, r, c) for s in (0, 1) for r in range(-up, up + 1) for c in range(-aside, aside + 1) if (s, r, c) > (0, 0, 0)]
        for s, r, c in steps:
            wanted = boxes + (s * rows + r) * columns + c
            to = np.minimum(np.searchsorted(boxes, wanted), len(boxes) - 1)
            left = by_turn[(boxes[to] == wanted)[own[by_turn]]]
            while len(left):
                left = left[group[number[left]] != group[number[start[to[own[left]]]]]]
                ends = np.cumsum(size[to[own[left]]])
                now = left[: max(1, np.searchsorted(ends, self.chunk))]
                left, ends = left[len(now) :], ends[: len(now)]
                many = size[to[own[now]]]
                one = np.repeat(now, many)
                other = np.arange(len(one)) - np.repeat(ends - many, many) + start[to[own[one]]]
                close = first[other] - last[one] <= self.days
                one, other = one[close], other[close]
                close = haversine_arrays(lat[one], lon[one], lat[other], lon[other]) <= self.miles
                group = _merge(group, number[one[close]], number[other[close]])
        return group


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group``, the smallest node of each node's group, after linking every a[i] with b[i]."""
    while True:
        a, b = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        a, b = a[a != b], b[a != b]
        if not len(a):
            return group
        group = group.copy()
        np.minimum.at(group, b, a)
        while (group[group] != group).any():
            group = group[group]


def find_series(crimes: DataFrame, max_miles: float = MAX_MILES, max_days: int = MAX_DAYS) -> DataFrame:
    """Series of two or more report numbers: (crm_cd, series_id, incidents, first_date, last_date).

    Report numbers are linked if rows of theirs with the same ``crm_cd`` lie at most ``max_miles`` and
    ``max_days`` apart, and a series is all that links lead to. ``series_id`` is its smallest report number. Rows
    without a readable place (or at 0, 0), date, code or report number are left out. Repeated rows change nothing.
    """
    grid = _Grid(max_miles, max_days)
    rows = common.located(crimes, ("dr_no", "crm_cd", "date_occ")).where("NOT (lat = 0 AND lon = 0)")
    usable = rows.select("dr_no", "crm_cd", "lat", "lon", F.unix_date(report_date("date_occ")).alias("day"))
    usable = usable.where("dr_no IS NOT NULL AND crm_cd IS NOT NULL AND day IS NOT NULL")

    def linked(tile: pd.DataFrame) -> pd.DataFrame:
        """Each report number of a tile with the smallest one that links within the tile lead to, null if it has none."""
        numbers, number = np.unique(tile["dr_no"].to_numpy(object), return_inverse=True)
        day = tile["day"].to_numpy(np.int64)
        group = grid.link(number, tile["lat"].to_numpy(), tile["lon"].to_numpy(), day)
        days = pd.Series(day).groupby(number)
        part = np.where(np.bincount(group)[group] > 1, numbers[group], None)
        return pd.DataFrame({"crm_cd": tile["crm_cd"].iloc[0], "dr_no": numbers, "part": part, "first": days.min(), "last": days.max()})

    found = grid.tiles(usable).groupBy("crm_cd", "tile").applyInPandas(linked, "crm_cd string, dr_no string, part string, first int, last int")
    # A number in several parts counts for the smallest of them, which it links with the others.
    own = Window.partitionBy("crm_cd", "dr_no")
    found = found.withColumn("series", F.min("part").over(own)).withColumn("turn", F.row_number().over(own.orderBy("part")))
    parts = found.where("series IS NOT NULL").groupBy("crm_cd", "series", F.expr("nullif(part, series)").alias("other")).agg(
        F.count_if(F.col("turn") == 1).alias("incidents"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    parts = write_parquet(parts, work_dir(crimes.sparkSession, "series"))
    node = lambda name: F.struct("crm_cd", F.col(name).alias("dr_no"))
    groups = connected_groups(parts.where("other IS NOT NULL").select(node("series").alias("a"), node("other").alias("b")))
    whole = groups.select("node.crm_cd", F.col("node.dr_no").alias("series"), F.col("group.dr_no").alias("whole"))
    date = lambda day: F.date_from_unix_date(day)
    return parts.join(whole, ["crm_cd", "series"], "left").groupBy("crm_cd", F.coalesce("whole", "series").alias("series_id")).agg(
        F.sum("incidents").alias("incidents"), date(F.min("first")).alias("first_date"), date(F.max("last")).alias("last_date")
    )


def crime_series(spark: SparkSession, data_dir: str, max_miles: float = MAX_MILES, max_days: int = MAX_DAYS) -> DataFrame:
    """Series among all crimes of both report files."""
    return find_series(common.crimes(spark, data_dir), max_miles, max_days)
