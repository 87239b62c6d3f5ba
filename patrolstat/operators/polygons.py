"""Which polygon holds a point: a join over a grid, never over all pairs.

Polygons go into the cells that they may touch, in a grid fine enough for their size: cells are a power of two
wide and at least a quarter as wide as the polygon, so each polygon is in 25 cells at most. Points look
into their own cell in each of the few grids in use. A coarse cell holds more points than a fine one, so its
points are dealt into as many more parts, and its few polygons are copied to each.

Polygons may overlap, and then only the first one by rank counts. So where a polygon covers a whole cell, all
later ones leave that cell. What a point is compared with hence doesn't grow with the number of polygons around it.

Only pairs whose bounding boxes match are tested exactly: a ring holds a point if a line from it crosses the
ring an odd number of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstat.sources.workspace import ensure_checkpoint_dir

#: Points nearer to an edge than this many degrees lie on it; coordinates are not exact beyond that.
ON_EDGE = 3e-14
#: Cells are at least 2**FINEST degrees wide.
FINEST = -24
MOST_PARTS = 1024
#: Cells are this many powers of two narrower than their polygons, so that one polygon can cover a cell.
NARROWER = 2
#: Covered cells are sent to every task if they are no more than this.
MOST_SENT = 500_000


def _edges(ring: Column) -> Column:
    """Lines between neighbouring corners, and from the last to the first."""
    shifted = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    return F.zip_with(ring, shifted, lambda a, b: F.struct(a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")))


def _side(edge: Column, x: Column, y: Column) -> Column:
    """Positive left of the edge, negative right of it."""
    return (edge["x2"] - edge["x1"]) * (y - edge["y1"]) - (edge["y2"] - edge["y1"]) * (x - edge["x1"])


def _on_edge(edge: Column, x: Column, y: Column) -> Column:
    length = F.abs(edge["x2"] - edge["x1"]) + F.abs(edge["y2"] - edge["y1"])
    between = lambda v, a, b: (v >= F.least(a, b) - ON_EDGE) & (v <= F.greatest(a, b) + ON_EDGE)
    return (
        between(x, edge["x1"], edge["x2"]) & between(y, edge["y1"], edge["y2"]) & (F.abs(_side(edge, x, y)) <= length * ON_EDGE)
    )


def _encloses(edges: Column, x: Column, y: Column) -> Column:
    crossed = F.filter(edges, lambda e: ((e["y1"] > y) != (e["y2"] > y)) & ((_side(e, x, y) > 0) == (e["y2"] > e["y1"])))
    return F.size(crossed) % 2 == 1


def holds_point(rings: Column, x: Column, y: Column) -> Column:
    """Whether a polygon of ``rings`` of edges holds a point: on any edge, or within the first ring and no later one."""
    touched = F.exists(rings, lambda ring: F.exists(ring, lambda e: _on_edge(e, x, y)))
    hole = F.exists(F.slice(rings, 2, F.size(rings)), lambda ring: _encloses(ring, x, y))
    return touched | (_encloses(F.get(rings, F.lit(0)), x, y) & ~hole)


def _covers(rings: Column, west: Column, south: Column, width: Column) -> Column:
    """Whether a polygon surely holds all points of a cell: it holds the middle, and no edge comes near the cell."""
    east, north = west + width, south + width

    def apart(e: Column) -> Column:
        beside = (F.greatest(e["x1"], e["x2"]) < west) | (F.least(e["x1"], e["x2"]) > east)
        beyond = (F.greatest(e["y1"], e["y2"]) < south) | (F.least(e["y1"], e["y2"]) > north)
        sides = [_side(e, x, y) for x in (west, east) for y in (south, north)]
        near = (F.abs(e["x2"] - e["x1"]) + F.abs(e["y2"] - e["y1"])) * 1e-12
        return beside | beyond | (F.least(*sides) > near) | (F.greatest(*sides) < -near)

    return F.forall(rings, lambda ring: F.forall(ring, apart)) & holds_point(rings, west + width / 2, south + width / 2)


def _without_covered(held: DataFrame) -> DataFrame:
    """Polygons in cells (``level``, ``column``, ``row``), without those that come after one that covers the cell."""
    width = F.pow(F.lit(2.0), F.col("level"))
    west, south = F.col("column") * width, F.col("row") * width
    within = (west >= F.col("west")) & (west + width <= F.col("east")) & (south >= F.col("south")) & (south + width <= F.col("north"))
    covering = held.where(within).where(_covers(F.col("rings"), west, south, width))
    ensure_checkpoint_dir(held.sparkSession)
    first = covering.groupBy("level", "column", "row").agg(F.min("found").alias("first")).checkpoint()
    if first.count() <= MOST_SENT:
        first = F.broadcast(first)
    return held.join(first, ["level", "column", "row"], "left").where("first IS NULL OR found <= first").drop("first")


def _cells(low: Column, high: Column, level: Column) -> Column:
    width = F.pow(F.lit(2.0), level)
    return F.sequence(F.floor(low / width), F.floor(high / width))


def locate(points: DataFrame, polygons: DataFrame, x: str = "x", y: str = "y", rank: str = "id") -> DataFrame:
    """Every distinct point (``x``, ``y``) that a polygon holds, with the columns of the polygon of smallest ``rank``.

    ``polygons`` has ``rings`` (an array of rings of [x, y] corners, the first the outline, others holes) and
    further columns, which are returned. Where a ring starts changes nothing. Polygons without a ring hold nothing.
    """
    kept = [rank, *(c for c in polygons.columns if c not in (rank, "rings"))]
    corner = lambda pick, i: pick(F.transform(F.get("rings", F.lit(0)), lambda p: p[i]))
    shapes = polygons.where("size(rings) > 0 AND size(get(rings, 0)) > 0").select(
        F.struct(*kept).alias("found"),
        F.transform("rings", _edges).alias("rings"),
        corner(F.array_min, 0).alias("west"), corner(F.array_max, 0).alias("east"),
        corner(F.array_min, 1).alias("south"), corner(F.array_max, 1).alias("north"),
    )
    extent = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    own = F.greatest(F.ceil(F.log2(F.greatest(extent, F.lit(2.0**FINEST)))), F.lit(FINEST)).cast("int") - NARROWER
    shapes = shapes.withColumn("level", own)
    sizes = sorted((r["level"], r["count"]) for r in shapes.groupBy("level").count().collect())
    # Finer grids than most polygons need would only add lookups.
    usual, seen = FINEST - NARROWER, 0
    for level, n in sizes:
        if 2 * seen < sum(n for _, n in sizes):
            usual = level
        seen += n
    levels = sorted({max(level, usual) for level, _ in sizes}) or [usual]
    parts = F.least(F.pow(F.lit(4.0), F.col("level") - usual), F.lit(MOST_PARTS)).cast("int")
    held = (
        shapes.withColumn("level", F.greatest("level", F.lit(usual)))
        .withColumn("column", F.explode(_cells(F.col("west"), F.col("east"), F.col("level"))))
        .withColumn("row", F.explode(_cells(F.col("south"), F.col("north"), F.col("level"))))
    )
    held = _without_covered(held).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    width = F.pow(F.lit(2.0), F.col("level"))
    asked = (
        points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .select(F.col(x).alias("x"), F.col(y).alias("y"))
        .distinct()
        .withColumn("level", F.explode(F.array(*map(F.lit, levels))))
        .withColumn("column", F.floor(F.col("x") / width))
        .withColumn("row", F.floor(F.col("y") / width))
        .withColumn("part", F.pmod(F.xxhash64("x", "y"), parts).cast("int"))
    )
    near = asked.join(held, ["level", "column", "row", "part"]).where("x BETWEEN west AND east AND y BETWEEN south AND north")
    # The two rings' edges may be long, so the exact test waits for the boxes.
    found = near.where(holds_point(F.col("rings"), F.col("x"), F.col("y")))
    best = found.groupBy("x", "y").agg(F.min("found").alias("found"))
    return best.select(F.col("x").alias(x), F.col("y").alias(y), "found.*")
