"""Points in polygons against exact fractions, and crimes per ZIP area against a plain loop over all blocks."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from patrolstat.operators import polygons as operator
from patrolstat.operators.polygons import locate
from patrolstat.plans import census, income
from patrolstat.plans.common import crimes, located


def holds(rings, x, y):
    """Exact for numbers as written: on an edge, or inside the first ring and outside the others."""
    exact = lambda v: Fraction(repr(v))
    x, y, inside = exact(x), exact(y), []
    for ring in rings:
        odd = False
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1], strict=True):
            x1, y1, x2, y2 = map(exact, (x1, y1, x2, y2))
            side = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if side == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return True
            odd ^= (y1 > y) != (y2 > y) and (side > 0) == (y2 > y1)
        inside.append(odd)
    return bool(inside) and inside[0] and not any(inside[1:])


def test_polygons_of_all_sizes_with_holes_and_edges(spark):
    rng = random.Random(11)
    shapes, points = [], [(0.0, 0.0), (None, 1.0), (250.0, 3.0)]
    for number in range(60):
        size = 10.0 ** rng.randint(-3, 1)
        cx, cy = round(rng.uniform(-118.4, -118.2), 5), round(rng.uniform(33.9, 34.1), 5)
        ring = lambda r, n: [[round(cx + r * math.cos(k * 2 * math.pi / n), 5), round(cy + r * math.sin(k * 2 * math.pi / n), 5)] for k in range(n)]
        rings = [ring(size, rng.randint(3, 9)), *([ring(size / 3, 4)] if number % 3 == 0 else [])]
        if number % 4 == 0:
            rings = [r + r[:1] for r in rings]
        shapes.append((number // 2, f"z{number}" if number % 5 else None, rings))
        points += [tuple(p) for r in rings for p in r]
        points += [(round(cx + size * rng.uniform(-1, 1), 5), round(cy + size * rng.uniform(-1, 1), 5)) for _ in range(6)]
        (x1, y1), (x2, y2) = rings[0][0], rings[0][1]
        points.append((round((x1 + x2) / 2, 6), round((y1 + y2) / 2, 6)))  # halfway along an edge, exactly
    shapes += [(0, "none", []), (0, "null", None)]
    polygons = spark.createDataFrame(shapes, "id int, zip string, rings array<array<array<double>>>")
    found = locate(spark.createDataFrame(points + points, "x double, y double"), polygons).collect()
    expected = {}
    for x, y in points:
        inside = [(i, z is not None, z) for i, z, rings in shapes if x is not None and rings and holds(rings, x, y)]
        if inside:
            expected[x, y] = min(inside, key=lambda t: (t[0], t[1], t[2] or ""))[::2]
    assert {(r.x, r.y): (r.id, r.zip) for r in found} == expected and len(found) == len(expected)


def test_polygons_that_overlap(spark):
    rng = random.Random(5)
    shapes = []
    for number in range(150):
        x, y, size = rng.randrange(-30, 30), rng.randrange(-30, 30), rng.randrange(20, 40)
        hole = [[x + 5, y + 5], [x + 12, y + 5], [x + 12, y + 12], [x + 5, y + 12]]
        rings = [[[x, y], [x + size, y + 1], [x + size, y + size], [x, y + size]], *([hole] if number % 2 else [])]
        shapes.append((number, [[[float(a), float(b)] for a, b in ring] for ring in rings]))
    rng.shuffle(shapes)
    points = [(float(rng.randrange(-35, 75)), float(rng.randrange(-35, 75))) for _ in range(150)]
    found = locate(spark.createDataFrame(points, "x double, y double"), spark.createDataFrame(shapes, "id int, rings array<array<array<double>>>"))
    inside = {p: [i for i, rings in shapes if holds(rings, *p)] for p in points}
    assert {(r.x, r.y): r.id for r in found.collect()} == {p: min(ids) for p, ids in inside.items() if ids}


def test_later_polygons_leave_covered_cells(spark):
    square, half = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0]], [[0.0, 0.0], [3.5, 0.0], [0.0, 3.5]]
    shapes = [(k, [half if k < 3 else square]) for k in range(100)]
    cell = {"level": 0, "column": 1, "row": 1, "west": 0.0, "south": 0.0, "east": 4.0, "north": 4.0}
    held = spark.createDataFrame(shapes, "id int, rings array<array<array<double>>>").select(
        F.struct("id").alias("found"), F.transform("rings", operator._edges).alias("rings"), *(F.lit(v).alias(k) for k, v in cell.items())
    )
    assert sorted(r.found.id for r in operator._without_covered(held).collect()) == [0, 1, 2, 3]


def test_no_polygons(spark):
    empty = spark.createDataFrame([], "id int, rings array<array<array<double>>>")
    assert locate(spark.createDataFrame([(1.0, 1.0)], "x double, y double"), empty).collect() == []


def test_crime_rates_of_the_odd_tables(spark, odd):
    shapes = sorted(map(tuple, census.block_shapes(spark, odd).collect()), key=lambda r: r[0])
    boxes = [(o, z, min(p[0] for p in r[0]), max(p[0] for p in r[0]), min(p[1] for p in r[0]), max(p[1] for p in r[0])) for o, z, r in shapes if r]
    incidents = defaultdict(set)
    for row in located(crimes(spark, odd)).distinct().collect():
        zip_code = next((z for _, z, w, e, s, n in boxes if w <= row.lon <= e and s <= row.lat <= n), None)
        incidents[zip_code].add(row.dr_no)
    base = income.income_per_capita_by_zip(spark, odd).collect()
    expected = Counter((r.zip_code, r.population_2020, r.median_income, len(incidents[r.zip_code]), len(incidents[r.zip_code]) / r.population_2020 * 1000) for r in base)
    found = census.crime_rate_and_income_by_zip(spark, odd)
    assert Counter(map(tuple, found.collect())) == expected
    assert sum(map(len, incidents.values())) > 1000
    assert "CartesianProduct" not in (plan := found._jdf.queryExecution().toString()) and "NestedLoop" not in plan
