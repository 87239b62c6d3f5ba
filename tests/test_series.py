"""Crime series and connected groups against plain comparisons of all pairs."""

import datetime
import random
from collections import defaultdict

import pytest

from patrolstat.functions.geo import haversine_python
from patrolstat.operators.components import connected_groups
from patrolstat.plans import series
from patrolstat.plans.common import crimes
from patrolstat.functions.parsing import decimal_number, report_date


def roots(links):
    """The smallest node that links lead to, for each node."""
    group = {}

    def root(n):
        while group.setdefault(n, n) != n:
            n = group[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        group[high] = low
    return {n: root(n) for n in group}


@pytest.mark.parametrize("kind", ["random", "path", "star"])
def test_connected_groups(spark, kind):
    rng = random.Random(2)
    links = {
        "random": [(rng.randrange(200), rng.randrange(200)) for _ in range(130)],
        "path": [(k, k + 1) for k in rng.sample(range(60), 60) if k != 30],
        "star": [(7, k) for k in range(300)] + [(400, 401)],
    }[kind]
    found = connected_groups(spark.createDataFrame([*links, *links[:5], (None, 3)], "a int, b int")).collect()
    looped = {n for link in links for n in link} - {n for a, b in links if a != b for n in (a, b)}
    expected = {n: r for n, r in roots(links).items() if n not in looped}
    assert {r.node: r.group for r in found} == expected and len(found) == len(expected)


def plain_series(rows, miles=0.25, days=14):
    """(crm_cd, smallest number, incidents, first and last date) from all pairs of rows."""
    usable = sorted({(r.crm_cd, r.day, r.dr_no, r.lat, r.lon) for r in rows if None not in (r.lat, r.lon, r.day) and (r.lat, r.lon) != (0, 0)})
    links = []
    for i, (code, day, number, lat, lon) in enumerate(usable):
        links.append(((code, number), (code, number)))
        for other in usable[i + 1 :]:
            if other[0] != code or (other[1] - day).days > days:
                break
            if abs(other[3] - lat) < 0.01 and haversine_python(lat, lon, other[3], other[4]) <= miles:
                links.append(((code, number), (code, other[2])))
    group, found = roots(links), defaultdict(lambda: (set(), []))
    for code, day, number, _, _ in usable:
        numbers, dates = found[code, group[code, number][1]]
        numbers.add(number)
        dates.append(day)
    return {(code, first, len(n), min(d), max(d)) for (code, first), (n, d) in found.items() if len(n) > 1}


def typed(frame):
    return frame.select("dr_no", "crm_cd", decimal_number("lat").alias("lat"), decimal_number("lon").alias("lon"), report_date("date_occ").alias("day")).collect()


def test_series_of_the_odd_tables(spark, odd):
    expected = plain_series(typed(crimes(spark, odd)))
    found = series.crime_series(spark, odd).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected) > 10


def test_crowded_corners_and_chains(spark, monkeypatch):
    monkeypatch.setattr(series, "CHUNK", 5)
    rng = random.Random(4)
    rows = []
    for k in range(700):
        # Places made up for the test: clusters at several latitudes, some of them chained across boxes.
        lat, lon = rng.choice([(34.0, -118.3), (-0.001, 0.001), (68.0, 20.0)])
        day = datetime.date(2019, 12, 1) + datetime.timedelta(rng.randrange(160))
        place = (f"{lat + rng.uniform(0, 0.03):.4f}", f"{lon + rng.uniform(0, 0.03):.4f}")
        rows.append((f"{rng.randrange(600):04d}", rng.choice(["A", "B"]), day.strftime("%m/%d/%Y 12:00:00 AM"), *place))
    rows += [*rows[:9], ("1", "A", "n/a", "34", "-118"), ("2", "A", None, "34", "-118"), ("3", "A", "2020-01-01", "0", "0.0"), ("4", "A", "2020-01-01", "x", "1")]
    frame = spark.createDataFrame(rows, "dr_no string, crm_cd string, date_occ string, lat string, lon string")
    found = series.find_series(frame).collect()
    expected = plain_series(typed(frame))
    assert set(map(tuple, found)) == expected and len(found) == len(expected) > 10
    assert series.find_series(frame.limit(0)).collect() == []


def test_series_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(series, "TILE", 2)
    monkeypatch.setattr(series, "TILE_SPANS", 1)
    rng = random.Random(9)
    rows = []
    for k in range(500):
        # Places made up for the test; some report numbers have rows in several of them.
        day = datetime.date(2020, 1, 1) + datetime.timedelta(rng.randrange(90))
        place = (f"{34 + rng.uniform(0, 0.12):.4f}", f"{-118 + rng.uniform(0, 0.12):.4f}")
        rows.append((f"{rng.randrange(450):04d}", "A", day.isoformat(), *place))
    frame = spark.createDataFrame(rows, "dr_no string, crm_cd string, date_occ string, lat string, lon string")
    found = series.find_series(frame).collect()
    expected = plain_series(typed(frame))
    assert set(map(tuple, found)) == expected and len(found) == len(expected) > 10


def test_few_crimes_go_to_several_tiles(spark):
    crimes = spark.range(20_000).selectExpr("34 + id % 101 / 150D AS lat", "-118 - id % 103 / 150D AS lon", "18000 + id % 1009 AS day")
    copies = series._Grid(0.25, 14).tiles(crimes)
    assert 20_000 < copies.count() < 23_000
