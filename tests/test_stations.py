"""Nearest stations with caller functions and with more stations than fit into one expression.

Stations and points are made up on a coarse grid, so that distances tie.
"""

import random

import numpy as np
import pytest

from patrolstat.functions.geo import haversine_arrays, haversine_python
from patrolstat.functions.udfs import pairwise
from patrolstat.operators import nearest as operator
from patrolstat.plans import nearest
from patrolstat.streaming import crime_stream
from tests.helpers import write_tables

SITES = "division string, station_lat double, station_lon double"


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(3)
    rows = [(f"n{i}", 34 + i % 7 / 10, -118 - i % 5 / 10) for i in range(40) for _ in range(1 + i % 3)]
    rows += [("moving", 34 + rng.randrange(9) / 10, -118.2) for _ in range(12)] + [("moving", 34.0, -118.0)] * 5
    rows += [(None, 34.3, -118.1), (None, 34.1, -118.1), ("unplaced", None, -118.0)]
    return spark.createDataFrame(rows, "dr_no string, lat double, lon double").repartition(3).checkpoint()


@pytest.fixture(scope="module")
def stations(spark):
    rows = [(f"s{i}", 34 + i % 4 / 5, -118 - i // 4 / 5) for i in range(10)]
    return spark.createDataFrame(rows + [("closed", None, -118.0)], SITES)


def _rounded(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else str(v) for v in r) for r in rows)


@pytest.mark.parametrize("inline_max", [1000, 0])
@pytest.mark.parametrize("fn", [haversine_arrays, pairwise(haversine_python)])
def test_caller_distances_give_the_same_nearest_sites(points, stations, fn, inline_max):
    sites = stations.selectExpr("*", "length(division) AS letters")
    plain = operator.nearest_site_by_key(points, sites, "dr_no", site_extra=["letters"])
    called = operator.nearest_site_by_key(
        points, sites, "dr_no", site_extra=["letters"], distance_fn=fn, inline_max=inline_max
    )
    assert called.columns == plain.columns
    # Sites at one distance can differ in the last bit, so only the distances are compared there.
    assert _rounded(called.select("dr_no", "distance").collect()) == _rounded(plain.select("dr_no", "distance").collect())


@pytest.mark.parametrize("inline_max", [1000, 0])
def test_missing_distances_never_win_and_ties_go_to_the_smaller_name(points, stations, inline_max):
    def only_north(lat1, lon1, lat2, lon2):
        return np.where(lat2 > 34.5, 1.0, np.nan)

    found = operator.nearest_site_by_key(points, stations, "dr_no", distance_fn=only_north, inline_max=inline_max)
    assert {(r.division, r.distance) for r in found.collect()} == {("s3", 1.0)}
    none = operator.nearest_site_by_key(
        points, stations, "dr_no", distance_fn=lambda a, b, c, d: a * np.nan, inline_max=inline_max
    )
    assert none.collect() == []


def test_a_caller_function_is_called_per_batch_and_site(spark, points, stations):
    calls = spark.sparkContext.accumulator(0)

    def counting(*coordinates):
        calls.add(1)
        return haversine_arrays(*coordinates)

    operator.nearest_site_by_key(points, stations, "dr_no", distance_fn=counting).collect()
    assert calls.value <= 10 * points.rdd.getNumPartitions()


@pytest.mark.parametrize("settings", [{}, {"inline_max": 0}, {"expand_chunk": 2}])
def test_pairs_are_numbered_like_a_plain_sort(points, stations, settings):
    sites = [s for s in stations.collect() if s.station_lat is not None]
    expected = {}
    for p in points.where("lat IS NOT NULL").collect():
        for s in sites:
            pair = (round(haversine_python(p.lat, p.lon, s.station_lat, s.station_lon), 6), s.division)
            expected.setdefault(p.dr_no, []).append(pair)
    found = {}
    for r in operator.ranked_site_pairs(points, stations, "dr_no", **settings).collect():
        found.setdefault(r.dr_no, []).append((r.rn, round(r.distance, 6), r.division))
    assert found.keys() == expected.keys()
    for key, rows in found.items():
        rows.sort()
        assert [rn for rn, *_ in rows] == list(range(1, len(rows) + 1))
        assert [d for _, d, _ in rows] == sorted(d for d, _ in expected[key])
        assert sorted((d, s) for _, d, s in rows) == sorted(expected[key])


def test_no_usable_station_gives_no_numbers(points, stations):
    found = operator.ranked_site_pairs(points, stations.where("station_lat IS NULL"), "dr_no")
    assert found.columns == ["dr_no", "division", "distance", "rn"] and found.collect() == []


def test_pairs_do_not_depend_on_the_number_of_stations(points, stations):
    inline = operator.site_pairs(points, stations, keep=["dr_no"])
    joined = operator.site_pairs(points, stations, keep=["dr_no"], inline_max=0)
    assert inline.dtypes == joined.dtypes
    assert _rounded((r.dr_no, r.division, r.distance or -1.0) for r in inline.collect()) == _rounded(
        (r.dr_no, r.division, r.distance or -1.0) for r in joined.collect()
    )


def test_centres_in_a_table_move_like_centres_in_the_plan(points, stations):
    located = points.where("lat IS NOT NULL").selectExpr("lat + hash(dr_no) % 100 / 1e4 AS lat", "lon")
    inline = nearest.relocate_centres(located, stations, 3)
    table = nearest.relocate_centres(located, stations, 3, inline_max=0)
    assert inline.schema.simpleString() == table.schema.simpleString()
    assert _rounded(inline.collect()) == _rounded(table.collect())


def test_every_report_takes_ten_thousand_and_one_stations(spark, tmp_path):
    crimes = [{"dr_no": f"n{i}", "lat": str(33.7 + i / 10), "lon": "-118.25"} for i in range(5)]
    posts = [(i, f"d{i:05d}", "", i, str(-118.5 + i % 100 / 200), str(33.5 + i // 100 / 100)) for i in range(10_001)]
    data = write_tables(spark, str(tmp_path / "tables"), crimes[:3], crimes[3:], posts)
    assert nearest.join_cross_broadcast(spark, data).count() == 5 * 10_001
    assert nearest.join_cross_hinted(spark, data).count() == 5 * 10_001
    numbered = nearest.window_row_number(spark, data)
    assert numbered.count() == 5 * 10_001
    first = {r.incident_id: r.division for r in numbered.where("rn = 1").collect()}
    assert first == {r.incident_id: r.division for r in nearest.join_nearest(spark, data).collect()}
    plain = nearest.nearest_division_stats(spark, data, output_dir=str(tmp_path / "plain")).collect()
    assert nearest.nearest_division_stats_udf(spark, data, output_dir=str(tmp_path / "udf")).collect() == plain
    moved = nearest.relocate_stations_kmeans(spark, data, iterations=2)
    assert moved.count() == 10_001 and moved.agg({"crime_count": "sum"}).first()[0] == 5

    streamed = crime_stream.run_nearest_division_stream(
        spark, f"{data}/crime_hist.parquet", nearest.common.stations(spark, data), str(tmp_path / "out"), str(tmp_path / "state")
    )
    assert sum(r.crime_count for r in streamed.collect()) == 3
