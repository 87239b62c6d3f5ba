"""Curated reports, busy places and forecasts on small tables made up for the tests."""

import datetime
import math

import pytest
from pyspark.sql import functions as F
from tests.helpers import write_tables

from patrolstat.operators.aggregates import running_totals
from patrolstat.plans import curation, outlook, places


def test_curated_reports_are_split_and_typed(spark, tmp_path):
    good = {"dr_no": "1", "date_occ": "03/10/2019 12:00:00 AM", "time_occ": "230", "lat": "34.05", "lon": "-118.25", "mocodes": "0416  1234 ", "vict_age": "0"}
    hist = [good, good, {**good, "date_rptd": "02/01/2020 12:00:00 AM"}, {**good, "dr_no": "2", "date_occ": "02/30/2019 12:00:00 AM", "time_occ": "2400"}]
    recent = [
        {**good, "dr_no": "3", "date_occ": "2021-03-14T00:00:00.000", "time_occ": "0230", "vict_age": "44"},
        {**good, "dr_no": "4", "time_occ": "1175"}, {**good, "dr_no": "5", "time_occ": "12:30"},
        {**good, "dr_no": "6", "lat": "0", "lon": "0.0"}, {**good, "dr_no": "7", "lon": None}, {**good, "dr_no": "8", "lon": "0"},
    ]
    folder = write_tables(spark, str(tmp_path / "in"), hist, recent)
    out, before = str(tmp_path / "out"), spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = curation.curate_crime_reports(spark, folder, out).collect()
            found = sorted((r.dr_no, r.problem, r.occurred_at and r.occurred_at.isoformat()) for r in rows)
            assert found == [
                ("1", None, "2019-03-10T02:30:00"), ("1", None, "2019-03-10T02:30:00"), ("2", "date", None), ("3", None, "2021-03-14T02:30:00"),
                ("4", "time", None), ("5", "time", None), ("6", "place", "2019-03-10T02:30:00"), ("7", "place", "2019-03-10T02:30:00"), ("8", None, "2019-03-10T02:30:00"),
            ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {(r.dr_no, r.vict_age, tuple(r.mocodes)) for r in rows if r.dr_no in "13"} == {("1", None, ("0416", "1234")), ("3", 44, ("0416", "1234"))}
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert {(r.dr_no, r.time_occ) for r in quarantine.collect()} == {("2", "2400"), ("4", "1175"), ("5", "12:30"), ("6", "230"), ("7", "230")}
    assert spark.read.parquet(f"{out}/reports").count() == 4


def test_running_totals_cross_partitions(spark):
    rows = spark.range(500).select((F.col("id") * 37 % 500).alias("n"))
    found = {r.n: (r.place, r.total) for r in running_totals(rows, [F.desc("n")], {"place": F.lit(1), "total": F.col("n")}).collect()}
    assert found == {n: (500 - n, sum(range(n, 500))) for n in range(500)}


def test_addresses_are_ranked_without_gaps_in_spaces(spark, tmp_path):
    row = lambda number, area, location: {"dr_no": number, "area": area, "location": location}
    hist = [row("1", "01", " 1  MAIN ST"), row("1", "01", "1 MAIN   ST "), row("2", "01", "1 MAIN ST"), row("1", "02", "1 MAIN ST"), row("3", "01", "1 Main ST"), row("4", "01", "")]
    found = places.crime_concentration_by_address(spark, write_tables(spark, str(tmp_path), hist, hist[:2])).collect()
    assert [tuple(r) for r in sorted(found, key=lambda r: r.position)] == [
        ("01", "1 MAIN ST", 2, 1, 2 / 5), ("01", "", 1, 2, 3 / 5), ("01", "1 Main ST", 1, 3, 4 / 5), ("02", "1 MAIN ST", 1, 4, 1.0)
    ]


def test_hotspots_at_borders_and_without_spread(spark, tmp_path):
    place = lambda number, lat, lon: {"dr_no": number, "lat": lat, "lon": lon}
    hist = [place("1", "34.07", "-118.5632"), place("2", "34.0799", "-118.57"), place("3", "34.08", "-118.56"), place("3", "34.08", "-118.56"), place("4", "0.0", "0"), place("5", "-0.001", "0.29")]
    found = {(r.cell_lat, r.cell_lon): (r.crime_count, r.z_score) for r in places.crime_hotspots(spark, write_tables(spark, f"{tmp_path}/a", hist, [])).collect()}
    assert {k: v[0] for k, v in found.items()} == {(3407, -11857): 2, (3408, -11856): 1, (-1, 29): 1}
    mean, spread = 4 / 3, math.sqrt(2 - 16 / 9)
    assert math.isclose(found[3407, -11857][1], (3 - mean * 2) / (spread * math.sqrt((3 * 2 - 4) / 2)))
    for n, some in enumerate((hist[:1], hist[1:3])):
        assert [r.z_score for r in places.crime_hotspots(spark, write_tables(spark, f"{tmp_path}/{n}", some, [])).collect()] == [None] * (n + 1)


def test_clearance_follows_the_latest_version(spark, tmp_path):
    row = lambda number, day, status: {"dr_no": number, "date_rptd": f"{day} 12:00:00 AM", "status": status}
    hist = [
        row("1", "12/30/2019", "AA"), row("1", "01/02/2020", "IC"), row("2", "12/31/2019", "IC"), row("2", "01/05/2020", "IC"), row("2", "01/05/2020", "JC"),
        row("3", "01/05/2020", "AO"), row("4", "13/05/2020", "AA"),
    ]
    found = outlook.clearance_rate_by_area(spark, write_tables(spark, str(tmp_path), hist, hist[:2])).collect()
    assert {tuple(r) for r in found} == {("01", 2019, 2, 1, 50.0), ("01", 2020, 1, 0, 0.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_last_years_month(spark, test_data_root, folder):
    data = f"{test_data_root}/{folder}"
    found = outlook.forecast_crimes_by_area(spark, data).collect()
    date = curation.report_date("date_occ")
    rows = outlook.common.crimes(spark, data).groupBy("area", F.year(date).alias("year"), F.month(date).alias("month")).count().collect()
    actual = {(r.area, r.year, r.month): r["count"] for r in rows if r.year}
    error = lambda guess: sum((guess(r) - actual.get((r.area, r.year, r.month), 0)) ** 2 for r in found)
    assert error(lambda r: r.forecast) <= 0.8 * error(lambda r: actual.get((r.area, r.year - 1, r.month), 0))
    assert all(r.forecast >= 0 for r in found) and len(found) == 12 * len({r.area for r in found})


def test_forecast_uses_earlier_crimes_only(spark, tmp_path):
    day = lambda k: (datetime.date(2018, 1, 1) + datetime.timedelta(k)).strftime("%m/%d/%Y 12:00:00 AM")
    hist = [{"dr_no": str(k), "date_occ": day(k * 3), "area": "0" + str(k % 3)} for k in range(300)]
    later = [{"dr_no": "x", "date_occ": "2020-03-01", "area": "07"}, {"dr_no": "y", "date_occ": "2020-02-01", "area": "01"}]
    one = outlook.forecast_crimes_by_area(spark, write_tables(spark, f"{tmp_path}/a", hist, later), "2020-02").collect()
    kept = [r for r in hist if r["date_occ"][6:10] < "2020" or r["date_occ"][:2] < "02"]
    other = outlook.forecast_crimes_by_area(spark, write_tables(spark, f"{tmp_path}/b", kept, []), "2020-02").collect()
    assert sorted(one) == sorted(other) and {(r.year, r.month) for r in one} == {(2020, m) for m in range(2, 13)} | {(2021, 1)}
    assert {r.area for r in one} == {"00", "01", "02"}
