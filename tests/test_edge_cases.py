"""Small hand-built tables with odd rows, and the exact rows each report must return."""

import pytest
from pyspark.sql import Row

from patrolstat.sources.sinks import write_single_csv
from patrolstat.plans import calendar, income, nearest, time_of_day
from tests.helpers import write_tables

# Invented crime rows: band edges, an impossible minute, NULL and odd text, both date
# layouts, a repeated report number, a point at (0, 0) and unparseable coordinates.
HIST = [
    dict(dr_no="1", date_occ="01/05/2020 12:00:00 AM", time_occ="459", premis_desc="STREET", lat="34.00", lon="-118"),
    dict(dr_no="2", date_occ="01/06/2020 12:00:00 AM", time_occ="500", premis_desc="STREET", lat="34.10", lon="-118"),
    dict(dr_no="3", date_occ="02/01/2020 12:00:00 AM", time_occ="1159", premis_desc="street", lat="34.90", lon="-118"),
    dict(dr_no="4", date_occ="02/29/2020 12:00:00 AM", time_occ="1175", premis_desc="STREET", lat=None, lon="-118"),
    dict(dr_no="5", date_occ="03/10/2020 12:00:00 AM", time_occ="1200", premis_desc=None, lat="35.00", lon="-118"),
    dict(dr_no="6", date_occ="04/10/2020 12:00:00 AM", time_occ="1659", premis_desc="STREET", lat="0", lon="0"),
    dict(dr_no="8", date_occ="01/08/2021 12:00:00 AM", time_occ="2059", premis_desc="PARK", lat="abc", lon="-118"),
    dict(dr_no="12", date_occ="02/30/2016 12:00:00 AM", time_occ="12:30", premis_desc="STREET ", lat="NaN", lon="1e3"),
]
RECENT = [
    dict(dr_no="7", date_occ="2021-12-31T23:59:59.000", time_occ="1700", premis_desc="PARK", lat="34.20", lon="-118"),
    dict(dr_no="9", date_occ=None, time_occ="2100", premis_desc="STREET", lat="34.30", lon="-118"),
    dict(dr_no="9", date_occ="2021-06-01T00:00:00.000", time_occ="2400", premis_desc="PARK", lat="34.95", lon="-118"),
    dict(dr_no="10", date_occ="n/a", time_occ=None, premis_desc="STREET", lat="34.05", lon="-118"),
    dict(dr_no="11", date_occ="2020-01-31T00:00:00.000", time_occ="-5", premis_desc="PARK", lat="34.00", lon=None),
    dict(dr_no="13", date_occ="2021-02-30T00:00:00.000", time_occ="0460", premis_desc="Street", lat="0.0", lon="0.0"),
]
STATIONS = [
    (1, "SOUTH", "1 A ST", 1, "-118", "34"),
    (2, "NORTH", "2 B ST", 2, "-118", "35"),
    (3, "FAR", "3 C ST", 3, "-170", "10"),
    (4, "BROKEN", "4 D ST", None, None, "34"),
]
BLOCKS = [
    (1, [(1, "90001", 100), (2, "90001", 300), (3, "90001", None), (4, "90002", 0)]),
    (2, [(5, "90003", 8), (6, "90004", 50), (7, "90005", 10), (8, None, 70)]),
    (3, []),
]
INCOME = [
    ("90001", "A", "$52,806"),
    ("90002", "B", "$40,000"),
    ("ZIP 90003", "C", "$1"),
    ("90004", "D", "---"),
    ("90006", "E", "$1,234,567"),
    ("total", "F", "$9"),
]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tiny") / "data")
    return write_tables(spark, folder, HIST, RECENT, STATIONS, BLOCKS, INCOME)


SHARE = [
    Row(period="Απόγευμα", street_pct=50.0, total_crimes=2, street_crimes=1),
    Row(period="Νύχτα", street_pct=50.0, total_crimes=4, street_crimes=2),
    Row(period="Πρωί", street_pct=50.0, total_crimes=2, street_crimes=1),
    Row(period="Βράδυ", street_pct=0.0, total_crimes=2, street_crimes=0),
]


def test_street_share_rows_and_order(spark, tiny, tmp_path):
    got = time_of_day.street_share_by_period(spark, tiny, str(tmp_path / "out")).collect()
    assert got == SHARE


def test_street_share_variants_agree(spark, tiny, tmp_path):
    assert time_of_day.street_share_by_period_udf(spark, tiny, output_dir=str(tmp_path / "u")).collect() == SHARE
    assert time_of_day.street_share_by_period_joined(spark, tiny, str(tmp_path / "j")).collect() == SHARE


def test_street_share_with_custom_labeller(spark, tiny, tmp_path):
    got = time_of_day.street_share_by_period_udf(
        spark, tiny, labeller=lambda t: None if t is None else ("am" if t < 1200 else "pm"),
        output_dir=str(tmp_path / "c"),
    ).collect()
    assert {r.period: (r.total_crimes, r.street_crimes) for r in got} == {"am": (6, 3), "pm": (6, 2)}


TOP_MONTHS = [
    Row(year=2020, month=1, crime_total=3, ranking=1),
    Row(year=2020, month=2, crime_total=2, ranking=2),
    Row(year=2020, month=4, crime_total=1, ranking=3),
    Row(year=2021, month=1, crime_total=1, ranking=3),
    Row(year=2021, month=6, crime_total=1, ranking=2),
    Row(year=2021, month=12, crime_total=1, ranking=1),
]


def test_top_months_rows_and_order(spark, tiny, tmp_path):
    assert calendar.top_months_per_year(spark, tiny, str(tmp_path / "a")).collect() == TOP_MONTHS
    assert calendar.top_months_per_year_sql(spark, tiny, str(tmp_path / "b")).collect() == TOP_MONTHS


def test_rank_months_keeps_every_month(spark, tiny):
    got = {(r.year, r.month): r.ranking for r in calendar.rank_months_per_year(spark, tiny).collect()}
    assert got[(2020, 3)] == 4 and len(got) == 7


def test_per_capita_keeps_unknown_income(spark, tiny, tmp_path):
    got = income.income_per_capita_by_zip(spark, tiny, output_dir=str(tmp_path / "a")).collect()
    assert got == [
        Row(zip_code="90001", population_2020=400, median_income=52806.0, per_capita_income_2020_2021=132.02),
        Row(zip_code="90003", population_2020=8, median_income=1.0, per_capita_income_2020_2021=0.13),
        Row(zip_code="90004", population_2020=50, median_income=None, per_capita_income_2020_2021=None),
    ]
    known = income.income_per_capita_by_zip_known(spark, tiny, str(tmp_path / "b")).collect()
    assert known == got[:2]


@pytest.mark.parametrize("hint", ["auto", "broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl"])
def test_per_capita_hints_agree(spark, tiny, tmp_path, hint):
    got = income.income_per_capita_by_zip(spark, tiny, hint, str(tmp_path / hint)).collect()
    assert [r.zip_code for r in got] == ["90001", "90003", "90004"]


def test_zip_population_tables(spark, tiny):
    pop = {r.zip_code: (r.population_2020, r.blocks) for r in income.population_by_zip(spark, tiny).collect()}
    assert pop == {"90001": (400, 3), "90002": (0, 1), "90003": (8, 1), "90004": (50, 1), "90005": (10, 1)}
    assert {r.zip_code for r in income.agg_having(spark, tiny).collect()} == {"90001", "90003", "90004", "90005"}
    sides = {r.zip_code: r.side for r in income.unmatched_zip_codes(spark, tiny).collect()}
    assert sides == {"90005": "blocks_only", "90002": "income_only", "90006": "income_only"}
    assert income.income_per_capita_zip_count(spark, tiny).collect() == [Row(row_count=3)]


NEAREST = [
    Row(division="NORTH", crime_count=5, average_distance=None),
    Row(division="SOUTH", crime_count=4, average_distance=6.046),
]


def test_nearest_division_stats(spark, tiny, tmp_path):
    got = nearest.nearest_division_stats(spark, tiny, output_dir=str(tmp_path / "a")).collect()
    assert [(r.division, r.crime_count) for r in got] == [("NORTH", 5), ("SOUTH", 4)]
    assert got[1].average_distance == 6.046
    udf = nearest.nearest_division_stats_udf(spark, tiny, output_dir=str(tmp_path / "b")).collect()
    assert udf == got


def test_join_nearest_repeated_id_counts_once(spark, tiny):
    got = {r.incident_id: (r.division, round(r.distance_miles, 6)) for r in nearest.join_nearest(spark, tiny).collect()}
    assert got["9"] == ("NORTH", 3.454705)
    assert got["1"] == ("SOUTH", 0.0)
    assert "4" not in got and "8" not in got and "11" not in got and "12" not in got
    assert set(got) == {"1", "2", "3", "5", "6", "7", "9", "10", "13"}


def test_window_row_number_first_equals_nearest(spark, tiny):
    ranked = nearest.window_row_number(spark, tiny).collect()
    first = {r.incident_id: (r.division, r.distance_miles) for r in ranked if r.rn == 1}
    direct = {r.incident_id: (r.division, r.distance_miles) for r in nearest.join_nearest(spark, tiny).collect()}
    assert first == direct
    nine = sorted((r.rn, r.division) for r in ranked if r.incident_id == "9")
    assert [rn for rn, _ in nine] == list(range(1, 7))


def test_cross_pairs_count(spark, tiny):
    pairs = nearest.join_cross_broadcast(spark, tiny).collect()
    assert len(pairs) == 9 * 4 + 1 * 4  # located rows (id 9 twice) times all stations
    assert all(r.distance_miles is None for r in pairs if r.division == "BROKEN")


def test_no_usable_station_gives_empty(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "d"), HIST, RECENT, [(1, "X", "L", 1, None, None)], BLOCKS, INCOME)
    assert nearest.join_nearest(spark, folder).collect() == []


def test_single_csv_keeps_text(spark, tmp_path):
    rows = [(" a ", 1), ("", 2), (None, None), ('say "hi", then', 3), ("back\\", 4), ("two\nlines", 5)]
    written = write_single_csv(spark.createDataFrame(rows, "label string, n int"), str(tmp_path / "out"))
    assert sorted(map(repr, map(tuple, written.collect()))) == sorted(map(repr, rows))
