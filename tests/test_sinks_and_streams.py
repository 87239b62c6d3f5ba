"""Round trips through the sinks and the CSV readers, and streaming restarts."""

import glob
import os
import shutil

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from patrolstat.plans import calendar, common, nearest, time_of_day
from patrolstat.sources.crime import load_crimes, read_crime_csv
from patrolstat.sources.sinks import write_parquet, write_single_csv
from patrolstat.streaming import crime_stream
from patrolstat.streaming import (
    run_convert_stream,
    run_nearest_division_stream,
    run_street_share_stream,
    run_top_months_stream,
)
from tests.helpers import HIST_COLUMNS, RECENT_COLUMNS, crime_rows


def test_single_csv_sink_writes_one_file_and_replaces(spark, tmp_path):
    out = str(tmp_path / "out")
    df = spark.createDataFrame([("A", 1.5, None), ("B", None, 2.0)], "division string, x double, y double")
    back = write_single_csv(df, out)
    assert len(glob.glob(f"{out}/part-*.csv")) == 1
    assert sorted(back.collect()) == sorted(df.collect())
    write_single_csv(df.limit(1), out)
    assert len(glob.glob(f"{out}/part-*.csv")) == 1 and spark.read.csv(out, header=True).count() == 1


def test_parquet_sink_round_trip_and_replace(spark, tmp_path):
    out = str(tmp_path / "pq")
    df = spark.createDataFrame([("1", 5, 34.0, None), ("1", 5, 34.0, None)], "incident_id string, time_occ int, lat double, lon double")
    assert write_parquet(df, out).collect() == df.collect()
    write_parquet(df.limit(1), out)
    assert spark.read.parquet(out).count() == 1
    assert not [d for d in os.listdir(out) if "=" in d]


def test_csv_files_are_matched_by_name(spark, tmp_path):
    # Made-up rows; the second file orders its columns differently and lacks part_1_2.
    hist = spark.createDataFrame(crime_rows([dict(dr_no="1", location="3500    MARIGOLD  ST", crm_cd_desc='A, "B"', lat="34.1")], HIST_COLUMNS),
                                 ", ".join(f"{c} string" for c in HIST_COLUMNS))
    recent = spark.createDataFrame(crime_rows([dict(dr_no="2", crm_cd_2="998", lat="0.0", premis_desc="STREET ")], RECENT_COLUMNS),
                                   ", ".join(f"{c} string" for c in RECENT_COLUMNS))
    paths = []
    for name, df in (("hist", hist), ("recent", recent)):
        path = str(tmp_path / name)
        df.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
        paths.append(path)
    assert read_crime_csv(spark, paths[0]).collect() == hist.collect()
    both = load_crimes(spark, paths, "csv").collect()
    by_id = {r.dr_no: r for r in both}
    assert by_id["1"].location == "3500    MARIGOLD  ST" and by_id["1"].crm_cd_desc == 'A, "B"'
    assert by_id["1"].crm_cd_2 is None and by_id["2"].part_1_2 is None
    assert by_id["2"].lat == "0.0" and by_id["2"].premis_desc == "STREET " and by_id["2"].crm_cd_2 == "998"


def _report_files(spark, odd, folder):
    """The odd crime tables cut into Parquet report files, in their own column orders."""
    files = []
    for t in ("crime_hist", "crime_recent"):
        out = os.path.join(folder, t)
        spark.read.parquet(f"{odd}/{t}.parquet").repartition(3).write.parquet(out)
        files += sorted(glob.glob(f"{out}/*.parquet"))
    return files


def test_streams_survive_restarts_and_match_batch(spark, odd, tmp_path):
    files = _report_files(spark, odd, str(tmp_path / "cut"))
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    out = {k: str(tmp_path / f"out-{k}") for k in ("conv", "months", "share", "near")}
    cp = {k: str(tmp_path / f"cp-{k}") for k in out}
    stations = common.stations(spark, odd)

    def run_all():
        return (
            run_convert_stream(spark, str(incoming), out["conv"], cp["conv"]),
            run_top_months_stream(spark, str(incoming), out["months"], cp["months"]),
            run_street_share_stream(spark, str(incoming), out["share"], cp["share"]),
            run_nearest_division_stream(spark, str(incoming), stations, out["near"], cp["near"]),
        )

    for i, f in enumerate(files[:2]):
        shutil.copy(f, incoming / f"r{i}.parquet")
    conv, *_ = run_all()
    assert conv.count() == sum(spark.read.parquet(f).count() for f in files[:2])
    for i, f in enumerate(files[2:], start=2):
        shutil.copy(f, incoming / f"r{i}.parquet")
    run_all()
    conv, months, share, near = run_all()  # a restart with nothing new changes nothing

    crimes = common.crimes(spark, odd)
    assert conv.exceptAll(crimes).count() == 0 and crimes.exceptAll(conv).count() == 0
    assert months.collect() == calendar.top_months(crimes).collect()
    assert share.collect() == time_of_day.street_share(crimes).collect()
    batch = nearest.division_stats(nearest.nearest_per_incident(crimes, stations)).collect()
    assert near.collect() == batch


def test_geojson_documents_flatten_to_properties(spark, tmp_path):
    from patrolstat.sources.census import geojson_properties

    # A made-up FeatureCollection with a Polygon, a MultiPolygon, a NULL population and an
    # extra property; a second document with no features.
    doc = """{"type": "FeatureCollection", "name": "blocks",
      "features": [
        {"type": "Feature", "id": 1, "properties": {"objectid": 1, "zcta20": "90001", "pop20": 12, "extra": "x"},
         "geometry": {"type": "Polygon", "coordinates": [[[-118.1, 34.0], [-118.2, 34.0], [-118.1, 34.1]]]}},
        {"type": "Feature", "id": 2, "properties": {"objectid": 2, "zcta20": null, "pop20": null},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[-118.1, 34.0], [-118.2, 34.0], [-118.1, 34.1]]]]}}
      ]}"""
    (tmp_path / "a.geojson").write_text(doc)
    (tmp_path / "b.geojson").write_text('{"type": "FeatureCollection", "name": "empty", "features": []}')
    rows = sorted(geojson_properties(spark, str(tmp_path)).collect(), key=lambda r: r.objectid)
    assert [(r.objectid, r.zcta20, r.pop20) for r in rows] == [(1, "90001", 12), (2, None, None)]
    assert [r.extra for r in rows] == ["x", None]
    assert "geometry" not in rows[0].asDict()


def test_csv_arrivals_in_two_layouts_convert_by_name(spark, tmp_path):
    # Made-up report rows in the two file layouts, each arriving in its own folder.
    hist = spark.createDataFrame(
        crime_rows([dict(dr_no="1", location="10  A ST", lat="34.1", crm_cd_desc='X, "Y"'), dict(dr_no="2")], HIST_COLUMNS),
        ", ".join(f"{c} string" for c in HIST_COLUMNS),
    )
    recent = spark.createDataFrame(
        crime_rows([dict(dr_no="3", crm_cd_2="998", lat="0.0")], RECENT_COLUMNS),
        ", ".join(f"{c} string" for c in RECENT_COLUMNS),
    )
    folders = {}
    for name, df, cols in (("hist", hist, HIST_COLUMNS), ("recent", recent, RECENT_COLUMNS)):
        folder = str(tmp_path / name)
        df.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        ).csv(folder)
        folders[folder] = cols
    out = run_convert_stream(spark, None, str(tmp_path / "out"), str(tmp_path / "cp"), csv_layouts=folders)
    batch = hist.unionByName(recent, allowMissingColumns=True)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.select(*out.columns).collect()))


def test_a_csv_file_with_another_header_stops_the_stream(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "report.csv").write_text("lat,dr_no\n34.1,1\n")
    with pytest.raises(StreamingQueryException):
        run_convert_stream(spark, None, str(tmp_path / "out"), str(tmp_path / "cp"), csv_layouts={str(folder): ["dr_no", "lat"]})


def test_only_the_first_batch_may_start_without_totals(spark, tmp_path):
    assert crime_stream._previous_totals(spark, str(tmp_path / "lost"), 0).count() == 0
    with pytest.raises(AnalysisException):
        crime_stream._previous_totals(spark, str(tmp_path / "lost"), 3).count()


def test_published_reports_are_versions_and_readers_take_the_last(spark, tmp_path):
    out, schema = str(tmp_path / "out"), "division string, crime_count bigint"
    assert crime_stream._latest_version(spark, out, schema).collect() == []
    for batch, count in ((0, 1), (1, 5), (1, 7)):
        crime_stream._publish_version(spark.createDataFrame([("A", count)], schema), out, batch)
    assert [tuple(r) for r in crime_stream._latest_version(spark, out, schema).collect()] == [("A", 7)]
    assert spark.read.parquet(f"{out}/batch=0").collect()[0].crime_count == 1


def test_a_report_number_moves_to_a_nearer_division_in_a_later_batch(spark, tmp_path):
    stations = spark.createDataFrame([("A", 34.0, -118.0), ("B", 34.5, -118.0)], "division string, station_lat double, station_lon double")
    source, out, state = (str(tmp_path / name) for name in ("in", "out", "state"))
    rounds = [
        [("1", "34.1"), ("1", "34.2"), ("2", "34.1"), (None, "34.1")],
        [("1", "34.5"), ("2", "34.2"), ("3", "34.5"), (None, "34.15")],
    ]
    for rows in rounds:
        spark.createDataFrame([(n, lat, "-118.0") for n, lat in rows], "dr_no string, lat string, lon string").write.mode("append").parquet(source)
        found = run_nearest_division_stream(spark, source, stations, out, state)
    assert [(r.division, r.crime_count, r.average_distance) for r in found.collect()] == [("A", 2, 6.909), ("B", 2, 0.0)]
    # Each batch keeps one row per report number in a table, not in memory.
    kept = [spark.read.parquet(f"{state}/nearest_divisions/batch={i}").count() for i in (0, 1)]
    assert kept == [3, 4]
