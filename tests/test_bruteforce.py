"""Reports without an exact SQL statement, checked against brute-force computations on the
small tables with nulls, repeated rows and repeated keys."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from patrolstat.functions.geo import haversine_python
from patrolstat.operators import nearest as nearest_op
from patrolstat.plans import calendar, columns, common, income, nearest, quality
from patrolstat.sources.workspace import work_dir

TABLES = ("crime_hist", "crime_recent", "census_blocks", "income_zip", "police_stations")


@pytest.fixture(scope="module")
def con(odd):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    return c


def test_approx_distinct_within_five_percent(spark, odd, con):
    exact = dict(con.execute(
        f"SELECT CAST(year(occ_ts) AS INTEGER), count(DISTINCT dr_no) FROM ({common.CRIMES_TYPED_SQL}) "
        "WHERE occ_ts IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r.year: r.distinct_incidents for r in calendar.approx_distinct_incidents_per_year(spark, odd).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def _ranks_ok(values, value, q):
    values = sorted(values)
    n = len(values)
    lo = sum(v < value for v in values)
    hi = sum(v <= value for v in values)
    target = q * n
    return value in values and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1)


def test_distance_quantiles_are_observed_values_near_exact_ranks(spark, odd, con):
    dist = {}
    for division, d in con.execute(f"SELECT division, d FROM ({common.NEAREST_SQL})").fetchall():
        dist.setdefault(division, []).append(d)
    got = nearest.distance_quantiles_by_division(spark, odd).collect()
    assert {r.division for r in got} == set(dist)
    for r in got:
        values = dist[r.division]
        assert r.n == len(values)
        close = lambda v: min(values, key=lambda x: abs(x - v))
        assert math.isclose(close(r.p50), r.p50, rel_tol=1e-12) and _ranks_ok(values, close(r.p50), 0.5)
        assert math.isclose(close(r.p90), r.p90, rel_tol=1e-12) and _ranks_ok(values, close(r.p90), 0.9)


def _haversine_np(lat1, lon1, lat2, lon2):
    d_phi = np.radians(lat2 - lat1)
    d_lambda = np.radians(lon2 - lon1)
    a = np.sin(d_phi / 2) ** 2 + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * np.sin(d_lambda / 2) ** 2
    return 2 * 3958.8 * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def test_kmeans_matches_plain_lloyd_iterations(spark, odd, con):
    pts = con.execute(
        f"SELECT lat_num, lon_num FROM ({common.CRIMES_TYPED_SQL}) "
        "WHERE lat_num IS NOT NULL AND lon_num IS NOT NULL AND NOT (lat_num = 0 AND lon_num = 0)"
    ).fetchnumpy()
    lat, lon = pts["lat_num"], pts["lon_num"]
    st = con.execute(
        f"SELECT division, station_lat, station_lon FROM ({common.STATIONS_TYPED_SQL}) "
        "WHERE station_lat IS NOT NULL AND station_lon IS NOT NULL ORDER BY division"
    ).fetchall()
    names = [s[0] for s in st]
    c_lat = np.array([s[1] for s in st])
    c_lon = np.array([s[2] for s in st])
    counts = np.zeros(len(names), dtype=int)
    for _ in range(3):
        d = _haversine_np(lat[:, None], lon[:, None], c_lat[None, :], c_lon[None, :])
        nearest_idx = d.argmin(axis=1)
        counts = np.bincount(nearest_idx, minlength=len(names))
        for k in range(len(names)):
            if counts[k]:
                c_lat[k] = lat[nearest_idx == k].mean()
                c_lon[k] = lon[nearest_idx == k].mean()
    got = {r.division: r for r in nearest.relocate_stations_kmeans(spark, odd, iterations=3).collect()}
    assert set(got) == set(names)
    for k, name in enumerate(names):
        assert got[name].crime_count == counts[k]
        assert math.isclose(got[name].centre_lat, c_lat[k], rel_tol=1e-9)
        assert math.isclose(got[name].centre_lon, c_lon[k], rel_tol=1e-9)


def test_latest_report_laws(spark, odd, con, tmp_path):
    got = quality.latest_report_per_incident(spark, odd, str(tmp_path / "latest"))
    rows = got.collect()
    ids = [r.dr_no for r in rows]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r[0] for r in con.execute(
        "SELECT DISTINCT dr_no FROM (SELECT dr_no FROM crime_hist UNION ALL SELECT dr_no FROM crime_recent)"
    ).fetchall()}
    union = columns.union_by_name(spark, odd)
    assert got.exceptAll(union).count() == 0
    latest = dict(con.execute(
        f"SELECT dr_no, max(rptd_ts) FROM ({common.CRIMES_TYPED_SQL}) GROUP BY dr_no"
    ).fetchall())
    parsed = got.select("dr_no", common.parse_report_date("date_rptd").alias("t")).collect()
    assert all(r.t == latest[r.dr_no] for r in parsed)


def test_report_delay_counts_and_means(spark, odd, con):
    exact = {
        y: (n, m) for y, n, m in con.execute(
            f"SELECT CAST(year(rptd_ts) AS INTEGER), count(*), avg(date_diff('day', CAST(occ_ts AS DATE), CAST(rptd_ts AS DATE))) "
            f"FROM ({common.CRIMES_TYPED_SQL}) WHERE occ_ts IS NOT NULL AND rptd_ts IS NOT NULL GROUP BY 1"
        ).fetchall()
    }
    got = quality.report_delay_by_year(spark, odd).collect()
    assert {r.report_year for r in got} == set(exact)
    for r in got:
        n, m = exact[r.report_year]
        assert r.reports == n and math.isclose(r.mean_delay_days, round(m, 3), abs_tol=1e-9)
        assert r.p50_delay_days <= r.p90_delay_days


def test_first_20_is_a_prefix_of_the_full_report(spark, odd, tmp_path):
    full = income.income_per_capita_by_zip(spark, odd, output_dir=str(tmp_path / "full")).collect()
    first = income.income_per_capita_first_20(spark, odd).collect()
    assert len(first) == min(20, len(full))
    cut = sorted(r.zip_code for r in full)[len(first) - 1]
    assert {r.zip_code for r in first} == {r.zip_code for r in full if r.zip_code < cut} | {cut}


def test_row_map_filter_matches_pandas(spark, odd):
    got = sorted(columns.row_map_filter(spark, odd).collect(), key=repr)
    pdf = columns.union_by_name(spark, odd).select("dr_no", "area", "premis_desc").toPandas()
    mapped = columns.default_row_map(pdf)
    mapped = mapped[columns.default_row_filter(mapped)]
    expected = sorted(
        [(a, None if b is None or b != b else int(b), c) for a, b, c in mapped.astype(object).itertuples(index=False)],
        key=repr,
    )
    assert [tuple(r) for r in got] == expected


def test_sql_over_view_counts_by_area(spark, odd, con):
    got = {r.area: r.crime_total for r in columns.sql_over_view(spark, odd).collect()}
    assert got == dict(con.execute(
        "SELECT area, count(*) FROM (SELECT area FROM crime_hist UNION ALL SELECT area FROM crime_recent) GROUP BY area"
    ).fetchall())


def test_every_nearest_path_agrees(spark, odd, monkeypatch):
    crimes = common.crimes(spark, odd)
    stations = common.stations(spark, odd)
    points = common.located(crimes, ["dr_no"])
    main = {tuple(r) for r in nearest_op.nearest_site_by_key(points, stations, "dr_no").collect()}
    chunked = {tuple(r) for r in nearest_op.nearest_site_by_key(points, stations, "dr_no", inline_max=0, chunk_size=4).collect()}
    monkeypatch.setattr(nearest_op, "LEAST_MAX", 0)
    arrayed = {tuple(r) for r in nearest_op.nearest_site_by_key(points, stations, "dr_no").collect()}
    rounded = lambda s: {(k, site, round(d, 9)) for k, site, d in s}
    assert rounded(main) == rounded(chunked) == rounded(arrayed)
    assert len(main) > 0


def test_many_sites_read_the_points_once(spark, odd):
    """Made-up stations on a grid, more than fit into one expression."""
    sites = [(f"s{i:05d}", 33.5 + (i % 35) / 40, -118.8 + (i // 35) / 40) for i in range(1201)]
    stations = spark.createDataFrame(sites, "division string, station_lat double, station_lon double")
    points = common.located(spark.read.parquet(f"{odd}/crime_hist.parquet"), ["dr_no"]).limit(300)
    points.write.mode("overwrite").parquet(path := f"{work_dir(spark, 'many_sites')}/points")
    points = spark.read.parquet(path)
    found = nearest_op.nearest_site_by_key(points, stations, "dr_no")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    expected = {}
    for p in points.collect():
        best = min((haversine_python(p.lat, p.lon, lat, lon), name) for name, lat, lon in sites)
        expected[p.dr_no] = min(best, expected.get(p.dr_no, best))
    assert {r.dr_no: round(r.distance, 6) for r in found.collect()} == {k: round(d, 6) for k, (d, _) in expected.items()}


def test_division_counts_add_up_to_located_report_numbers(spark, odd, con, tmp_path):
    stats = nearest.nearest_division_stats(spark, odd, output_dir=str(tmp_path / "stats")).collect()
    located = con.execute(
        f"SELECT count(DISTINCT dr_no) FROM ({common.CRIMES_TYPED_SQL}) "
        "WHERE lat_num IS NOT NULL AND lon_num IS NOT NULL"
    ).fetchone()[0]
    assert sum(r.crime_count for r in stats) == located


def test_crime_rate_per_division_matches_numpy(spark, odd, con):
    blocks = con.execute(
        "SELECT f.properties.objectid, f.properties.pop20, f.geometry.coordinates[1] "
        "FROM (SELECT unnest(features) AS f FROM census_blocks)"
    ).fetchall()
    st = con.execute(
        f"SELECT division, station_lat, station_lon FROM ({common.STATIONS_TYPED_SQL}) "
        "WHERE station_lat IS NOT NULL AND station_lon IS NOT NULL ORDER BY division"
    ).fetchall()
    names = [s[0] for s in st]
    s_lat = np.array([s[1] for s in st])
    s_lon = np.array([s[2] for s in st])
    residents = {}
    for _, pop, ring in blocks:
        pts = ring[:-1] if len(ring) > 1 and ring[0] == ring[-1] else ring
        if not pts:
            continue
        lon = sum(p[0] for p in pts) / len(pts)
        lat = sum(p[1] for p in pts) / len(pts)
        d = _haversine_np(lat, lon, s_lat, s_lon)
        k = min(range(len(names)), key=lambda i: (d[i], names[i]))
        b, p = residents.get(names[k], (0, 0))
        residents[names[k]] = (b + 1, p + (pop or 0))
    crimes = dict(con.execute(f"SELECT division, count(*) FROM ({common.NEAREST_SQL}) GROUP BY division").fetchall())
    got = {r.division: r for r in nearest.crime_rate_per_division(spark, odd).collect()}
    assert set(got) == set(residents) | set(crimes)
    for division, r in got.items():
        assert (r.blocks, r.population) == residents.get(division, (0, 0))
        assert r.crime_count == crimes.get(division, 0)
        if r.population:
            assert math.isclose(r.crimes_per_1000_residents, round(r.crime_count / r.population * 1000, 3), abs_tol=1e-9)


def test_report_delay_percentiles_are_near_exact_ranks(spark, odd, con):
    delays = {}
    for year, delay in con.execute(
        f"SELECT CAST(year(rptd_ts) AS INTEGER), date_diff('day', CAST(occ_ts AS DATE), CAST(rptd_ts AS DATE)) "
        f"FROM ({common.CRIMES_TYPED_SQL}) WHERE occ_ts IS NOT NULL AND rptd_ts IS NOT NULL"
    ).fetchall():
        delays.setdefault(year, []).append(delay)
    for r in quality.report_delay_by_year(spark, odd).collect():
        values = delays[r.report_year]
        assert _ranks_ok(values, r.p50_delay_days, 0.5)
        assert _ranks_ok(values, r.p90_delay_days, 0.9)
