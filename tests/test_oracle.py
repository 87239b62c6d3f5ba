"""Every report with reference SQL, compared with DuckDB over the same tables.

Rows are compared as multisets with doubles rounded to 6 places; reports that promise an
order are also compared in order.
"""

import datetime
import os

import duckdb
import pytest

from patrolstat.plans import calendar, columns, curation, files, income, nearest, outlook, places, quality, time_of_day

TABLES = ("crime_hist", "crime_recent", "census_blocks", "income_zip", "police_stations")

# (query, reference SQL, ordered?)
CASES = {
    "scan_geojson_properties": (columns.scan_geojson_properties, columns.SCAN_GEOJSON_PROPERTIES_SQL, False),
    "load_income_table": (columns.load_income_table, columns.LOAD_INCOME_TABLE_SQL, False),
    "load_station_table": (columns.load_station_table, columns.LOAD_STATION_TABLE_SQL, False),
    "sink_csv_single": (files.sink_csv_single, columns.LOAD_STATION_TABLE_SQL, False),
    "sink_parquet": (files.sink_parquet, columns.CAST_COLUMNS_SQL, False),
    "convert_geojson_to_parquet": (income.convert_geojson_to_parquet, income.CONVERT_GEOJSON_TO_PARQUET_SQL, False),
    "union_by_name": (columns.union_by_name, columns.UNION_BY_NAME_SQL, False),
    "project_rename": (columns.project_rename, columns.PROJECT_RENAME_SQL, False),
    "cast_columns": (columns.cast_columns, columns.CAST_COLUMNS_SQL, False),
    "filter_not_null": (columns.filter_not_null, columns.FILTER_NOT_NULL_SQL, False),
    "filter_compare": (columns.filter_compare, columns.FILTER_COMPARE_SQL, False),
    "case_when_flag": (columns.case_when_flag, columns.CASE_WHEN_FLAG_SQL, False),
    "bucket_time_of_day": (columns.bucket_time_of_day, columns.BUCKET_TIME_OF_DAY_SQL, False),
    "clean_digits": (columns.clean_digits, columns.CLEAN_DIGITS_SQL, False),
    "parse_money": (columns.parse_money, columns.PARSE_MONEY_SQL, False),
    "parse_timestamp": (columns.parse_timestamp, columns.PARSE_TIMESTAMP_SQL, False),
    "extract_year_month": (columns.extract_year_month, columns.EXTRACT_YEAR_MONTH_SQL, False),
    "haversine_distance": (nearest.haversine_distance, nearest.HAVERSINE_DISTANCE_SQL, False),
    "agg_having": (income.agg_having, income.AGG_HAVING_SQL, False),
    "population_by_zip": (income.population_by_zip, income.POPULATION_BY_ZIP_SQL, False),
    "crimes_per_month": (calendar.crimes_per_month, calendar.CRIMES_PER_MONTH_SQL, False),
    "crimes_per_area_month": (calendar.crimes_per_area_month, calendar.CRIMES_PER_AREA_MONTH_SQL, False),
    "rank_months_per_year": (calendar.rank_months_per_year, calendar.RANK_MONTHS_PER_YEAR_SQL, False),
    "top_months_per_area": (calendar.top_months_per_area, calendar.TOP_MONTHS_PER_AREA_SQL, False),
    "top_premises_per_area": (calendar.top_premises_per_area, calendar.TOP_PREMISES_PER_AREA_SQL, False),
    "street_crimes_per_area": (time_of_day.street_crimes_per_area, time_of_day.STREET_CRIMES_PER_AREA_SQL, False),
    "crime_hour_histogram": (time_of_day.crime_hour_histogram, time_of_day.CRIME_HOUR_HISTOGRAM_SQL, False),
    "street_share_by_period": (time_of_day.street_share_by_period, time_of_day.STREET_SHARE_BY_PERIOD_SQL, True),
    "street_share_by_period_udf": (time_of_day.street_share_by_period_udf, time_of_day.STREET_SHARE_BY_PERIOD_SQL, True),
    "street_share_by_period_joined": (time_of_day.street_share_by_period_joined, time_of_day.STREET_SHARE_BY_PERIOD_SQL, True),
    "street_share_by_period_per_year": (time_of_day.street_share_by_period_per_year, time_of_day.STREET_SHARE_BY_PERIOD_PER_YEAR_SQL, False),
    "top_months_per_year": (calendar.top_months_per_year, calendar.TOP_MONTHS_PER_YEAR_SQL, True),
    "top_months_per_year_sql": (calendar.top_months_per_year_sql, calendar.TOP_MONTHS_PER_YEAR_SQL, True),
    "income_per_capita_by_zip": (income.income_per_capita_by_zip, income.INCOME_PER_CAPITA_BY_ZIP_SQL, False),
    "income_per_capita_by_zip_known": (income.income_per_capita_by_zip_known, income.INCOME_PER_CAPITA_BY_ZIP_KNOWN_SQL, False),
    "income_per_capita_zip_count": (income.income_per_capita_zip_count, income.INCOME_PER_CAPITA_ZIP_COUNT_SQL, False),
    "unmatched_zip_codes": (income.unmatched_zip_codes, income.UNMATCHED_ZIP_CODES_SQL, False),
    "join_cross_broadcast": (nearest.join_cross_broadcast, nearest.JOIN_CROSS_BROADCAST_SQL, False),
    "join_nearest": (nearest.join_nearest, nearest.JOIN_NEAREST_SQL, False),
    "window_row_number": (nearest.window_row_number, nearest.WINDOW_ROW_NUMBER_SQL, False),
    "nearest_division_stats": (nearest.nearest_division_stats, nearest.NEAREST_DIVISION_STATS_SQL, True),
    "nearest_division_stats_udf": (nearest.nearest_division_stats_udf, nearest.NEAREST_DIVISION_STATS_SQL, True),
    "nearest_vs_reported_division": (nearest.nearest_vs_reported_division, nearest.NEAREST_VS_REPORTED_DIVISION_SQL, True),
    "crime_quality_report": (quality.crime_quality_report, quality.CRIME_QUALITY_REPORT_SQL, False),
    "repeated_incident_ids": (quality.repeated_incident_ids, quality.REPEATED_INCIDENT_IDS_SQL, False),
    "derive_incident_columns": (columns.derive_incident_columns, columns.DERIVE_INCIDENT_COLUMNS_SQL, False),
    "join_inner": (income.join_inner, income.ZIP_INCOME_JOIN_SQL, False),
    "join_broadcast": (income.join_broadcast, income.ZIP_INCOME_JOIN_SQL, False),
    "join_sort_merge": (income.join_sort_merge, income.ZIP_INCOME_JOIN_SQL, False),
    "join_shuffle_hash": (income.join_shuffle_hash, income.ZIP_INCOME_JOIN_SQL, False),
    "join_replicate_nl": (income.join_replicate_nl, income.ZIP_INCOME_JOIN_SQL, False),
    "period_counts_left_fill": (time_of_day.period_counts_left_fill, time_of_day.PERIOD_COUNTS_SQL, False),
    "populated_zip_population": (income.populated_zip_population, income.POPULATED_ZIP_POPULATION_SQL, False),
    "join_cross_hinted": (nearest.join_cross_hinted, nearest.JOIN_CROSS_BROADCAST_SQL, False),
    "nearest_division_monthly": (nearest.nearest_division_monthly, nearest.NEAREST_DIVISION_MONTHLY_SQL, False),
    "division_workload_trend": (nearest.division_workload_trend, nearest.DIVISION_WORKLOAD_TREND_SQL, False),
    "weapon_share_by_area": (time_of_day.weapon_share_by_area, time_of_day.WEAPON_SHARE_BY_AREA_SQL, False),
    "curate_crime_reports": (curation.curate_crime_reports, curation.CURATED_REPORTS_SQL, False),
    "crime_concentration_by_address": (places.crime_concentration_by_address, places.CRIME_CONCENTRATION_SQL, False),
    "crime_hotspots": (places.crime_hotspots, places.CRIME_HOTSPOTS_SQL, False),
    "clearance_rate_by_area": (outlook.clearance_rate_by_area, outlook.CLEARANCE_RATE_SQL, False),
    "crimes_by_victim_age_band": (time_of_day.crimes_by_victim_age_band, time_of_day.CRIMES_BY_VICTIM_AGE_BAND_SQL, False),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return [tuple(_norm(x) for x in r) for r in rows]


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


# The headline reports are also checked on the larger generated tables.
HEADLINE = (
    "street_share_by_period",
    "top_months_per_year",
    "income_per_capita_by_zip",
    "nearest_division_stats",
    "crime_quality_report",
)


@pytest.fixture(scope="module")
def odd_tables(test_data_root):
    folder = os.path.join(test_data_root, "odd")
    return folder, _duck(folder)


@pytest.fixture(scope="module")
def sf001_tables(test_data_root):
    folder = os.path.join(test_data_root, "sf0.01")
    return folder, _duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_tables, name):
    _check(spark, *odd_tables, name)


@pytest.mark.parametrize("name", HEADLINE)
def test_matches_reference_sql_on_generated_tables(spark, sf001_tables, name):
    _check(spark, *sf001_tables, name)


def _check(spark, folder, con, name):
    query, sql, ordered = CASES[name]
    df = query(spark, folder)
    got = _rows(df.collect())
    expected = _rows(con.execute(sql).fetchall())
    assert [f.lower() for f in df.columns] == [d[0].lower() for d in con.execute(sql).description]
    if ordered:
        assert got == expected
    else:
        assert sorted(got, key=repr) == sorted(expected, key=repr)
