"""Shared inputs of the reports: the combined crime table and typed crime columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.bands import DEFAULT_BANDS, Band, time_band
from patrolstat.functions.parsing import decimal_number, parse_report_date, whole_number
from patrolstat.sources.census import flatten_census_blocks, read_census_blocks
from patrolstat.sources.crime import load_crimes
from patrolstat.sources.income import clean_income
from patrolstat.sources.stations import clean_stations
from patrolstat.sources.tables import crime_table_paths, read_table, table_path


def crimes(
    spark: SparkSession,
    data_dir: str | None = None,
    paths: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """All crime rows of both report files, 26 text columns, combined by name.

    By default the two source tables of ``data_dir``; ``paths``/``fmt`` select raw CSV
    files or a converted Parquet copy instead.
    """
    if paths is None:
        if data_dir is None:
            raise ValueError("give a data folder or explicit crime file paths")
        paths = crime_table_paths(data_dir)
    return load_crimes(spark, paths, fmt)


def with_occurrence(df: DataFrame) -> DataFrame:
    """Adds year and month of the parsed occurrence date; unparsed dates are dropped."""
    ts = parse_report_date("date_occ")
    return (
        df.withColumn("occ_ts", ts)
        .where(F.col("occ_ts").isNotNull())
        .withColumn("year", F.year("occ_ts"))
        .withColumn("month", F.month("occ_ts"))
    )


def with_period(df: DataFrame, bands: Sequence[Band] = DEFAULT_BANDS) -> DataFrame:
    """Adds the integer time and its part-of-day label; rows without a band are dropped."""
    return (
        df.withColumn("time_int", whole_number("time_occ"))
        .withColumn("period", time_band("time_int", bands))
        .where(F.col("period").isNotNull())
    )


def located(df: DataFrame, keep: Sequence[str] = ("dr_no",)) -> DataFrame:
    """Crime rows whose lat and lon both read as numbers, as (keep..., lat, lon)."""
    return df.select(
        *keep, decimal_number("lat").alias("lat"), decimal_number("lon").alias("lon")
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def stations(spark: SparkSession, data_dir: str, with_precinct: bool = False) -> DataFrame:
    return clean_stations(read_table(spark, data_dir, "police_stations"), with_precinct)


def blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per census block with its properties (geometry never read)."""
    return flatten_census_blocks(read_census_blocks(spark, table_path(data_dir, "census_blocks")))


def income(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_income(read_table(spark, data_dir, "income_zip"))


# Reference SQL (DuckDB) fragments shared by the per-query reference SQL constants. They
# run over views named after the source tables and type the raw text exactly as the
# column functions do.

# A whole number, a plain decimal numeral, and the two report-date layouts.
WHOLE_SQL = "CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({c}) AS INTEGER) END"
DECIMAL_SQL = (
    "CASE WHEN regexp_matches({c}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$') "
    "THEN TRY_CAST(trim({c}) AS DOUBLE) END"
)
DATE_SQL = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AP]M$') "
    "THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') "
    "WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?)?$') "
    "THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END"
)
# Great-circle miles between two points in degrees.
HAVERSINE_SQL = (
    "2 * 3958.8 * asin(sqrt(CASE WHEN {a} > 1.0 THEN 1.0 ELSE {a} END))".replace(
        "{a}",
        "(pow(sin(radians({lat2} - {lat1}) / 2), 2) "
        "+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))",
    )
)
# Half-up rounding of a double as Spark does it: through its shortest decimal text.
ROUND_SQL = "CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), {d}) AS DOUBLE)"

CRIMES_TYPED_SQL = f"""
SELECT *,
  {WHOLE_SQL.format(c="time_occ")} AS time_int,
  {DECIMAL_SQL.format(c="lat")} AS lat_num,
  {DECIMAL_SQL.format(c="lon")} AS lon_num,
  {DATE_SQL.format(c="date_occ")} AS occ_ts,
  {DATE_SQL.format(c="date_rptd")} AS rptd_ts
FROM (SELECT * FROM crime_hist UNION ALL BY NAME SELECT * FROM crime_recent)
"""

PERIOD_SQL = """CASE WHEN time_int BETWEEN 500 AND 1159 THEN 'Πρωί'
  WHEN time_int BETWEEN 1200 AND 1659 THEN 'Απόγευμα'
  WHEN time_int BETWEEN 1700 AND 2059 THEN 'Βράδυ'
  WHEN time_int >= 2100 OR time_int <= 459 THEN 'Νύχτα' END"""

STATIONS_TYPED_SQL = f"""
SELECT division, prec, {DECIMAL_SQL.format(c="x")} AS station_lon, {DECIMAL_SQL.format(c="y")} AS station_lat
FROM police_stations
"""

BLOCKS_SQL = "SELECT unnest(features, recursive := true) FROM census_blocks"

INCOME_CLEAN_SQL = f"""
SELECT regexp_replace(zip_code, '[^0-9]', '', 'g') AS zip_code,
       {DECIMAL_SQL.format(c="regexp_replace(estimated_median_income, '[^0-9.]', '', 'g')")} AS median_income
FROM income_zip
WHERE regexp_replace(zip_code, '[^0-9]', '', 'g') <> ''
"""

# Each report number's nearest usable station over all its located rows (ties to the
# smaller name), as (dr_no, division, prec, d).
NEAREST_SQL = f"""
SELECT dr_no, arg_min(division, (d, division)) AS division, arg_min(prec, (d, division)) AS prec, min(d) AS d
FROM (
  SELECT c.dr_no, s.division, s.prec,
         {HAVERSINE_SQL.format(lat1="c.lat_num", lon1="c.lon_num", lat2="s.station_lat", lon2="s.station_lon")} AS d
  FROM ({CRIMES_TYPED_SQL}) c CROSS JOIN ({STATIONS_TYPED_SQL}) s
  WHERE c.lat_num IS NOT NULL AND c.lon_num IS NOT NULL
    AND s.station_lat IS NOT NULL AND s.station_lon IS NOT NULL
)
GROUP BY dr_no
"""
