"""Row-level views of the raw tables: projections, lenient casts, flags and filters.

Each is one projection over a scan, so Parquet reads only the named columns and the
whole view runs as a single code-generated stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.bands import time_band
from patrolstat.functions.parsing import (
    clean_digits as clean_digits_expr,
)
from patrolstat.functions.parsing import (
    decimal_number,
    is_street,
    parse_money as parse_money_expr,
    parse_report_date,
    whole_number,
)
from patrolstat.functions.udfs import ship_by_value
from patrolstat.plans import common
from patrolstat.sources.census import flatten_census_blocks, read_census_blocks
from patrolstat.sources.tables import read_table, table_path


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six crime columns the analyses use, in a fixed order, under plain names."""
    return common.crimes(spark, data_dir).select(
        F.col("dr_no").alias("incident_id"),
        "date_occ",
        "time_occ",
        F.col("premis_desc").alias("premise"),
        "lat",
        "lon",
    )


def typed_incidents(df: DataFrame) -> DataFrame:
    """(incident_id, time_occ int, lat double, lon double); bad text becomes NULL."""
    return df.select(
        F.col("dr_no").alias("incident_id"),
        whole_number("time_occ").alias("time_occ"),
        decimal_number("lat").alias("lat"),
        decimal_number("lon").alias("lon"),
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime time and coordinates typed leniently: bad text becomes NULL, never an error."""
    return typed_incidents(common.crimes(spark, data_dir))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime rows whose latitude and longitude are both known numbers; (0, 0) is kept."""
    return common.located(common.crimes(spark, data_dir)).select(
        F.col("dr_no").alias("incident_id"), "lat", "lon"
    )


def case_when_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crime row flagged 1 when its premise is exactly STREET, else 0."""
    return common.crimes(spark, data_dir).select(
        F.col("dr_no").alias("incident_id"),
        F.col("premis_desc").alias("premise"),
        is_street("premis_desc").alias("is_street"),
    )


def bucket_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crime row with its part of the day; rows that fall in no band are dropped."""
    t = whole_number("time_occ")
    return (
        common.crimes(spark, data_dir)
        .select(F.col("dr_no").alias("incident_id"), t.alias("time_occ"))
        .withColumn("period", time_band("time_occ"))
        .where(F.col("period").isNotNull())
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crime's occurrence date parsed to a timestamp; NULL where it is not a date."""
    return common.crimes(spark, data_dir).select(
        F.col("dr_no").alias("incident_id"),
        "date_occ",
        parse_report_date("date_occ").alias("occ_ts"),
    )


def extract_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and month of each crime's occurrence; unparsed dates are dropped."""
    return common.with_occurrence(common.crimes(spark, data_dir)).select(
        F.col("dr_no").alias("incident_id"), "year", "month"
    )


def clean_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw income ZIP code next to its digits-only form."""
    return read_table(spark, data_dir, "income_zip").select(
        F.col("zip_code").alias("zip_raw"), clean_digits_expr("zip_code").alias("zip_code")
    )


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw income text next to its numeric value ('$52,806' is 52806.0)."""
    return read_table(spark, data_dir, "income_zip").select(
        F.col("estimated_median_income").alias("income_raw"),
        parse_money_expr("estimated_median_income").alias("median_income"),
    )


def load_income_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income rows with a digits-only ZIP and numeric income; rows without a ZIP dropped."""
    return common.income(spark, data_dir)


def load_station_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations as division with numeric longitude and latitude; none dropped."""
    return common.stations(spark, data_dir)


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census blocks with a population above zero; NULL population fails the test."""
    return (
        common.blocks(spark, data_dir)
        .select("objectid", "zcta20", "pop20")
        .where(F.col("pop20") > 0)
    )


def scan_geojson_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per census block, one column per property; geometry dropped."""
    return flatten_census_blocks(read_census_blocks(spark, table_path(data_dir, "census_blocks")))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both crime files appended by column name, repeats kept, a missing column NULL."""
    return common.crimes(spark, data_dir)


def default_row_map(pdf: pd.DataFrame) -> pd.DataFrame:
    """Example row logic: a report's area code as a number and its premise tidied."""
    return pd.DataFrame(
        {
            "incident_id": pdf["dr_no"],
            "area": pd.to_numeric(pdf["area"], errors="coerce").astype("Int64"),
            "premise": pdf["premis_desc"].str.strip().str.upper(),
        }
    )


def default_row_filter(pdf: pd.DataFrame) -> pd.Series:
    """Example row test: keep rows that name a premise."""
    return pdf["premise"].notna()


def map_filter_rows(
    df: DataFrame,
    row_map: Callable[[pd.DataFrame], pd.DataFrame],
    row_filter: Callable[[pd.DataFrame], pd.Series],
    schema: str,
) -> DataFrame:
    """Applies caller Python to every row in Arrow batches: map, then keep where true.

    Spark partitions the rows; each task streams its partition through ``row_map`` and
    ``row_filter`` one batch at a time, so no partition is ever held whole.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            mapped = row_map(batch)
            yield mapped[row_filter(mapped).fillna(False).astype(bool)]

    return df.mapInPandas(ship_by_value(run), schema)


def row_map_filter(
    spark: SparkSession,
    data_dir: str,
    row_map: Callable[[pd.DataFrame], pd.DataFrame] = default_row_map,
    row_filter: Callable[[pd.DataFrame], pd.Series] = default_row_filter,
    schema: str = "incident_id string, area bigint, premise string",
) -> DataFrame:
    """Crime rows mapped and filtered by caller-supplied Python functions."""
    return map_filter_rows(
        common.crimes(spark, data_dir).select("dr_no", "area", "premis_desc"),
        row_map,
        row_filter,
        schema,
    )


def sql_over_view(
    spark: SparkSession,
    data_dir: str,
    sql: str = "SELECT area, count(*) AS crime_total FROM {crimes} GROUP BY area",
) -> DataFrame:
    """Runs caller-written SQL over the combined crimes, bound to the name ``crimes``.

    The table is passed to ``spark.sql`` as a named argument, so the query sees it as
    ``{crimes}`` without registering anything in the session catalog.
    """
    return spark.sql(sql, crimes=common.crimes(spark, data_dir))


# Reference SQL (DuckDB) for the row-level views.
_C = common.CRIMES_TYPED_SQL
PROJECT_RENAME_SQL = f"SELECT dr_no AS incident_id, date_occ, time_occ, premis_desc AS premise, lat, lon FROM ({_C})"
CAST_COLUMNS_SQL = f"SELECT dr_no AS incident_id, time_int AS time_occ, lat_num AS lat, lon_num AS lon FROM ({_C})"
FILTER_NOT_NULL_SQL = (
    f"SELECT dr_no AS incident_id, lat_num AS lat, lon_num AS lon FROM ({_C}) "
    "WHERE lat_num IS NOT NULL AND lon_num IS NOT NULL"
)
CASE_WHEN_FLAG_SQL = (
    f"SELECT dr_no AS incident_id, premis_desc AS premise, "
    f"CASE WHEN premis_desc = 'STREET' THEN 1 ELSE 0 END AS is_street FROM ({_C})"
)
BUCKET_TIME_OF_DAY_SQL = (
    f"SELECT dr_no AS incident_id, time_int AS time_occ, {common.PERIOD_SQL} AS period FROM ({_C}) "
    f"WHERE ({common.PERIOD_SQL}) IS NOT NULL"
)
PARSE_TIMESTAMP_SQL = f"SELECT dr_no AS incident_id, date_occ, occ_ts FROM ({_C})"
EXTRACT_YEAR_MONTH_SQL = (
    f"SELECT dr_no AS incident_id, CAST(year(occ_ts) AS INTEGER) AS year, "
    f"CAST(month(occ_ts) AS INTEGER) AS month FROM ({_C}) WHERE occ_ts IS NOT NULL"
)
UNION_BY_NAME_SQL = "SELECT * FROM crime_hist UNION ALL BY NAME SELECT * FROM crime_recent"
CLEAN_DIGITS_SQL = "SELECT zip_code AS zip_raw, regexp_replace(zip_code, '[^0-9]', '', 'g') AS zip_code FROM income_zip"
PARSE_MONEY_SQL = (
    "SELECT estimated_median_income AS income_raw, "
    + common.DECIMAL_SQL.format(c="regexp_replace(estimated_median_income, '[^0-9.]', '', 'g')")
    + " AS median_income FROM income_zip"
)
LOAD_INCOME_TABLE_SQL = common.INCOME_CLEAN_SQL
LOAD_STATION_TABLE_SQL = f"SELECT division, station_lon, station_lat FROM ({common.STATIONS_TYPED_SQL})"
FILTER_COMPARE_SQL = f"SELECT objectid, zcta20, pop20 FROM ({common.BLOCKS_SQL}) WHERE pop20 > 0"
SCAN_GEOJSON_PROPERTIES_SQL = (
    "SELECT objectid, ct20, bg20, cb20, ctcb20, feat_type, city, comm, zcta20, housing20, pop20, shape_area "
    f"FROM ({common.BLOCKS_SQL})"
)


def derive_incident_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crime row with derived columns appended: the integer time, its part of the
    day, the parsed occurrence timestamp and its year and month (NULL where unparsed)."""
    t = whole_number("time_occ")
    ts = parse_report_date("date_occ")
    return common.crimes(spark, data_dir).select(
        F.col("dr_no").alias("incident_id"),
        t.alias("time_occ"),
        time_band(t).alias("period"),
        ts.alias("occ_ts"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
    )


DERIVE_INCIDENT_COLUMNS_SQL = f"""
SELECT dr_no AS incident_id, time_int AS time_occ, {common.PERIOD_SQL} AS period, occ_ts,
       CAST(year(occ_ts) AS INTEGER) AS year, CAST(month(occ_ts) AS INTEGER) AS month
FROM ({_C})
"""
