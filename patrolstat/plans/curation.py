"""One typed table of all crime reports, with unusable rows set aside in their original text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.parsing import decimal_number, report_date, whole_number
from patrolstat.plans import common
from patrolstat.sources.crime import CRIME_COLUMNS
from patrolstat.sources.sinks import write_parquet
from patrolstat.sources.workspace import work_dir


def clock_minutes(hhmm: Column | str) -> Column:
    """Minutes after midnight of an HHMM time; NULL where hour or minute do not exist."""
    t = whole_number(hhmm)
    return F.when(t.between(0, 2359) & (t % 100 < 60), F.floor(t / 100) * 60 + t % 100).cast("int")


def problem() -> Column:
    """The first of date, time and place that a row does not tell; NULL if it tells all."""
    lat, lon = decimal_number("lat"), decimal_number("lon")
    return (
        F.when(report_date("date_occ").isNull(), "date")
        .when(clock_minutes("time_occ").isNull(), "time")
        .when(lat.isNull() | lon.isNull() | ((lat == 0) & (lon == 0)), "place")
    )


def typed_reports(rows: DataFrame) -> DataFrame:
    """Report rows with dates, numbers and codes in types of their own; other columns keep their text.

    ``occurred_at`` is the wall-clock time written, without a time zone. What cannot be read is NULL, as are
    ages of 0 or less, which stand for unknown.
    """
    minutes = F.make_dt_interval(F.lit(0), F.lit(0), clock_minutes("time_occ"))
    age = whole_number("vict_age")
    typed = {
        "date_rptd": report_date("date_rptd"),
        "mocodes": F.filter(F.split("mocodes", " "), lambda code: code != ""),
        "vict_age": F.when(age > 0, age),
        "lat": decimal_number("lat"),
        "lon": decimal_number("lon"),
    }
    columns = [typed[c].alias(c) if c in typed else F.col(c) for c in CRIME_COLUMNS if c not in ("date_occ", "time_occ")]
    occurred_at = (report_date("date_occ").cast("timestamp_ntz") + minutes).alias("occurred_at")
    return rows.select(*columns[:2], occurred_at, *columns[2:], problem().alias("problem"))


def curate_crime_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """All distinct crime rows, typed, with the ``problem`` of those that analyses cannot use.

    Rows equal in all columns become one; amended versions of a report stay. Below ``output_dir``, ``reports``
    holds the usable rows, typed, and ``quarantine`` the others as they were read, with their problem. Both replace earlier
    output. Copies are removed in one aggregation, which drops most of them before rows are shuffled.
    """
    folder = output_dir or work_dir(spark, "curated")
    distinct = common.crimes(spark, data_dir).distinct().withColumn("problem", problem())
    # Both tables come from one pass over the distinct rows.
    rows = write_parquet(distinct, f"{work_dir(spark, 'distinct-reports')}")
    usable = write_parquet(typed_reports(rows.where("problem IS NULL")), f"{folder}/reports")
    quarantine = write_parquet(rows.where("problem IS NOT NULL"), f"{folder}/quarantine")
    return usable.unionByName(typed_reports(quarantine))


# Reference SQL (DuckDB) for the typed rows with their problem.
CURATED_REPORTS_SQL = f"""
WITH typed AS (SELECT DISTINCT * FROM ({common.CRIMES_TYPED_SQL})), timed AS (
  SELECT *, CASE WHEN time_int BETWEEN 0 AND 2359 AND time_int % 100 < 60 THEN time_int END AS hhmm FROM typed
)
SELECT dr_no, CAST(rptd_ts AS DATE) AS date_rptd,
  CAST(CAST(occ_ts AS DATE) AS TIMESTAMP) + to_minutes(hhmm // 100 * 60 + hhmm % 100) AS occurred_at,
  area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc,
  list_filter(string_split(mocodes, ' '), lambda c: c <> '') AS mocodes,
  CASE WHEN {common.WHOLE_SQL.format(c="vict_age")} > 0 THEN {common.WHOLE_SQL.format(c="vict_age")} END AS vict_age,
  vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc, crm_cd_1,
  location, cross_street, lat_num AS lat, lon_num AS lon, crm_cd_2,
  CASE WHEN occ_ts IS NULL THEN 'date' WHEN hhmm IS NULL THEN 'time'
       WHEN lat_num IS NULL OR lon_num IS NULL OR (lat_num = 0 AND lon_num = 0) THEN 'place' END AS problem
FROM timed
"""
