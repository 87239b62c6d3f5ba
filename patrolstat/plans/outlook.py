"""For planning: how many crimes each area should expect, and how many of its cases get cleared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.parsing import report_date
from patrolstat.plans import common
from patrolstat.sources.workspace import ensure_checkpoint_dir

#: An arrest or other clearance of an adult or a juvenile.
CLEARED = ("AA", "AC", "JA", "JC")
#: Years whose months show the season.
SEASON_YEARS = 3
#: An area's own season counts as much as the city's once it rests on this many crimes a month of the year.
CITY_WEIGHT = 200


def forecast_months(counts: DataFrame, first_month: int, horizon: int = 12) -> DataFrame:
    """Expected crimes per area and month from (area, month, crimes): (area, month, forecast).

    Months are numbered through, twelve to a year. The forecast is the area's mean of the last twelve months before
    ``first_month``, times how far the month of the year lies above or below the average in up to ``SEASON_YEARS`` whole
    years. Areas with few crimes lean on the whole city's season. Later months are not used.
    """
    past = counts.where(F.col("month") < first_month)
    start = past.agg(F.min("month").alias("start")).first()["start"]
    history = first_month - start if start is not None else 1
    years = min(SEASON_YEARS, history // 12)
    recent = F.col("month") >= first_month - 12 * years
    of_year = F.pmod("month", F.lit(12))
    city = {r["m"]: r["n"] for r in past.where(recent).groupBy(of_year.alias("m")).agg(F.sum("crimes").alias("n")).collect()}
    total = sum(city.values())
    season = [12 * city.get(m, 0) / total if total else 1.0 for m in range(12)]
    last_year = F.sum(F.when(F.col("month") >= first_month - 12, F.col("crimes")).otherwise(0))
    own = [F.sum(F.when(recent & (of_year == m), F.col("crimes")).otherwise(0)) for m in range(12)]
    areas = past.groupBy("area").agg((last_year / min(12, history)).alias("level"), F.array(*own).alias("own"))
    areas = areas.withColumn("mean", F.aggregate("own", F.lit(0).cast("long"), lambda a, b: a + b) / 12)
    ahead = areas.withColumn("month", F.explode(F.sequence(F.lit(first_month), F.lit(first_month + horizon - 1))))
    usual = F.get(F.array(*map(F.lit, season)), of_year)
    fitted = usual * (F.get("own", of_year) + CITY_WEIGHT) / (F.col("mean") * usual + CITY_WEIGHT)
    return ahead.select("area", "month", (F.col("level") * fitted).alias("forecast"))


def forecast_crimes_by_area(spark: SparkSession, data_dir: str, first_month: str | None = None) -> DataFrame:
    """Crimes to expect in each area in the twelve months from ``first_month`` ('YYYY-MM') on.

    Without it, the forecast covers the last twelve months with crimes, to be compared with what happened.
    """
    ensure_checkpoint_dir(spark)
    date = report_date("date_occ")
    dated = common.crimes(spark, data_dir).select("area", (F.year(date) * 12 + F.month(date) - 1).alias("month"))
    # A row per area and month; the crimes are read once.
    counts = dated.where("month IS NOT NULL").groupBy("area", "month").agg(F.count("*").alias("crimes")).checkpoint()
    if first_month is None:
        first = (counts.agg(F.max("month").alias("last")).first()["last"] or 0) - 11
    else:
        year, month = map(int, first_month.split("-"))
        first = year * 12 + month - 1
    ahead = forecast_months(counts, first)
    return ahead.select("area", F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).alias("month"), "forecast")


def clearance_rate_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, cleared ones and their percentage, per area and year of the first report.

    An incident is a report number within an area. Its latest version decides whether it is cleared; of several
    versions of the latest date one cleared is enough. Versions are compared in a partial aggregate.
    """
    rows = common.crimes(spark, data_dir).select("area", "dr_no", report_date("date_rptd").alias("reported"), F.col("status").isin(*CLEARED).alias("cleared"))
    version = F.struct("reported", F.coalesce("cleared", F.lit(False)).alias("cleared"))
    incidents = rows.where("reported IS NOT NULL").groupBy("area", "dr_no").agg(F.year(F.min("reported")).alias("year"), F.max(version).alias("latest"))
    totals = incidents.groupBy("area", "year").agg(F.count("*").alias("incidents"), F.count_if("latest.cleared").alias("cleared"))
    return totals.withColumn("cleared_pct", F.col("cleared") / F.col("incidents") * 100)


# Reference SQL (DuckDB) for the clearance rates.
CLEARANCE_RATE_SQL = f"""
WITH dated AS (SELECT *, CAST(rptd_ts AS DATE) AS day FROM ({common.CRIMES_TYPED_SQL}) WHERE rptd_ts IS NOT NULL),
latest AS (SELECT *, max(day) OVER same AS last_day, min(day) OVER same AS first_day FROM dated WINDOW same AS (PARTITION BY area, dr_no)),
incidents AS (
  SELECT area, dr_no, year(any_value(first_day))::INTEGER AS year,
         count(*) FILTER (WHERE day = last_day AND status IN ('AA', 'AC', 'JA', 'JC')) > 0 AS is_cleared
  FROM latest GROUP BY area, dr_no
)
SELECT area, year, count(*) AS incidents, count(*) FILTER (WHERE is_cleared) AS cleared,
       count(*) FILTER (WHERE is_cleared) / count(*) * 100 AS cleared_pct
FROM incidents GROUP BY area, year
"""
