"""Counts by calendar month of occurrence, and the busiest months per year and area.

Occurrence dates are parsed once after the scan; rows with unparsed dates drop out. Counts
are partial aggregates, so the shuffle carries one row per (key, month) per map task.
Ranking happens over those few aggregated rows only; the top-3 filter on the rank lets
Spark insert a ``WindowGroupLimit`` before the window's shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.operators.aggregates import rank_within, top_k_within
from patrolstat.plans import common
from patrolstat.sources.sinks import write_parquet, write_single_csv
from patrolstat.sources.workspace import work_dir

# Reference SQL (DuckDB) for the parsed occurrence date of the crime rows.
OCCURRENCES_SQL = """
WITH crimes AS (
  SELECT * FROM crime_hist UNION ALL BY NAME SELECT * FROM crime_recent
), parsed AS (
  SELECT *, CASE
      WHEN regexp_matches(date_occ, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M$')
        THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')
      WHEN regexp_matches(date_occ, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,9})?)?)?$')
        THEN TRY_CAST(replace(date_occ, 'T', ' ') AS TIMESTAMP)
    END AS occ_ts
  FROM crimes
)
SELECT *, CAST(year(occ_ts) AS INTEGER) AS year, CAST(month(occ_ts) AS INTEGER) AS month
FROM parsed WHERE occ_ts IS NOT NULL
"""

# Reference SQL (DuckDB) for the three busiest months of each year: a year's months as a list,
# busiest and then latest first, of which the first three places are unpacked.
TOP_MONTHS_PER_YEAR_SQL = f"""
SELECT year, busiest[place].month AS month, busiest[place].crimes AS crime_total, CAST(place AS INTEGER) AS ranking
FROM (
  SELECT year, list_reverse_sort(list({{'crimes': crimes, 'month': month}})) AS busiest
  FROM (SELECT year, month, count(*) AS crimes FROM ({OCCURRENCES_SQL}) GROUP BY ALL)
  GROUP BY year
) JOIN range(1, 4) AS places(place) ON place <= len(busiest)
ORDER BY year, crime_total DESC, place DESC
"""


def top_months_order() -> list:
    """Busier months first; of two equally busy months, the later one ranks higher."""
    return [F.col("crime_total").desc(), F.col("month").desc()]


def monthly_counts(crimes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Crime rows per (keys..., year, month) of the parsed occurrence date."""
    occ = common.with_occurrence(crimes.select(*keys, "date_occ"))
    return occ.groupBy(*keys, "year", "month").agg(F.count(F.lit(1)).alias("crime_total"))


def top_months(crimes: DataFrame, k: int = 3) -> DataFrame:
    """Per year, the k months with most crimes: (year, month, crime_total, ranking).

    Months rank by count descending, then month descending, so ranks never tie. Sorted by
    year, count descending, then ranking descending.
    """
    ranked = top_k_within(monthly_counts(crimes), ["year"], top_months_order(), k)
    return ranked.select("year", "month", "crime_total", "ranking").orderBy(
        "year", F.col("crime_total").desc(), F.col("ranking").desc()
    )


def top_months_per_year(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    crime_paths: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Three busiest months of each year, written as one CSV file and returned read back."""
    result = top_months(common.crimes(spark, data_dir, crime_paths, fmt))
    return write_single_csv(result, output_dir or work_dir(spark, "top_months_per_year"))


def top_months_sql(crimes: DataFrame, k: int = 3) -> DataFrame:
    """The same report written as SQL over the crimes bound to the name ``crimes``."""
    spark = crimes.sparkSession
    occ = common.with_occurrence(crimes.select("date_occ"))
    return spark.sql(
        """
        SELECT * FROM (
          SELECT year, month, count(*) AS crime_total,
                 rank() OVER (PARTITION BY year ORDER BY count(*) DESC, month DESC) AS ranking
          FROM {crimes}
          GROUP BY year, month
        )
        WHERE ranking <= {k}
        ORDER BY year, crime_total DESC, ranking DESC
        """,
        crimes=occ,
        k=k,
    )


def top_months_per_year_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Three busiest months of each year through SQL, written as one CSV file."""
    result = top_months_sql(common.crimes(spark, data_dir))
    return write_single_csv(result, output_dir or work_dir(spark, "top_months_per_year_sql"))


def top_months_by_format(
    spark: SparkSession,
    crime_paths: Sequence[str],
    fmt: str = "csv",
    output_dir: str | None = None,
) -> DataFrame:
    """Top three months per year from the raw CSV files or their Parquet copy, written as
    Parquet. Both formats give the same rows."""
    result = top_months(common.crimes(spark, paths=crime_paths, fmt=fmt))
    # A few rows per year: one file keeps the sorted order when the folder is read back
    # (Spark reads the files of a folder largest first).
    return write_parquet(result.coalesce(1), output_dir or work_dir(spark, "top_months_per_year_by_format"))


def crimes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of crime rows per calendar month of occurrence."""
    return monthly_counts(common.crimes(spark, data_dir))


def crimes_per_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime rows per reporting area and calendar month, for trend reports."""
    return monthly_counts(common.crimes(spark, data_dir), ["area", "area_name"])


def rank_months_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month of every year with its count and its rank within the year."""
    ranked = rank_within(monthly_counts(common.crimes(spark, data_dir)), ["year"], top_months_order())
    return ranked.select("year", "month", "crime_total", "ranking")


def top_months_per_area(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k busiest months of each year within each reporting area."""
    counts = monthly_counts(common.crimes(spark, data_dir), ["area"])
    ranked = top_k_within(counts, ["area", "year"], top_months_order(), k)
    return ranked.select("area", "year", "month", "crime_total", "ranking")


def top_premises_per_area(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent premises per reporting area (NULL premise left out)."""
    counts = (
        common.crimes(spark, data_dir)
        .where(F.col("premis_desc").isNotNull())
        .groupBy("area", F.col("premis_desc").alias("premise"))
        .agg(F.count(F.lit(1)).alias("crime_count"))
    )
    ranked = top_k_within(
        counts, ["area"], [F.col("crime_count").desc(), F.col("premise")], k, method="row_number"
    )
    return ranked.select("area", "premise", "crime_count", "ranking")


def approx_distinct_incidents_per_year(
    spark: SparkSession, data_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct report numbers per year of occurrence (HyperLogLog++).

    With a relative standard deviation of 1 %, a 5 % error is five standard deviations
    away; the sketch is a fixed-size partial aggregate, so hot years cost no more memory.
    """
    occ = common.with_occurrence(common.crimes(spark, data_dir).select("dr_no", "date_occ"))
    return occ.groupBy("year").agg(
        F.approx_count_distinct("dr_no", rsd).alias("distinct_incidents")
    )


# Reference SQL (DuckDB) for the monthly counts and rankings.
_MONTHLY = f"""
SELECT area, area_name, CAST(year(occ_ts) AS INTEGER) AS year, CAST(month(occ_ts) AS INTEGER) AS month
FROM ({common.CRIMES_TYPED_SQL}) WHERE occ_ts IS NOT NULL
"""
CRIMES_PER_MONTH_SQL = f"SELECT year, month, count(*)::BIGINT AS crime_total FROM ({_MONTHLY}) GROUP BY year, month"
CRIMES_PER_AREA_MONTH_SQL = (
    f"SELECT area, area_name, year, month, count(*)::BIGINT AS crime_total FROM ({_MONTHLY}) "
    "GROUP BY area, area_name, year, month"
)
RANK_MONTHS_PER_YEAR_SQL = f"""
SELECT year, month, crime_total,
       CAST(rank() OVER (PARTITION BY year ORDER BY crime_total DESC, month DESC) AS INTEGER) AS ranking
FROM ({CRIMES_PER_MONTH_SQL})
"""
TOP_MONTHS_PER_AREA_SQL = f"""
SELECT area, year, month, crime_total, ranking FROM (
  SELECT area, year, month, crime_total,
         CAST(rank() OVER (PARTITION BY area, year ORDER BY crime_total DESC, month DESC) AS INTEGER) AS ranking
  FROM (SELECT area, year, month, count(*)::BIGINT AS crime_total FROM ({_MONTHLY}) GROUP BY area, year, month)
) WHERE ranking <= 3
"""
TOP_PREMISES_PER_AREA_SQL = f"""
SELECT area, premise, crime_count, ranking FROM (
  SELECT area, premise, crime_count,
         CAST(row_number() OVER (PARTITION BY area ORDER BY crime_count DESC, premise) AS INTEGER) AS ranking
  FROM (SELECT area, premis_desc AS premise, count(*)::BIGINT AS crime_count
        FROM ({common.CRIMES_TYPED_SQL}) WHERE premis_desc IS NOT NULL GROUP BY 1, 2)
) WHERE ranking <= 3
"""
