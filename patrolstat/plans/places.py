"""Where crime gathers: addresses that account for most of it, and squares well above the city's average."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.parsing import decimal_number
from patrolstat.operators.aggregates import running_totals
from patrolstat.plans import common

#: Squares per degree.
SQUARES = 100


def crime_concentration_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses by number of incidents, with their position and the share of all incidents up to there.

    An address is an area with a location, whose runs of spaces count as one. A report number counts once at each
    of its addresses. Equally busy addresses follow each other by area and address.
    """
    rows = common.crimes(spark, data_dir)
    address = F.trim(F.regexp_replace("location", " +", " "))
    incidents = rows.select("area", address.alias("address"), "dr_no").where("dr_no IS NOT NULL").distinct()
    counts = incidents.groupBy("area", "address").agg(F.count("*").alias("incidents"))
    ordered = running_totals(counts, [F.desc("incidents"), "area", "address"], {"position": F.lit(1), "so_far": F.col("incidents")})
    total = counts.agg(F.sum("incidents").alias("total")).first()["total"] or 1
    return ordered.select("area", "address", "incidents", "position", (F.col("so_far") / F.lit(total)).alias("cumulative_share"))


def _square(coordinate: str) -> Column:
    """Number of the square that a coordinate lies in, exact for the decimals written."""
    return F.floor(F.col(coordinate).try_cast("decimal(38,28)") * SQUARES).cast("int")


def hotspot_scores(squares: DataFrame) -> DataFrame:
    """Adds the Getis-Ord Gi* score to (cell_lat, cell_lon, crime_count), over each square and its neighbours.

    The score is NULL where it has no spread to compare with: one square alone, equal counts everywhere, or a
    square whose neighbourhood is all there is.
    """
    square = F.col("crime_count").cast("decimal(38,0)") * F.col("crime_count")
    n, total, squared = (int(v or 0) for v in squares.agg(F.count("*"), F.sum("crime_count"), F.sum(square)).first())
    # Whole numbers tell exactly whether all counts are equal.
    spread = math.sqrt(n * squared - total * total) / n if n else 0.0
    steps = F.array(*(F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon")) for a in (-1, 0, 1) for b in (-1, 0, 1)))
    seen = squares.withColumn("step", F.explode(steps)).groupBy(
        (F.col("cell_lat") + F.col("step.lat")).alias("cell_lat"), (F.col("cell_lon") + F.col("step.lon")).alias("cell_lon")
    ).agg(F.count("*").alias("k"), F.sum("crime_count").alias("s"))
    k = F.col("k")
    divisor = F.lit(spread) * F.sqrt((n * k - k * k) / max(n - 1, 1))
    score = F.when(divisor > 0, (F.col("s") - F.lit(total / max(n, 1)) * k) / divisor)
    return squares.join(seen, ["cell_lat", "cell_lon"]).select("cell_lat", "cell_lon", "crime_count", score.alias("z_score"))


def crime_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every square of a hundredth of a degree with a crime, its incidents, and how far its surroundings exceed the average.

    Rows without a readable place, or at 0, 0, are left out.
    """
    rows = common.crimes(spark, data_dir)
    lat, lon = decimal_number("lat"), decimal_number("lon")
    usable = rows.where(lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0)) & F.col("dr_no").isNotNull())
    incidents = usable.select(_square("lat").alias("cell_lat"), _square("lon").alias("cell_lon"), "dr_no").distinct()
    return hotspot_scores(incidents.groupBy("cell_lat", "cell_lon").agg(F.count("*").alias("crime_count")))


# Reference SQL (DuckDB) for the busiest addresses and for the scores of the squares.
CRIME_CONCENTRATION_SQL = """
WITH rows AS (
  SELECT area, trim(regexp_replace(location, ' +', ' ', 'g'), ' ') AS address, dr_no
  FROM (SELECT * FROM crime_hist UNION ALL BY NAME SELECT * FROM crime_recent)
), counts AS (SELECT area, address, count(DISTINCT dr_no) AS incidents FROM rows GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (ORDER BY incidents DESC, area, address) AS position FROM counts)
SELECT area, address, incidents, position,
  sum(incidents) OVER (ORDER BY position) / (SELECT sum(incidents) FROM counts) AS cumulative_share
FROM placed
"""
CRIME_HOTSPOTS_SQL = f"""
WITH squares AS (
  SELECT CAST(floor(CAST(lat AS DECIMAL(20, 10)) * 100) AS INTEGER) AS cell_lat,
         CAST(floor(CAST(lon AS DECIMAL(20, 10)) * 100) AS INTEGER) AS cell_lon, count(DISTINCT dr_no) AS crime_count
  FROM ({common.CRIMES_TYPED_SQL})
  WHERE lat_num IS NOT NULL AND lon_num IS NOT NULL AND NOT (lat_num = 0 AND lon_num = 0) GROUP BY 1, 2
), city AS (
  SELECT count(*) AS n, avg(crime_count) AS m, sqrt(avg(crime_count * crime_count) - avg(crime_count) * avg(crime_count)) AS d
  FROM squares
), around AS (
  SELECT a.cell_lat, a.cell_lon, any_value(a.crime_count) AS crime_count, count(*) AS k, sum(b.crime_count) AS s
  FROM squares a JOIN squares b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1 GROUP BY 1, 2
)
SELECT cell_lat, cell_lon, crime_count, (s - m * k) / (d * sqrt((n * k - k * k) / (n - 1))) AS z_score FROM around, city
"""
