"""Street share by part of the day, and other time-of-day counts.

The street share is one aggregation: rows are labelled with a native CASE expression,
grouped by label with a partial count and a partial conditional count, and the four
resulting rows are sorted. Nothing leaves the JVM unless the caller supplies Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.bands import DEFAULT_BANDS, Band, time_band_python
from patrolstat.functions.parsing import STREET, whole_number
from patrolstat.functions.udfs import label_udf
from patrolstat.operators.aggregates import count_with_share, top_k_within
from patrolstat.operators.joins import join_with_hint
from patrolstat.plans import common
from patrolstat.sources.sinks import write_single_csv
from patrolstat.sources.workspace import work_dir

SHARE_COLUMNS = ("period", "street_pct", "total_crimes", "street_crimes")

# Reference SQL (DuckDB, over views named after the source tables) for the street share.
STREET_SHARE_BY_PERIOD_SQL = """
WITH crimes AS (
  SELECT time_occ, premis_desc FROM crime_hist
  UNION ALL BY NAME
  SELECT time_occ, premis_desc FROM crime_recent
), typed AS (
  SELECT CASE WHEN regexp_matches(time_occ, '^\\s*[+-]?[0-9]+\\s*$')
              THEN TRY_CAST(trim(time_occ) AS INTEGER) END AS t, premis_desc
  FROM crimes
), banded AS (
  SELECT CASE WHEN t BETWEEN 500 AND 1159 THEN 'Πρωί'
              WHEN t BETWEEN 1200 AND 1659 THEN 'Απόγευμα'
              WHEN t BETWEEN 1700 AND 2059 THEN 'Βράδυ'
              WHEN t >= 2100 OR t <= 459 THEN 'Νύχτα' END AS period,
         premis_desc
  FROM typed
), counted AS (
  SELECT period, count(*)::BIGINT AS total_crimes,
         count(*) FILTER (WHERE premis_desc = 'STREET')::BIGINT AS street_crimes
  FROM banded WHERE period IS NOT NULL GROUP BY period
)
SELECT period,
       CAST(round(CAST(CAST(street_crimes / total_crimes * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS street_pct,
       total_crimes, street_crimes
FROM counted
ORDER BY street_pct DESC, period
"""


def street_share(
    crimes: DataFrame, bands: Sequence[Band] = DEFAULT_BANDS, street: str = STREET
) -> DataFrame:
    """(period, street_pct, total_crimes, street_crimes), sorted by share then label."""
    banded = common.with_period(crimes.select("time_occ", "premis_desc"), bands)
    shares = count_with_share(
        banded,
        ["period"],
        F.col("premis_desc") == F.lit(street),
        total_name="total_crimes",
        match_name="street_crimes",
        pct_name="street_pct",
    )
    return shares.select(*SHARE_COLUMNS).orderBy(F.col("street_pct").desc(), "period")


def street_share_by_period(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    crime_paths: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Street share per part of the day, written as one CSV file and returned read back.

    The crimes are the source tables of ``data_dir``, or ``crime_paths`` in ``fmt``
    (``csv`` for the raw files, ``parquet`` for their Parquet copy).
    """
    result = street_share(common.crimes(spark, data_dir, crime_paths, fmt))
    return write_single_csv(result, output_dir or work_dir(spark, "street_share_by_period"))


def street_share_with_labeller(
    crimes: DataFrame, labeller: Callable[[int | None], str | None], street: str = STREET
) -> DataFrame:
    """Street share with the part-of-day label computed by a caller's Python function.

    Crimes are counted per time first, so the function is called once per distinct time.
    """
    per_time = crimes.groupBy(whole_number("time_occ").alias("time_int")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("premis_desc") == F.lit(street)).alias("matching")
    )
    labelled = per_time.withColumn("period", label_udf(labeller)("time_int")).where(F.col("period").isNotNull())
    shares = labelled.groupBy("period").agg(
        F.sum("total").alias("total_crimes"), F.sum("matching").alias("street_crimes")
    ).withColumn("street_pct", F.round(F.col("street_crimes") / F.col("total_crimes") * 100.0, 3))
    return shares.select(*SHARE_COLUMNS).orderBy(F.col("street_pct").desc(), "period")


def street_share_by_period_udf(
    spark: SparkSession,
    data_dir: str,
    labeller: Callable[[int | None], str | None] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Street share per label of a caller-supplied labelling function of the HHMM time.

    The default labeller gives the standard four bands, so the result equals
    ``street_share_by_period``.
    """
    result = street_share_with_labeller(
        common.crimes(spark, data_dir), labeller or time_band_python(DEFAULT_BANDS)
    )
    return write_single_csv(result, output_dir or work_dir(spark, "street_share_by_period_udf"))


def street_share_joined(crimes: DataFrame, street: str = STREET) -> DataFrame:
    """Street share from a per-band total count and a per-band street count, left-joined.

    A band with no street crime keeps its row with a street count of 0.
    """
    banded = common.with_period(crimes.select("time_occ", "premis_desc"))
    totals = banded.groupBy("period").agg(F.count(F.lit(1)).alias("total_crimes"))
    streets = (
        banded.where(F.col("premis_desc") == F.lit(street))
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("street_crimes"))
    )
    joined = join_with_hint(totals, streets, "period", how="left")
    return (
        joined.withColumn("street_crimes", F.coalesce("street_crimes", F.lit(0).cast("long")))
        .withColumn(
            "street_pct", F.round(F.col("street_crimes") / F.col("total_crimes") * 100.0, 3)
        )
        .select(*SHARE_COLUMNS)
        .orderBy(F.col("street_pct").desc(), "period")
    )


def street_share_by_period_joined(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Street share built from separate total and street counts, written as one CSV."""
    result = street_share_joined(common.crimes(spark, data_dir))
    return write_single_csv(
        result, output_dir or work_dir(spark, "street_share_by_period_joined")
    )


def street_share_by_period_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street share per part of the day, for each year of occurrence."""
    banded = common.with_period(
        common.with_occurrence(
            common.crimes(spark, data_dir).select("date_occ", "time_occ", "premis_desc")
        )
    )
    return count_with_share(
        banded,
        ["year", "period"],
        F.col("premis_desc") == F.lit(STREET),
        total_name="total_crimes",
        match_name="street_crimes",
        pct_name="street_pct",
    ).select("year", "period", "street_pct", "total_crimes", "street_crimes")


def crime_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes per hour of the day, from valid HHMM times only (0-2359, minutes below 60)."""
    t = whole_number("time_occ")
    valid = common.crimes(spark, data_dir).select(t.alias("t")).where(
        F.col("t").between(0, 2359) & (F.col("t") % 100 < 60)
    )
    return valid.groupBy((F.col("t") / 100).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("crime_total")
    )


def street_crimes_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and street crime counts per reporting area."""
    return (
        common.crimes(spark, data_dir)
        .groupBy("area")
        .agg(
            F.count(F.lit(1)).alias("total_crimes"),
            F.count_if(F.col("premis_desc") == F.lit(STREET)).alias("street_crimes"),
        )
    )


# Reference SQL (DuckDB) for the other time-of-day counts.
STREET_SHARE_BY_PERIOD_PER_YEAR_SQL = f"""
SELECT year, period, {common.ROUND_SQL.format(x="street_crimes / total_crimes * 100.0", d=3)} AS street_pct,
       total_crimes, street_crimes
FROM (
  SELECT CAST(year(occ_ts) AS INTEGER) AS year, {common.PERIOD_SQL} AS period,
         count(*)::BIGINT AS total_crimes,
         count(*) FILTER (WHERE premis_desc = 'STREET')::BIGINT AS street_crimes
  FROM ({common.CRIMES_TYPED_SQL})
  WHERE occ_ts IS NOT NULL AND ({common.PERIOD_SQL}) IS NOT NULL
  GROUP BY 1, 2
)
"""
CRIME_HOUR_HISTOGRAM_SQL = f"""
SELECT CAST(time_int // 100 AS INTEGER) AS hour, count(*)::BIGINT AS crime_total
FROM ({common.CRIMES_TYPED_SQL})
WHERE time_int BETWEEN 0 AND 2359 AND time_int % 100 < 60
GROUP BY 1
"""
STREET_CRIMES_PER_AREA_SQL = f"""
SELECT area, count(*)::BIGINT AS total_crimes,
       count(*) FILTER (WHERE premis_desc = 'STREET')::BIGINT AS street_crimes
FROM ({common.CRIMES_TYPED_SQL}) GROUP BY area
"""


# Victim age bands, inclusive bounds; ages 0 and -1 mean unknown in the report files.
AGE_BANDS = (
    ("1-17", 1, 17),
    ("18-29", 18, 29),
    ("30-44", 30, 44),
    ("45-64", 45, 64),
    ("65+", 65, None),
)
UNKNOWN_AGE = "unknown"


def age_band(age: Column) -> Column:
    """The band label of a whole-number victim age; NULL or non-positive ages are unknown."""
    expr = F.when(age.isNull() | (age <= 0), F.lit(UNKNOWN_AGE))
    for label, lo, hi in AGE_BANDS:
        expr = expr.when(age >= lo if hi is None else age.between(lo, hi), F.lit(label))
    return expr


def crimes_by_victim_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime rows per reporting area and victim age band, unknown ages counted apart."""
    crimes = common.crimes(spark, data_dir).select("area", "vict_age")
    return (
        crimes.groupBy("area", age_band(whole_number("vict_age")).alias("age_band"))
        .agg(F.count(F.lit(1)).alias("crime_total"))
    )


# Reference SQL (DuckDB) for the victim age bands.
CRIMES_BY_VICTIM_AGE_BAND_SQL = f"""
SELECT area,
       CASE WHEN age IS NULL OR age <= 0 THEN 'unknown'
            WHEN age BETWEEN 1 AND 17 THEN '1-17'
            WHEN age BETWEEN 18 AND 29 THEN '18-29'
            WHEN age BETWEEN 30 AND 44 THEN '30-44'
            WHEN age BETWEEN 45 AND 64 THEN '45-64'
            ELSE '65+' END AS age_band,
       count(*)::BIGINT AS crime_total
FROM (SELECT area, {common.WHOLE_SQL.format(c="vict_age")} AS age FROM ({common.CRIMES_TYPED_SQL}))
GROUP BY 1, 2
"""


def period_counts_left_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band: total crimes left-joined with street crimes, a missing street count as 0.

    Both sides are partial counts of a handful of rows; the left join keeps bands with no
    street crime.
    """
    banded = common.with_period(common.crimes(spark, data_dir).select("time_occ", "premis_desc"))
    totals = banded.groupBy("period").agg(F.count(F.lit(1)).alias("total_crimes"))
    streets = (
        banded.where(F.col("premis_desc") == F.lit(STREET))
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("street_crimes"))
    )
    return join_with_hint(totals, streets, "period", how="left").select(
        "period", "total_crimes", F.coalesce("street_crimes", F.lit(0).cast("long")).alias("street_crimes")
    )


# Reference SQL (DuckDB) for the band counts.
PERIOD_COUNTS_SQL = f"""
SELECT period, count(*)::BIGINT AS total_crimes,
       count(*) FILTER (WHERE premis_desc = 'STREET')::BIGINT AS street_crimes
FROM (SELECT {common.PERIOD_SQL} AS period, premis_desc FROM ({common.CRIMES_TYPED_SQL}))
WHERE period IS NOT NULL GROUP BY period
"""


def weapon_share_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting area: crime rows, rows that record a weapon, their share, and the most
    frequent weapon description (ties to the smaller description).

    Both counts come from partial aggregates; the top weapon is ranked over the aggregated
    (area, weapon) counts, never over raw rows.
    """
    crimes = common.crimes(spark, data_dir).select("area", "weapon_used_cd", "weapon_desc")
    totals = crimes.groupBy("area").agg(
        F.count(F.lit(1)).alias("crime_total"),
        F.count_if(F.col("weapon_used_cd").isNotNull()).alias("with_weapon"),
    )
    weapons = (
        crimes.where(F.col("weapon_desc").isNotNull())
        .groupBy("area", "weapon_desc")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = top_k_within(weapons, ["area"], [F.col("n").desc(), F.col("weapon_desc")], 1, method="row_number")
    return totals.join(top.select("area", F.col("weapon_desc").alias("top_weapon")), "area", "left").select(
        "area",
        "crime_total",
        "with_weapon",
        F.round(F.col("with_weapon") / F.col("crime_total") * 100.0, 3).alias("weapon_pct"),
        "top_weapon",
    )


# Reference SQL (DuckDB) for the weapon shares.
WEAPON_SHARE_BY_AREA_SQL = f"""
WITH c AS (SELECT area, weapon_used_cd, weapon_desc FROM ({common.CRIMES_TYPED_SQL})),
totals AS (
  SELECT area, count(*)::BIGINT AS crime_total,
         count(*) FILTER (WHERE weapon_used_cd IS NOT NULL)::BIGINT AS with_weapon
  FROM c GROUP BY area
), top AS (
  SELECT area, weapon_desc AS top_weapon FROM (
    SELECT area, weapon_desc,
           row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, weapon_desc) AS rn
    FROM c WHERE weapon_desc IS NOT NULL GROUP BY area, weapon_desc
  ) WHERE rn = 1
)
SELECT t.area, t.crime_total, t.with_weapon,
       {common.ROUND_SQL.format(x="t.with_weapon / t.crime_total * 100.0", d=3)} AS weapon_pct,
       top.top_weapon
FROM totals t LEFT JOIN top USING (area)
"""
