"""Crimes and their nearest police station.

The station table is a bounded dimension (counted before use); crimes are the large fact
table. Each crime row is scored against all usable stations inside one projection, the
winner per report number is a decomposable ``min`` aggregate, and the per-division
summary aggregates one row per report number. The crimes are scanned once, reading only
``dr_no``, ``lat`` and ``lon`` (plus ``area`` where needed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.functions.geo import haversine_arrays, haversine_miles
from patrolstat.functions.parsing import decimal_number, parse_report_date, whole_number
from patrolstat.functions.udfs import ArrayDistance
from patrolstat.operators.joins import JOIN_HINTS, bounded_rows, join_with_hint
from patrolstat.operators.nearest import (
    DEFAULT_INLINE_MAX,
    DistanceFn,
    nearest_of_rows,
    nearest_site_by_key,
    ranked_site_pairs,
    site_pairs,
    usable_sites,
)
from patrolstat.plans import common
from patrolstat.sources.sinks import write_single_csv
from patrolstat.sources.tables import table_path
from patrolstat.sources.workspace import ensure_checkpoint_dir, work_dir

MAX_STATIONS = 10_000

# Reference SQL (DuckDB) for the nearest station of each report number.
JOIN_NEAREST_SQL = f"SELECT dr_no AS incident_id, division, d AS distance_miles FROM ({common.NEAREST_SQL})"

# Reference SQL (DuckDB) for the per-division summary of nearest stations.
NEAREST_DIVISION_STATS_SQL = f"""
SELECT division, count(*)::BIGINT AS crime_count,
       {common.ROUND_SQL.format(x="avg(distance_miles)", d=3)} AS average_distance
FROM ({JOIN_NEAREST_SQL}) GROUP BY division
ORDER BY crime_count DESC, division
"""


def _check_hint(hint: str) -> None:
    if hint not in JOIN_HINTS:
        raise ValueError(f"join hint must be one of {JOIN_HINTS}, not {hint!r}")


def nearest_per_incident(
    crimes: DataFrame,
    stations: DataFrame,
    distance: DistanceFn = haversine_miles,
    keys: Sequence[str] = ("dr_no",),
    site_extra: Sequence[str] = (),
    distance_fn: ArrayDistance | None = None,
) -> DataFrame:
    """(keys..., division, distance, *site_extra): the nearest usable station per key."""
    points = common.located(crimes, keys)
    return nearest_site_by_key(
        points, stations, list(keys), site_extra=site_extra, distance=distance,
        distance_fn=distance_fn,
    )


def division_stats(nearest: DataFrame) -> DataFrame:
    """Per division: report numbers it is nearest to, and their mean distance (3 places)."""
    return (
        nearest.groupBy("division")
        .agg(
            F.count(F.lit(1)).alias("crime_count"),
            F.round(F.avg("distance"), 3).alias("average_distance"),
        )
        .orderBy(F.col("crime_count").desc(), "division")
    )


def join_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each report number, its nearest police station and that distance."""
    nearest = nearest_per_incident(common.crimes(spark, data_dir), common.stations(spark, data_dir))
    return nearest.select(
        F.col("dr_no").alias("incident_id"), "division", F.col("distance").alias("distance_miles")
    )


def nearest_division_stats(
    spark: SparkSession,
    data_dir: str | None = None,
    hint: str = "auto",
    output_dir: str | None = None,
    crime_paths: Sequence[str] | None = None,
    fmt: str = "parquet",
    stations_dir: str | None = None,
) -> DataFrame:
    """Crimes per nearest division and their mean distance, written as one CSV file.

    The crimes are the source tables of ``data_dir`` or ``crime_paths`` in ``fmt``. The
    join hint is accepted for every strategy name but never changes the rows: stations
    are a counted, bounded table scored inside one projection, so no pairing join is
    planned whatever the hint.
    """
    _check_hint(hint)
    stations = common.stations(spark, stations_dir or data_dir)
    result = division_stats(
        nearest_per_incident(common.crimes(spark, data_dir, crime_paths, fmt), stations)
    )
    return write_single_csv(result, output_dir or work_dir(spark, "nearest_division_stats"))


def nearest_division_stats_udf(
    spark: SparkSession,
    data_dir: str,
    distance_fn: ArrayDistance = haversine_arrays,
    output_dir: str | None = None,
) -> DataFrame:
    """Nearest-division summary with distances from a caller's Python function.

    The function takes four arrays (lat1, lon1, lat2, lon2) of one length, in degrees, and returns
    the distances; NaN never wins. ``functions.udfs.pairwise`` makes one from a function of two points.
    """
    result = division_stats(
        nearest_per_incident(
            common.crimes(spark, data_dir), common.stations(spark, data_dir), distance_fn=distance_fn
        )
    )
    return write_single_csv(result, output_dir or work_dir(spark, "nearest_division_stats_udf"))


def join_cross_broadcast(spark: SparkSession, data_dir: str, hint: str = "auto") -> DataFrame:
    """Every located crime row paired with every station row and their distance.

    A station without coordinates pairs with a NULL distance. The pairs are the output, so
    each crime row expands into one row per station; the hint is validated, but it changes
    neither the rows nor the plan.
    """
    _check_hint(hint)
    points = common.located(common.crimes(spark, data_dir), ["dr_no"])
    pairs = site_pairs(points, common.stations(spark, data_dir), keep=["dr_no"])
    return pairs.select(
        F.col("dr_no").alias("incident_id"), "division", F.col("distance").alias("distance_miles")
    )


def window_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each report number, its (row, station) pairs numbered from nearest to farthest."""
    points = common.located(common.crimes(spark, data_dir), ["dr_no"])
    ranked = ranked_site_pairs(points, common.stations(spark, data_dir), "dr_no")
    return ranked.select(
        F.col("dr_no").alias("incident_id"),
        "division",
        F.col("distance").alias("distance_miles"),
        "rn",
    )


def nearest_vs_reported_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting area: report numbers whose nearest station belongs to another precinct."""
    nearest = nearest_per_incident(
        common.crimes(spark, data_dir),
        common.stations(spark, data_dir, with_precinct=True),
        keys=("area", "dr_no"),
        site_extra=("prec",),
    )
    differs = ~F.col("prec").eqNullSafe(whole_number("area", "long"))
    return (
        nearest.groupBy("area")
        .agg(F.count(F.lit(1)).alias("incidents"), F.count_if(differs).alias("elsewhere"))
        .withColumn("elsewhere_pct", F.round(F.col("elsewhere") / F.col("incidents") * 100.0, 3))
        .orderBy("area")
    )


def distance_quantiles_by_division(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of nearest-station distance per division.

    ``percentile_approx`` keeps a bounded sketch per division and returns observed values;
    with accuracy 10 000 the rank error is at most 0.01 % of the division's count.
    """
    nearest = nearest_per_incident(common.crimes(spark, data_dir), common.stations(spark, data_dir))
    q = F.percentile_approx("distance", [0.5, 0.9], accuracy)
    return (
        nearest.groupBy("division")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("division", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each located crime row to the station of the precinct that reported it.

    The station table is joined on the precinct number; it is broadcast only after being
    counted against a bound.
    """
    points = common.located(common.crimes(spark, data_dir), ["dr_no", "area"]).withColumn(
        "prec", whole_number("area", "long")
    )
    st = usable_sites(common.stations(spark, data_dir, with_precinct=True), extra=("prec",)).where(
        F.col("prec").isNotNull()
    )
    joined = join_with_hint(points, st, "prec", hint="broadcast", broadcast_max_rows=MAX_STATIONS)
    return joined.select(
        F.col("dr_no").alias("incident_id"),
        "area",
        F.col("site").alias("division"),
        haversine_miles("lat", "lon", "s_lat", "s_lon").alias("distance_miles"),
    )


def relocate_centres(
    points: DataFrame, centres: DataFrame, iterations: int = 10, inline_max: int = DEFAULT_INLINE_MAX
) -> DataFrame:
    """Lloyd iterations on the sphere: assign each point to its nearest centre, then move
    each centre to the mean latitude and longitude of its points.

    ``points`` has (lat, lon); ``centres`` has (division, station_lat, station_lon). Each iteration
    is one pass that scores the points against the current centres and averages them partially. Up to
    ``inline_max`` centres come back to the driver as literals of the next pass; more of them stay
    in a checkpointed table. The points are never collected.
    """
    spark = points.sparkSession
    good = usable_sites(centres)
    rows = bounded_rows(good, inline_max, "site")
    if rows is None:
        return _relocate_table(points, good, iterations)
    # Every iteration rescans the same points. A lost executor's blocks are recomputed from
    # the scan, so the loop survives executor loss.
    cached = points.select("lat", "lon").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current = {r["site"]: (r["s_lat"], r["s_lon"]) for r in rows}
        counts: dict[str, int] = {}
        for _ in range(max(iterations, 0) if current else 0):
            sites = [Row(site=name, s_lat=la, s_lon=lo) for name, (la, lo) in sorted(current.items())]
            best = nearest_of_rows(sites, F.col("lat"), F.col("lon"), (), haversine_miles)
            assigned = cached.select("lat", "lon", F.lit(1).alias("n"), best.alias("best")).where("best IS NOT NULL")
            moved = _mean_points(assigned.withColumn("division", F.col("best.site"))).collect()
            current |= {r["division"]: (r["mean_lat"], r["mean_lon"]) for r in moved}
            counts = {r["division"]: r["crime_count"] for r in moved}
    finally:
        cached.unpersist()
    return spark.createDataFrame(
        [(n, la, lo, counts.get(n, 0)) for n, (la, lo) in sorted(current.items())],
        "division string, centre_lat double, centre_lon double, crime_count bigint",
    )


def _mean_points(assigned: DataFrame) -> DataFrame:
    """Per division, the number of its points and their mean; a row stands for ``n`` points."""
    mean = lambda c: F.sum(F.col(c) * F.col("n")) / F.sum("n")
    return assigned.groupBy("division").agg(
        F.sum("n").alias("crime_count"), mean("lat").alias("mean_lat"), mean("lon").alias("mean_lon")
    )


def _relocate_table(points: DataFrame, good: DataFrame, iterations: int) -> DataFrame:
    """The same iterations for any number of centres, which stay in a table."""
    ensure_checkpoint_dir(points.sparkSession)
    counted = points.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    place = F.max(F.struct("s_lat", "s_lon")).alias("place")
    current = good.groupBy(F.col("site").alias("division")).agg(place).select(
        "division", F.col("place.s_lat").alias("centre_lat"), F.col("place.s_lon").alias("centre_lon"),
        F.lit(0).cast("long").alias("crime_count"),
    ).checkpoint()
    for _ in range(max(iterations, 0)):
        nearest = nearest_site_by_key(
            counted, current, ["lat", "lon"], site_lat="centre_lat", site_lon="centre_lon", carried=["n"]
        )
        current = current.drop("crime_count").join(_mean_points(nearest), "division", "left").select(
            "division",
            F.coalesce("mean_lat", "centre_lat").alias("centre_lat"),
            F.coalesce("mean_lon", "centre_lon").alias("centre_lon"),
            F.coalesce("crime_count", F.lit(0)).cast("long").alias("crime_count"),
        ).checkpoint()
    return current


def relocate_stations_kmeans(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Each division's station moved toward the crimes it serves by repeated nearest
    assignment and averaging; crime_count is the last assignment's size."""
    crimes = common.crimes(spark, data_dir)
    points = (
        crimes.select(decimal_number("lat").alias("lat"), decimal_number("lon").alias("lon"))
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .where(~((F.col("lat") == 0) & (F.col("lon") == 0)))
    )
    return relocate_centres(points, common.stations(spark, data_dir), iterations)


# Reference SQL (DuckDB) for the other nearest-station reports.
JOIN_CROSS_BROADCAST_SQL = f"""
SELECT c.dr_no AS incident_id, s.division,
       {common.HAVERSINE_SQL.format(lat1="c.lat_num", lon1="c.lon_num", lat2="s.station_lat", lon2="s.station_lon")} AS distance_miles
FROM ({common.CRIMES_TYPED_SQL}) c CROSS JOIN ({common.STATIONS_TYPED_SQL}) s
WHERE c.lat_num IS NOT NULL AND c.lon_num IS NOT NULL
"""
WINDOW_ROW_NUMBER_SQL = f"""
SELECT incident_id, division, distance_miles,
       CAST(row_number() OVER (PARTITION BY incident_id ORDER BY distance_miles, division) AS INTEGER) AS rn
FROM ({JOIN_CROSS_BROADCAST_SQL}) WHERE distance_miles IS NOT NULL
"""
NEAREST_VS_REPORTED_DIVISION_SQL = f"""
WITH per_area AS (
  SELECT area, dr_no, arg_min(prec, (d, division)) AS prec
  FROM (
    SELECT c.area, c.dr_no, s.division, s.prec,
           {common.HAVERSINE_SQL.format(lat1="c.lat_num", lon1="c.lon_num", lat2="s.station_lat", lon2="s.station_lon")} AS d
    FROM ({common.CRIMES_TYPED_SQL}) c CROSS JOIN ({common.STATIONS_TYPED_SQL}) s
    WHERE c.lat_num IS NOT NULL AND c.lon_num IS NOT NULL
      AND s.station_lat IS NOT NULL AND s.station_lon IS NOT NULL
  ) GROUP BY area, dr_no
)
SELECT area, count(*)::BIGINT AS incidents,
       count(*) FILTER (WHERE prec IS DISTINCT FROM {common.WHOLE_SQL.format(c="area")})::BIGINT AS elsewhere,
       {common.ROUND_SQL.format(x="count(*) FILTER (WHERE prec IS DISTINCT FROM " + common.WHOLE_SQL.format(c="area") + ") / count(*) * 100.0", d=3)} AS elsewhere_pct
FROM per_area GROUP BY area ORDER BY area
"""
HAVERSINE_DISTANCE_SQL = f"""
SELECT c.dr_no AS incident_id, c.area, s.division,
       {common.HAVERSINE_SQL.format(lat1="c.lat_num", lon1="c.lon_num", lat2="s.station_lat", lon2="s.station_lon")} AS distance_miles
FROM ({common.CRIMES_TYPED_SQL}) c JOIN ({common.STATIONS_TYPED_SQL}) s
  ON s.prec = {common.WHOLE_SQL.format(c="c.area")}
WHERE c.lat_num IS NOT NULL AND c.lon_num IS NOT NULL
  AND s.station_lat IS NOT NULL AND s.station_lon IS NOT NULL
"""


def join_cross_hinted(spark: SparkSession, data_dir: str, hint: str = "shuffle_replicate_nl") -> DataFrame:
    """The crime-station pairs requested under a nested-loop hint; the rows are the same as
    for every other hint."""
    return join_cross_broadcast(spark, data_dir, hint)


def block_points(docs: DataFrame) -> DataFrame:
    """One point per census block: the mean of its outer ring's vertices (the closing
    vertex, which repeats the first, counted once), with (objectid, pop20, lat, lon).

    A vertex mean is not the area centroid, but for the small, compact polygons of census
    blocks it lies well inside the block, which is what a nearest-station assignment needs.
    """
    blocks = docs.select(F.explode("features").alias("f")).select(
        F.col("f.properties.objectid").alias("objectid"),
        F.col("f.properties.pop20").alias("pop20"),
        F.col("f.geometry.coordinates").getItem(0).alias("ring"),
    )
    n = F.size("ring")
    closed = (n > 1) & (F.col("ring").getItem(0) == F.element_at("ring", -1))
    pts = F.when(closed, F.slice("ring", 1, n - 1)).otherwise(F.col("ring"))
    mean = lambda i: F.aggregate(pts, F.lit(0.0), lambda acc, p: acc + p.getItem(i)) / F.size(pts)
    return blocks.select("objectid", "pop20", mean(1).alias("lat"), mean(0).alias("lon")).where(
        F.size(pts) > 0
    )


def crime_rate_per_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per police division: census blocks and residents nearest to its station, report
    numbers nearest to it, and crimes per 1000 residents (NULL without residents).

    Blocks and crimes are assigned to stations by the same nearest-site scoring; both sides
    are aggregated per division before they are joined, so the join sees a few rows.
    """
    stations = common.stations(spark, data_dir)
    docs = spark.read.parquet(table_path(data_dir, "census_blocks"))
    blocks = nearest_site_by_key(block_points(docs), stations, ["objectid", "pop20"])
    residents = blocks.groupBy("division").agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("pop20").alias("population")
    )
    crimes = (
        nearest_per_incident(common.crimes(spark, data_dir), stations)
        .groupBy("division")
        .agg(F.count(F.lit(1)).alias("crime_count"))
    )
    both = residents.join(crimes, "division", "full_outer")
    population = F.coalesce("population", F.lit(0).cast("long"))
    crime_count = F.coalesce("crime_count", F.lit(0).cast("long"))
    return both.select(
        "division",
        F.coalesce("blocks", F.lit(0).cast("long")).alias("blocks"),
        population.alias("population"),
        crime_count.alias("crime_count"),
        F.when(population > 0, F.round(crime_count / population * 1000.0, 3)).alias(
            "crimes_per_1000_residents"
        ),
    ).orderBy("division")


def nearest_division_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per division and calendar month: report numbers nearest to that division's station,
    each counted once, in the month of its earliest parsed occurrence date among its
    located rows (report numbers without one are left out). For workload trends per station.

    The nearest station and the earliest date of a report number come from one partial
    aggregate per report number, so the rows are shuffled once.
    """
    points = common.located(common.crimes(spark, data_dir), ["dr_no", "date_occ"]).withColumn(
        "occ_ts", parse_report_date("date_occ")
    )
    per_id = nearest_site_by_key(points, common.stations(spark, data_dir), "dr_no", carried=["occ_ts"])
    return per_id.where(F.col("occ_ts").isNotNull()).groupBy(
        "division", F.year("occ_ts").alias("year"), F.month("occ_ts").alias("month")
    ).agg(F.count(F.lit(1)).alias("crime_count"))


# Reference SQL (DuckDB) for the monthly nearest-division counts.
NEAREST_DIVISION_MONTHLY_SQL = f"""
WITH n AS ({common.NEAREST_SQL}),
o AS (
  SELECT dr_no, min(occ_ts) AS occ FROM ({common.CRIMES_TYPED_SQL})
  WHERE lat_num IS NOT NULL AND lon_num IS NOT NULL GROUP BY dr_no
)
SELECT n.division, CAST(year(o.occ) AS INTEGER) AS year, CAST(month(o.occ) AS INTEGER) AS month,
       count(*)::BIGINT AS crime_count
FROM n JOIN o USING (dr_no) WHERE o.occ IS NOT NULL
GROUP BY 1, 2, 3
"""


def workload_trend(monthly: DataFrame) -> DataFrame:
    """Monthly counts per division with their change, 12-month mean and whether that rises.

    ``monthly`` has (division, year, month, crime_count). Every division gets a row for each
    month from the earliest to the latest of any division. ``mean_12m`` is NULL until there are
    12 months, and ``rising`` compares it with its value a year earlier. The monthly counts are
    checkpointed, so that finding the range of months does not work them out twice.
    """
    ensure_checkpoint_dir(monthly.sparkSession)
    month_no = (F.col("year") * 12 + F.col("month") - 1).alias("month_no")
    counted = monthly.select("division", month_no, "crime_count").checkpoint()
    first, last = counted.agg(F.min("month_no"), F.max("month_no")).first()
    months = F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int"))
    grid = counted.select("division").distinct().select("division", F.explode(months).alias("month_no"))
    filled = grid.join(counted, ["division", "month_no"], "left").fillna(0, ["crime_count"])
    in_order = Window.partitionBy("division").orderBy("month_no")
    mean = F.when(F.row_number().over(in_order) >= 12, F.avg("crime_count").over(in_order.rowsBetween(-11, 0)))
    trend = filled.withColumn("mean_12m", mean)
    return trend.select(
        "division",
        F.floor(F.col("month_no") / 12).cast("int").alias("year"),
        (F.col("month_no") % 12 + 1).alias("month"),
        "crime_count",
        (F.col("crime_count") - F.lag("crime_count").over(in_order)).alias("change"),
        "mean_12m",
        (F.col("mean_12m") > F.lag("mean_12m", 12).over(in_order)).alias("rising"),
    )


def division_workload_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change and 12-month mean of the crimes nearest to each division, to
    flag stations whose load is rising."""
    return workload_trend(nearest_division_monthly(spark, data_dir))


# Reference SQL (DuckDB) for the workload trend.
DIVISION_WORKLOAD_TREND_SQL = f"""
WITH counted AS (
  SELECT division, year * 12 + month - 1 AS month_no, crime_count FROM ({NEAREST_DIVISION_MONTHLY_SQL})
), span AS (SELECT min(month_no) AS first_no, max(month_no) AS last_no FROM counted),
grid AS (
  SELECT division, unnest(range(first_no, last_no + 1)) AS month_no
  FROM (SELECT DISTINCT division FROM counted) CROSS JOIN span
), filled AS (
  SELECT g.division, g.month_no, coalesce(c.crime_count, 0)::BIGINT AS crime_count
  FROM grid g LEFT JOIN counted c ON c.division = g.division AND c.month_no = g.month_no
), means AS (
  SELECT *, crime_count - lag(crime_count) OVER w AS change,
         CASE WHEN row_number() OVER w >= 12
              THEN avg(crime_count) OVER (PARTITION BY division ORDER BY month_no ROWS 11 PRECEDING) END AS mean_12m
  FROM filled WINDOW w AS (PARTITION BY division ORDER BY month_no)
)
SELECT division, CAST(month_no // 12 AS INTEGER) AS year, CAST(month_no % 12 + 1 AS INTEGER) AS month,
       crime_count, change, mean_12m,
       mean_12m > lag(mean_12m, 12) OVER (PARTITION BY division ORDER BY month_no) AS rising
FROM means
"""
