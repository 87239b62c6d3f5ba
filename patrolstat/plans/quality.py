"""Data-quality reports over the crime files: what each analysis drops or distorts,
repeated report numbers, and one merged row per report number.

Repeated report numbers are found with two decomposable aggregations (per report number
and file, then per report number) instead of a window over report numbers, so a report
number that repeats on a third of all rows still ships one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.parsing import decimal_number, parse_report_date, whole_number
from patrolstat.plans import common
from patrolstat.sources.crime import CRIME_COLUMNS, load_crimes
from patrolstat.sources.sinks import write_parquet
from patrolstat.sources.tables import CRIME_TABLES, table_path
from patrolstat.sources.workspace import work_dir

# Repeated report numbers are marked in so many words of 64 bits at most.
MARK_WORDS = 2**20
# Issues counted per source file, in report order.
QUALITY_ISSUES = (
    "date_unparsed",
    "time_unbanded",
    "coords_missing",
    "coords_zero",
    "premise_missing",
    "id_repeated",
)


def _crimes_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [
        load_crimes(spark, [table_path(data_dir, t)]).withColumn("source", F.lit(t))
        for t in CRIME_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def crime_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file and issue, the number of rows with that issue (zeros included).

    Row-level issues are counted by one aggregate per source file. Repeated report numbers
    need counts across both files: one partial aggregate per report number carries a row
    count per file, and a second, tiny aggregate adds up the rows of repeated numbers.
    """
    crimes = _crimes_with_source(spark, data_dir)
    t = whole_number("time_occ")
    lat, lon = decimal_number("lat"), decimal_number("lon")
    flags = crimes.select(
        "source",
        parse_report_date("date_occ").isNull().alias("date_unparsed"),
        (
            t.isNull()
            | t.between(460, 499)
            | t.between(1160, 1199)
            | t.between(1660, 1699)
            | t.between(2060, 2099)
        ).alias("time_unbanded"),
        (lat.isNull() | lon.isNull()).alias("coords_missing"),
        ((lat == 0) & (lon == 0)).alias("coords_zero"),
        F.col("premis_desc").isNull().alias("premise_missing"),
    )
    row_issues = flags.groupBy("source").agg(*[F.count_if(F.col(i)).alias(i) for i in QUALITY_ISSUES[:-1]])
    per_id = crimes.groupBy("dr_no").agg(
        *[F.count_if(F.col("source") == F.lit(t)).alias(t) for t in CRIME_TABLES]
    )
    repeated = per_id.where(sum((F.col(t) for t in CRIME_TABLES), F.lit(0)) > 1).agg(
        *[F.sum(t).alias(t) for t in CRIME_TABLES]
    )
    id_issue = repeated.select(
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("source"), F.col(t).alias("row_count")) for t in CRIME_TABLES])
        ).alias("x")
    ).select("x.source", F.lit("id_repeated").alias("issue"), "x.row_count")
    stacked = row_issues.select(
        "source",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).alias("row_count")) for i in QUALITY_ISSUES[:-1]])
        ).alias("x"),
    ).select("source", "x.issue", "x.row_count").unionByName(id_issue)
    grid = spark.createDataFrame(
        [(s, i) for s in CRIME_TABLES for i in QUALITY_ISSUES], "source string, issue string"
    )
    return grid.join(stacked, ["source", "issue"], "left").select(
        "source", "issue", F.coalesce(F.col("row_count").cast("long"), F.lit(0).cast("long")).alias("row_count")
    )


def repeated_ids(crimes: DataFrame) -> DataFrame:
    """Report numbers on two or more rows, from an aggregate of ``dr_no`` alone."""
    return (
        crimes.groupBy("dr_no")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select("dr_no")
    )


def repeated_incident_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers on two or more rows: row count, distinct versions, first and last
    report date.

    Only the rows of repeated numbers are grouped by all 26 columns to count distinct
    versions, so the wide shuffle covers the repeated rows, not the whole table. Adaptive
    execution measures the repeated numbers after their aggregate and broadcasts them to
    the semi-join only when they fit under its broadcast threshold; otherwise the semi-join
    is a sort-merge join.
    """
    crimes = common.crimes(spark, data_dir)
    rows = crimes.join(repeated_ids(crimes), "dr_no", "left_semi")
    versions = rows.groupBy(*CRIME_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    rptd = F.to_date(parse_report_date("date_rptd"))
    return versions.groupBy("dr_no").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("versions"),
        F.min(rptd).alias("first_rptd"),
        F.max(rptd).alias("last_rptd"),
    )


def latest_reports(crimes: DataFrame) -> DataFrame:
    """One row per report number: the row with the latest report date, values unchanged.

    Most report numbers are on one row and pass through untouched; only rows of repeated numbers
    are shuffled, to a ``max_by`` aggregate that is computed partially, so a hot report number is
    reduced map-side. Repeated numbers are told by marks at their hashes, whose size is bounded
    however many there are, so every task can hold them. A number on one row that shares its hash
    with a repeated one is merged with itself alone.
    """
    slot = F.pmod(F.xxhash64("dr_no"), F.lit(64 * MARK_WORDS))
    word, mark = F.floor(slot / 64), F.expr("shiftleft(1L, CAST(slot % 64 AS INT))")
    ids = repeated_ids(crimes).where("dr_no IS NOT NULL").withColumn("slot", slot)
    marks = ids.groupBy(word.alias("word")).agg(F.bit_or(mark).alias("marks"))
    rows = crimes.withColumn("slot", slot).withColumn("word", word).join(F.broadcast(marks), "word", "left")
    repeated = F.coalesce(F.col("dr_no").isNotNull() & (F.col("marks").bitwiseAND(mark) != 0), F.lit(False))
    singles, repeats = rows.where(~repeated), rows.where(repeated)
    rptd = parse_report_date("date_rptd")
    row = F.struct(*[F.col(c) for c in CRIME_COLUMNS])
    merged = (
        repeats.groupBy("dr_no")
        .agg(F.max_by(row, F.struct(rptd.isNotNull(), rptd)).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in CRIME_COLUMNS])
    )
    return singles.select(*CRIME_COLUMNS).unionByName(merged)


def latest_report_per_incident(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Amended reports merged to their latest filed version, written as Parquet."""
    result = latest_reports(common.crimes(spark, data_dir))
    return write_parquet(result, output_dir or work_dir(spark, "latest_report_per_incident"))


# Reference SQL (DuckDB) for the repeated report numbers and the quality counts.
REPEATED_INCIDENT_IDS_SQL = f"""
SELECT dr_no, CAST(sum(copies) AS BIGINT) AS row_count, count(*)::BIGINT AS versions,
       CAST(min(CAST(rptd_ts AS DATE)) AS DATE) AS first_rptd, CAST(max(CAST(rptd_ts AS DATE)) AS DATE) AS last_rptd
FROM (
  SELECT *, {common.DATE_SQL.format(c="date_rptd")} AS rptd_ts
  FROM (SELECT *, count(*) AS copies
        FROM (SELECT * FROM crime_hist UNION ALL BY NAME SELECT * FROM crime_recent) GROUP BY ALL)
)
GROUP BY dr_no HAVING sum(copies) > 1
"""
CRIME_QUALITY_REPORT_SQL = f"""
WITH rows AS (
  SELECT 'crime_hist' AS source, * FROM crime_hist
  UNION ALL BY NAME SELECT 'crime_recent' AS source, * FROM crime_recent
), ids AS (SELECT dr_no, count(*) AS n FROM rows GROUP BY dr_no),
flags AS (
  SELECT source,
    ({common.DATE_SQL.format(c="date_occ")}) IS NULL AS date_unparsed,
    coalesce(({common.WHOLE_SQL.format(c="time_occ")}) IS NULL
      OR ({common.WHOLE_SQL.format(c="time_occ")}) BETWEEN 460 AND 499
      OR ({common.WHOLE_SQL.format(c="time_occ")}) BETWEEN 1160 AND 1199
      OR ({common.WHOLE_SQL.format(c="time_occ")}) BETWEEN 1660 AND 1699
      OR ({common.WHOLE_SQL.format(c="time_occ")}) BETWEEN 2060 AND 2099, false) AS time_unbanded,
    ({common.DECIMAL_SQL.format(c="lat")}) IS NULL OR ({common.DECIMAL_SQL.format(c="lon")}) IS NULL AS coords_missing,
    coalesce(({common.DECIMAL_SQL.format(c="lat")}) = 0 AND ({common.DECIMAL_SQL.format(c="lon")}) = 0, false) AS coords_zero,
    premis_desc IS NULL AS premise_missing,
    ids.n > 1 AS id_repeated
  FROM rows JOIN ids USING (dr_no)
), src AS (SELECT unnest(['crime_hist', 'crime_recent']) AS source),
issues AS (SELECT unnest(['date_unparsed', 'time_unbanded', 'coords_missing', 'coords_zero',
                          'premise_missing', 'id_repeated']) AS issue),
counts AS (
  UNPIVOT (
    SELECT source,
      count(*) FILTER (WHERE date_unparsed) AS date_unparsed,
      count(*) FILTER (WHERE time_unbanded) AS time_unbanded,
      count(*) FILTER (WHERE coords_missing) AS coords_missing,
      count(*) FILTER (WHERE coords_zero) AS coords_zero,
      count(*) FILTER (WHERE premise_missing) AS premise_missing,
      count(*) FILTER (WHERE id_repeated) AS id_repeated
    FROM flags GROUP BY source
  ) ON date_unparsed, time_unbanded, coords_missing, coords_zero, premise_missing, id_repeated
  INTO NAME issue VALUE row_count
)
SELECT src.source, issues.issue, coalesce(counts.row_count, 0)::BIGINT AS row_count
FROM src CROSS JOIN issues LEFT JOIN counts ON counts.source = src.source AND counts.issue = issues.issue
"""


def report_delay_by_year(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Days from occurrence to filing, per year of filing: row count, mean, and approximate
    median and 90th percentile.

    Late reports reach years back; this sizes how far, which decides how long a streaming
    job must keep monthly counts open. Rows with either date unparsed are left out.
    """
    crimes = common.crimes(spark, data_dir).select("date_occ", "date_rptd")
    delays = crimes.select(
        F.year(parse_report_date("date_rptd")).alias("report_year"),
        F.datediff(parse_report_date("date_rptd"), parse_report_date("date_occ")).alias("delay_days"),
    ).where(F.col("report_year").isNotNull() & F.col("delay_days").isNotNull())
    q = F.percentile_approx("delay_days", [0.5, 0.9], accuracy)
    return (
        delays.groupBy("report_year")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.round(F.avg("delay_days"), 3).alias("mean_delay_days"),
            q.alias("q"),
        )
        .select(
            "report_year",
            "reports",
            "mean_delay_days",
            F.col("q")[0].alias("p50_delay_days"),
            F.col("q")[1].alias("p90_delay_days"),
        )
    )
