"""Streaming reports over crime report files that keep arriving.

Report files land in a folder, each file whole. The file source reads them with the
declared 26-column crime schema; Parquet matches columns by name, so files of either
layout (and in any column order) line up, and a column a file lacks is NULL.

Every job keeps its progress in a checkpoint folder: the file source logs which files
each micro-batch took, and stateful aggregates keep their state there. A stopped job
started again with the same checkpoint resumes after the last committed batch, so no
input file is lost or counted twice. The jobs here run with the ``availableNow`` trigger
(process everything present, then stop), which suits scheduled runs; the same queries
run continuously with a processing-time trigger.

Late rows need no special handling: counts are keyed by the month of occurrence with no
watermark, so a row reported years later still updates its own month.

Aggregated reports publish their current result after each micro-batch with
``foreachBatch``. Monthly and part-of-day counts have a handful of keys: their stateful
aggregate runs in complete mode and the batch function ranks those few rows. The
nearest-division summary must know every report number seen, so it keeps them in a table and
adds only changes to its totals (see ``run_nearest_division_stream``). Each batch publishes its report whole in a folder
``batch=<id>`` of the output: readers take the highest id and never find the report missing,
and a replayed batch only rewrites its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from patrolstat.functions.geo import miles_of_term
from patrolstat.functions.parsing import STREET
from patrolstat.operators.aggregates import top_k_within
from patrolstat.operators.nearest import nearest_per_point, usable_sites
from patrolstat.plans import common
from patrolstat.plans.calendar import top_months_order
from patrolstat.sources.crime import CRIME_COLUMNS, CRIME_SCHEMA

TOP_MONTHS_SCHEMA = "year int, month int, crime_total bigint, ranking int"
STREET_SHARE_SCHEMA = "period string, street_pct double, total_crimes bigint, street_crimes bigint"
DIVISION_STATS_SCHEMA = "division string, crime_count bigint, average_distance double"


def crime_report_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of crime rows from Parquet report files arriving in ``source_dir``."""
    reader = spark.readStream.schema(CRIME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).select(*CRIME_COLUMNS)


def csv_report_stream(
    spark: SparkSession,
    layouts: dict[str, list[str]],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of crime rows from raw CSV report files, one folder per column layout.

    A CSV stream binds its declared schema by position, so files of different column
    orders cannot share a folder. ``layouts`` maps each folder to the header order of the
    files arriving there; every folder is read with its own declared text schema and the
    streams are combined by column name, a column a layout lacks being NULL. A file whose
    header differs from its folder's layout stops the stream.
    """
    streams = []
    for folder, columns in layouts.items():
        reader = (
            spark.readStream.schema(", ".join(f"`{c}` string" for c in columns))
            .option("header", True)
            .option("enforceSchema", False)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.csv(folder))
    combined = streams[0]
    for other in streams[1:]:
        combined = combined.unionByName(other, allowMissingColumns=True)
    present = set(combined.columns)
    return combined.select(
        *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in CRIME_COLUMNS]
    )


def _published(spark: SparkSession, path: str, schema) -> DataFrame:
    """The published table, or an empty one of the right schema before the first batch."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _publish_version(report: DataFrame, output_dir: str, batch_id: int) -> None:
    """Writes a batch's report as one file beside the earlier versions, which stay readable."""
    report.coalesce(1).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")


def _latest_version(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """The report of the last published batch, or an empty one before the first batch."""
    versions = _published(spark, output_dir, f"{schema}, batch int")
    last = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == F.lit(last)).drop("batch")


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def run_convert_stream(
    spark: SparkSession,
    source_dir: str | None,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    csv_layouts: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Appends every arriving report file's rows to one Parquet dataset, values unchanged.

    Arrivals are Parquet files in ``source_dir``, or raw CSV files in the folders of
    ``csv_layouts`` (see ``csv_report_stream``). The file sink commits each batch in its
    metadata log, so readers of ``output_dir`` only ever see whole batches, and a restart
    never writes a batch twice.
    """
    if csv_layouts:
        stream = csv_report_stream(spark, csv_layouts, max_files_per_trigger)
    else:
        stream = crime_report_stream(spark, source_dir, max_files_per_trigger)
    _run(stream.writeStream.format("parquet").option("path", output_dir).outputMode("append"), checkpoint_dir)
    return _published(spark, output_dir, CRIME_SCHEMA)


def run_top_months_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    k: int = 3,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps the k busiest months of each year current as report files arrive."""
    occ = common.with_occurrence(crime_report_stream(spark, source_dir, max_files_per_trigger).select("date_occ"))
    counts = occ.groupBy("year", "month").agg(F.count(F.lit(1)).alias("crime_total"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        ranked = top_k_within(batch, ["year"], top_months_order(), k)
        report = ranked.select("year", "month", "crime_total", "ranking").orderBy(
            "year", F.col("crime_total").desc(), F.col("ranking").desc()
        )
        _publish_version(report, output_dir, batch_id)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint_dir)
    return _latest_version(spark, output_dir, TOP_MONTHS_SCHEMA)


def run_street_share_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps the street share per part of the day current as report files arrive."""
    banded = common.with_period(
        crime_report_stream(spark, source_dir, max_files_per_trigger).select("time_occ", "premis_desc")
    )
    counts = banded.groupBy("period").agg(
        F.count(F.lit(1)).alias("total_crimes"),
        F.count_if(F.col("premis_desc") == F.lit(STREET)).alias("street_crimes"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        report = batch.withColumn(
            "street_pct", F.round(F.col("street_crimes") / F.col("total_crimes") * 100.0, 3)
        ).select("period", "street_pct", "total_crimes", "street_crimes").orderBy(
            F.col("street_pct").desc(), "period"
        )
        _publish_version(report, output_dir, batch_id)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint_dir)
    return _latest_version(spark, output_dir, STREET_SHARE_SCHEMA)


NEAREST_SCHEMA = "dr_no string, best struct<distance: double, division: string>"
# Per-division totals keep the distance sum as an exact decimal, so subtracting a distance
# that was added earlier cancels exactly however long the stream runs.
TOTALS_SCHEMA = "division string, crimes bigint, distance_sum decimal(38,18)"


def _changes(now: DataFrame, earlier: DataFrame) -> DataFrame:
    """What ``now`` changes in the per-division totals: (division, crimes, distance_sum).

    Both tables hold ``dr_no`` and ``best``, its nearest (distance, division); ties go to the smaller
    division name. A report number counts where it is nearest, so one that comes nearer than in all
    ``earlier`` rows is taken from its old division. One that is no nearer changes nothing.
    """
    numbers = now.select(F.col("dr_no").alias("number"))
    known = earlier.join(numbers, F.col("dr_no").eqNullSafe(F.col("number")), "left_semi")
    both = now.withColumnRenamed("best", "new").unionByName(known.withColumnRenamed("best", "old"), allowMissingColumns=True)
    best = both.groupBy("dr_no").agg(F.min("new").alias("new"), F.min("old").alias("old"))
    change = lambda of, sign: F.struct(
        F.col(f"{of}.division").alias("division"),
        F.lit(sign).cast("long").alias("crimes"),
        (F.col(f"{of}.distance").cast("decimal(38,18)") * sign).cast("decimal(38,18)").alias("distance_sum"),
    )
    moved = best.where("old IS NULL OR new < old").select(F.inline(F.array(change("new", 1), change("old", -1))))
    return moved.where("distance_sum IS NOT NULL")


def _earlier_numbers(spark: SparkSession, numbers_dir: str, batch_id: int) -> DataFrame:
    """The nearest divisions found by every batch before ``batch_id``; fails if one of them is gone."""
    if batch_id == 0:
        return spark.createDataFrame([], NEAREST_SCHEMA)
    return spark.read.schema(NEAREST_SCHEMA).parquet(*(f"{numbers_dir}/batch={i}" for i in range(batch_id)))


def _previous_totals(spark: SparkSession, versions_dir: str, batch_id: int) -> DataFrame:
    """The per-division totals left by the batch before ``batch_id``.

    Only the first batch starts from nothing. Later ones fail if the totals are gone, because
    the earlier report numbers are known and would not be counted again.
    """
    if batch_id == 0:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.parquet(f"{versions_dir}/batch={batch_id - 1}")


def run_nearest_division_stream(
    spark: SparkSession,
    source_dir: str,
    stations: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps crimes per nearest division current; a report number seen again, in any
    file, is counted once at its smallest distance.

    Each row is scored against the fixed station list, in one projection unless it is long. Each
    batch writes the nearest station of each of its report numbers to a table beside the
    checkpoint, looks the same numbers up in what earlier batches wrote, and adds the changes (a new
    number, or a nearer row for a known one) to the per-division totals of the previous batch.
    Both are written under the batch's id, so a replayed batch rebuilds the same version. Nothing
    is held in memory between batches; a batch reads the earlier numbers once, so few large
    batches suit it better than many small ones.
    """
    points = common.located(crime_report_stream(spark, source_dir, max_files_per_trigger), ["dr_no"])
    points = points.withColumnsRenamed({"lat": "p_lat", "lon": "p_lon"})
    best = nearest_per_point(points, usable_sites(stations), ["dr_no"]).where(F.col("best").isNotNull())
    scored = best.select("dr_no", F.struct(miles_of_term("best.score").alias("distance"), F.col("best.site").alias("division")).alias("best"))
    numbers_dir, versions_dir = (f"{checkpoint_dir.rstrip('/')}/{name}" for name in ("nearest_divisions", "division_totals"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("dr_no").agg(F.min("best").alias("best")).write.mode("overwrite").parquet(f"{numbers_dir}/batch={batch_id}")
        now = spark.read.schema(NEAREST_SCHEMA).parquet(f"{numbers_dir}/batch={batch_id}")
        change = _changes(now, _earlier_numbers(spark, numbers_dir, batch_id))
        totals = (
            _previous_totals(spark, versions_dir, batch_id)
            .unionByName(change)
            .groupBy("division")
            .agg(F.sum("crimes").alias("crimes"), F.sum("distance_sum").alias("distance_sum"))
            .where(F.col("crimes") > 0)
        )
        version = f"{versions_dir}/batch={batch_id}"
        totals.coalesce(1).write.mode("overwrite").parquet(version)
        current = spark.read.parquet(version)
        report = current.select(
            "division",
            F.col("crimes").alias("crime_count"),
            F.round(F.col("distance_sum") / F.col("crimes"), 3).cast("double").alias("average_distance"),
        ).orderBy(F.col("crime_count").desc(), "division")
        _publish_version(report, output_dir, batch_id)

    _run(scored.writeStream.outputMode("append").foreachBatch(publish), checkpoint_dir)
    return _latest_version(spark, output_dir, DIVISION_STATS_SCHEMA)
