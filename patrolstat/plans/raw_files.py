"""The four main reports in one run, from the raw source files alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.plans import calendar, income, nearest, time_of_day
from patrolstat.sources.census import geojson_properties
from patrolstat.sources.crime import load_crimes, union_by_name
from patrolstat.sources.income import clean_income, read_income_csv
from patrolstat.sources.sinks import write_single_csv
from patrolstat.sources.stations import clean_stations, read_stations_csv


def _measures(report: DataFrame, name: str, item: Column, keys: Sequence[str]) -> DataFrame:
    """One row per report row and column other than its ``keys``."""
    values = [
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
        for c in report.columns
        if c not in keys
    ]
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.inline(F.array(*values)))


def reports_from_raw_files(
    spark: SparkSession,
    crime_paths: Sequence[str],
    census_path: str,
    income_path: str,
    stations_path: str,
    output_dir: str,
    fmt: str = "csv",
) -> DataFrame:
    """Street share, busiest months, income per capita and nearest divisions, in long form:
    (report, item, measure, value).

    ``crime_paths`` are CSV files with headers or, with ``fmt="parquet"``, their Parquet copy;
    ``census_path`` holds GeoJSON documents, ``income_path`` a ';'-separated file and
    ``stations_path`` a CSV file. Each report is written as one CSV file into its own folder
    below ``output_dir``, replacing it. An item is a period, a month as ``YYYY-MM``, a ZIP
    code or a division.
    """
    crimes = load_crimes(spark, crime_paths, fmt)
    stations = clean_stations(read_stations_csv(spark, stations_path))
    incomes = clean_income(read_income_csv(spark, income_path))
    month = F.format_string("%04d-%02d", "year", "month")
    reports = [
        ("street_share_by_period", time_of_day.street_share(crimes), F.col("period"), ["period"]),
        ("top_months_per_year", calendar.top_months(crimes), month, ["year", "month"]),
        (
            "income_per_capita_by_zip",
            income.per_capita(geojson_properties(spark, census_path), incomes),
            F.col("zip_code"),
            ["zip_code"],
        ),
        (
            "nearest_division_stats",
            nearest.division_stats(nearest.nearest_per_incident(crimes, stations)),
            F.col("division"),
            ["division"],
        ),
    ]
    return union_by_name(
        [
            _measures(write_single_csv(report, f"{output_dir}/{name}"), name, item, keys)
            for name, report, item, keys in reports
        ]
    )
