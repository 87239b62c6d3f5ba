"""File conversions and round trips: raw CSV crime files to one Parquet dataset, and the
two sinks that publish report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patrolstat.plans import common
from patrolstat.plans.columns import typed_incidents
from patrolstat.sources.crime import load_crimes
from patrolstat.sources.sinks import write_parquet, write_single_csv
from patrolstat.sources.workspace import work_dir


def convert_csv_to_parquet(
    spark: SparkSession, csv_paths: Sequence[str], output_dir: str
) -> DataFrame:
    """Merges raw CSV crime files into one Parquet dataset, aligned by column name.

    Each file is read with its own header; values stay the original text, a column a
    file lacks is NULL, and the output folder is replaced. Returns the dataset read back.
    """
    return write_parquet(load_crimes(spark, csv_paths, "csv"), output_dir)


def scan_by_format(spark: SparkSession, paths: Sequence[str], fmt: str = "csv") -> DataFrame:
    """The crime reports as one table from raw CSV files or from the Parquet copy."""
    return load_crimes(spark, paths, fmt)


def sink_csv_single(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The station table written as one CSV part file with a header, and read back."""
    return write_single_csv(
        common.stations(spark, data_dir), output_dir or work_dir(spark, "stations_csv")
    )


def sink_parquet(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The typed incident table written as unpartitioned Parquet, and read back."""
    return write_parquet(
        typed_incidents(common.crimes(spark, data_dir)),
        output_dir or work_dir(spark, "incidents_parquet"),
    )
