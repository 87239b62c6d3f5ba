"""Locating the source tables inside a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``crime_hist``, ``crime_recent``, ``census_blocks``, ``income_zip`` and ``police_stations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRIME_TABLES = ("crime_hist", "crime_recent")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def crime_table_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, t) for t in CRIME_TABLES]
