"""Police stations: ``x`` is longitude and ``y`` latitude, both as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.parsing import decimal_number
from patrolstat.sources.crime import read_crime_csv


def read_stations_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw station file: text columns by its header, in the same CSV form as the crimes."""
    return read_crime_csv(spark, path)


def clean_stations(raw: DataFrame, with_precinct: bool = False) -> DataFrame:
    """(division, station_lon, station_lat[, prec]) with unparseable coordinates as NULL.

    No row is dropped: a unit without coordinates stays, with NULLs.
    """
    cols = [
        F.col("division"),
        decimal_number("x").alias("station_lon"),
        decimal_number("y").alias("station_lat"),
    ]
    if with_precinct:
        cols.append(F.col("prec").cast("long").alias("prec"))
    return raw.select(cols)
