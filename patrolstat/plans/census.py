"""Crime set against the people who live there: every crime placed in its census block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.operators.polygons import locate
from patrolstat.plans import common
from patrolstat.plans.income import per_capita
from patrolstat.sources.tables import table_path

#: What placing crimes needs of a census document; other properties are not read.
SHAPES_SCHEMA = (
    "features array<struct<properties: struct<objectid: bigint, zcta20: string>, "
    "geometry: struct<coordinates: array<array<array<double>>>>>>"
)


def block_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``objectid``, ``zcta20`` and ``rings`` of every census block."""
    docs = spark.read.schema(SHAPES_SCHEMA).parquet(table_path(data_dir, "census_blocks"))
    block = docs.select(F.explode("features").alias("block"))
    return block.select("block.properties.objectid", "block.properties.zcta20", F.col("block.geometry.coordinates").alias("rings"))


def crimes_per_zip(crimes: DataFrame, shapes: DataFrame) -> DataFrame:
    """Report numbers with a row in a block of each ZIP area: (zip_code, crime_count).

    A row counts for the block of smallest ``objectid`` that holds it, also where that block names no ZIP area.
    Each distinct place is looked up once, however many crimes it has.
    """
    rows = common.located(crimes).where("dr_no IS NOT NULL")
    places = locate(rows, shapes, "lon", "lat", "objectid").where("zcta20 IS NOT NULL")
    incidents = rows.distinct().join(places, ["lon", "lat"]).select(F.col("zcta20").alias("zip_code"), "dr_no").distinct()
    return incidents.groupBy("zip_code").agg(F.count("*").alias("crime_count"))


def crime_rate_and_income_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes per 1000 residents of each ZIP area beside its median income, one row per matching income row."""
    income = per_capita(common.blocks(spark, data_dir), common.income(spark, data_dir))
    counts = crimes_per_zip(common.crimes(spark, data_dir), block_shapes(spark, data_dir))
    crime_count = F.coalesce("crime_count", F.lit(0))
    return income.join(counts, "zip_code", "left").select(
        "zip_code",
        "population_2020",
        "median_income",
        crime_count.alias("crime_count"),
        (crime_count / F.col("population_2020") * 1000).alias("crimes_per_1000"),
    )
