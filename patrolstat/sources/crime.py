"""Crime report files.

The reports come in two files with the same fields in different orders: one filed
2010-2019 (with ``part_1_2``) and one filed from 2020 (with ``crm_cd_2``). Every value is
text. Files are read one by one and combined **by column name**; a single read over
several CSV paths would match columns by position and silently swap them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 26 text columns of the combined crime table, in the order of the older file with
# the newer file's extra column last.
CRIME_COLUMNS = (
    "dr_no",
    "date_rptd",
    "date_occ",
    "time_occ",
    "area",
    "area_name",
    "rpt_dist_no",
    "part_1_2",
    "crm_cd",
    "crm_cd_desc",
    "mocodes",
    "vict_age",
    "vict_sex",
    "vict_descent",
    "premis_cd",
    "premis_desc",
    "weapon_used_cd",
    "weapon_desc",
    "status",
    "status_desc",
    "crm_cd_1",
    "location",
    "cross_street",
    "lat",
    "lon",
    "crm_cd_2",
)
CRIME_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CRIME_COLUMNS])


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Appends tables by column name, keeping repeats; a column a table lacks is NULL."""
    if not frames:
        raise ValueError("union_by_name needs at least one table")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_crime_csv(spark: SparkSession, path: str) -> DataFrame:
    """One quoted, comma-separated crime file (or folder of parts) with a header row.

    Every column is text; an empty field is NULL; doubled quotes inside a quoted value are
    read as one quote; inner runs of spaces are kept.
    """
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def load_crimes(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """All crime rows of the given files as one table of the 26 text columns.

    ``fmt`` is ``"csv"`` for raw comma-separated files or ``"parquet"`` for Parquet copies
    (the source tables or the converted dataset). Each path is read on its own and the
    results are combined by name, so differing column orders never swap values.
    """
    if fmt == "csv":
        frames = [read_crime_csv(spark, p) for p in paths]
    elif fmt == "parquet":
        frames = [spark.read.parquet(p) for p in paths]
    else:
        raise ValueError(f"unknown crime file format: {fmt!r}")
    combined = union_by_name(frames)
    present = set(combined.columns)
    from pyspark.sql import functions as F

    return combined.select(
        [
            F.col(c) if c in present else F.lit(None).cast("string").alias(c)
            for c in CRIME_COLUMNS
        ]
    )
