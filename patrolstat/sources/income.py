"""Estimated median income per ZIP code, from a ';'-separated file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.parsing import clean_digits, parse_money


def read_income_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw income file: ';' separates fields, so '$52,806' stays one value.

    Leading and trailing spaces are kept; empty fields, quoted or not, read as NULL.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select([F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns])


def clean_income(raw: DataFrame, zip_col: str = "zip_code", income_col: str = "estimated_median_income") -> DataFrame:
    """Digits-only ZIP code and numeric median income; rows without a ZIP are dropped.

    Rows whose income does not parse stay, with a NULL income; repeated ZIP codes are not
    merged.
    """
    zip_code = clean_digits(zip_col)
    return raw.select(
        zip_code.alias("zip_code"), parse_money(income_col).alias("median_income")
    ).where(F.col("zip_code") != "")
