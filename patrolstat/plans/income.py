"""Median income over block population per ZIP code, and the population tables behind it.

Population is aggregated per ZIP **before** the join (a partial sum over the exploded
blocks), so the join sees one row per ZIP however the blocks are skewed across ZIPs. The
income side is one row per income-file line. The join strategy is a parameter; every
strategy returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.operators.joins import join_with_hint
from patrolstat.plans import common
from patrolstat.sources.census import flatten_census_blocks, read_census_blocks
from patrolstat.sources.sinks import write_parquet, write_single_csv
from patrolstat.sources.tables import table_path
from patrolstat.sources.workspace import work_dir

PER_CAPITA_COLUMNS = ("zip_code", "population_2020", "median_income", "per_capita_income_2020_2021")

# Reference SQL (DuckDB) for the per-capita income report; rounding goes through decimal
# text so that halves round up exactly as Spark's round does.
INCOME_PER_CAPITA_BY_ZIP_SQL = """
WITH blocks AS (
  SELECT unnest(features, recursive := true) FROM census_blocks
), population AS (
  SELECT zcta20 AS zip_code, CAST(sum(pop20) AS BIGINT) AS population_2020
  FROM blocks WHERE zcta20 IS NOT NULL GROUP BY zcta20 HAVING sum(pop20) > 0
), income AS (
  SELECT regexp_replace(zip_code, '[^0-9]', '', 'g') AS zip_code,
         CASE WHEN regexp_matches(regexp_replace(estimated_median_income, '[^0-9.]', '', 'g'),
                                  '^([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
              THEN TRY_CAST(regexp_replace(estimated_median_income, '[^0-9.]', '', 'g') AS DOUBLE)
         END AS median_income
  FROM income_zip
  WHERE regexp_replace(zip_code, '[^0-9]', '', 'g') <> ''
)
SELECT p.zip_code, p.population_2020, i.median_income,
       CAST(round(CAST(CAST(i.median_income / p.population_2020 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
         AS per_capita_income_2020_2021
FROM population p JOIN income i ON p.zip_code = i.zip_code
ORDER BY p.zip_code
"""


def zip_population(blocks: DataFrame, populated_blocks_only: bool = False) -> DataFrame:
    """(zip_code, population_2020, blocks) summed per non-NULL ZIP text.

    NULL populations are ignored by the sum; a ZIP whose populations are all NULL sums to
    NULL. With ``populated_blocks_only``, blocks whose population is NULL or not above 0
    are dropped before summing.
    """
    b = blocks.select("zcta20", "pop20").where(F.col("zcta20").isNotNull())
    if populated_blocks_only:
        b = b.where(F.col("pop20") > 0)
    return b.groupBy(F.col("zcta20").alias("zip_code")).agg(
        F.sum("pop20").alias("population_2020"), F.count(F.lit(1)).alias("blocks")
    )


def per_capita(
    blocks: DataFrame,
    income: DataFrame,
    hint: str = "auto",
    known_only: bool = False,
) -> DataFrame:
    """Income over population per ZIP, one row per matching income line, sorted by ZIP.

    ``known_only`` drops unpopulated blocks before summing and NULL incomes before the
    join.
    """
    population = (
        zip_population(blocks, populated_blocks_only=known_only)
        .where(F.col("population_2020") > 0)
        .select("zip_code", "population_2020")
    )
    inc = income.where(F.col("median_income").isNotNull()) if known_only else income
    joined = join_with_hint(population, inc, "zip_code", hint=hint)
    return joined.select(
        "zip_code",
        "population_2020",
        "median_income",
        F.round(F.col("median_income") / F.col("population_2020"), 2).alias(
            "per_capita_income_2020_2021"
        ),
    ).orderBy("zip_code")


def income_per_capita_by_zip(
    spark: SparkSession,
    data_dir: str,
    hint: str = "auto",
    output_dir: str | None = None,
) -> DataFrame:
    """Per-capita income by ZIP under a join hint, written as one CSV file, read back."""
    result = per_capita(common.blocks(spark, data_dir), common.income(spark, data_dir), hint)
    return write_single_csv(result, output_dir or work_dir(spark, "income_per_capita_by_zip"))


def income_per_capita_by_zip_known(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Per-capita income over populated blocks and known incomes only, as one CSV file."""
    result = per_capita(
        common.blocks(spark, data_dir), common.income(spark, data_dir), known_only=True
    )
    return write_single_csv(
        result, output_dir or work_dir(spark, "income_per_capita_by_zip_known")
    )


def income_per_capita_first_20(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n per-capita rows in ZIP order (a top-n report: sort with limit)."""
    result = per_capita(common.blocks(spark, data_dir), common.income(spark, data_dir))
    return result.limit(n)


def income_per_capita_zip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows the per-capita report returns; 0 when nothing matches."""
    result = per_capita(common.blocks(spark, data_dir), common.income(spark, data_dir))
    return result.agg(F.count(F.lit(1)).alias("row_count"))


def population_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total block population and block count per ZIP, zero totals included."""
    return zip_population(common.blocks(spark, data_dir))


def agg_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP areas whose summed block population is above zero."""
    return (
        zip_population(common.blocks(spark, data_dir))
        .where(F.col("population_2020") > 0)
        .select("zip_code", "population_2020")
    )


def unmatched_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP codes on only one side of the population-income join, with the side named."""
    pop = (
        zip_population(common.blocks(spark, data_dir))
        .where(F.col("population_2020") > 0)
        .select("zip_code", F.lit(True).alias("in_blocks"))
    )
    inc = common.income(spark, data_dir).select("zip_code").distinct().withColumn("in_income", F.lit(True))
    both = pop.join(inc, "zip_code", "full_outer")
    return both.where(F.col("in_blocks").isNull() | F.col("in_income").isNull()).select(
        "zip_code",
        F.when(F.col("in_income").isNull(), F.lit("blocks_only"))
        .otherwise(F.lit("income_only"))
        .alias("side"),
    )


def convert_geojson_to_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Census block documents flattened to one row per block and written as Parquet."""
    flat = flatten_census_blocks(
        read_census_blocks(spark, table_path(data_dir, "census_blocks")), keep=("doc_id",)
    )
    return write_parquet(flat, output_dir or work_dir(spark, "census_blocks_flat"))


# Reference SQL (DuckDB) for the population tables and per-capita variants.
_POP = f"""
SELECT zcta20 AS zip_code, CAST(sum(pop20) AS BIGINT) AS population_2020, count(*)::BIGINT AS blocks
FROM ({common.BLOCKS_SQL}) WHERE zcta20 IS NOT NULL GROUP BY zcta20
"""
POPULATION_BY_ZIP_SQL = _POP
AGG_HAVING_SQL = f"SELECT zip_code, population_2020 FROM ({_POP}) WHERE population_2020 > 0"
INCOME_PER_CAPITA_BY_ZIP_KNOWN_SQL = f"""
WITH population AS (
  SELECT zcta20 AS zip_code, CAST(sum(pop20) AS BIGINT) AS population_2020
  FROM ({common.BLOCKS_SQL}) WHERE zcta20 IS NOT NULL AND pop20 > 0 GROUP BY zcta20
), inc AS (SELECT * FROM ({common.INCOME_CLEAN_SQL}) WHERE median_income IS NOT NULL)
SELECT p.zip_code, p.population_2020, i.median_income,
       {common.ROUND_SQL.format(x="i.median_income / p.population_2020", d=2)} AS per_capita_income_2020_2021
FROM population p JOIN inc i ON p.zip_code = i.zip_code
ORDER BY p.zip_code
"""
INCOME_PER_CAPITA_ZIP_COUNT_SQL = f"SELECT count(*)::BIGINT AS row_count FROM ({INCOME_PER_CAPITA_BY_ZIP_SQL})"
UNMATCHED_ZIP_CODES_SQL = f"""
WITH p AS (SELECT zip_code FROM ({AGG_HAVING_SQL})),
     i AS (SELECT DISTINCT zip_code FROM ({common.INCOME_CLEAN_SQL}))
SELECT zip_code, 'blocks_only' AS side FROM p WHERE zip_code NOT IN (SELECT zip_code FROM i)
UNION ALL
SELECT zip_code, 'income_only' AS side FROM i WHERE zip_code NOT IN (SELECT zip_code FROM p)
"""
CONVERT_GEOJSON_TO_PARQUET_SQL = (
    "SELECT doc_id, objectid, ct20, bg20, cb20, ctcb20, feat_type, city, comm, zcta20, housing20, pop20, "
    "shape_area FROM (SELECT doc_id, unnest(features, recursive := true) FROM census_blocks)"
)


def zip_income_join(spark: SparkSession, data_dir: str, hint: str = "auto") -> DataFrame:
    """ZIP codes with population above zero joined with the income lines, under a join hint:
    (zip_code, population_2020, median_income), one row per matching income line."""
    population = (
        zip_population(common.blocks(spark, data_dir))
        .where(F.col("population_2020") > 0)
        .select("zip_code", "population_2020")
    )
    return join_with_hint(population, common.income(spark, data_dir), "zip_code", hint=hint)


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population-income join with the strategy left to Spark."""
    return zip_income_join(spark, data_dir, "auto")


def join_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population-income join as a broadcast hash join of the checked income side."""
    return zip_income_join(spark, data_dir, "broadcast")


def join_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population-income join as a sort-merge join."""
    return zip_income_join(spark, data_dir, "merge")


def join_shuffle_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population-income join as a shuffled hash join."""
    return zip_income_join(spark, data_dir, "shuffle_hash")


def join_replicate_nl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population-income join as a nested loop with the key equality as its condition."""
    return zip_income_join(spark, data_dir, "shuffle_replicate_nl")


def populated_zip_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per ZIP over populated blocks only: blocks with NULL or non-positive
    population are filtered out, then populations are added per ZIP (partial, then final)."""
    return zip_population(common.blocks(spark, data_dir), populated_blocks_only=True).select(
        "zip_code", "population_2020"
    )


# Reference SQL (DuckDB) for the population-income join and the populated-block sums.
ZIP_INCOME_JOIN_SQL = f"""
SELECT p.zip_code, p.population_2020, i.median_income
FROM ({AGG_HAVING_SQL}) p JOIN ({common.INCOME_CLEAN_SQL}) i ON p.zip_code = i.zip_code
"""
POPULATED_ZIP_POPULATION_SQL = f"""
SELECT zcta20 AS zip_code, CAST(sum(pop20) AS BIGINT) AS population_2020
FROM ({common.BLOCKS_SQL}) WHERE zcta20 IS NOT NULL AND pop20 > 0 GROUP BY zcta20
"""
