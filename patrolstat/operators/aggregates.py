"""Grouped counts, shares and per-group ranking.

All aggregates here are decomposable (count, sum, min), so Spark computes them partially
before the shuffle: a key that holds a third of all rows still ships one partial row per
map task, never its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolstat.sources.workspace import ensure_checkpoint_dir


def count_with_share(
    df: DataFrame,
    keys: Sequence[str],
    matching: Column,
    total_name: str = "total",
    match_name: str = "matching",
    pct_name: str = "pct",
    scale: int = 3,
) -> DataFrame:
    """Per key: row count, count of rows where ``matching`` is true, and their percentage.

    The percentage is ``matching / total * 100`` rounded half up to ``scale`` places.
    """
    total = F.count(F.lit(1)).alias(total_name)
    hits = F.count_if(matching).alias(match_name)
    return (
        df.groupBy(*keys)
        .agg(total, hits)
        .withColumn(pct_name, F.round(F.col(match_name) / F.col(total_name) * 100.0, scale))
    )


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    name: str = "ranking",
    method: str = "rank",
) -> DataFrame:
    """Adds the rank of each row inside its partition (``rank`` or ``row_number``)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    fn = {"rank": F.rank, "row_number": F.row_number, "dense_rank": F.dense_rank}[method]
    return df.withColumn(name, fn().over(w))


def top_k_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "ranking",
    method: str = "rank",
) -> DataFrame:
    """Keeps the rows ranked 1..k inside each partition.

    Filtering directly on the rank lets Spark plan a ``WindowGroupLimit`` on both sides of
    the shuffle, so each map task forwards at most k rows per group.
    """
    return rank_within(df, partition, order, name, method).where(F.col(name) <= k)


def running_totals(df: DataFrame, order: Sequence[Column | str], totals: dict[str, Column]) -> DataFrame:
    """Adds sums over all rows up to and including each one, in ``order`` over the whole table.

    Rows are range-partitioned and summed within each partition; what the partitions before it hold, one row
    for each, is added afterwards, so no task sees the whole table. Rows are checkpointed in between, so that
    a recomputed partition keeps its range. ``order`` must tell all rows apart; ``totals`` are whole numbers, none negative.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    within = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    summed = ranged.withColumns({name: F.sum(value).over(within) for name, value in totals.items()}).checkpoint()
    ends = summed.groupBy("_pid").agg(*(F.max(name).alias(name) for name in totals)).orderBy("_pid").collect()
    before, carried = [], [0] * len(totals)
    for end in ends:
        before.append((end["_pid"], *carried))
        carried = [c + end[name] for c, name in zip(carried, totals, strict=True)]
    columns = ", ".join(f"`before {name}` bigint" for name in totals)
    joined = summed.join(F.broadcast(df.sparkSession.createDataFrame(before, f"_pid int, {columns}")), "_pid")
    return joined.select(*df.columns, *((F.col(name) + F.col(f"before {name}")).alias(name) for name in totals))


def positions_within(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    weight: str,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``first_rn``: the 1-based position of each row's first unit inside its key, when
    the key's rows are ordered by ``order`` and a row stands for ``weight`` positions.

    A window partitioned by the key would put every row of a key in one task, so a key
    holding a third of all rows would run alone. Instead the rows are range-partitioned on
    (key, *order): the sampled range bounds split such a key across partitions. Positions
    are counted inside each range partition (windows partitioned by the partition id, all
    about equal in size); a key that continues from earlier partitions is then shifted by
    the weight it had there. Only a partition's first key can continue, so those carries
    are at most one row per partition: they are collected, checked and broadcast.

    The ranked rows are checkpointed to the session's checkpoint folder before the
    partition edges are read, so both passes see the same range partitioning, also when an
    executor is lost and blocks are recomputed.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order).withColumn("_pid", F.spark_partition_id())
    running = Window.partitionBy("_pid").orderBy(key, *order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(weight).over(running), F.lit(0))
    local = (
        ranged.withColumn("_before", before)
        .withColumn("_key_start", F.min("_before").over(Window.partitionBy("_pid", key)))
        .withColumn("_local", F.col("_before") - F.col("_key_start") + 1)
        .drop("_before", "_key_start")
        .checkpoint(eager=True)
    )
    whole_key = F.struct(key)  # never NULL itself, so that min and max see a NULL key
    edges = (
        local.groupBy("_pid", key)
        .agg(F.sum(weight).alias("_w"))
        .groupBy("_pid")
        .agg(
            F.min(whole_key).alias("first"),
            F.max(whole_key).alias("last"),
            F.min_by("_w", whole_key).alias("first_w"),
            F.max_by("_w", whole_key).alias("last_w"),
        )
        .orderBy("_pid")
        .collect()
    )
    carries = []
    prev_last, carried = None, 0
    for e in edges:
        carry = carried if e["first"] == prev_last else 0
        if carry:
            carries.append((e["_pid"], *e["first"], carry))
        carried = carry + e["first_w"] if e["first"] == e["last"] else e["last_w"]
        prev_last = e["last"]
    key_type = df.schema[key].dataType.simpleString()
    shifts = spark.createDataFrame(carries, f"_pid int, _first {key_type}, _carry bigint")
    joined = local.join(
        F.broadcast(shifts),
        (local["_pid"] == shifts["_pid"]) & local[key].eqNullSafe(shifts["_first"]),
        "left",
    )
    return joined.select(
        *[local[c] for c in df.columns],
        (local["_local"] + F.coalesce(shifts["_carry"], F.lit(0))).alias("first_rn"),
    )
