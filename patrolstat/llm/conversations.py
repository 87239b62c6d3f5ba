"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

A node stands for one distinct sequence of first turns. Conversations that are equal as a whole are first
collapsed into one weighted sequence, with the list of those that end there. Sequences that are proper
prefixes of others are dropped by an anti-join, which leaves the leaves. Nodes are then sums over the prefixes
of the weighted sequences, so a thousand copies cost no more than one.

Turns are reduced to two 64-bit hashes where they are read; texts are never shuffled. A prefix is known by its
length and the combined hashes of its turns. Running values are worked out in blocks of ``BLOCK`` turns with
what earlier blocks carry over, so a very long conversation spreads over tasks; joins rely on adaptive
execution to split frequent keys.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolstat.sources.workspace import work_dir

BLOCK = 1024
#: Ids of ended conversations are joined to text in ranges of this many ids before they are hashed in order.
ID_RANGE = 1 << 14
NODE = ["depth", "a", "b"]


class Running(NamedTuple):
    """A value accumulated along a conversation: what is added, and how."""

    value: Column
    fold: Callable[[Column], Column] = F.sum
    join: Callable[[Column, Column], Column] = Column.__add__


def _accumulated(rows: DataFrame, order: list[str], **values: Running) -> DataFrame:
    """``rows`` (with ``conv_id`` and ascending ``block``) and each value up to and including the row."""
    inside = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*(v.fold(v.value).alias(name) for name, v in values.items()))
    carried = (F.coalesce(v.fold(F.col(name)).over(earlier), F.lit(0)).alias(f"{name} before") for name, v in values.items())
    joined = rows.join(blocks.select("conv_id", "block", *carried), ["conv_id", "block"])
    return joined.select(*rows.columns, *(v.join(v.fold(v.value).over(inside), F.col(f"{name} before")).alias(name) for name, v in values.items()))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every conversation's prefixes: their node, its parent's hashes, and the text lengths up to and of its last turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62))).alias("block"),
        "turn",
        F.xxhash64(role, text).alias("first"),
        F.xxhash64(text, role, F.lit(1)).alias("second"),
        F.length(text).cast("long").alias("chars"),
    )
    numbered = _accumulated(rows, ["turn", "first", "second"], depth=Running(F.lit(1)))
    keyed = numbered.select(
        "conv_id", "depth", F.floor(F.col("depth") / BLOCK).alias("block"), "chars",
        F.xxhash64("depth", "first").alias("own_a"), F.xxhash64("second", "depth").alias("own_b"),
    )
    xor = lambda c: Running(F.col(c), F.bit_xor, Column.bitwiseXOR)
    found = _accumulated(keyed, ["depth"], a=xor("own_a"), b=xor("own_b"), total=Running(F.col("chars")))
    parent = (F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"parent_{c}") for c in ("a", "b"))
    return found.select("conv_id", *NODE, *parent, "chars", "total")


def _ids_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids meet in ranges of bounded size; the task of a node only hashes their texts one after the other.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(ids.alias("ids"))
    ordered = parts.repartition(*NODE).sortWithinPartitions(*NODE, "part")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            keys = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
            for key, text in zip(keys, batch.column(4), strict=True):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        found.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(text.as_py().encode())
            yield table(found)
        if node is not None:
            yield table([(*node, state.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        types = [pa.int64()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*NODE, "ends_sha256"])

    return ordered.mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns follow each other by ``turn``, null first; turns of one number are ordered by a hash of role and text.
    Null roles and texts are empty, and repeated rows are repeated turns. ``conversations`` may add ids without any turn. Rows
    without an id are left out. The root, of depth 0, is there if any conversation is.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` and ``saved_tokens`` (both over the subtree; a turn kept once for n members saves n - 1
    times its characters), and ``ends_sha256``, a digest of the ids that end at the node.
    """
    spark, folder = turns.sparkSession, work_dir(turns.sparkSession, "conversations")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    prefixes = stored(_prefixes(turns), "prefixes")
    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("total"))
    listed = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
    last = prefixes.select("conv_id", F.struct(*NODE, "total").alias("end")).unionByName(listed.select("conv_id", start.alias("end")))
    ends = stored(last.groupBy("conv_id").agg(F.max("end").alias("end")).select("conv_id", "end.*"), "ends")

    # Equal conversations become one sequence, known by its smallest id.
    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("total").alias("length"))
    chosen = sequences.select("conv_id", "weight", "length", F.col("depth").alias("last"))
    paths = prefixes.join(chosen, "conv_id")
    roots = chosen.select("*", *(zero.alias(c) for c in (*NODE, "chars", "total")))
    paths = stored(paths.unionByName(roots, allowMissingColumns=True), "paths")
    within = paths.where("depth < last").select(*NODE).distinct()
    leaves = sequences.join(within, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    # A turn counts once for the members that share it: it belongs to the smallest of them. What a sequence
    # owns is therefore the end of its path.
    owners = paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.max("chars").alias("chars"))
    owned = owners.groupBy("conv_id").agg(F.sum("chars").alias("owned"))
    rest = F.col("length") - F.col("total") + F.col("chars")
    saved = F.col("weight") * rest - F.least(rest, F.coalesce("owned", zero))
    marked = paths.join(owned.join(leaves, "conv_id", "full"), "conv_id", "left")
    nodes = marked.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.max("parent_a").alias("parent_a"),
        F.max("parent_b").alias("parent_b"),
        F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"),
        F.sum(saved).alias("saved_tokens"),
    )
    nodes = stored(nodes, "nodes")
    above = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    result = nodes.join(children, NODE, "left").join(_ids_digests(ends), NODE, "left").join(parents, ["depth", "parent_a", "parent_b"], "left")
    return result.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
