"""Compress vectors to one byte per part, with codebooks fitted in exact integers.

Every vector is cut into equal parts, and each part is replaced by the index of the nearest entry in the
codebook of its position. The codebooks are fitted by repeated assignment and averaging (k-means).

After the first full search, each part keeps its ``b`` closest other entries with lower bounds of their
distances, in order, and one outer bound for all further entries. When entries move, bounds fall by as much.
A part whose bounds all stay above the distance to its own entry keeps it without further work; otherwise
the entries in doubt are compared in exact integers, and only a failing outer bound asks for a full search.
``b`` follows from how many entries were in doubt in the last round. The bounds lie in a table between rounds,
so a lost executor repeats its share of one round. What reaches the driver is the size of the codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.operators.joins import join_with_hint
from patrolstat.sources.tables import read_table
from patrolstat.sources.workspace import work_dir

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components become whole numbers of this many steps per unit.
STEPS = 256
#: Share of parts whose entries in doubt must fit into ``b``; the others are searched in full.
COVERED = 0.99
AT_ONCE = 4096
#: Bounds are stored as half-precision numbers; this keeps them below the true distance.
SHORTENED, LARGEST_BOUND = 1 - 2**-9, 60_000


def _squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances; the last axis holds components, others broadcast."""
    return sum((points[..., i] - entries[..., i]) ** 2 for i in range(points.shape[-1]))


def _stored(bounds: np.ndarray) -> np.ndarray:
    return np.clip(bounds * SHORTENED, 0, LARGEST_BOUND).astype(np.float16)


class Bounds:
    """For parts at one position: own entry, ``b`` closest others, and ``b`` + 1 ascending lower bounds."""

    def __init__(self, own: np.ndarray, others: np.ndarray, lower: np.ndarray) -> None:
        self.own, self.others, self.lower = own, others, lower

    @classmethod
    def searched(cls, points: np.ndarray, entries: np.ndarray, b: int) -> Bounds:
        """From the distances to all entries. Of equally near entries the first is nearest."""
        k = len(entries)
        keys = _squared(points[:, None], entries) * k + np.arange(k)
        keys = np.sort(np.partition(keys, b + 1, axis=1)[:, : b + 2] if b + 2 < k else keys, axis=1)
        near = keys % k
        lower = np.full((len(points), b + 1), np.inf)
        lower[:, : keys.shape[1] - 1] = np.sqrt(keys[:, 1:] // k)
        return cls(near[:, 0], near[:, 1 : b + 1], _stored(lower))

    def narrowed(self, b: int) -> Bounds:
        """The first ``b`` other entries alone; the outer bound then holds for those left out, too."""
        outer = self.lower[:, b:].min(axis=1)
        return Bounds(self.own, self.others[:, :b], np.column_stack((self.lower[:, :b], outer)))

    def follow(self, points: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> np.ndarray:
        """Assign the parts anew after each entry ``moved`` so far; returns how many bounds were in doubt."""
        k, b = len(entries), self.others.shape[1]
        lower = self.lower.astype(np.float64)
        lower[:, :b] -= moved[self.others]
        lower[:, b] -= moved.max()
        lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]
        own = _squared(points, entries[self.own])
        doubtful = (lower * SHORTENED <= np.sqrt(own)[:, None]).sum(axis=1)
        self.lower = _stored(lower)
        some = np.flatnonzero((doubtful > 0) & (doubtful <= b))
        if len(some):
            others = self.others[some]
            exact = _squared(points[some, None], entries[others])
            keys = np.where(np.arange(b) < doubtful[some, None], exact * k + others, np.iinfo(np.int64).max)
            best = keys.argmin(axis=1)
            row = np.arange(len(some))
            better = keys[row, best] < own[some] * k + self.own[some]
            row, best, changed = row[better], best[better], some[better]
            near = _stored(np.sqrt(exact))
            near[row, best] = _stored(np.sqrt(own[changed]))
            self.own[changed], others[row, best] = others[row, best], self.own[changed]
            order = np.argsort(near, axis=1, kind="stable")
            self.others[some] = np.take_along_axis(others, order, 1)
            self.lower[some, :b] = np.take_along_axis(near, order, 1)
        every = np.flatnonzero(doubtful > b)
        if len(every):
            found = Bounds.searched(points[every], entries, b)
            self.own[every], self.others[every], self.lower[every] = found.own, found.others, found.lower
        return doubtful


def _from_bytes(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def _to_bytes(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _assigned(table: DataFrame, codebooks: np.ndarray, moved: np.ndarray | None, b: int) -> DataFrame:
    """``table`` with every part's entry (``code``), bounds, doubts and ``error`` under the present codebooks."""
    parts, k, size = codebooks.shape
    names = ["own", "vector", "code", "others", "lower", "doubtful", "error"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, AT_ONCE) for at in range(0, len(whole), AT_ONCE)):
                points = _from_bytes(batch.column(1), np.int32, parts, size).astype(np.int64)
                code, doubtful = np.zeros((len(batch), parts), np.uint8), np.full((len(batch), parts), k, np.uint8)
                others, lower = np.zeros((len(batch), parts, b), np.uint8), np.zeros((len(batch), parts, b + 1), np.float16)
                error = np.zeros(len(batch), np.int64)
                if moved is not None:
                    before = _from_bytes(batch.column(2), np.uint8, parts)
                    near = _from_bytes(batch.column(3), np.uint8, parts, -1) if len(batch) else others
                    bounds = _from_bytes(batch.column(4), np.float16, parts, near.shape[2] + 1)
                for p in range(parts):
                    if moved is None:
                        found = Bounds.searched(points[:, p], codebooks[p], b)
                    else:
                        found = Bounds(before[:, p].astype(np.int64), near[:, p].astype(np.int64), bounds[:, p]).narrowed(b)
                        doubtful[:, p] = found.follow(points[:, p], codebooks[p], moved[p])
                    code[:, p], others[:, p], lower[:, p] = found.own, found.others, found.lower
                    error += _squared(points[:, p], codebooks[p][found.own])
                columns = [*batch.columns[:2], *map(_to_bytes, (code, others, lower, doubtful)), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, names)

    own = table.schema["own"].dataType.simpleString()
    return table.mapInArrow(assign, f"own {own}, vector binary, code binary, others binary, lower binary, doubtful binary, error long")


def _totals(table: DataFrame, shape: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Component sums and sizes of every entry's parts, and how often each number of bounds was in doubt."""
    parts, k, size = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, k, size + 1), np.int64)
        doubts = np.zeros(k + 1, np.int64)
        for batch in batches:
            points = _from_bytes(batch.column(0), np.int32, parts, size)
            code, doubtful = (_from_bytes(batch.column(i), np.uint8, parts) for i in (1, 2))
            doubts += np.bincount(doubtful.ravel(), minlength=k + 1)
            for p in range(parts):
                np.add.at(total[p, :, :size], code[:, p], points[:, p])
                total[p, :, size] += np.bincount(code[:, p], minlength=k)
        values = np.concatenate((total.ravel(), doubts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "total"])

    sums = table.select("vector", "code", "doubtful").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    values = np.zeros(parts * k * (size + 1) + k + 1, np.int64)
    for row in sums.collect():
        values[row["place"]] = row["total"]
    total = values[: -k - 1].reshape(parts, k, size + 1)
    return total[:, :, :size], total[:, :, size], values[-k - 1 :]


def _narrower(b: int, doubts: np.ndarray) -> int:
    """The least number of bounds, up to ``b``, that ``COVERED`` of those parts needed which ``b`` sufficed for."""
    within = np.cumsum(doubts[: b + 1])
    return max(1, int(np.searchsorted(within, COVERED * within[-1]))) if within[-1] else b


def compress(
    vectors: DataFrame, keep: Sequence[str] = (), parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, component).

    The table has ``own`` (``vec_id`` and the columns of ``keep``), ``code`` (a byte per part) and ``error``, the
    squared distance in integer steps. The codebooks start with the parts of the smallest ``vec_id``; fewer vectors
    than ``entries`` give fewer entries. Vectors that are null, empty, or hold null or non-finite components are
    dropped; rows without an id are coded, but come last when the codebooks start. Repeated rows count each.
    Raises ValueError for vectors of several lengths, of a length that ``parts`` does not divide, or so large that
    exact distances exceed 64 bits.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
    scaled = usable.select(
        F.struct("vec_id", *keep).alias("own"), F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("double")).alias("scaled")
    )
    lengths = scaled.agg(F.min(F.size("scaled")), F.max(F.size("scaled")), F.max(F.array_max(F.transform("scaled", F.abs)))).first()
    if lengths[0] is None:
        empty = scaled.select("own", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((parts, 0, 0), np.int64)
    if lengths[0] != lengths[1] or lengths[0] % parts:
        raise ValueError(f"vectors of {lengths[0]} to {lengths[1]} components cannot be cut into {parts} equal parts")
    if lengths[0] * (2 * lengths[2] + 2) ** 2 * entries >= 2**63 or lengths[2] >= 2**31:
        raise ValueError("vectors are too large for exact distances")
    size = lengths[0] // parts

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().astype(np.int32).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), _to_bytes(rows)], ["own", "vector"])

    own = scaled.schema["own"].dataType.simpleString()
    table = scaled.mapInArrow(pack, f"own {own}, vector binary")
    first = scaled.orderBy(F.col("own.vec_id").asc_nulls_last(), "scaled").limit(entries).collect()
    codebooks = np.array([r["scaled"] for r in first]).astype(np.int64).reshape(len(first), parts, size).swapaxes(0, 1)
    folder, moved, b = work_dir(spark, "vector-codes"), None, min(max(1, entries // 8), len(first) - 1)
    for turn in range(rounds):
        _assigned(table, codebooks, moved, b).write.parquet(f"{folder}/{turn}")
        table = spark.read.parquet(f"{folder}/{turn}")
        sums, counts, doubts = _totals(table, codebooks.shape)
        new = np.where(counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], codebooks)
        moved = np.sqrt(_squared(new, codebooks)) * (1 + 1e-9)
        codebooks = new
        if turn:
            b = min(b, _narrower(b, doubts))
    _assigned(table, codebooks, moved, b).select("own", "code", "error").write.parquet(f"{folder}/codes")
    return spark.read.parquet(f"{folder}/codes"), codebooks


def embeddings_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all ``embeddings`` in hexadecimal, their errors, and those summed over equal labels."""
    coded, codebooks = compress(read_table(spark, data_dir, "embeddings"), keep=["label"])
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    # A struct compares null labels as equal.
    rows = coded.select(F.col("own.vec_id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", F.struct("own.label").alias("label"))
    totals = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    joined = join_with_hint(rows, totals, "label", hint="broadcast")
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
