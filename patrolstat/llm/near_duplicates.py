"""Group documents whose word shingles overlap by a Jaccard similarity of 0.75 or more.

Texts with equal shingle sets are one class and take part once. Min-hash bands bring together the
classes that may be similar; a pair at the threshold meets in none of ``BANDS`` bands with a chance
below one in ten million. Every class is first compared with the centre of each band group, the one
with most company over all its bands, which settles dense groups of copies in linear work. What is still apart then goes through a
signature tree per band group: its nodes hold the size range and the OR-combined token bitmaps of
their members, and a dual traversal drops pairs of nodes that cannot overlap enough. All links are
confirmed on whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.words import FOLDED, hashed_words, mixed, run_hashes
from patrolstat.sources.tables import read_table
from patrolstat.sources.workspace import ensure_checkpoint_dir

SHINGLE = 5
#: Linked: ALIKE hundredths of the union are shared.
ALIKE = 75
BANDS, ROWS = 30, 3
BITMAP_WORDS = 32
LEAF = 32
_FACTORS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_FACTORS = mixed(np.arange(1000, 1000 + ROWS, dtype=np.uint64)) | np.uint64(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct shingles; a text of fewer words is one shingle, one without words has none."""
    return np.unique(run_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def _bands(own: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for k in range(0, len(own), 4096):
        least = np.minimum(least, (_FACTORS[:, None] * own[k : k + 4096]).min(axis=1))
    keys = (mixed(least).reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1)
    return mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketches(docs: DataFrame) -> DataFrame:
    """Size, identity and bands of every document's shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, one, two, bands = [], [], [], []
            for part in hashed_words(batch.column(1), FOLDED):
                for _, words in part:
                    own = shingles(words)
                    sizes.append(len(own))
                    one.append(int(own.sum(dtype=np.uint64).view(np.int64)) if len(own) else 0)
                    two.append(int(mixed(own).sum(dtype=np.uint64).view(np.int64)) if len(own) else 0)
                    bands.append(_bands(own) if len(own) else [])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "one", "two", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, one long, two long, bands array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    """Whole shingle sets, five bytes a shingle, with their bitmaps."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, bitmaps = [], [], []
            for part in hashed_words(batch.column(1), FOLDED):
                for _, words in part:
                    own = shingles(words)
                    bits = np.zeros(BITMAP_WORDS * 64, bool)
                    bits[(own >> np.uint64(8)) % np.uint64(len(bits))] = True
                    sizes.append(len(own))
                    contents.append((own >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes())
                    bitmaps.append(np.packbits(bits).tobytes())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(bitmaps, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "content", "bitmap"])

    return docs.select("doc_id", "text").mapInArrow(whole, "doc long, n long, content binary, bitmap binary")


def _shared(a: bytes, b: bytes) -> int:
    both = np.frombuffer(a + b, np.uint8).reshape(-1, 5)
    wide = np.zeros((len(both), 8), np.uint8)
    wide[:, :5] = both
    values = np.sort(wide.view("<u8").ravel())
    return int(np.count_nonzero(values[1:] == values[:-1]))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are alike enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("n", "m", "content", "other"))
            keep = []
            for n, m, one, two in zip(*columns, strict=True):
                shared = _shared(one, two)
                keep.append(100 * shared >= ALIKE * (n + m - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = sets.select(F.col("doc").alias("a"), "n", "content")
    second = sets.select(F.col("doc").alias("b"), F.col("n").alias("m"), F.col("content").alias("other"))
    possible = (100 * F.least("n", "m") >= ALIKE * F.greatest("n", "m"))
    return pairs.join(first, "a").join(second, "b").where(possible).mapInArrow(confirm, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``doc`` and ``component``, the smallest document it is joined to, for all documents in ``links``.

    Labels travel along links and then jump to their label's label, so that a chain takes about the
    logarithm of its length in rounds. Every round is checkpointed.
    """
    edges = links.union(links.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("doc")).agg(F.least("doc", F.min("b")).alias("component")).checkpoint()
    while True:
        near = edges.join(labels, edges.b == labels.doc).groupBy("a").agg(F.min("component").alias("near"))
        reached = labels.join(near, labels.doc == near.a).select("doc", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("doc").alias("via"), F.col("component").alias("beyond"))
        moved = reached.join(jump, "via").select("doc", "old", F.least("via", "beyond").alias("component")).checkpoint()
        labels = moved.select("doc", "component")
        if moved.where("component < old").isEmpty():
            return labels


class _Tree:
    """Members of a band group in order of size; inner nodes cover ranges of them."""

    def __init__(self, sizes: np.ndarray, bitmaps: np.ndarray, component: np.ndarray) -> None:
        self.sizes, self.bitmaps, self.component = sizes, bitmaps, component
        self.filled = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)

    def node(self, low: int, high: int) -> tuple:
        own = self.component[low:high]
        return low, high, np.bitwise_or.reduce(self.bitmaps[low:high]), int(self.filled[low:high].min()), own.min(), own.max()

    def may_link(self, a: tuple, b: tuple) -> bool:
        """Whether any two members could share enough: by size, and by bits that one side lacks."""
        if a[4] == a[5] == b[4] == b[5]:
            return False
        common = int(np.bitwise_count(a[2] & b[2]).sum())
        most = min(self.sizes[n[1] - 1] - max(0, n[3] - common) for n in (a, b))
        return (100 + ALIKE) * most >= ALIKE * (self.sizes[a[0]] + self.sizes[b[0]])

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        root = self.node(0, len(self.sizes))
        waiting = [(root, root)]
        while waiting:
            a, b = waiting.pop()
            if not self.may_link(a, b):
                continue
            if max(a[1] - a[0], b[1] - b[0]) <= LEAF:
                i, j = np.arange(a[0], a[1])[:, None], np.arange(b[0], b[1])[None, :]
                common = np.bitwise_count(self.bitmaps[i] & self.bitmaps[j]).sum(axis=2, dtype=np.int64)
                most = np.minimum(self.sizes[i] - self.filled[i] + common, self.sizes[j] - self.filled[j] + common)
                enough = (100 + ALIKE) * most >= ALIKE * (self.sizes[i] + self.sizes[j])
                x, y = np.nonzero(enough & (self.component[i] != self.component[j]) & (i < j))
                yield x + a[0], y + b[0]
                continue
            halves = [[self.node(n[0], (n[0] + n[1]) // 2), self.node((n[0] + n[1]) // 2, n[1])] if n[1] - n[0] > LEAF else [n] for n in (a, b)]
            waiting += ((x, y) for x in halves[0] for y in halves[1] if x[0] <= y[0])


def _tree_pairs(members: DataFrame) -> DataFrame:
    """Pairs in different components that a band group's signature tree cannot rule out."""

    def search(_: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(list(batches)).sort_by([("n", "ascending"), ("doc", "ascending")])
        bitmaps = np.frombuffer(b"".join(group["bitmap"].to_pylist()), np.uint64).reshape(-1, BITMAP_WORDS)
        doc = group["doc"].to_numpy()
        for x, y in _Tree(group["n"].to_numpy(), bitmaps, group["component"].to_numpy()).pairs():
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(doc[x], doc[y])), pa.array(np.maximum(doc[x], doc[y]))], ["a", "b"])

    return members.groupBy("band").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    The component is the smallest ``doc_id`` that links lead to, itself included. A null text and one
    without words have no shingles and link with nothing. Rows that share a ``doc_id`` need the same
    text; a null ``doc_id`` is a component of its own. Only ``doc_id`` and ``text`` are read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketches = _sketches(docs).checkpoint()
    identity = ["n_shingles", "one", "two"]
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = usable.groupBy(identity).agg(F.min("doc_id").alias("doc"), F.min_by("bands", "doc_id").alias("bands"))
    banded = classes.select("doc", F.explode("bands").alias("band"))
    crowds = banded.groupBy("band").count().where("count > 1")
    crowded = banded.join(crowds, "band").checkpoint()
    company = crowded.groupBy("doc").agg(F.sum("count").alias("company"))
    weighed = crowded.join(company, "doc").select("band", "doc", F.struct("company", "doc").alias("weight"))
    members = weighed.join(weighed.groupBy("band").agg(F.max("weight").alias("top")), "band")
    members = members.select("band", "doc", F.col("top.doc").alias("centre")).checkpoint()
    asked = members.select(F.col("doc").alias("doc_id")).distinct()
    sets = _sets(docs.select("doc_id", "text").join(asked, "doc_id", "left_semi").dropDuplicates(["doc_id"])).checkpoint()
    pairs = members.where("centre <> doc").select(F.least("centre", "doc").alias("a"), F.greatest("centre", "doc").alias("b")).distinct()
    links = _linked(pairs, sets).checkpoint()
    label = components(links)

    own = F.coalesce("component", "doc").alias("component")
    labelled = members.select("band", "doc").join(label, "doc", "left").select("band", "doc", own)
    apart = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = labelled.join(apart.select("band"), "band").join(sets.select("doc", "n", "bitmap"), "doc")
    more = _linked(_tree_pairs(left).distinct().join(pairs, ["a", "b"], "left_anti"), sets).checkpoint()
    if not more.isEmpty():
        label = components(links.union(more))

    of_class = classes.join(label, "doc", "left").select(*identity, own)
    found = sketches.join(of_class, identity, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
