"""Find benchmark passages inside documents with a prefix-filtered set join.

Every benchmark item is cut into windows of ``width`` consecutive words (a shorter item is one
window). A document contains a window only if it contains the window's rarest word, so that word
alone is the join's prefix: documents are searched for rare words first, the word's place in the
window bounds where the window may begin and end, and only then are all words compared.

The benchmark travels to the workers in blocks of at most ``BLOCK_WORDS`` words; documents pass
each block in turn and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.llm.words import ALPHANUMERIC, hashed_words
from patrolstat.sources.tables import read_table

WIDTH = 13
#: Contaminated: at least one word in this many is part of a benchmark window.
ONE_WORD_IN = 20
BLOCK_WORDS = 4_000_000

_TEXT = "searched text"
_FOUND = (
    T.StructType()
    .add("n_words", "long")
    .add("n_hit", "long")
    .add("hit", "binary")
    .add("items", T.ArrayType(T.StringType()))
)


class VocabularyIndex:
    """Positions of words in a sorted vocabulary; most other words fail a small bitmap first."""

    def __init__(self, vocabulary: np.ndarray) -> None:
        self.vocabulary = vocabulary
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self._low(vocabulary)] = True

    @staticmethod
    def _low(words: np.ndarray) -> np.ndarray:
        return (words & np.uint64((1 << 20) - 1)).astype(np.int64)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words are in the vocabulary, and where there."""
        at = np.flatnonzero(self.seen[self._low(words)])
        place = np.searchsorted(self.vocabulary, words[at])
        place[place == len(self.vocabulary)] = 0
        same = self.vocabulary[place] == words[at]
        return at[same], place[same]


class ItemWindows:
    """Windows of a block of benchmark items, ordered by their rarest word."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], width: int) -> None:
        starts, lengths, owners, offset = [], [], [], 0
        for owner, (_, words) in enumerate(items):
            n = max(1, len(words) - width + 1)
            starts.append(offset + np.arange(n))
            lengths.append(np.full(n, min(width, len(words))))
            owners.append(np.full(n, owner))
            offset += len(words)
        self.names = [name for name, _ in items]
        self.words = np.concatenate([words for _, words in items])
        self.start, self.length, self.owner = map(np.concatenate, (starts, lengths, owners))
        self.vocabulary, self.word_ids = np.unique(self.words, return_inverse=True)

    def order_by_rarity(self, counts: np.ndarray) -> None:
        """Pick each window's rarest word; windows with the same one become neighbours."""
        frequency = counts[self.word_ids]
        self.offset = np.zeros(len(self.start), np.int64)
        least = frequency[self.start]
        for j in range(1, int(self.length.max())):
            inside = np.flatnonzero(self.length > j)
            rarer = inside[frequency[self.start[inside] + j] < least[inside]]
            self.offset[rarer], least[rarer] = j, frequency[self.start[rarer] + j]
        prefix = self.word_ids[self.start + self.offset]
        order = np.argsort(prefix, kind="stable")
        for name in ("start", "length", "owner", "offset"):
            setattr(self, name, getattr(self, name)[order])
        used, self.first = np.unique(prefix[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(order)))
        self.index = VocabularyIndex(self.vocabulary[used])

    def occurrences(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (start, window) with the window's words at ``start``, inside one text."""
        at, prefix = self.index.find(words)
        repeats = self.count[prefix]
        total = np.cumsum(repeats)
        window = np.arange(total[-1] if len(total) else 0) + np.repeat(self.first[prefix] - total + repeats, repeats)
        at = np.repeat(at, repeats)
        text = np.searchsorted(bounds, at, "right") - 1
        start = at - self.offset[window]
        fits = (start >= bounds[text]) & (start + self.length[window] <= bounds[text + 1])
        start, window = start[fits], window[fits]
        for j in range(int(self.length.max())):
            inside = self.length[window] > j
            k = np.where(inside, j, 0)
            same = ~inside | (words[start + k] == self.words[self.start[window] + k])
            start, window = start[same], window[same]
        return start, window


def _item_blocks(benchmark: DataFrame, width: int) -> Iterator[ItemWindows]:
    """Benchmark items with words, in blocks of bounded size."""
    block, size = [], 0
    for name, text in benchmark.toLocalIterator():
        (_, words), = (pair for part in hashed_words(pa.array([text], pa.string()), ALPHANUMERIC) for pair in part)
        if len(words):
            block.append((name, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield ItemWindows(block, width)
            block, size = [], 0
    if block:
        yield ItemWindows(block, width)


def _count_words(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the vocabulary occurs in all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = VocabularyIndex(shared.value)
        counts = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for part in hashed_words(batch.column(0), ALPHANUMERIC):
                counts += np.bincount(index.find(part.hashes)[1], minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["word", "n"])

    found = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(vocabulary), np.int64)
    counts[found["word"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def _mark(found: DataFrame, windows: ItemWindows | None, keep_text: bool) -> DataFrame:
    """Add one block's finds to what earlier blocks found; the last block may let go of the text."""
    shared = found.sparkSession.sparkContext.broadcast(windows)
    kept = [f for f in found.schema if keep_text or f.name != _TEXT]
    places = [found.columns.index(f.name) for f in kept if f.name not in _FOUND.names]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _search(batch, shared.value)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in places), *columns], [f.name for f in kept])

    return found.mapInArrow(mark, T.StructType(kept))


def _search(batch: pa.RecordBatch, windows: ItemWindows | None) -> list[pa.Array]:
    n_words, n_hit, hits, items = [], [], [], []
    earlier_hits, earlier_items = batch.column("hit"), batch.column("items")
    for part in hashed_words(batch.column(_TEXT), ALPHANUMERIC):
        change = np.zeros(len(part.hashes) + 1, np.int64)
        named: dict[int, set[str]] = {}
        if windows is not None:
            start, window = windows.occurrences(part.hashes, part.bounds)
            np.add.at(change, start, 1)
            np.add.at(change, start + windows.length[window], -1)
            text = np.searchsorted(part.bounds, start, "right") - 1
            for i, owner in np.unique(np.stack((text, windows.owner[window]), 1), axis=0).tolist():
                if windows.names[owner] is not None:
                    named.setdefault(i, set()).add(windows.names[owner])
        covered = np.cumsum(change[:-1]) > 0
        for i in range(len(part.bounds) - 1):
            row, hit = part.first_text + i, covered[part.bounds[i] : part.bounds[i + 1]]
            if before := earlier_hits[row].as_py():
                hit = hit | np.unpackbits(np.frombuffer(before, np.uint8), count=len(hit)).astype(bool)
            n_words.append(len(hit))
            n_hit.append(int(np.count_nonzero(hit)))
            hits.append(np.packbits(hit).tobytes() if n_hit[-1] else None)
            items.append(sorted(named.get(i, set()).union(earlier_items[row].as_py() or ())))
    types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.string()))
    return [pa.array(v, t) for v, t in zip((n_words, n_hit, hits, items), types, strict=True)]


def _overlap(docs: DataFrame, benchmark: DataFrame, width: int, keep_text: bool) -> DataFrame:
    """``docs`` (its text named ``_TEXT``) with the finds of all benchmark blocks."""
    found = docs.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in _FOUND))
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    waiting = None
    for windows in _item_blocks(items, width):
        windows.order_by_rarity(_count_words(docs.select(_TEXT), windows.vocabulary))
        if waiting is not None:
            found = _mark(found, waiting, keep_text=True)
        waiting = windows
    return _mark(found, waiting, keep_text)


def _contaminated() -> Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * ONE_WORD_IN >= F.col("n_words"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """Benchmark words of every document: one row with ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``item_ids`` (items found, sorted as text) and
    ``contaminated`` (at least one word in ``ONE_WORD_IN`` is hit).

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are not read. Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
    read as a-z. A null or empty text has no words and is clean. Equal rows give equal results.
    An item without words matches nothing; one without an id counts as hit but is not named; an
    id on several items is named once. With an empty benchmark every document is clean.
    """
    texts = docs.select("doc_id", F.col("text").alias(_TEXT))
    found = _overlap(texts, benchmark, width, keep_text=False)
    return found.select("doc_id", "n_words", "n_hit", F.col("items").alias("item_ids"), _contaminated().alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """The documents that :func:`benchmark_overlap` does not call contaminated, columns unchanged."""
    places = [f"column {i}" for i in range(len(docs.columns))]
    text = docs.columns.index("text")
    places[text] = _TEXT
    found = _overlap(docs.toDF(*places), benchmark, width, keep_text=True)
    return found.where(~_contaminated()).select(*places).toDF(*docs.columns)


def documents_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words of all ``documents``, with a SHA-256 digest of the ids of the items found."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
