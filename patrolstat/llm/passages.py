"""Remove passages of 20 or more words that occurred before, anywhere in the corpus.

A run is 20 consecutive words. Its anchor is the least hash among its stretches of eight words, so equal
runs have equal anchors and neighbouring runs mostly share one. Runs in a row with one anchor form a
block, which is about seven runs long, and blocks are what is shuffled:

* a block whose anchor stands in no other document holds nothing repeated;
* a block that a smaller document has as a whole is repeated from end to end;
* where an anchor has several different blocks, as at the ends of a copied passage, the first of each
  is compared run by run.

Repeats inside one document are settled where the document is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.words import PLAIN, hashed_words, run_hashes, split_words
from patrolstat.sources.tables import read_table
from patrolstat.sources.workspace import ensure_checkpoint_dir

WORDS = 20
ANCHOR_WORDS = 8
#: A span of runs is one number: its first run in the upper half, how many there are in the lower.
_HALF = 32


def _anchors(words: np.ndarray) -> np.ndarray:
    """Least hash among the stretches of ``ANCHOR_WORDS`` words in every run."""
    least, length, width = run_hashes(words, ANCHOR_WORDS), 1, WORDS - ANCHOR_WORDS + 1
    while length < width:
        step = min(length, width - length)
        least = np.minimum(least[:-step], least[step:])
        length += step
    return least


def _blocks(docs: DataFrame) -> DataFrame:
    """Every document's distinct blocks: anchor, a hash of the runs, and the span."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashed_words(batch.column(1), PLAIN):
                found = []
                for i, words in part:
                    runs = run_hashes(words, WORDS)
                    if len(runs):
                        anchors = _anchors(words)
                        start = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
                        content, first = np.unique(np.add.reduceat(runs, start), return_index=True)
                        span = (start << _HALF) + np.diff(start, append=len(runs))
                        found.append((anchors[start[first]], content, np.full(len(first), i), span[first]))
                if found:
                    anchor, content, owner, span = map(np.concatenate, zip(*found))
                    columns = [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), batch.column(0).take(pa.array(owner)), pa.array(span)]
                    yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "doc", "span"])

    return docs.mapInArrow(find, "anchor long, content long, doc long, span long")


def _runs_within(spans: DataFrame) -> DataFrame:
    """The single runs of the ``spans`` listed beside each text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("spans")
            texts = pc.if_else(listed.is_valid(), batch.column("text"), pa.scalar(None, pa.string()))
            for part in hashed_words(texts, PLAIN):
                for i, words in part:
                    if listed[i].is_valid:
                        span = listed[i].values.to_numpy()
                        start, count = span >> _HALF, span & ((1 << _HALF) - 1)
                        at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                        owner = batch.column("doc_id").take(pa.array(np.full(len(at), i)))
                        columns = [pa.array(run_hashes(words, WORDS)[at].view(np.int64)), owner, pa.array((at << _HALF) + 1)]
                        yield pa.RecordBatch.from_arrays(columns, ["run", "doc", "span"])

    return spans.mapInArrow(find, "run long, doc long, span long")


def _listed(spans: DataFrame) -> DataFrame:
    return spans.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list("span").alias("spans"))


def _repeated(texts: DataFrame) -> DataFrame:
    """Spans of runs that a smaller document has too: ``doc``, ``span``."""
    blocks = _blocks(texts.where("doc_id IS NOT NULL"))
    met = blocks.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    shared = blocks.join(met.select("anchor"), "anchor").checkpoint()
    first = shared.groupBy("anchor", "content").agg(F.min("doc").alias("first"), F.min_by("span", "doc").alias("first_span"))
    whole = shared.join(first, ["anchor", "content"]).where("doc > first").select("doc", "span")

    several = first.groupBy("anchor").count().where("count > 1").select("anchor")
    differing = first.join(several, "anchor").select(F.col("first").alias("doc"), F.col("first_span").alias("span"))
    # A left join, as the one that cuts the texts, lets both read one shuffle of the texts.
    runs = _runs_within(texts.join(_listed(differing), "doc_id", "left"))
    earliest = runs.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return whole.union(runs.join(earliest, "run").where("doc > first").select("doc", "span"))


def _cut(batch: pa.RecordBatch) -> Iterator[tuple[str | None, int, int]]:
    texts, listed = batch.column("text"), batch.column("spans")
    for part in hashed_words(texts, PLAIN):
        for i, hashes in part:
            _, first = np.unique(run_hashes(hashes, WORDS), return_index=True)
            again = np.ones(max(0, len(hashes) - WORDS + 1), bool)
            again[first] = False
            start = np.flatnonzero(again)
            end = start + WORDS
            if listed[i].is_valid:
                span = listed[i].values.to_numpy()
                start = np.concatenate((start, span >> _HALF))
                end = np.concatenate((end, (span >> _HALF) + (span & ((1 << _HALF) - 1)) + WORDS - 1))
            change = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, end, -1)
            kept = np.cumsum(change[:-1]) == 0
            text = texts[i].as_py()
            words = compress(split_words(text), kept.tolist())
            yield None if text is None else b" ".join(words).decode(), len(kept), len(kept) - int(kept.sum())


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (kept words joined by one space), ``n_words`` and ``n_removed`` per row.

    A word goes if it lies in a run of ``WORDS`` words that also starts earlier: in a smaller
    ``doc_id``, or higher up in the same document. Runs are judged on the input. Words are what stands
    between spaces, tabs and line ends, compared exactly. A null text stays null and has no words. Rows
    that share a ``doc_id`` need the same text and are treated alike; rows without an id only lose what
    repeats within them. Only ``doc_id`` and ``text`` are read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, n_words, n_removed = zip(*_cut(batch)) if len(batch) else ((), (), ())
            columns = [batch.column(0), pa.array(text, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    return texts.join(_listed(_repeated(texts)), "doc_id", "left").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` less repeated passages, with a SHA-256 digest of the words kept."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
