"""Identify languages by prediction by partial matching.

For each language, a context tree counts which byte follows the last one, two and three bytes in
texts of that language. A text is scored by the exact number of bits that each language's frozen
tree needs to code it: a byte seen after the longest known context costs its share there, any
other byte costs an escape and is coded after the next shorter context. The language with the
shortest code wins.

Capitals are read as small letters, and ASCII characters other than letters as one separator.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.sources.tables import read_table

#: Longest context, in bytes.
ORDER = 3
#: Letters without case and all bytes beyond ASCII have a symbol each, other characters share one.
SYMBOLS = np.zeros(256, np.uint8)
SYMBOLS[97:123] = SYMBOLS[65:91] = np.arange(1, 27)
SYMBOLS[128:] = np.arange(27, 155)
#: The trees are fitted on about this many labelled documents per language, taken by a hash of
#: their id; whole texts are used.
SAMPLE_PER_LANGUAGE = 2000
UNKNOWN = "und"
#: Documents whose best language is less likely than this are rejected.
LEAST_SCORE = 0.5
#: Texts worked on at once; a worker needs over a hundred times as many bytes for them.
SLICE_BYTES = 1 << 17


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, bytes and edges of consecutive texts of about ``SLICE_BYTES`` together."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8) if len(texts) else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _with_context(symbols: np.ndarray, edges: np.ndarray, size: int) -> np.ndarray:
    """Each symbol and the ``ORDER`` before it in its text as one number; separators precede a text."""
    code = symbols.astype(np.int32)
    for back in range(1, ORDER + 1):
        before = np.zeros(len(symbols), np.int32)
        before[back:] = symbols[:-back]
        for k in range(back):
            at = edges[:-1] + k
            before[at[at < len(symbols)]] = 0
        code += before * np.int32(size**back)
    return code


class _Level:
    """Code lengths after contexts of one length, one column per language.

    Only what some language has seen is kept: ``codes`` of contexts with their next symbol, and
    ``contexts`` with the cost of leaving them. ``shorter`` codes the rest.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]], order: int, size: int, shorter: _Level | None) -> None:
        self.shorter, self.size, self.suffix = shorter, size, size**order
        cut = [codes % (self.suffix * size) for codes, _ in counts]
        self.codes = np.unique(np.concatenate(cut)).astype(np.int32)
        places = (np.searchsorted(self.codes, codes) for codes in cut)
        count = np.stack([np.bincount(at, n, len(self.codes)) for at, (_, n) in zip(places, counts, strict=True)], 1)
        self.contexts, first, repeats = np.unique(self.codes // size, return_index=True, return_counts=True)
        kinds = np.add.reduceat(count > 0, first, axis=0, dtype=np.int64)
        total = np.add.reduceat(count, first, axis=0) + kinds
        self.escape = np.log2(np.where(kinds > 0, total / np.maximum(kinds, 1), 1)).astype(np.float32)
        own = np.log2(np.maximum(np.repeat(total, repeats, axis=0), 1) / np.maximum(count, 1))
        self.bits = np.where(count > 0, own, np.repeat(self.escape, repeats, axis=0) + self._after_shorter(self.codes)).astype(np.float32)

    def _after_shorter(self, codes: np.ndarray) -> np.ndarray | np.float32:
        return self.shorter.lengths(codes % self.suffix) if self.shorter else np.float32(np.log2(self.size))

    def lengths(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        bits = self.bits[at]
        new = np.flatnonzero(self.codes[at] != codes)
        if len(new):
            context = codes[new] // self.size
            at = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
            left = np.where((self.contexts[at] == context)[:, None], self.escape[at], np.float32(0))
            bits[new] = left + self._after_shorter(codes[new])
        return bits


class ContextTrees:
    """Frozen counts of one context tree per language."""

    symbols, size = SYMBOLS, int(SYMBOLS.max()) + 1

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.languages, self.counts = languages, counts

    @cached_property
    def _longest(self) -> _Level:
        level = None
        for order in range(ORDER + 1):
            level = _Level(self.counts, order, self.size, level)
        return level

    def code_lengths(self, codes: np.ndarray) -> np.ndarray:
        """Bits of every symbol after its longest context, one column per language."""
        return self._longest.lengths(codes)

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Language and its probability, given the code lengths, for every text."""
        names, scores = [], []
        for first, data, edges in _slices(texts):
            bits = self.code_lengths(_with_context(self.symbols[data], edges, self.size))
            sums = np.vstack((np.zeros((1, bits.shape[1])), np.cumsum(bits, axis=0, dtype=np.float64)))
            total = sums[edges[1:]] - sums[edges[:-1]]
            best = total.argmin(axis=1)
            share = 1 / np.exp2(np.clip(total.min(axis=1, keepdims=True) - total, -1000, 0)).sum(axis=1)
            letters = np.concatenate(([0], np.cumsum((data | 32) - 97 < 26)))
            ascii_letters = letters[edges[1:]] > letters[edges[:-1]]
            for i in range(len(best)):
                known = ascii_letters[i] or any(map(str.isalpha, texts[first + i].as_py() or ""))
                names.append(self.languages[best[i]] if known else UNKNOWN)
                scores.append(float(share[i]) if known else 0.0)
        return names, scores


def _count_contexts(labelled: DataFrame) -> DataFrame:
    """How often each symbol follows each longest context, per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(1).dictionary_encode()
            of_text = languages.indices.to_numpy()
            for first, data, edges in _slices(batch.column(0)):
                owner = np.repeat(of_text[first : first + len(edges) - 1], np.diff(edges)).astype(np.int64)
                code = _with_context(SYMBOLS[data], edges, ContextTrees.size)
                pairs, n = np.unique(owner << 32 | code, return_counts=True)
                names = languages.dictionary.take(pa.array(pairs >> 32))
                yield pa.RecordBatch.from_arrays([names, pa.array(pairs & 0xFFFFFFFF), pa.array(n)], ["lang", "code", "n"])

    return labelled.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> ContextTrees | None:
    """Context trees from ``doc_id``, ``text`` and ``lang``; None if no row has text and language.

    What reaches the driver is bounded by the trees' size, not by the number of documents.
    """
    usable = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    steps = 1 << 30
    limit = F.coalesce(*(F.when(F.col("lang") == k, F.lit(steps * sample_per_language // n)) for k, n in sizes.items()))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < limit).select("text", "lang")
    found = _count_contexts(sample).toPandas()
    languages = sorted(found["lang"].unique())
    groups = (found[found["lang"] == name] for name in languages)
    return ContextTrees(languages, [(g["code"].to_numpy(np.int64), g["n"].to_numpy(np.int64)) for g in groups])


def identify(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    A null text and one without any letter are ``und`` with score 0, as is every text when there
    are no trees. Only ``doc_id`` and ``text`` are read. Equal texts give equal results; of
    languages with equal code lengths the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(1)) if shared.value else ([UNKNOWN] * len(batch), [0.0] * len(batch))
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def with_known_language(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """The documents whose language the trees can tell, all columns unchanged.

    Without trees, as when no document has a language to learn from, nothing is known against any
    document and all are kept.
    """
    if trees is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    # Only texts go to Python and only verdicts come back, which takes less memory than whole rows.
    def known(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts)
        return pa.array([n != UNKNOWN and s >= LEAST_SCORE for n, s in zip(names, scores, strict=True)], pa.bool_())

    return docs.where(F.arrow_udf(known, "boolean")(F.col("text")))


def _held_out(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def documents_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all ``documents``; a quarter of them, chosen by id, is never learnt from."""
    docs = read_table(spark, data_dir, "documents")
    trees = fit(docs.where(~_held_out(F.col("doc_id"))))
    found = identify(docs, trees)
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
