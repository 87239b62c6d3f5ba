"""Pack tokenized documents into training sequences of a fixed length.

Only the histogram of piece lengths reaches the driver; it has at most one entry per length. A
configuration linear program over it asks for fillings of a sequence (how many pieces of which
lengths) whose sum covers the histogram with the fewest sequences. Multiplicative weights solve
it: every round, a knapsack dynamic program finds the filling worth most at the present weights,
and the weights of the lengths it covers fall. The fillings are rounded down to whole sequences,
and best fit, longest first, places what rounding leaves.

The resulting plan says which numbers within a length go to which sequences. Workers number
their pieces within each length and look their places up.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from patrolstat.sources.tables import read_table
from patrolstat.sources.workspace import ensure_checkpoint_dir

CAPACITY = 2048
#: Ends every document.
END_ID = 0
ROUNDS = 120
#: Parts of the program's solution that are rounded in turn; the one with the fewest sequences stays.
ROUNDED_SHARES = (1.0, 0.9, 0.7, 0.4, 0.0)
#: Each task's worker remembers up to twice as many words, at about 200 bytes each.
CACHED_WORDS = 400_000
WORDS_AT_ONCE = 10_000
TEXTS_AT_ONCE = 1000


class WordTokenizer:
    """Token ids of texts for tokenizers that join neither characters across white space nor
    letters with punctuation.

    Each distinct word is tokenized once and remembered. Words that were not used while
    ``cached_words`` others came in are forgotten, which changes speed only.
    """

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS) -> None:
        self.tokenizer, self.known, self.earlier = Tokenizer.from_str(definition), {}, {}
        self.cached_words = cached_words

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        texts = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), r"([A-Za-z])([.,!?])", r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        bounds = words.offsets.to_numpy()
        encoded = words.values.dictionary_encode()
        word_of, distinct = encoded.indices.to_numpy(), encoded.dictionary.to_pylist()
        if len(self.known) > self.cached_words:
            self.known, self.earlier = {}, self.known
        new = []
        for w in distinct:
            if w not in self.known:
                if (ids := self.earlier.get(w)) is None:
                    new.append(w)
                else:
                    self.known[w] = ids
        for k in range(0, len(new), WORDS_AT_ONCE):
            part = new[k : k + WORDS_AT_ONCE]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, np.uint32)
            ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(part)), "right")
            for w, a, b in zip(part, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                self.known[w] = ids[a:b].tobytes()
        tokens = [self.known[w] for w in distinct]
        size = np.array([len(t) // 4 for t in tokens], np.int64)
        first = np.cumsum(size) - size
        ids = np.frombuffer(b"".join(tokens), np.uint32)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            own = word_of[a:b]
            n = size[own]
            place = np.repeat(first[own] - np.cumsum(n) + n, n)
            yield ids[place + np.arange(len(place))]


@cache
def _tokenizer(definition: str, cached_words: int) -> WordTokenizer:
    """One for all tasks of a worker, so that words are remembered between them."""
    return WordTokenizer(definition, cached_words)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, digest: bool = False, cached_words: int = CACHED_WORDS
) -> DataFrame:
    """Token ids of every document, an end mark behind them, cut only where longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before the piece),
    ``length`` and ``ids``, or with ``digest`` the CRC-32 of the ids as little-endian 32-bit numbers
    instead. A null or empty text is the end mark alone. Only ``doc_id`` and ``text`` are read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "piece", "start", "length", "ids_crc32" if digest else "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = _tokenizer(shared.value, cached_words)
        parts = (b.slice(k, TEXTS_AT_ONCE) for b in batches for k in range(0, len(b), TEXTS_AT_ONCE))
        for batch in parts:
            owner, piece, length, content = [], [], [], []
            for i, ids in enumerate(tokenize(batch.column(1))):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for k in range(0, len(ids), capacity):
                    part = ids[k : k + capacity]
                    owner.append(i)
                    piece.append(k // capacity)
                    length.append(len(part))
                    content.append(zlib.crc32(part.tobytes()) if digest else part.astype(np.int32))
            number = pa.array(piece, pa.int32())
            start = pa.array(np.array(piece, np.int64) * capacity)
            kind = pa.int64() if digest else pa.list_(pa.int32())
            columns = [batch.column(0).take(pa.array(owner, pa.int64())), number, start, pa.array(length, pa.int64()), pa.array(content, kind)]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, {'ids_crc32 long' if digest else 'ids array<int>'}"
    )


def _best_filling(lengths: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """Unbounded knapsack: how many pieces of each length are worth most within the capacity."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for c in range(int(lengths[0]), capacity + 1):
        total = best[c - lengths[: fitting[c]]] + worth[: fitting[c]]
        k = int(total.argmax())
        best[c], last[c] = (total[k], k) if total[k] > best[c - 1] else (best[c - 1], -1)
    filling, c = np.zeros(len(lengths), np.int64), capacity
    while c > 0:
        if last[c] < 0:
            c -= 1
        else:
            filling[last[c]] += 1
            c -= lengths[last[c]]
    return filling


def _fractional_fillings(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Fillings and how often to use each, from ``ROUNDS`` rounds of multiplicative weights."""
    sequences = float(np.dot(lengths, counts)) / capacity
    weights = lengths * counts / float(np.dot(lengths, counts))
    fillings = []
    for _ in range(ROUNDS):
        filling = _best_filling(lengths, weights / counts, capacity)
        covered = filling / counts
        weights = weights * np.exp(-covered / covered.max())
        weights /= weights.sum()
        fillings.append((filling, sequences / ROUNDS))
    return fillings


def _round(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, fillings: list[tuple[np.ndarray, float]]
) -> list[tuple[int, tuple]]:
    """Whole sequences as (how many, what is in each), with the fillings rounded down first."""
    left = counts.copy()
    groups: dict[int, list[tuple[int, tuple]]] = {}
    for filling, times in fillings:
        used = np.flatnonzero(filling)
        whole = min(int(times), int((left[used] // filling[used]).min()))
        if whole:
            left[used] -= whole * filling[used]
            content = tuple((int(k), int(filling[k])) for k in used)
            groups.setdefault(capacity - int(np.dot(lengths, filling)), []).append((whole, content))
    for k in range(len(lengths) - 1, -1, -1):
        length, n = int(lengths[k]), int(left[k])
        while n:
            space = min((s for s in groups if s >= length), default=None)
            if space is None:
                space, total, content = capacity, n, ()
            else:
                total, content = groups[space].pop()
                if not groups[space]:
                    del groups[space]
            copies = min(space // length, n)
            taken = min(total, n // copies)
            if taken < total and content:
                groups.setdefault(space, []).append((total - taken, content))
            groups.setdefault(space - copies * length, []).append((taken, (*content, (k, copies))))
            n -= taken * copies
    return [group for same in groups.values() for group in same]


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int = CAPACITY) -> pd.DataFrame:
    """Places for ``counts`` pieces of each of ``lengths`` (ascending).

    Each row places pieces ``first`` to ``first + copies * sequences - 1`` of one ``length``:
    ``copies`` next to each other from ``offset`` on, in ``sequences`` sequences from ``sequence`` on.
    """
    fillings = _fractional_fillings(lengths, counts, capacity) if len(lengths) else []
    tried = (
        _round(lengths, counts, capacity, [(filling, share * times) for filling, times in fillings])
        for share in ROUNDED_SHARES
    )
    groups = min(tried, key=lambda groups: sum(total for total, _ in groups))
    rows, sequence, placed = [], 0, np.zeros(len(lengths), np.int64)
    for total, content in groups:
        offset = 0
        for k, copies in content:
            rows.append((int(lengths[k]), int(placed[k]), copies, total, sequence, offset))
            placed[k] += copies * total
            offset += copies * int(lengths[k])
        sequence += total
    columns = ["length", "first", "copies", "sequences", "sequence", "offset"]
    return pd.DataFrame(rows, columns=columns, dtype="int64").sort_values(["length", "first"], ignore_index=True)


def _numbered(pieces: DataFrame, total: int) -> DataFrame:
    """``number`` of each piece among those of its length, from 0.

    Pieces of one length are dealt into about the square root of all pieces, so that neither a
    common length nor the table of group sizes weighs on one task.
    """
    key = [c for c in pieces.columns if c != "ids"]
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(total**0.5) + 1)))
    sizes = dealt.groupBy("length", "share").count()
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy(*key)) - 1
    return dealt.withColumn("within", within).join(sizes, ["length", "share"]).withColumn("number", F.col("before") + F.col("within"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (from :func:`token_pieces`) with ``sequence_id`` and ``offset``, gapless from 0.

    The pieces are checkpointed, so that texts are tokenized once. No piece is longer than
    ``capacity``. An empty table stays empty; equal rows get places of their own.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    histogram = pieces.groupBy("length").count().toPandas().sort_values("length")
    lengths, counts = histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    shared = pieces.sparkSession.sparkContext.broadcast(plan_sequences(lengths, counts, capacity))
    columns = pieces.columns
    numbered = _numbered(pieces, int(counts.sum())).select(*columns, "number")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        keys = (plan["length"].to_numpy() << 44) + plan["first"].to_numpy()
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            row = plan.iloc[np.searchsorted(keys, (length << 44) + number, "right") - 1]
            sequence, copy = np.divmod(number - row["first"].to_numpy(), row["copies"].to_numpy())
            found = [pa.array(sequence + row["sequence"].to_numpy()), pa.array(copy * length + row["offset"].to_numpy())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*columns, "sequence_id", "offset"])

    schema = T.StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """Training sequences: ``sequence_id`` and the ``ids`` of its pieces in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Places of all documents in sequences of ``CAPACITY`` tokens, with a digest of each piece's ids.

    Remembering fewer words saves memory and costs time.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(docs, os.path.join(folder, "word_bpe_49k.json"), digest=True, cached_words=cached_words)
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
