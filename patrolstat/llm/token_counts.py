"""Count the tokens of documents by counting each distinct pre-token once.

A byte-level tokenizer first splits a text into pre-tokens (words with the space before them, numbers,
runs of signs or of white space) and never joins two of them. So a text has as many tokens as its
pre-tokens have together. Documents are reduced to how often each pre-token occurs in them. The
tokenizer sees each distinct pre-token once, and the counts are joined to the documents' frequencies.

A bounded list of pre-tokens that are frequent in a sample of documents is broadcast with its counts,
which settles most of each text where it is read. Only the others are joined through a shuffle, so no
key of it is frequent. What the sample holds changes how much is shuffled, never a result.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patrolstat.sources.tables import read_table
from patrolstat.sources.workspace import work_dir

TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENS = 1024
#: How byte-level tokenizers split texts into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A pre-token starts at every space between two other characters, so long texts can be cut there.
CUT = regex.compile(r"(?<=\S) (?=\S)")
SLICE = 1 << 20
#: The broadcast pre-tokens: at most so many, taken from about so many documents.
FREQUENT, SAMPLE_DOCUMENTS = 200_000, 20_000
AT_ONCE = 10_000


def _has_unassigned(text: str) -> bool:
    """Whether a character is unknown to this Python's Unicode tables; libraries may differ about its kind."""
    return not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text))


class PreTokens:
    """Splits texts as the tokenizer of a ``tokenizers`` definition does before it looks for tokens."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("only byte-level tokenizers without a normalizer or prefix space can be counted by pre-tokens")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        special = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")

    def _split(self, text: str) -> list[str]:
        if not _has_unassigned(text):
            return PRE_TOKEN.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def frequencies(self, text: str) -> Counter[str]:
        """How often each pre-token occurs; special strings, which are tokens by themselves, count as such."""
        found, start = Counter(self.special.findall(text)), 0
        for part in self.special.split(text) if found else [text]:
            while len(part) - start > SLICE and (cut := CUT.search(part, start + SLICE)):
                found.update(self._split(part[start : cut.start()]))
                start = cut.start()
            found.update(self._split(part[start:]))
            start = 0
        return found

    def tokens(self, pieces: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token."""
        found = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        return np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))


@cache
def _pre_tokens(definition: str) -> PreTokens:
    return PreTokens(definition)


def _counted(pieces: DataFrame, definition: str) -> DataFrame:
    """``piece`` and its number of tokens ``n``, for distinct pre-tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _pre_tokens(definition)
        for batch in batches:
            for k in range(0, len(batch), AT_ONCE):
                part = batch.column(0).slice(k, AT_ONCE)
                yield pa.RecordBatch.from_arrays([part, pa.array(own.tokens(part.to_pylist()))], ["piece", "n"])

    return pieces.select("piece").mapInArrow(count, "piece string, n long")


def _frequent(texts: DataFrame, definition: str) -> dict[str, int]:
    """Token counts of the pre-tokens that occur in most documents of a sample; at most ``FREQUENT``."""
    steps = 1 << 30
    limit = steps * SAMPLE_DOCUMENTS // max(texts.count(), 1)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _pre_tokens(definition)
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(own.frequencies(text.as_py()).keys())
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["piece", "docs"])

    sample = texts.where("text <> ''").where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(steps)) < limit).select("text")
    pieces = sample.mapInArrow(split, "piece string, docs long").groupBy("piece").agg(F.sum("docs").alias("docs"))
    top = pieces.where("docs > 1 AND length(piece) < 100").orderBy(F.desc("docs"), "piece").limit(FREQUENT)
    return {r["piece"]: r["n"] for r in _counted(top, definition).toLocalIterator()}


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``docs``.

    Equals the length of the library's encoding without added begin or end tokens. A null or empty text has
    none. Every row counts by itself, also where ids are null or repeated. Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select("doc_id", "text")
    frequent = spark.sparkContext.broadcast(_frequent(texts, definition))
    names = ["row", "doc_id", "n_bytes", "tokens", "piece", "times"]

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = _pre_tokens(definition), frequent.value
        for batch in batches:
            for k in range(0, len(batch), 100):
                part = batch.slice(k, 100)
                rows, sizes, tokens, owner, pieces, times = part.column(0).to_pylist(), [], [], [], [], []
                for row, text in zip(rows, part.column(2), strict=True):
                    text, total = text.as_py() or "", 0
                    for piece, n in own.frequencies(text).items():
                        if (count := known.get(piece)) is None:
                            owner.append(row)
                            pieces.append(piece)
                            times.append(n)
                        else:
                            total += n * count
                    sizes.append(len(text.encode()))
                    tokens.append(total)
                none = lambda n, kind: pa.nulls(n, kind)
                long, n, more = pa.int64(), len(rows), len(owner)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(sizes, long), pa.array(tokens, long), none(n, pa.string()), none(n, long)], names)
                yield pa.RecordBatch.from_arrays([pa.array(owner, long), none(more, part.column(1).type), none(more, long), none(more, long), pa.array(pieces, pa.string()), pa.array(times, long)], names)

    # Row numbers hold once they are written; recomputed rows could get others.
    path = work_dir(spark, "pre-tokens")
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    numbered.mapInArrow(reduce, f"row long, doc_id {kind}, n_bytes long, tokens long, piece string, times long").write.parquet(path)
    found = spark.read.parquet(path)
    frequent.unpersist()
    others = found.where("piece IS NOT NULL").select("row", "piece", "times")
    counts = _counted(others.select("piece").distinct(), definition)
    joined = others.join(counts, "piece").select("row", (F.col("times") * F.col("n")).alias("tokens"))
    parts = found.where("piece IS NULL").select("row", "doc_id", "n_bytes", "tokens").unionByName(joined, allowMissingColumns=True)
    sums = parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("tokens").alias("n_tokens"))
    return sums.select("doc_id", "n_bytes", "n_tokens")


def documents_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all ``documents``, marking those longer than a context of ``MAX_TOKENS``."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
