"""Judge web addresses by host and path rules kept in a sorted digest array.

A rule is a host followed by the start of a path, such as ``example.org/en/``. The rules' 64-bit
xxhash digests lie sorted in one file, with the full strings behind them. Spark hands the file to
every executor, whose workers map it into memory together. An address can only fit rules made of a
parent domain of its host and a prefix of its path; those strings are hashed, found by one binary
search for a whole batch, and confirmed against the stored strings, so that a collision of digests
changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.sources.tables import read_table
from patrolstat.sources.workspace import work_dir

ALLOW, BLOCK = "allow", "block"
#: Verdict for an address that no rule fits.
OTHERWISE = ALLOW

SITE_RULES = [
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
]


class RuleFile:
    """Digests, string ends, verdicts, path lengths and strings of all rules, mapped from a file."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.uint8, "r")
        n, n_lengths = (int(v) for v in data[:16].view(np.int64))
        at = 16
        self.path_lengths = data[at : at + 8 * n_lengths].view(np.int64).tolist()
        at += 8 * n_lengths
        self.digests = data[at : at + 8 * n].view(np.uint64)
        self.ends = data[at + 8 * n : at + 16 * n].view(np.int64)
        self.blocked = data[at + 16 * n : at + 17 * n]
        self.strings = data[at + 17 * n :]

    @staticmethod
    def content(rules: Iterable[tuple[str, str]]) -> bytes:
        """Bytes of the file; of two verdicts for the same rule the last one holds."""
        by_text = {text.encode(): verdict for text, verdict in rules}
        ordered = sorted((xxhash.xxh64_intdigest(text), text) for text in by_text)
        lengths = sorted({len(text) - text.index(b"/") for text in by_text})
        return b"".join((
            np.array([len(ordered), len(lengths), *lengths], np.int64).tobytes(),
            np.array([digest for digest, _ in ordered], np.uint64).tobytes(),
            np.cumsum([len(text) for _, text in ordered], dtype=np.int64).tobytes(),
            bytes(by_text[text] == BLOCK for _, text in ordered),
            b"".join(text for _, text in ordered),
        ))

    def candidates(self, host: bytes, path: bytes) -> Iterator[bytes]:
        """Strings of all rules that could fit, longest host first and then longest path."""
        prefixes = [path[:n] for n in reversed(self.path_lengths) if n <= len(path)]
        while host and prefixes:
            yield from (host + prefix for prefix in prefixes)
            host = host.partition(b".")[2]

    def find(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str]]:
        """The longest fitting rule of each address, and the verdict."""
        rules, verdicts = [None] * len(hosts), [OTHERWISE] * len(hosts)
        owners, texts = [], []
        for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            for text in self.candidates(host.encode(), path.encode()):
                owners.append(i)
                texts.append(text)
        digests = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        first = np.searchsorted(self.digests, digests, "left")
        last = np.searchsorted(self.digests, digests, "right")
        best = [0] * len(hosts)
        for k in np.flatnonzero(first < last).tolist():
            owner, text = owners[k], texts[k]
            for at in range(first[k], last[k]):
                begin = self.ends[at - 1] if at else 0
                if len(text) > best[owner] and self.strings[begin : self.ends[at]].tobytes() == text:
                    best[owner], rules[owner] = len(text), text.decode()
                    verdicts[owner] = BLOCK if self.blocked[at] else ALLOW
        return rules, verdicts


@cache
def _opened(name: str) -> RuleFile:
    return RuleFile(SparkFiles.get(name))


def _hand_out(spark: SparkSession, content: bytes) -> str:
    """Write the file to the session's shared folder and let every executor fetch it."""
    name = os.path.basename(work_dir(spark, "rules"))
    path = spark._jvm.org.apache.hadoop.fs.Path(work_dir(spark, "rules") + "/" + name)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    for at in range(0, len(content), 1 << 24):
        stream.write(content[at : at + (1 << 24)])
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    A rule, such as ``("example.org/en/", "block")``, fits its host and all subdomains if the path
    starts with the rule's. The longest fitting rule decides, of two equally long ones that with the
    longer host; ``rule`` is null and the verdict ``OTHERWISE`` if none fits. The host, with A-Z in
    lower case, follows the first ``://``; the path ends before ``?`` or ``#``. Both are empty if
    ``url`` is null or has no ``://``. Columns other than ``page_id`` and ``url`` are not read.
    """
    name = _hand_out(pages.sparkSession, RuleFile.content(rules))
    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    capitals = "".join(map(chr, range(65, 91)))
    part = lambda i: F.coalesce(F.regexp_extract("url", address, i), F.lit(""))
    parts = pages.select("page_id", F.translate(part(1), capitals, capitals.lower()).alias("host"), part(2).alias("path"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _opened(name).find(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            columns = [*batch.columns, *(pa.array(values, pa.string()) for values in found)]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict"])

    return parts.mapInArrow(judge, T.StructType(list(parts.schema)).add("rule", "string").add("verdict", "string"))


def pages_judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address of ``pages`` under the site rules."""
    return judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
