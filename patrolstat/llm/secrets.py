"""Find credentials in texts: known formats, and values that would be hard to guess.

Three patterns find assignments such as ``token = "..."``, cloud access keys and long hexadecimal
strings. Beyond them, values with the name of a credential (``passphrase is ...``,
``DB_PASSWORD=...``) are judged by the cost of guessing them: dynamic programming splits a value
into common words, dates, repeats, keyboard walks and brute-force characters so that the bits to
guess are fewest. Values that stay expensive are real secrets; ``password123`` is not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.sources.tables import read_table

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE = 6

#: A word for a credential, anywhere inside a name; ``secretary``, ``tokenizer`` or ``compass`` have none.
NAME = re.compile(
    r"""(?ai:(?:api|access|private|secret)[\x20_-]?key|pass(?:word|wd|phrase|code|key)|pwd|credential"""
    r"""|secret(?!ar[iy]|ion|ive)|token(?!i[sz][aei])"""
    r"""|(?<!by)(?<!com)(?<!sur)(?<!tres)(?<!over)(?<!under)(?-i:[Pp]ass(?![a-z])|PASS(?![A-Za-z])))"""
)
#: Every name holds one of these, in small letters or capitals.
NAME_PARTS = ("key", "pass", "pwd", "credential", "secret", "token")
#: The rest of a name and, with the empty group, a sign that a value follows.
LINK = re.compile(
    r"""[A-Za-z0-9_-]*(?:["']?[\x20\t]*(?:=>|:?=|:|(?<=[\x20\t])(?:is|was)[\x20\t])[\x20\t]*["'`]?(?=[^\s"'`<>,;]{6})())?"""
)
VALUE = re.compile(r"""[^\s"'`<>,;]+""")
#: Values that take at least two to this power guesses are secrets.
SECRET_BITS = 40.0

#: Words often found in passwords, most frequent first.
COMMON_WORDS = """
password qwerty admin welcome letmein monkey dragon master login princess sunshine football baseball
shadow superman michael ashley bailey access flower hello charlie freedom whatever secret summer
winter spring autumn love lovely iloveyou trustno jordan hunter killer soccer hockey ranger buster
thomas robert daniel andrew joshua george harley pepper ginger cookie cheese computer internet server
system test testing guest user root default changeme example sample demo temp temporary token key
private public database backup office company manager service support network secure security
pass word my the your none null true false undefined placeholder
""".split()
WORD_BITS = {word: log2(rank + 2) for rank, word in enumerate(COMMON_WORDS)}
LONGEST_WORD = max(map(len, COMMON_WORDS))
#: Rows of a keyboard, the digits and the alphabet, walked in either direction.
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
STEPS = {pair for row in WALKS for way in (row, row[::-1]) for pair in zip(way, way[1:])}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?", re.ASCII)
DAY_BITS, YEAR_BITS = log2(365 * 100), log2(100)
#: Choosing the kind of the next part.
PART_BITS = 1.0


def _character_bits(character: str) -> float:
    if character.isdigit():
        return log2(10)
    return log2(26) if character.islower() else log2(52) if character.isalpha() else log2(33)


def guess_bits(value: str) -> float:
    """Fewest bits to guess ``value``, over all ways to split it into parts.

    Repeats and walks start where their run starts, so the time is linear in the length.
    """
    lower = value.lower() if len(value.lower()) == len(value) else value
    dates = {m.end(): m.start() for i in range(len(value)) if (m := DATE.match(value, i))}
    best, repeat, walk = [0.0], 0, 0
    for end in range(1, len(value) + 1):
        last = end - 1
        if last and lower[last] != lower[last - 1]:
            repeat = last
        if last and (lower[last - 1], lower[last]) not in STEPS:
            walk = last
        cost = best[last] + _character_bits(value[last])
        for begin in (repeat, walk):
            if end - begin >= 3:
                cost = min(cost, best[begin] + PART_BITS + _character_bits(value[begin]) + log2(end - begin))
        if end in dates:
            begin = dates[end]
            cost = min(cost, best[begin] + PART_BITS + (YEAR_BITS if end - begin == 4 else DAY_BITS))
        for begin in range(max(0, end - LONGEST_WORD), end - 1):
            if (bits := WORD_BITS.get(lower[begin:end])) is not None:
                capitals = 0.0 if value[begin:end].islower() else 1.0
                cost = min(cost, best[begin] + PART_BITS + bits + capitals)
        best.append(cost)
    return best[-1]


def _guessed_values(text: str, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Values with the name of a credential that are hard to guess and touch none of the ``known`` spans.

    A value that is turned down may hold another name and value, so the search goes on inside it. No
    name or value is read again for each word in it, so the time is linear in the length.
    """
    known = sorted(known, reverse=True)
    at = end = 0
    while name := NAME.search(text, at):
        link = LINK.match(text, name.end())
        at = start = link.end()
        if link[1] is None:
            continue
        if start >= end:
            end = VALUE.match(text, start).end()
        while known and known[-1][1] <= start:
            known.pop()
        if not (known and known[-1][0] < end) and guess_bits(text[start:end]) >= SECRET_BITS:
            yield start, end
            at = end


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then in the order of ``KINDS``."""
    if not text:
        return []
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += (("access", *m.span()) for m in ACCESS.finditer(text))
    if ":" in text or "=" in text:
        spans += (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST_VALUE)
    lower = text.lower()
    if any(part in lower for part in NAME_PARTS):
        spans += [("guess", *span) for span in _guessed_values(text, [(start, end) for _, start, end in spans])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (kind, start, end), for every row of ``docs``.

    Places count code points, the end is exclusive. A null or empty text has no spans. Only
    ``doc_id`` and ``text`` are read; equal rows give equal results.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, spans array<struct<kind string, start long, `end` long>>"
    )


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all ``documents``, counted by format, with a digest of those of a known format."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != "guess")
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(_written(known), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
        count("guess"),
    )
