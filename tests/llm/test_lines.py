import os

import pytest

from patrolstat.llm import lines
from patrolstat.sources.tables import read_table

COLUMNS = "doc_id long, text string, key string, `window` int, `column 1` string"


def brute_force(docs):
    """Kept lines per (doc_id, text); equal rows are one document."""
    order = sorted(set(docs), key=lambda d: (d[0] is not None, d[0] or 0))
    seen, kept = set(), {}
    for doc_id, text in order:
        parts = (text or "").split("\n")
        covered = set()
        for i in range(len(parts) - 2):
            window = tuple(parts[i : i + 3])
            if any(p.strip(" \t\r") for p in window):
                if window in seen:
                    covered.update(range(i, i + 3))
                seen.add(window)
        kept[doc_id, text] = None if text is None else "\n".join(p for i, p in enumerate(parts) if i not in covered)
    return kept


def check(spark, docs):
    rows = [(i, t, "k", 1, "c") for i, t in docs]
    frame = spark.createDataFrame(rows, COLUMNS)
    found = lines.remove_repeated_lines(frame)
    assert found.schema == frame.schema
    expected = brute_force(docs)
    result = sorted(map(repr, ((r.doc_id, r.text) for r in found.collect())))
    assert result == sorted(repr((i, expected[i, t])) for i, t in docs)


def test_odd_rows(spark):
    long = "\n".join(f"line {i % 700}" for i in range(3000))
    check(spark, [
        (1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "a\nb\nc\nd"), (4, "a\nb"), (5, "a\nb"), (6, None), (7, ""),
        (8, "\n\n\n\n\n"), (9, "z\nz\nz\nz\nz\nz"), (10, long), (11, long), (12, "q\nr\ns"), (12, "q\nr\ns"),
        (None, "a\nb\nc"), (13, "a\nb\nc\nq\nr\ns\na\nb\nc\nend"), (14, "\n\nk\n"), (15, "k\n\nk\n"),
    ])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_tables(spark, test_data_root, folder):
    docs = read_table(spark, os.path.join(test_data_root, folder), "documents").select("doc_id", "text").distinct()
    rows = [tuple(r) for r in docs.collect()]
    if len({i for i, _ in rows}) == len(rows):
        check(spark, rows)


def test_counts_and_empty_table(spark):
    frame = spark.createDataFrame([(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (3, None)], "doc_id long, text string")
    found = lines.remove_repeated_lines(frame, counts=True).orderBy("doc_id").collect()
    assert found == [(1, "a\nb\nc", 3, 0), (2, "d", 4, 3), (3, None, 0, 0)]
    assert lines.remove_repeated_lines(frame.limit(0)).collect() == []
