import re

import pytest

from patrolstat.llm import decontaminate

DOCS = "doc_id long, text string, n_words string, item_ids int"


def brute_force(texts, items, width):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m.group().lower(), t or "")
    result = []
    for text in texts:
        words = word.findall(lower(text))
        hit, named = set(), set()
        for name, item in items:
            own = word.findall(lower(item))
            n = min(width, len(own))
            for k in range(len(own) - n + 1 if own else 0):
                for i in range(len(words) - n + 1):
                    if words[i : i + n] == own[k : k + n]:
                        hit.update(range(i, i + n))
                        if name is not None:
                            named.add(str(name))
        result.append((len(words), len(hit), sorted(named), bool(hit) and 20 * len(hit) >= len(words)))
    return result


TEXTS = [
    None,
    "",
    "the",
    "the cat sat on the mat and the dog",
    "The CAT, sat on-the mat",
    "a a a a a a a",
    "é1 É1 b " * 3 + "the cat sat on the mat",
    "x " * 300 + "the cat sat on",
    "the cat sat on the mat and the dog",
]
ITEMS = [(1, "the cat sat on the mat"), (10, "sat on"), (2, "a a a"), (None, "dog"), (3, None), (4, "?"), (10, "é1 b")]


@pytest.mark.parametrize("block_words", [1, 5, 1000])
def test_finds_what_brute_force_finds(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], DOCS)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontaminate.benchmark_overlap(docs, items, width=4).orderBy("doc_id").collect()
    expected = brute_force(TEXTS, ITEMS, 4)
    assert [tuple(r)[1:] for r in found] == expected
    clean = decontaminate.without_contaminated(docs, items, width=4)
    assert clean.schema == docs.schema
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, e in enumerate(expected) if not e[3]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_overlap(docs, items).collect() == [(1, 2, 0, [], False)]
    assert decontaminate.benchmark_overlap(docs.limit(0), docs.select(docs.doc_id.alias("item_id"), "text")).count() == 0


def test_documents_of_the_sample(spark, small):
    from patrolstat.sources.tables import read_table

    docs = read_table(spark, small, "documents").orderBy("doc_id").select("text").collect()
    items = [tuple(r) for r in read_table(spark, small, "benchmark").select("item_id", "text").collect()]
    found = decontaminate.documents_overlap(spark, small).orderBy("doc_id").collect()
    sample = slice(0, 60)
    expected = brute_force([r.text[:4000] if r.text else None for r in docs[sample]], items, 13)
    short = [i for i, r in enumerate(docs[sample]) if len(r.text or "") <= 4000]
    assert [(found[i].n_words, found[i].n_hit, found[i].contaminated) for i in short] == [
        (expected[i][0], expected[i][1], expected[i][3]) for i in short
    ]
