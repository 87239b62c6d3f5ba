import math

import numpy as np
from pyspark.sql import functions as F

from patrolstat.llm import language
from patrolstat.sources.tables import read_table

COLUMNS = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy(spark, sf001):
    found = language.documents_language(spark, sf001)
    labels = read_table(spark, sf001, "documents").select("doc_id", "lang", F.length("text").alias("n"))
    rows = found.join(labels, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    right = sum(r.lang == r.lang_pred for r in rows) / len(rows)
    assert len(rows) > 150 and right > 0.98, [r for r in rows if r.lang != r.lang_pred]
    assert all(0 <= r.score <= 1 for r in rows)


def test_code_length_matches_a_plain_count(spark):
    """Bits of a short text, worked out symbol by symbol from counts in a dict."""
    learnt, asked = ["abcab", "abd éa"], "abé x"
    docs = spark.createDataFrame([(i, t, "xx", "") for i, t in enumerate(learnt)], COLUMNS)
    trees = language.fit(docs)
    fold = lambda t: [int(trees.symbols[b]) for b in t.encode()]
    counts: dict = {}
    for t in learnt:
        seen = [0] * language.ORDER + fold(t)
        for i in range(language.ORDER, len(seen)):
            for k in range(language.ORDER + 1):
                after = counts.setdefault(tuple(seen[i - k : i]), {})
                after[seen[i]] = after.get(seen[i], 0) + 1
    bits, seen = 0.0, [0] * language.ORDER + fold(asked)
    for i in range(language.ORDER, len(seen)):
        for k in range(language.ORDER, -1, -1):
            after = counts.get(tuple(seen[i - k : i]), {})
            total = sum(after.values()) + len(after)
            if seen[i] in after:
                bits += math.log2(total / after[seen[i]])
                break
            bits += math.log2(total / len(after)) if after else 0
        else:
            bits += math.log2(trees.size)
    edges = np.array([0, len(asked.encode())])
    data = np.frombuffer(asked.encode(), np.uint8)
    codes = language._with_context(trees.symbols[data], edges, trees.size)
    assert math.isclose(trees.code_lengths(codes)[:, 0].sum(), bits, rel_tol=1e-5)


def test_rare_bytes_tell_languages_apart(spark):
    """The languages differ in one byte, and many other bytes are more frequent."""
    common = "".join(map(chr, range(0x400, 0x440))) * 20
    docs = spark.createDataFrame([(1, common + " éa éa", "aa", ""), (2, common + " ũa ũa", "bb", "")], COLUMNS)
    asked = spark.createDataFrame([(1, "éa éa", None, ""), (2, "ũa ũa", None, "")], COLUMNS)
    found = language.identify(asked, language.fit(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "aa", 2: "bb"}


def test_odd_rows(spark):
    rows = [
        (1, "the cat and the dog", "en", "a"), (2, "der Hund und die Katze", "de", None), (3, None, "en", "b"),
        (4, "", None, "c"), (5, "12 !? 5", "en", "d"), (6, "the dog", None, "e"), (6, "the dog", None, "e"),
        (7, "der Hund " * 50_000, None, "f"), (None, "und die", None, None), (8, "жук", None, ""),
    ]
    docs = spark.createDataFrame(rows, COLUMNS)
    trees = language.fit(docs)
    found = {(r.doc_id, r.lang_pred) for r in language.identify(docs, trees).collect()}
    assert {(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (7, "de"), (None, "de")} <= found
    assert (8, "und") not in found
    kept = language.with_known_language(docs, trees)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} >= {1, 2, 6, 7, None} and kept.where("doc_id IN (3, 4, 5)").count() == 0


def test_empty_tables_and_no_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None, None)], COLUMNS)
    assert language.fit(docs) is None
    assert language.identify(docs, None).collect() == [(1, "und", 0.0)]
    assert language.with_known_language(docs, None).collect() == docs.collect()
    trees = language.fit(docs.withColumn("lang", F.lit("en")))
    assert language.identify(docs.limit(0), trees).count() == 0
