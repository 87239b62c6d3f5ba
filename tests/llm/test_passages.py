import hashlib
import random
import re

from patrolstat.llm import passages
from patrolstat.sources.tables import read_table


def brute_force(texts):
    seen, result = set(), {}
    for i in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        covered = set()
        for k in range(len(words) - 19):
            run = tuple(words[k : k + 20])
            if run in seen:
                covered.update(range(k, k + 20))
            seen.add(run)
        kept = " ".join(w for k, w in enumerate(words) if k not in covered)
        result[i] = (len(words), len(covered), kept)
    return result


def test_sample_documents(spark, sf001):
    expected = brute_force({r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()})
    found = {r.doc_id: tuple(r)[1:] for r in passages.documents_without_repeated_passages(spark, sf001).collect()}
    assert found == {i: (n, m, hashlib.sha256(t.encode()).hexdigest()) for i, (n, m, t) in expected.items()}


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    texts = {
        1: passage, 2: f"a\n{passage}\tb", 3: None, 4: "", 5: "x " * 5000, 6: "x " * 40, 7: passage.upper(), 8: f"{passage} {passage}",
        9: " ".join(passage.split()[:19]), 10: "é " * 20, 11: "é " * 20, 12: f"{passage} new {passage} end",
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int")
    rows = passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text or "") for r in rows} == brute_force(texts)
    assert [r.text for r in rows if r.doc_id == 3] == [None]
    assert passages.remove_repeated_passages(docs.limit(0)).collect() == []


def test_overlapping_copies_with_different_surroundings(spark):
    """Copies that begin and end at different words, with single words changed, among few distinct words."""
    draw = random.Random(5)
    source = [f"w{draw.randrange(40)}" for _ in range(300)]
    texts = {}
    for i in range(150):
        words = []
        for _ in range(draw.randrange(4)):
            start = draw.randrange(280)
            words += source[start : start + draw.randrange(15, 60)] + [f"own{draw.randrange(3)}"] * draw.randrange(30)
        if words and i % 3 == 0:
            words[draw.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.remove_repeated_passages(docs).collect()}
    assert found == brute_force(texts)
