import random
import re

import numpy as np

from patrolstat.llm import near_duplicates
from patrolstat.sources.tables import read_table


def brute_force(texts):
    """Size and smallest linked id by comparing all sets that share a shingle."""
    sets, holders = {}, {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        n = min(5, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in sets.items():
        shared: dict = {}
        for s in own:
            for j in holders[s]:
                if j < i:
                    shared[j] = shared.get(j, 0) + 1
        for j, n in shared.items():
            if 100 * n >= 75 * (len(own) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {(i, len(sets[i]), root(i)) for i in texts}


def test_sample_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    found = near_duplicates.documents_near_duplicates(spark, sf001).collect()
    assert len(found) == len(texts) and {tuple(r) for r in found} == brute_force(texts)


def test_edited_copies_and_odd_rows(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10_000)}" for _ in range(150)]
    texts = {0: None, 1: "", 2: " \n", 3: "one two", 4: "ONE two", 5: "one", 6: "long " * 60_000}
    for i in range(10, 150):
        words = list(base)
        for _ in range(rng.randrange(1, 7)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(100)}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, n_shingles int")
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == brute_force(texts)
    assert near_duplicates.near_duplicates(docs.limit(0)).collect() == []


def test_tree_finds_all_pairs_that_bitmaps_allow():
    rng = np.random.default_rng(1)
    sizes = np.sort(rng.integers(20, 60, 200))
    bitmaps = np.zeros((200, near_duplicates.BITMAP_WORDS), np.uint64)
    kinds = rng.integers(0, 2**32, 8).astype(np.uint64)
    bitmaps[:, 0] = kinds[rng.integers(0, 8, 200)] ^ (np.uint64(1) << rng.integers(0, 32, 200).astype(np.uint64))
    component = rng.integers(0, 50, 200)
    tree = near_duplicates._Tree(sizes, bitmaps, component)
    found = {(int(i), int(j)) for x, y in tree.pairs() for i, j in zip(x, y)}
    filled = lambda v: int(v).bit_count()
    expected = set()
    for i in range(200):
        for j in range(i + 1, 200):
            a, b = int(bitmaps[i, 0]), int(bitmaps[j, 0])
            most = min(sizes[i] - filled(a & ~b), sizes[j] - filled(b & ~a))
            if component[i] != component[j] and 175 * most >= 75 * (sizes[i] + sizes[j]):
                expected.add((i, j))
    assert found == expected and expected
