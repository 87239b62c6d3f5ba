import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from patrolstat.llm import packing
from patrolstat.sources.tables import read_table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_places(rows, capacity):
    """Every sequence is gapless from 0 and within the capacity; returns how many there are."""
    by_sequence: dict = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_documents_of_the_sample(spark, sf001):
    rows = packing.documents_packed(spark, sf001).collect()
    tokenizer = Tokenizer.from_file(FILE)
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    found: dict = {}
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.start == 2048 * r.piece
        found.setdefault(r.doc_id, []).append((r.length, r.ids_crc32))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        parts = [ids[k : k + 2048] for k in range(0, len(ids), 2048)]
        assert found[doc_id] == [(len(p), zlib.crc32(p.tobytes())) for p in parts]
    assert check_places(rows, 2048) <= sum(r.length for r in rows) / 2048 * 1.005 + 1


def best_fit(lengths, capacity):
    """Sequences that best fit uses, piece by piece in the given order."""
    spaces = [0] * (capacity + 1)
    for length in lengths:
        space = next((s for s in range(length, capacity) if spaces[s]), capacity)
        if space < capacity:
            spaces[space] -= 1
        spaces[space - length] += 1
    return sum(spaces)


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_once(seed):
    random = np.random.default_rng(seed)
    lengths = np.unique(random.integers(1, 101, 30))
    counts = random.integers(1, 2000, len(lengths))
    plan = packing.plan_sequences(lengths, counts, 100)
    for length, n in zip(lengths, counts):
        own = plan[plan["length"] == length]
        assert own["first"].tolist() == [0, *np.cumsum(own["copies"] * own["sequences"])[:-1]]
        assert (own["copies"] * own["sequences"]).sum() == n
    used = plan.groupby("sequence")["sequences"].first().sum()
    assert used <= best_fit(np.repeat(lengths, counts)[::-1], 100)


def test_odd_rows_round_trip(spark):
    texts = [None, "", " \n ", "It's <|endoftext|> x", "á ́b É Σας", "word " * 5000, "same", "same", "東京" * 900]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    packed = packing.pack(packing.token_pieces(docs, FILE, 64), 64)
    rows = packed.collect()
    check_places(rows, 64)
    tokenizer = Tokenizer.from_file(FILE)
    expected = sorted(i for t in texts for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])
    assert sorted(i for r in packing.sequences(packed).collect() for i in r.ids) == expected
    assert sorted(i for r in rows for i in r.ids) == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs).collect() == []
