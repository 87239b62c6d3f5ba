import os
import sys
from collections import Counter

import pytest
from tokenizers import Tokenizer

from patrolstat.llm import token_counts
from patrolstat.sources.tables import read_table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
# Texts made up for the test.
TEXTS = [
    None, "", " ", "\n\n  x \t\n y", "I'll say it's  'they've", "a<|endoftext|>b <|endoftext|>", "Größe 12345 ½ 漢字かな交じり文",
    "same words same words", "same words same words", "͸new\U0001dfaa signs ꟎", "é" * 5000, "\x1c\x85　 wide space", "🙂🙂 ok", "<|endoftext|>",
]


def counted(rows):
    return Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in rows)


def expected(rows):
    tokenizer = Tokenizer.from_file(FILE)
    return Counter((r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in rows)


def test_documents_count_as_the_tokenizer_does(spark, small):
    rows = token_counts.documents_tokens(spark, small).collect()
    assert counted(rows) == expected(read_table(spark, small, "documents").collect())
    assert all(r.over_limit == (r.n_tokens > 1024) for r in rows) and any(r.over_limit for r in rows)


@pytest.mark.parametrize("frequent", [0, 200_000])
def test_odd_texts_and_repeated_rows(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    rows = [(None if k % 5 == 0 else k // 2, text, "x") for k, text in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    assert counted(token_counts.count_tokens(docs, FILE).collect()) == expected(docs.collect())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert token_counts.count_tokens(docs, FILE).collect() == []


def test_long_texts_are_cut_between_pre_tokens(monkeypatch):
    with open(FILE, encoding="utf-8") as file:
        pieces = token_counts.PreTokens(file.read())
    text = "it's  a\n b <|endoftext|> word, 12 'tis  \n" * 50
    whole = pieces.frequencies(text)
    monkeypatch.setattr(token_counts, "SLICE", 7)
    assert pieces.frequencies(text) == whole


def test_characters_are_split_as_the_tokenizer_does():
    with open(FILE, encoding="utf-8") as file:
        pieces = token_counts.PreTokens(file.read())
    points = [chr(c) for c in range(0, sys.maxunicode + 1, 7) if not 0xD800 <= c < 0xE000]
    for k in range(0, len(points), 4096):
        text = "".join(f"a{c}1{c}!{c} " for c in points[k : k + 4096] if not token_counts._has_unassigned(c))
        assert token_counts.PRE_TOKEN.findall(text) == [text[a:b] for _, (a, b) in pieces.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
