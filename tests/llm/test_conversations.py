import hashlib
import random
from collections import Counter

from patrolstat.llm import conversations
from patrolstat.sources.tables import read_table


def plain(rows, ids=()):
    """The nodes, from a dictionary of all beginnings. Each number of turn occurs once in a conversation."""
    turns = {c: [] for c in ids}
    for r in sorted((r for r in rows if r.conv_id is not None), key=lambda r: (r.turn is not None, r.turn or 0)):
        turns.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    members = {}
    for c, own in turns.items():
        for d in range(len(own) + 1):
            members.setdefault(tuple(own[:d]), []).append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    found = Counter()
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(turns[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found[min(own), len(node), parent, len(own), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return found


def test_given_conversations(spark, small):
    turns = read_table(spark, small, "conversations")
    assert Counter(map(tuple, conversations.prefix_trie(turns).collect())) == plain(turns.collect())


def test_shared_beginnings_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 3)
    monkeypatch.setattr(conversations, "ID_RANGE", 4)
    rng = random.Random(3)
    rows = []
    for c in range(120):
        # Turns made up for the test: few texts, so that beginnings and whole conversations repeat.
        for t in range(rng.choice([1, 2, 2, 5, 11])):
            rows.append((c if c != 7 else None, None if t == 0 else t * 2 - 9, rng.choice(["user", None]), rng.choice(["", None, "é🙂"] if t < 2 else ["same"]), "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*range(125), None, 3]], "conv_id int")
    found = conversations.prefix_trie(turns, ids)
    assert Counter(map(tuple, found.collect())) == plain(turns.collect(), range(125))


def test_repeated_rows_are_repeated_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", "hi")], "conv_id int, turn int, role string, text string")
    rows = {(r.conv_id, r.depth): r for r in conversations.prefix_trie(turns).collect()}
    assert {k: (r.n_convs, r.n_leaves, r.saved_tokens) for k, r in rows.items()} == {(1, 0): (2, 1, 2), (1, 1): (2, 1, 2), (1, 2): (1, 1, 0)}


def test_no_conversations(spark):
    assert conversations.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
