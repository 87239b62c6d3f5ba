import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from patrolstat.llm import vector_codes
from patrolstat.sources.tables import read_table


def plain(rows, parts=16, entries=64, rounds=2):
    """(vec_id, label, code, error) and codebooks, comparing every part with every entry."""
    rows = [r for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    size = len(rows[0].embedding) // parts
    cut = [[tuple(math.floor(256 * x) for x in r.embedding[p * size : (p + 1) * size]) for p in range(parts)] for r in rows]
    order = sorted(range(len(rows)), key=lambda i: (rows[i].vec_id is None, rows[i].vec_id or 0, cut[i]))
    books = [[cut[i][p] for i in order[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for turn in range(rounds + 1):
        near = [[min((distance(v[p], e), j) for j, e in enumerate(books[p])) for p in range(parts)] for v in cut]
        for p in range(parts if turn < rounds else 0):
            for j in range(len(books[p])):
                own = [v[p] for v, n in zip(cut, near, strict=True) if n[p][1] == j]
                if own:
                    books[p][j] = tuple(sum(c) // len(own) for c in zip(*own, strict=True))
    return [(r.vec_id, r.label, "".join(f"{j:02x}" for _, j in n), sum(d for d, _ in n)) for r, n in zip(rows, near, strict=True)], books


def check(found, rows):
    codes, books = plain(rows)
    total = Counter()
    for _, label, _, error in codes:
        total[label] += error
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    assert Counter(map(tuple, found.collect())) == Counter((i, code, error, total[label], digest) for i, label, code, error in codes)


def test_embeddings_match_the_plain_method(spark, small, odd):
    for folder in (small, odd):
        check(vector_codes.embeddings_codes(spark, folder), read_table(spark, folder, "embeddings").collect())


def test_few_vectors_ties_and_unusable_rows(spark, tmp_path):
    rng = random.Random(5)
    whole = [[rng.randint(-3, 3) / 256 for _ in range(32)] for _ in range(150)]
    vectors = [*whole, *whole[:20], None, [], [None] * 32, [float("nan")] * 32, [float("inf"), *[0.0] * 31]]
    rows = [(None if k % 40 == 3 else k // 2, v, None if k % 3 else k % 2, "x") for k, v in enumerate(vectors)]
    for n, some in enumerate((rows, rows[:3], rows[:1])):
        frame = spark.createDataFrame(some, "vec_id long, embedding array<double>, label int, code string")
        frame.write.parquet(f"{tmp_path}/{n}/embeddings.parquet")
        check(vector_codes.embeddings_codes(spark, f"{tmp_path}/{n}"), frame.collect())


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.embeddings_codes(spark, str(tmp_path)).collect() == []


def test_vectors_that_cannot_be_cut(spark):
    for lengths in ([16, 32], [17]):
        frame = spark.createDataFrame([(n, [0.5] * n) for n in lengths], "vec_id long, embedding array<float>")
        with pytest.raises(ValueError, match="equal parts"):
            vector_codes.compress(frame)


def test_bounds_follow_moving_entries():
    rng = np.random.default_rng(1)
    points, entries = rng.integers(-60, 60, (3000, 4)), rng.integers(-60, 60, (64, 4))
    bounds = vector_codes.Bounds.searched(points, entries, 8)
    for step in (0, 1, 2, 5, 40):
        new = entries + rng.integers(-step, step + 1, entries.shape)
        doubtful = bounds.follow(points, new, np.sqrt(((new - entries) ** 2).sum(axis=1)))
        entries = new
        assert (bounds.own == ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)).all()
        assert step != 1 or (doubtful == 0).mean() > 0.3


def test_every_part_has_its_nearest_entry(spark):
    vectors = np.random.default_rng(1).normal(0, 0.05, (6000, 64))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    coded, codebooks = vector_codes.compress(frame)
    rows = coded.orderBy("own.vec_id").collect()
    points = np.floor(vectors * 256).astype(np.int64).reshape(6000, 16, 4)
    distances = ((points[:, :, None] - codebooks) ** 2).sum(axis=3)
    assert (np.array([list(r["code"]) for r in rows]) == distances.argmin(axis=2)).all()
    assert [r["error"] for r in rows] == distances.min(axis=2).sum(axis=1).tolist()
