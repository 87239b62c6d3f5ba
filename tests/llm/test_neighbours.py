import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from patrolstat.llm import neighbours
from patrolstat.sources.tables import read_table


def exact(rows, k=5):
    """(query, neighbour) of every query by comparing it with all vectors."""
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    ids, matrix = np.array([i for i, _ in good]), np.array([v / np.linalg.norm(v) for _, v in good])
    result = {}
    for q in np.flatnonzero(ids % 50 == 0):
        scores = matrix @ matrix[q]
        order = [j for j in np.lexsort((ids, -scores.round(12))) if j != q][:k]
        result[int(ids[q])] = [(int(ids[j]), scores[j]) for j in order]
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_recall(spark, test_data_root, folder):
    path = os.path.join(test_data_root, folder)
    truth = exact([tuple(r) for r in read_table(spark, path, "embeddings").select("vec_id", "embedding").distinct().collect()])
    rows = neighbours.embeddings_neighbours(spark, path).orderBy("query_id", "rank").collect()
    found: dict = {}
    for r in rows:
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id])
    assert found.keys() == truth.keys()
    hits = sum(len({i for i, _ in truth[q]} & set(found[q])) for q in truth)
    assert hits >= 0.93 * sum(map(len, truth.values()))


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0, 0.0]), (1, None), (2, [0.0] * 3), (3, [nan, 1.0, 0.0]), (4, [inf, 1.0, 0.0]), (5, [None, 1.0, 0.0]), (None, [1.0, 0.0, 0.0])]
    rows += [(i, [2.0, 0.0, 0.0]) for i in range(1000, 10, -1)]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, i + 1, 11 + i, 1.0) for i in range(5)]
    assert neighbours.nearest_neighbours(vectors.limit(0), F.col("vec_id") == 0).collect() == []
    assert neighbours.nearest_neighbours(vectors.where("vec_id = 0"), F.col("vec_id") == 0).collect() == []


@pytest.mark.parametrize("count", [2, 4, 7, 30])
def test_few_long_vectors_are_all_compared(spark, count):
    rows = [(50 * i, v) for i, v in enumerate(np.random.default_rng(count).normal(size=(count, 64)).tolist())]
    rows[1] = (50, [-x for x in rows[0][1]])
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict = {}
    for r in neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {q: [i for i, _ in near] for q, near in exact(rows).items()}


def test_more_neighbours_than_usual(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(120, 64)).tolist()))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(vectors, F.col("vec_id") == 0, k=100).count() == 100
