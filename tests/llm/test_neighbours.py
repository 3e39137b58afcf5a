"""Nearest neighbours against brute force, on vectors made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from tendero.llm import neighbours
from tendero.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, cell string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)], SCHEMA)


def _exact(vectors, q, k):
    v = np.asarray(vectors, np.float32).astype(float)
    score = (v * v[q]).sum(1)
    return [int(i) for i in np.lexsort((np.arange(len(v)), -score)) if i != q][:k]


def test_recall_and_order(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 500)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1000:1900] = vectors[1000]  # one very common vector
    rows = nearest_neighbours(_table(spark, vectors), F.col("vec_id") % 100 == 0, k=10, centroids=8).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 4000, 100))
    hits = sum(len(set(found[q]) & set(_exact(vectors, q, 10))) for q in found)
    assert hits / (10 * len(found)) >= 0.9
    assert found[1000] == list(range(1001, 1011))  # ties go to the smaller id


def test_recall_beside_many_copies(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[2000:4000] = vectors[2000] / 2  # a third of the rows, near the queries but nobody's nearest
    near = np.argsort(-vectors @ vectors[2000], kind="stable")
    queries = [int(i) for i in near if not 2000 <= i < 4000][:300:3]
    rows = nearest_neighbours(_table(spark, vectors), F.col("vec_id").isin(queries), k=10, centroids=16).collect()
    hits = sum(len({r.vec_id for r in rows if r.query_id == q} & set(_exact(vectors, q, 10))) for q in queries)
    assert hits / (10 * len(queries)) >= 0.9


def test_small_and_odd_tables(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 1.0]), (2, [3.0, 0.0]), (1, [1.0, 1.0]), (3, [0.0, 0.0]), (4, None), (5, [None, 1.0]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (None, [1.0, 1.0]), (8, [1.0]), (9, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    out = nearest_neighbours(table, F.col("vec_id").isin(0, 3, 4), k=20).orderBy("rank").collect()
    assert [tuple(r) for r in out] == [(0, 1, 1, 3.0), (0, 2, 2, 3.0)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
