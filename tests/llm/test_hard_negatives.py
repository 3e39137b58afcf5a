"""Hard negatives against brute force, on vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tendero.llm import hard_negatives as module
from tendero.llm.hard_negatives import curve_position, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, place string, id int"


def _expected(rows, every):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows]
    score = {(a[0], b[0]): sum(x * y for x, y in zip(a[1], b[1])) for a in rows if a[0] % every == 0 for b in rows}
    out = []
    for a, _, label in rows:
        if a % every == 0:
            near = sorted((-score[a, i], i) for i, _, other in rows if other == label and i != a)[:5]
            far = sorted((-score[a, i], i) for i, _, other in rows if other != label)
            for p, i in near:
                within = [(-s, j) for s, j in far if 80 * -p <= 100 * -s <= 100 * -p][:5]
                out += [(a, i, r, j, -p, s) for r, (s, j) in enumerate(within, 1)]
    return sorted(out)


@pytest.mark.parametrize("bits, dimensions", [(1, 3), (3, 2), (2, 3), (2, 4)])
def test_curve_visits_neighbouring_cells(bits, dimensions):
    cells = np.indices((1 << bits,) * dimensions).reshape(dimensions, -1)
    order = np.lexsort(curve_position(cells, bits).T[::-1])
    steps = np.abs(np.diff(cells[:, order].astype(int), axis=1)).sum(0)
    assert (steps == 1).all()


@pytest.mark.parametrize("width, size", [(16, 1.0), (2, 1.0), (6, 500.0)])
def test_all_columns(spark, monkeypatch, width, size):
    monkeypatch.setattr(module, "BLOCK", 150)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(7, width))
    vectors = size * (centres[rng.integers(7, size=1500)] + rng.normal(scale=0.4, size=(1500, width)))
    vectors[200:700] = vectors[200]  # a third of the rows are one vector
    rows = [(i, v.tolist(), int(rng.integers(4)), "x", 0) for i, v in enumerate(vectors)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 20)


def test_far_blocks_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 50)
    rng = np.random.default_rng(1)
    group = np.sort(rng.integers(8, size=4000))
    vectors = np.floor(rng.normal(scale=100, size=(8, 16))[group] + rng.normal(scale=5, size=(4000, 16))).astype(int)
    rows = [(i, i % 2, int(g), i, v) for i, (g, v) in enumerate(zip(group, vectors.tolist()))]
    blocks = module.Blocks(module.store(spark.createDataFrame(rows, "id long, label long, place int, lot int, vector array<int>"), 16))
    read, wanted = [], blocks.wanted
    blocks.wanted = lambda choose: (read.append(b) or b for b in wanted(choose))
    found = module.mine(np.array([0]), np.array([0]), vectors[:1], blocks, 5, 5, (80, 100))
    assert len(found) == 25
    assert 0 < len(read) < blocks.reach.count_rows() / 2


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [1.0, 0.5], 2), (2, [1.0, 0.5], 2), (3, None, 1), (4, [None, 1.0], 1),
            (5, [float("nan"), 1.0], 1), (6, [float("inf"), 1.0], 2), (None, [1.0, 0.5], 2), (7, [1.0, 0.5], None), (8, [1.0], 2),
            (9, [], 2), (10, [1e30, 1.0], 2), (20, [-1.0, 0.0], 3)]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    score = 256 * 256 + 128 * 128
    found = hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, score, score)]
    assert hard_negatives(table.limit(0), F.lit(True)).collect() == []
    assert hard_negatives(table, F.lit(False)).collect() == []
