"""Top matches against a full comparison, with ties, repeats and unusable vectors."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from mailmetrics.llm import knn

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_matches_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(knn, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(knn, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(knn, "NEAR_CELLS", 2)
    rng = random.Random(2)
    centers = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centers)], "s") for i in range(700)]
    rows += [(i, [0.5] * 6, None) for i in range(1000, 1300)]
    odd = [(2000, None, ""), (2020, [1.0, None, 0.0, 0.0, 0.0, 0.0], ""), (2040, [math.nan] * 6, ""), (2060, [math.inf] * 6, ""), (2080, [1.0], ""), rows[0]]
    frame = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    whole = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in frame.where("vec_id < 2000").collect()}
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:20], 1)]
    got = knn.top_matches(frame, F.col("vec_id") % 20 == 0)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.5, 0.0], ""), (2, [0.5, 9.0], "")], SCHEMA)
    assert sorted(tuple(r) for r in knn.top_matches(frame, F.col("vec_id") == 0).collect()) == [(0, 1, 1, 2048), (0, 2, 2, 2048)]
    assert knn.top_matches(frame.limit(0), F.lit(True)).count() == 0
    assert knn.top_matches(frame, F.lit(False)).count() == 0


def _cells(x: np.ndarray, pivots: np.ndarray) -> tuple[knn.Cells, np.ndarray]:
    batch = knn.pa.record_batch([knn.pa.array(range(len(x))), knn.pa.array([True] * len(x)), knn.pa.array([v.tobytes() for v in x])],
                                ["id", "query", "vector"])
    found = next(knn._assign(pivots)(iter([batch]))).to_pandas()
    by = found.groupby("cell")
    cells = knn.Cells(pivots, *np.zeros((5, len(pivots))))
    for target, value in zip(cells[1:], (by.size(), by.away.max(), by.angle.max(), by.length.min(), by.length.max())):
        target[value.index] = value
    return cells, found.cell.to_numpy()


def test_bounds_hold_and_skip_most_cells_of_clustered_vectors():
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(40, 32))
    clustered = np.floor(64 * (centers[rng.integers(0, 40, 4000)] + rng.normal(scale=0.1, size=(4000, 32))))
    odd = np.floor(rng.normal(size=(500, 32)) * rng.choice([0, 1, 90], (500, 1)))
    for x, pivots in ((clustered, knn.spread_pivots(clustered[:2000])), (odd, np.vstack([odd[:20], np.zeros((1, 32))]))):
        cells, cell = _cells(x, pivots)
        scores = x[:300] @ x.T
        highest = np.full((300, len(pivots)), -np.inf)
        for c in np.unique(cell):
            highest[:, c] = scores[:, cell == c].max(axis=1)
        bounds = knn.highest_scores(x[:300], cells)
        assert (bounds >= highest).all()
        if x is clustered:
            near = knn.nearest_cells(x[:300], cells)
            first = np.where(near[:, cell], scores, -np.inf)
            least = np.sort(first, axis=1)[:, -20]
            again = ~near & (cells.blocks > 0) & (bounds >= least[:, None])
            assert again.sum() < 0.05 * again.size
