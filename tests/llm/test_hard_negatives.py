"""Hard negatives against every pair of made-up vectors, and the order of the Hilbert curve."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderlens.llm import hard_negatives as mining


def all_pairs(rows, every, positives=5, negatives=10, lowest=30, highest=90):
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 2))
    vectors = [np.floor(256 * np.array(r[1], float)).astype(int) for r in rows]
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = {j: int(vectors[a] @ vectors[j]) for j in range(len(rows)) if j != a and len(vectors[j]) == len(vectors[a])}
        order = sorted(scores, key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[a]][:positives]:
            inside = [j for j in order if labels[j] != labels[a] and lowest * scores[p] <= 100 * scores[j] <= highest * scores[p]]
            out |= {(ids[a], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(inside[:negatives], 1)}
    return out


def test_curve_visits_neighbours():
    grid = np.array([(i, j, k) for i in range(4) for j in range(4) for k in range(4)])
    keys = mining.hilbert_keys(grid, 2)
    path = grid[sorted(range(len(grid)), key=keys.__getitem__)]
    assert len(set(keys)) == len(grid) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_ROWS", 16)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(size=8) / 2).round(1).tolist(), int(draw.integers(0, 3))) for i in range(400)]
    rows += [(500 + i, rows[i][1], rows[i][2]) for i in range(40)]  # equal vectors: ties
    rows += [(600 + i, [float(i), 1.0], i % 2) for i in range(12)]  # vectors of another length
    odd = [(700, None, 1), (710, [1.0, None], 1), (720, [float("nan")] * 8, 1), (730, [float("inf")] * 8, 1), (740, [], 1), (750, [1.0] * 8, None)]
    repeated = [rows[10], rows[10]]
    table = spark.createDataFrame([(*r, 0) for r in [*rows, *odd, *repeated, (None, [1.0] * 8, 1)]], "vec_id long, embedding array<double>, label int, block int")
    found = mining.hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == all_pairs(rows, 10)


def test_bounds_leave_out_far_blocks(spark):
    """A block whose rows all lie opposite to the anchors is not read."""
    near, far = np.ones((2, 4)), -np.ones((3, 4))
    pack = mining._as_batch([(1, 0, 4, *(x.tobytes() for x in (np.arange(2), near, np.ones(2), np.full(2, np.inf))))], mining.PACKS)
    pack = next(iter(pack)).to_pylist()[0]
    rows = [pack | {"block": b, "low": v.min(axis=0).tobytes(), "high": v.max(axis=0).tobytes()} for b, v in ((1, near), (2, far))]
    chosen = next(mining._choose(iter(pa.Table.from_pylist(rows).to_batches())))
    assert chosen["block"].to_pylist() == [1]


def test_no_rows_and_no_anchors(spark):
    rows = spark.createDataFrame([(1, [1.0], 1), (3, [1.0], 2)], "vec_id long, embedding array<double>, label int")
    assert mining.hard_negatives(rows, F.col("vec_id") % 10 == 0).count() == 0
    assert mining.hard_negatives(rows.limit(0), F.lit(True)).count() == 0
