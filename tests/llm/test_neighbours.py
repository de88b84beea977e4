"""Nearest neighbours against brute force: every code in the radius, and recall of the whole search."""

import numpy as np
from pyspark.sql import functions as F

from wardflow.llm import neighbours


def exact(ids, vectors, queries, k):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    out = {}
    for q in queries:
        scores = unit @ unit[list(ids).index(q)]
        order = [i for i in np.lexsort((ids, -scores.round(12))) if ids[i] != q][:k]
        out[q] = [int(ids[i]) for i in order]
    return out


def test_probing_finds_every_code_in_the_radius():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 256, (3000, 4), dtype=np.uint8)
    codes[1000:] = codes[:2000] ^ (1 << rng.integers(0, 8, (2000, 4))).astype(np.uint8) * (rng.random((2000, 4)) < 0.6)
    apart = np.array([[sum(bin(int(x) ^ int(y)).count("1") for x, y in zip(a, b)) for b in codes] for a in codes[:20]])
    for radius in (0, 3, 4, 9, 32):
        assert set(zip(*neighbours.SubstringIndex(codes).within(codes[:20], radius))) == set(zip(*np.nonzero(apart <= radius)))


def test_recall_order_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 32)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 32), (2100, [float("nan")] * 32), (2150, [None] * 32), (2200, [1.0]), (None, rows[3][1]), (2250, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 as score", "2 as query_id").repartition(4)
    got = neighbours.nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect()
    want = exact(np.arange(1500), vectors.astype(np.float64), range(0, 1500, 50), 5)
    found = {q: [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in want}
    assert len(got) == 150 and {r.query_id for r in got} == set(want)
    assert sum(len(set(found[q]) & set(want[q])) for q in want) >= 0.9 * 150
    for r in got:
        a, b = vectors[r.query_id].astype(np.float64), vectors[r.vec_id].astype(np.float64)
        assert abs(r.score - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12


def test_copies_and_few_rows(spark):
    rows = [(i, [1.0, 2.0]) for i in range(12)] + [(50, [-1.0, -2.0]), (50, [-1.0, -2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, i) for i in range(1, 6)] + [(50, i) for i in range(5)]
    assert [r.vec_id for r in neighbours.nearest_neighbours(frame.where("vec_id < 3"), F.col("vec_id") == 0).collect()] == [1, 2]
    assert neighbours.nearest_neighbours(frame.limit(0), F.col("vec_id") == 0).count() == 0
