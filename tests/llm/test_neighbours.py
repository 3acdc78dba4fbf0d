import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from depthfeed.llm import neighbours


@pytest.mark.parametrize("kind, block", [("float", 4096), ("double", 16)])
def test_nearest_match_all_pairs(spark, monkeypatch, kind, block):
    monkeypatch.setattr(neighbours, "CANDIDATES", block)
    monkeypatch.setattr(neighbours, "QUERIES", max(8, block // 8))
    rng = np.random.default_rng(4)
    values = rng.normal(size=(300, 12)) * rng.lognormal(size=(300, 1))
    values[50:90] = values[10]
    values[120:150] = values[20] + 1e-4 * rng.normal(size=(30, 12))
    values = values.astype(np.float32 if kind == "float" else np.float64).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [None] + [1.0] * 11), (1005, [float("nan")] * 12), (1010, [float("inf")] * 12), (1015, []),
           (None, [1.0] * 12), (2000, [1.0, 2.0]), (0, rows[0][1])]
    table = spark.createDataFrame(rows + odd, f"vec_id long, embedding array<{kind}>").withColumn("score", F.lit("other"))
    found = {}
    for r in sorted(neighbours.nearest_neighbours(table, F.col("vec_id") % 5 == 0).collect()):
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 300, 5))
    for q, got in found.items():
        distance = np.sqrt(((values - values[q]) ** 2).sum(axis=1))
        best = sorted((d, i) for i, d in enumerate(distance) if i != q)[:10]
        assert [r for r, _, _ in got] == list(range(1, 11))
        assert [i for _, i, _ in got] == [i for _, i in best]
        assert np.allclose([s for _, _, s in got], [d for d, _ in best], rtol=1e-12)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in sorted(found)] == [(0, 1, 2, 0.0), (0, 2, 1, 1.0)]
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") == 0).collect() == []


@pytest.mark.parametrize("size", [1e155, 1e300, 1e-200, 1.0])
def test_vectors_of_any_size(spark, size):
    rng = np.random.default_rng(4)
    found = rng.normal(size=(40, 3)) * size
    rows = [(i, v.tolist()) for i, v in enumerate(found)] + [(100, [1.0, 2.0, 3.0]), (101, [1.0, 2.0, 3.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    nearest = {}
    for r in neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        nearest.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for query in (0, 20, 100):
        apart = sorted((math.hypot(*(a - b for a, b in zip(dict(rows)[query], v))), i) for i, v in rows if i != query)[:5]
        assert [i for i, _ in nearest[query]] == [i for _, i in apart]
        assert [d for _, d in nearest[query]] == pytest.approx([d for d, _ in apart], rel=1e-12)


def test_queries_are_sent_to_few_lots():
    for blocks in (1, 7, 100, 10_000, 1_000_000):
        lots = neighbours.lots_of(blocks, 8)
        assert lots <= max(32, blocks / neighbours.LOT_BLOCKS + 1) and lots >= min(blocks, 32)
