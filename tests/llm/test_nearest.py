"""Nearest vectors against exact distances to all."""

import numpy as np

from claimsmith.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_same_as_all_distances(spark):
    draw = np.random.RandomState(3)
    vectors = draw.normal(size=(600, 20)).astype(np.float32)
    vectors[100:140] = vectors[7]
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    odd = [(1000, None, 0), (1001, [0.0] * 20, 0), (1002, [float("nan")] * 20, 0), (1003, [None] * 20, 0), (None, rows[0][1], 0), (1004, [float("inf")] * 20, 0), (1005, [], 0)]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    found = {}
    for r in nearest(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 600, 50))
    exact = vectors.astype(float)
    for q, best in found.items():
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        expected = [i for i in np.lexsort((np.arange(600), distance)) if i != q][:10]
        assert [i for i, _ in best] == expected
        assert np.allclose([d for _, d in best], distance[expected])


def test_few_vectors(spark):
    two = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0, 1.0], 0)], SCHEMA)
    assert [tuple(r) for r in nearest(two, two).orderBy("query_id").collect()] == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
    assert nearest(two.limit(0), two.limit(0)).count() == 0
