import math
import random

from dockledger.llm.vector_search import nearest_vectors


def test_results_match_comparing_all_pairs(spark):
    pick = random.Random(6)
    rows = [(i, [pick.uniform(-0.5, 0.5) for _ in range(8)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 330)]  # ties
    rows += [(400, None), (401, [None] * 8), (402, [math.nan] * 8), (403, [math.inf] * 8), (None, [0.1] * 8), (450, [0.5] * 3), (451, [0.25] * 3), (500, []), (3, rows[3][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    kept = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in vectors.collect()
            if r.vec_id is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}
    expected = []
    for q in kept:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items() if i != q and len(v) == len(kept[q]))
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    for blocks in ({}, {"block_rows": 40, "block_queries": 2}):
        assert sorted(map(tuple, nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), **blocks).collect())) == sorted(expected)
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0
