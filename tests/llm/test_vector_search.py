"""Exact search against brute force, with ties, odd vectors and repeated rows."""

import numpy as np

from liftlens.llm.vector_search import search


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(0, 0.3, 8).round(1).tolist()) for i in range(300)]
    odd = [(300, None), (301, [float("nan")] * 8), (302, [None] + [0.1] * 7), (303, [0.5, 0.5]), (304, [])]
    # columns whose names the search uses itself, and repeated rows, one of them a query
    again = [*vectors[:3], vectors[50]]
    table = spark.createDataFrame(vectors + odd + again, "vec_id long, embedding array<double>").selectExpr("*", "1 as block", "2 as score", "3 as dims")
    rows = search(table, table.where("vec_id in (50, 100, 303)")).collect()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in rows}
    assert len(found) == len(rows)
    stored = [(i, np.floor(256 * np.array(v))) for i, v in vectors + again]
    for query in (50, 100):
        scores = sorted((-int(stored[query][1] @ v), i) for i, v in stored if i != query)
        for rank, (score, vec_id) in enumerate(scores[:5], 1):
            assert found.pop((query, rank)) == (vec_id, -score)
    assert not found
    assert search(table.limit(0), table).count() == 0
