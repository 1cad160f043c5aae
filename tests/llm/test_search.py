"""Vector searches against brute force, with ties, repeated ids and unusable vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fxspark.llm.nearest import nearest_neighbours
from fxspark.llm.top_products import highest_products

SCHEMA = "vec_id long, embedding array<double>, score string"


def test_both_searches_find_what_brute_force_finds(spark):
    vectors = np.random.default_rng(5).integers(-3, 4, (300, 6)).astype(float)
    vectors[7] = 0
    unusable = [(900, None, ""), (901, [1.0, None] + [0.0] * 4, ""), (902, [float("nan")] * 6, ""), (None, [1.0] * 6, "")]
    rows = [(i, v.tolist(), "") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:20] + unusable, SCHEMA)
    query = F.col("vec_id") % 50 == 0
    near = {(r.query_id, r["rank"]): r.vec_id for r in nearest_neighbours(table, query, 4).collect()}
    high = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in highest_products(table, query, 4).collect()}
    ids = np.arange(300)
    for q in range(0, 300, 50):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[[q, 7]] = np.inf
        assert [near[q, r] for r in range(1, 5)] == np.lexsort((ids, distance))[:4].tolist()
        product = vectors @ vectors[q]
        best = [i for i in np.lexsort((ids, -product)) if i != q][:4]
        assert [high[q, r] for r in range(1, 5)] == [(i, product[i]) for i in best]
    assert nearest_neighbours(table.limit(0), query).count() == 0
