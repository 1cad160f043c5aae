"""Connected components against a plain search; long chains end in few rounds."""

from __future__ import annotations

import glob
import random

from fxspark.operators.graph import connected_components


def plain_components(edges):
    root = {n: n for edge in edges for n in edge}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in root}


def test_random_graphs_loops_and_hubs(spark):
    random.seed(1)
    edges = [(random.randrange(300), random.randrange(300)) for _ in range(180)]
    edges += [(999, i) for i in range(400, 600)] + [(700, 700), (5, 6), (6, 5)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == plain_components(edges)
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_rounds_grow_with_the_logarithm_of_a_chain(spark):
    count = lambda: len(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/components-*/round-*"))
    chain = spark.range(999).selectExpr("id as src", "id + 1 as dst")
    connected_components(chain.limit(1))
    before = count()
    found = connected_components(chain)
    assert found.count() == 1000 and found.where("component <> 0").count() == 0
    assert count() - before <= 15
