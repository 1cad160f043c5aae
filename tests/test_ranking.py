"""Distributed global numbering and equal tiles, against plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fxspark.operators.ranking import global_row_number, tile_of


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_global_row_number_is_dense_and_ordered(spark, partitions):
    values = [(f"c{i:03d}", float((i * 37) % 11)) for i in range(50)]
    df = spark.createDataFrame(values, "code string, v double")
    order = [F.col("v").desc(), F.col("code").asc()]
    got = sorted((r.position, r.code) for r in global_row_number(df, order, partitions=partitions).collect())
    want = sorted(values, key=lambda x: (-x[1], x[0]))
    assert got == [(i + 1, code) for i, (code, _) in enumerate(want)]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 10, 11, 12])
def test_tiles_differ_by_at_most_one_larger_first(spark, n):
    df = spark.range(1, n + 1).withColumn("t", tile_of(F.col("id"), F.lit(n), 3))
    tiles = [r.t for r in df.orderBy("id").collect()]
    sizes = [tiles.count(k) for k in sorted(set(tiles))]
    assert tiles == sorted(tiles) and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    assert len(set(tiles)) == min(n, 3)
