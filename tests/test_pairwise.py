"""The blocked pair sums equal a brute-force row-pair self-join, for any tiling."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fxspark.operators.correlation import cell_moments
from fxspark.operators.pairwise import SUMS, _matrix_block, full_matrix_moments, pair_sums
from fxspark.plans import common

from duckdb_compare import compare, spark_rows


def brute_force(rates):
    """Sums over every pair of rows on the same date, straight from the definition."""
    rows = rates.where(F.col("target_currency").isNotNull()).select(
        "trade_date", "target_currency", "daily_return")
    a, b = rows.alias("a"), rows.alias("b")
    both = F.col("a.daily_return").isNotNull() & F.col("b.daily_return").isNotNull()
    x, y = F.col("a.daily_return"), F.col("b.daily_return")

    def s(e):
        return F.coalesce(F.sum(F.when(both, e)), F.lit(0.0))

    return (a.join(b, (F.col("a.trade_date") == F.col("b.trade_date"))
                   & (F.col("a.target_currency") < F.col("b.target_currency")))
            .groupBy(F.col("a.target_currency").alias("currency1"),
                     F.col("b.target_currency").alias("currency2"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(both).cast("double").alias("n"),
                 s(x).alias("sx"), s(y).alias("sy"), s(x * x).alias("sxx"), s(y * y).alias("syy"),
                 s(x * y).alias("sxy")))


@pytest.mark.parametrize("tiles,block_days", [(1, 32), (3, 7), (5, 3)])
def test_blocked_sums_match_row_pairs(spark, odd, tiles, block_days):
    rates = common.rates(spark, odd).where(F.col("trade_date") < F.lit("2023-04-01").cast("date"))
    got = pair_sums(cell_moments(rates.where(F.col("target_currency").isNotNull())),
                    tiles=tiles, block_days=block_days)
    want = brute_force(rates)
    cols = ["currency1", "currency2", *SUMS]
    assert not compare(spark_rows(got.select(*cols)), spark_rows(want.select(*cols)),
                       rel=1e-9, abs_=1e-7)


@pytest.mark.parametrize("tiles", [1, 4])
def test_whole_matrix_from_any_tiling(spark, tiles):
    # Made-up returns with gaps, a constant currency and one that is constant only where it has values.
    random = np.random.default_rng(3)
    grid = np.where(random.random((12, 7)) < 0.7, random.integers(-3, 4, (12, 7)), 0).astype(float)
    grid[:, 5], grid[:, 6] = 2.0, [1.0] * 4 + [0.0] * 8
    codes = [f"C{i}" for i in range(7)]
    cells = [(dt.date(2024, 1, d + 1), codes[c], float(grid[d, c]), 12) for d in range(12) for c in range(7) if grid[d, c]]
    moments = full_matrix_moments(spark.createDataFrame(cells, "trade_date date, target_currency string, daily_return double, D long"),
                                  tiles=tiles).collect()
    assert len(moments) == 49
    for m in moments:
        a, b = grid[:, codes.index(m.currency1)], grid[:, codes.index(m.currency2)]
        assert (m.S1, m.Q1, m.S2, m.Q2, m.P) == (a.sum(), (a * a).sum(), b.sum(), (b * b).sum(), (a * b).sum())
        assert (m.const1, m.const2) == (len(set(a)) == 1, len(set(b)) == 1)


def day_batches(days, codes=20, size=150):
    """Cells of one tile as Spark hands them over: by day, in batches that part some days. Every value is made up."""
    for start in range(0, days * codes * 2, size):
        row = np.arange(start, min(start + size, days * codes * 2))
        day, code = row // (codes * 2), row % codes
        yield pd.DataFrame({"day": day, "code": [f"C{c}" for c in code], "x": (day * (code + 1) % 7 - 3).astype(float), "D": days,
                            "_side": row // codes % 2, "_same": True})


def test_matrix_block_in_batches_equals_one_batch():
    parts, whole = (pd.concat(_matrix_block(iter(batches))) for batches in (day_batches(40), [pd.concat(day_batches(40))]))
    pd.testing.assert_frame_equal(parts, whole)
    assert len(parts) == 400
    with pytest.raises(ValueError, match="date order"):
        list(_matrix_block(iter([*day_batches(10)][::-1])))


def test_matrix_memory_stays_level_over_longer_calendars():
    def peak(days):
        tracemalloc.start()
        try:
            assert sum(map(len, _matrix_block(day_batches(days, size=1000)))) == 400
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    peak(400)
    assert peak(4000) < 1.5 * peak(400)


def test_matrix_of_small_batches(spark):
    # Batches of three rows part the cells of every date; C2 first appears when the others already have values.
    cells = [(dt.date(2024, 1, d), f"C{c}", float(d * (c + 1) % 5 - 1), 9) for d in range(1, 10) for c in range(3) if c < 2 or d > 4]
    frame = spark.createDataFrame(cells, "trade_date date, target_currency string, daily_return double, D long")
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "3")
    try:
        found = {(m.currency1, m.currency2): (m.S1, m.Q2, m.P) for m in full_matrix_moments(frame, tiles=2).collect()}
    finally:
        spark.conf.set(name, before)
    x = {c: np.array([next((v for day, code, v, _ in cells if (day.day, code) == (d, c)), 0.0) for d in range(1, 10)]) for c in ("C0", "C1", "C2")}
    assert found == {(a, b): (x[a].sum(), (x[b] ** 2).sum(), x[a] @ x[b]) for a in x for b in x}
