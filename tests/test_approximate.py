"""Approximate queries against brute-force exact answers."""

from __future__ import annotations

from fxspark.plans import etl, statistics


def test_return_quartiles_within_rank_error(spark, sf001):
    frame = statistics.analysis_frame(spark, sf001).toPandas()
    got = statistics.approx_return_quantiles(spark, sf001).toPandas().set_index("target_currency")
    groups = frame.dropna(subset=["target_currency", "daily_return"]).groupby("target_currency")
    assert set(got.index) == set(groups.groups)
    for code, g in groups:
        values = sorted(g["daily_return"])
        n = len(values)
        row = got.loc[code]
        assert row["n"] == n
        assert row["min_return"] == values[0] and row["max_return"] == values[-1]
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


def test_distinct_quotes_within_five_percent(spark, sf001):
    typed = etl.typed_rates(spark, sf001)
    exact = (typed.groupBy("trade_date", "base_currency", "target_currency", "exchange_rate").count()
             .selectExpr("year(trade_date) AS year", "month(trade_date) AS month")
             .groupBy("year", "month").count().toPandas().set_index(["year", "month"])["count"])
    rows = (typed.selectExpr("year(trade_date) AS year", "month(trade_date) AS month")
            .groupBy("year", "month").count().toPandas().set_index(["year", "month"])["count"])
    got = etl.approx_distinct_quotes(spark, sf001).toPandas().set_index(["year", "month"])
    assert len(got) == len(exact)
    for key, row in got.iterrows():
        assert row["rows"] == rows[key]
        assert abs(row["distinct_quotes"] - exact[key]) <= 0.05 * exact[key]
