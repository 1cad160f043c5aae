"""Hand-checked cases: expected values follow from the definitions, computed by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fxspark.functions.columns import iso_date, strength_band
from fxspark.operators import correlation, features, forecast, quality, statistics, summaries
from fxspark.schemas import SNAPSHOT_QUOTES

from cases import snapshot_rows, weekdays


def approx(x, rel=1e-6):
    return pytest.approx(x, rel=rel, abs=1e-9)


def test_warmup_windows(spark):
    r = features.processed_rates(snapshot_rows(spark, {"USD": [100.0, 110.0, 99.0, 99.0]}))
    rows = r.orderBy("trade_date").collect()
    assert [x.daily_return for x in rows] == [approx(0), approx(10), approx(-10), approx(0)]
    assert [x.moving_avg_7d for x in rows] == [approx(100), approx(105), approx(103), approx(102)]
    assert [x.moving_avg_30d for x in rows] == [approx(100), approx(105), approx(103), approx(102)]
    assert [x.volatility_30d for x in rows] == [approx(0), approx(7.071068), approx(10),
                                                approx(8.164966)]


def test_performance_of_warmup_series(spark):
    r = features.processed_rates(snapshot_rows(spark, {"USD": [100.0, 110.0, 99.0, 99.0]}))
    perf = statistics.performance_metrics(statistics.analysis_frame(r, keep_order=True)).first()
    assert perf.total_return_percent == approx(-1)
    assert perf.total_days == 4
    assert perf.sharpe_ratio == 0.0


def test_full_frames_and_forecast(spark):
    rates = [float(i) for i in range(1, 32)]
    r = features.processed_rates(snapshot_rows(spark, {"USD": rates}))
    f = statistics.analysis_frame(r, keep_order=True)
    rolled = statistics.rolling_stats(f).orderBy("trade_date").collect()
    assert all(x.rolling_mean_7d is None for x in rolled[:6])
    assert rolled[6].rolling_mean_7d == approx(4)
    assert rolled[6].rolling_std_7d == approx(2.160247)
    assert all(x.rolling_mean_30d is None for x in rolled[:29])
    assert rolled[29].rolling_mean_30d == approx(15.5)
    fc = forecast.rate_forecast(f, run_ts="2026-01-02 15:00:00").first()
    assert fc["7_day_average"] == approx(28)
    assert fc["30_day_average"] == approx(16.5)
    assert fc.predicted_rate == approx(30.1)
    assert fc.forecast_date == "2026-01-03"
    assert fc.forecast_timestamp == "2026-01-02 15:00:00"
    short = statistics.analysis_frame(
        features.processed_rates(snapshot_rows(spark, {"USD": rates[:30]})), keep_order=True)
    assert forecast.rate_forecast(short).count() == 0


def test_gap_handling_shared_dates_versus_zero_filled(spark):
    days = weekdays(dt.date(2023, 1, 2), 4)
    rows = [(d, "A", float(v)) for d, v in zip(days, [1, 2, 3, 4])]
    rows += [(d, "B", float(v)) for d, v in zip(days[:3], [2, 4, 6])]
    frame = spark.createDataFrame(rows, "trade_date date, target_currency string, daily_return double")
    shared = correlation.pair_correlations(frame).first()
    assert shared.correlation == approx(1.0)
    corr = {(x.currency1, x.currency2): x.correlation
            for x in correlation.correlation_matrix(frame).collect()}
    cov = {(x.currency1, x.currency2): x.covariance
           for x in correlation.covariance_matrix(frame).collect()}
    assert corr[("A", "B")] == approx(-0.2)
    assert corr[("B", "A")] == approx(-0.2)
    assert corr[("A", "A")] == approx(1.0)
    assert cov[("A", "B")] == approx(-0.666667)
    pivot = correlation.returns_pivot(frame).where("target_currency = 'B'").orderBy("trade_date")
    assert [x.daily_return for x in pivot.collect()] == [2.0, 4.0, 6.0, 0.0]


def test_forward_fill_stays_within_currency(spark):
    days = weekdays(dt.date(2023, 1, 2), 4)
    rows = [(d, "EUR", "A", 1.0, v) for d, v in zip(days, [None, 2.0, None, 3.0])]
    rows += [(days[0], "EUR", "B", 1.0, None)]
    df = spark.createDataFrame(
        rows, "trade_date date, base_currency string, target_currency string, "
              "exchange_rate double, volatility_30d double")
    out = statistics.forward_fill(df, "volatility_30d")
    a = [x.volatility_30d for x in out.where("target_currency = 'A'").orderBy("trade_date").collect()]
    assert a == [0.0, 2.0, 2.0, 3.0]
    assert out.where("target_currency = 'B'").first().volatility_30d == 0.0


def test_constant_series(spark):
    r = features.processed_rates(snapshot_rows(spark, {"A": [5.0] * 60, "B": [5.0] * 60}))
    pairs = correlation.pair_correlations(r).first()
    assert pairs.correlation is None
    f = statistics.analysis_frame(r, keep_order=True)
    assert {x.sharpe_ratio for x in statistics.risk_return(f).collect()} == {0.0}


def test_zero_rate(spark):
    r = features.processed_rates(snapshot_rows(spark, {"A": [0.0, 1.0]}))
    assert [x.daily_return for x in r.orderBy("trade_date").collect()] == [0.0, None]


def test_overlap_threshold(spark):
    def kept(n):
        a = [100.0 + (i % 7) + i * 0.1 for i in range(n + 1)]
        b = [50.0 + (i % 7) * 0.5 + i * 0.05 for i in range(n + 1)]
        r = features.processed_rates(snapshot_rows(spark, {"A": a, "B": b}))
        return correlation.pair_correlation(r).count()
    assert kept(49) == 0  # 50 shared dates: dropped
    assert kept(50) == 1  # 51 shared dates: kept


def test_band_edges(spark):
    df = spark.createDataFrame([(0.8,), (-0.2,), (-0.8,), (0.81,)], "c double")
    labels = [x[0] for x in df.select(strength_band("c")).collect()]
    assert labels == ["STRONG_POSITIVE", "WEAK_NEGATIVE", "VERY_STRONG_NEGATIVE",
                      "VERY_STRONG_POSITIVE"]


def test_same_group_pairs_count_both_orders(spark):
    days = weekdays(dt.date(2023, 1, 2), 2)
    rows = [(d, c, float(i + j)) for i, d in enumerate(days) for j, c in enumerate(["USD", "EUR", "GBP"])]
    frame = spark.createDataFrame(rows, "trade_date date, target_currency string, daily_return double")
    out = correlation.group_correlation(frame).first()
    assert (out.group1, out.group2, out.overlapping_pairs) == ("MAJOR_DEVELOPED", "MAJOR_DEVELOPED", 12)


def test_replay_and_revision(spark):
    once = snapshot_rows(spark, {"USD": [1.1, 1.2, 1.3]})
    twice = once.unionByName(once.withColumn("snapshot_file", F.lit("year=2023/month=02/g.json")))
    q1 = features.dedupe_rates(quality.typed_rates(quality.corrupt_split(once)[0]))
    q2 = features.dedupe_rates(quality.typed_rates(quality.corrupt_split(twice)[0]))
    assert sorted(q1.collect()) == sorted(q2.collect())
    revised = twice.unionByName(once.limit(1).withColumn("exchange_rate", F.lit(1.15)))
    q3 = features.dedupe_rates(quality.typed_rates(quality.corrupt_split(revised)[0]))
    assert q3.count() == q1.count() + 1


def test_watchlist_keeps_the_same_pairs(spark):
    days = weekdays(dt.date(2023, 1, 2), 60)
    rows = [(d, code, float((i * k) % 11 + i % 3)) for i, d in enumerate(days) for k, code in enumerate("ABCDE", 1)]
    frame = spark.createDataFrame(rows, "trade_date date, target_currency string, daily_return double")

    def pairs(**only):
        return {(x.currency1, x.currency2): (x.correlation, x.overlapping_days, x.correlation_strength)
                for x in correlation.pair_correlation(frame, min_abs=0.0, **only).collect()}

    every = pairs()
    assert len(every) == 10
    assert pairs(watchlist=["D", "B", "B", "absent"]) == {p: v for p, v in every.items() if set(p) & {"B", "D"}}
    assert pairs(watchlist=list("ABCDE")) == every
    assert pairs(watchlist=[]) == {}


def test_bad_dates_and_corrupt_rows(spark):
    base = ("year=2023/month=01/f.json", 2023, 1)
    rows = [
        (*base, "2023-01-02", "EUR", "USD", 1.1, "2023", "01", None),
        (*base, "2024-02-30", "EUR", "USD", 1.1, "2024", "02", None),
        (*base, "2023/07/14", "EUR", "USD", 1.1, "2023", "/0", None),
        (*base, "14.03.2025", "EUR", "USD", 1.1, "14.0", ".2", None),
        (*base, "", "EUR", "USD", 1.1, "", "", None),
        (*base, None, "EUR", "USD", 1.1, None, None, None),
        (*base, "2023-01-03", "EUR", "USD", None, "2023", "01", None),
        (*base, "2023-01-04", "EUR", "USD", 0.0, "2023", "01", None),
        (*base, None, None, None, None, None, None, '[{"date": "2023'),  # made-up truncated file text
    ]
    raw = spark.createDataFrame(rows, SNAPSHOT_QUOTES)
    good, bad = quality.corrupt_split(raw)
    assert good.count() == 3
    reasons = sorted(x.reason for x in bad.collect())
    assert reasons == ["bad_date"] * 5 + ["corrupt"]
    counts = quality.split_counts(raw).first()
    assert (counts.good_rows, counts.corrupt_rows, counts.bad_date_rows) == (3, 1, 5)


def test_empty_input_fails(spark):
    raw = spark.createDataFrame([], SNAPSHOT_QUOTES)
    good, _ = quality.corrupt_split(raw)
    with pytest.raises(quality.NoValidRowsError):
        quality.require_rows(good)


def test_calendar_from_trade_date_not_folder(spark):
    rows = [("year=2025/month=10/f.json", 2025, 10, "2023-01-02", "EUR", "USD", 1.0, "2025", "10", None)]
    r = features.processed_rates(spark.createDataFrame(rows, SNAPSHOT_QUOTES)).first()
    assert (r.year, r.month, r.day_of_week, r.month_name, r.quarter) == (2023, 1, "Mon", "January", 1)


def test_iso_date_is_strict(spark):
    df = spark.createDataFrame([("2023-01-02",), ("2023-1-2",), ("2023-01-02T",), (" 2023-01-02",)], "d string")
    assert [x[0] for x in df.select(iso_date("d")).collect()] == [dt.date(2023, 1, 2), None, None, None]


def test_overview_and_weekday_order(spark):
    r = features.processed_rates(snapshot_rows(spark, {"USD": [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]}))
    o = summaries.overview(r).first()
    assert (o.total_records, o.unique_currencies) == (6, 1)
    assert o.avg_exchange_rate == approx(3.5)
    days = [x.day_of_week for x in summaries.weekday_effect(r).collect()]
    assert days == ["Mon", "Tue", "Wed", "Thu", "Fri"]


def test_sharpe_definition(spark):
    r = features.processed_rates(snapshot_rows(spark, {"USD": [100.0, 101.0, 100.0, 102.0]}))
    f = statistics.analysis_frame(r)
    rr = statistics.risk_return(f).first()
    rets = [0.0, 1.0, (100 - 101) / 101 * 100, 2.0]
    mean = sum(rets) / 4
    sd = math.sqrt(sum((x - mean) ** 2 for x in rets) / 3)
    assert rr.mean_return == approx(mean)
    assert rr.sharpe_ratio == approx(mean / sd)


def test_max_drawdown(spark):
    from fxspark.operators import marts
    r = features.processed_rates(snapshot_rows(spark, {"USD": [100.0, 120.0, 90.0, 130.0, 65.0, 70.0]}))
    d = marts.max_drawdown(r).first()
    days = weekdays(dt.date(2023, 1, 2), 6)
    assert d.max_drawdown_percent == approx(-50.0)
    assert (d.peak_rate, d.peak_date, d.trough_rate, d.trough_date) == (130.0, days[3], 65.0, days[4])


def test_cross_rates(spark):
    from fxspark.operators import marts
    r = features.processed_rates(snapshot_rows(spark, {"USD": [1.1], "JPY": [140.0]}))
    got = {x.target_currency: x.exchange_rate for x in marts.cross_rates(r, "USD").collect()}
    assert got == {"JPY": approx(140.0 / 1.1), "EUR": approx(1 / 1.1)}
