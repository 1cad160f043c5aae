"""Amounts converted at the rate known for their day, and the risk of holdings, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from fxspark.operators import valuation, versions
from fxspark.schemas import SNAPSHOT_QUOTES

DAY = dt.date(2024, 3, 1)


def test_amounts_take_the_latest_earlier_rate(spark):
    quotes = spark.createDataFrame(
        [(DAY, "EUR", "USD", 2.0), (DAY + dt.timedelta(4), "EUR", "USD", 4.0), (DAY, "GBP", "USD", 9.0), (DAY, "EUR", "ARS", 0.0)],
        "trade_date date, base_currency string, target_currency string, exchange_rate double")
    after = lambda days: DAY + dt.timedelta(days)
    amounts = spark.createDataFrame(
        [(1, after(-1), "USD", 8.0), (2, after(0), "USD", 8.0), (3, after(3), "USD", 8.0), (4, after(900), "USD", 8.0),
         (5, after(0), "EUR", 8.0), (6, after(0), "XXX", 8.0), (7, None, "USD", 8.0), (8, after(0), None, 8.0),
         (9, after(0), "ARS", 8.0), (10, after(0), "USD", None), (3, after(3), "USD", 8.0)],
        "id int, amount_date date, currency string, amount double")
    got = sorted(tuple(r) for r in valuation.convert_amounts(amounts, quotes).select(
        "id", "rate_date", "exchange_rate", "converted").collect())
    assert got == [(1, None, None, None), (2, DAY, 2.0, 4.0), (3, DAY, 2.0, 4.0), (3, DAY, 2.0, 4.0), (4, after(4), 4.0, 2.0),
                   (5, DAY, 1.0, 8.0), (6, None, None, None), (7, None, None, None), (8, None, None, None),
                   (9, DAY, 0.0, None), (10, DAY, 2.0, None)]


def test_quotes_of_other_currencies_are_dropped_before_their_latest_rates_are_found(spark):
    raw = spark.createDataFrame([(None,) * len(SNAPSHOT_QUOTES)], SNAPSHOT_QUOTES)
    amounts = spark.createDataFrame([(DAY, "USD", 8.0)], "amount_date date, currency string, amount double")
    converted = valuation.convert_amounts(amounts, versions.latest_rates(raw))
    _, joined, below = converted._jdf.queryExecution().optimizedPlan().toString().partition("LeftSemi")
    assert joined and "max(_run" not in below


@pytest.fixture
def frame(spark):
    """USD rises by 1, 2, ... 40 percent on 40 days; one GBP return comes from an unusable rate."""
    rows = [(DAY + dt.timedelta(i), "USD", float(i + 1)) for i in range(40)] + [(DAY, "GBP", -100.0), (DAY, "GBP", 5.0)]
    return spark.createDataFrame(rows, "trade_date date, target_currency string, daily_return double")


def test_risk_of_books(spark, frame):
    holdings = spark.createDataFrame([("a", "USD", 60.0), ("a", "USD", 40.0), ("b", "XXX", 7.0), (None, "USD", -100.0),
                                      ("c", "GBP", 100.0)], "book string, currency string, value double")
    got = {r[0]: tuple(r)[1:] for r in valuation.portfolio_risk(holdings, frame).collect()}
    assert got["a"] == pytest.approx((100.0, 40, 39.0, 40.0, 39.5))
    assert got["b"] == (7.0, 40, 0.0, 0.0, 0.0)
    assert got[None] == pytest.approx((-100.0, 40, -2.0, -1.0, -1.5))
    assert got["c"] == pytest.approx((100.0, 40, 0.0, 5.0, 2.5))


def test_risk_without_returns(spark, frame):
    holdings = spark.createDataFrame([("a", "USD", 60.0)], "book string, currency string, value double")
    assert [tuple(r) for r in valuation.portfolio_risk(holdings, frame.limit(0)).collect()] == [("a", 60.0, 0, None, None, None)]
