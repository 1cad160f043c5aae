"""Alerts and trading rules on small made-up series."""

from __future__ import annotations

import pytest

from cases import snapshot_rows

from fxspark.operators import features, signals


@pytest.fixture(scope="module")
def rates(spark):
    """A quote that swings by about 1 percent, then jumps at row 41 and falls to zero at row 46."""
    swings = [100.0 + i % 2 for i in range(40)]
    return features.processed_rates(snapshot_rows(spark, {"USD": [*swings, 150.0, 151.0, 150.0, 151.0, 150.0, 0.0, 100.0],
                                                          "GBP": [5.0] * 45, "JPY": [1.0, 9.0] * 15})).cache()


def test_a_jump_does_not_hide_itself(rates):
    got = {(r.target_currency, r.exchange_rate): r for r in signals.volatility_alerts(rates).collect()}
    assert set(got) == {("USD", 150.0), ("USD", 0.0)}
    jump = got["USD", 150.0]
    assert jump.currency_group == "MAJOR_DEVELOPED" and jump.times_usual == pytest.approx(abs(jump.daily_return) / jump.usual_volatility)
    assert {r.exchange_rate for r in signals.volatility_alerts(rates, limit=20.0).collect()} == {150.0}


def test_rules_trade_only_on_what_was_known(rates):
    got = {(r.target_currency, r.strategy): r for r in signals.strategy_backtest(rates).collect()}
    assert {code for code, _ in got} == {"USD", "GBP"} and len(got) == 8
    assert got["GBP", "HOLD"][2:] == (15, 1.0, 0.0)
    assert got["GBP", "MA_CROSSOVER"][2:] == (0, 1.0, None)
    hold = got["USD", "HOLD"]
    assert hold.days == 15 and hold.growth == pytest.approx(150 / 101)
    assert all(r.days <= got[code, "HOLD"].days for (code, _), r in got.items())


def test_averages_decide_for_the_next_day_only(spark):
    """A quote falls slowly, then jumps: the jump isn't held on the strength of its own rate."""
    falling = [100.0 - i / 10 for i in range(40)]
    rates = features.processed_rates(snapshot_rows(spark, {"CHF": [*falling, 150.0, 150.0, 150.0]}))
    got = {r.strategy: r for r in signals.strategy_backtest(rates).collect()}
    assert got["MA_CROSSOVER"][2:] == (2, 1.0, 0.0)
    assert got["HOLD"].growth == pytest.approx(150 / falling[29])
