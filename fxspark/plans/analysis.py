"""The SQL-analysis queries over the rate table R, computed from the stored snapshot rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fxspark import lookups
from fxspark.operators import correlation, signals, summaries
from fxspark.plans import common


def overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.overview(common.rates(spark, tables_dir))


def top_volatile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.top_volatile(common.rates(spark, tables_dir))


def monthly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.monthly_performance(common.rates(spark, tables_dir))


def weekday_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.weekday_effect(common.rates(spark, tables_dir))


def region_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.region_correlation(common.rates(spark, tables_dir))


def pair_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.pair_correlation(common.rates(spark, tables_dir))


#: Currencies watched unless the caller names others.
WATCHLIST = ("USD", "GBP", "JPY", "CAD", "AUD", "CHF")


def pair_correlation_watchlist(spark: SparkSession, tables_dir: str, codes: Sequence[str] = WATCHLIST) -> DataFrame:
    """What moves with or against the watched currencies: their pairs with every currency of the panel."""
    return correlation.pair_correlation(common.rates(spark, tables_dir), watchlist=codes)


def group_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.group_correlation(common.rates(spark, tables_dir))


def currency_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.currency_groups(common.rates(spark, tables_dir))


def currency_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.currency_regions(common.rates(spark, tables_dir))


def volatility_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.volatility_alerts(common.rates(spark, tables_dir))


def strategy_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.strategy_backtest(common.rates(spark, tables_dir))


# Expected results of the queries above as DuckDB SQL over the stored tables (as views).
# Correlations here use the plain row-pair self-join, an independent check of
# the moment-based Spark plans.
_REGION = common.sql_label("{t}.target_currency", lookups.REGIONS)
_GROUP = common.sql_label("{t}.target_currency", lookups.MARKET_GROUPS)

OVERVIEW_SQL = common.over_rates("""
SELECT CAST(count(*) AS BIGINT) AS total_records,
  CAST(count(DISTINCT target_currency) AS BIGINT) AS unique_currencies,
  min(trade_date) AS earliest_date, max(trade_date) AS latest_date,
  avg(exchange_rate) AS avg_exchange_rate
FROM r
""")

TOP_VOLATILE_SQL = common.over_rates("""
SELECT target_currency, avg(volatility_30d) AS avg_volatility,
  max(daily_return) AS max_daily_gain, min(daily_return) AS max_daily_loss
FROM r WHERE volatility_30d IS NOT NULL
GROUP BY target_currency
ORDER BY avg_volatility DESC NULLS LAST, target_currency ASC NULLS LAST
LIMIT 10
""")

MONTHLY_PERFORMANCE_SQL = common.over_rates("""
SELECT year, month, target_currency, avg(exchange_rate) AS avg_rate,
  avg(daily_return) AS avg_daily_return, avg(volatility_30d) AS avg_volatility
FROM r GROUP BY year, month, target_currency
ORDER BY year, month, target_currency
""")

WEEKDAY_EFFECT_SQL = common.over_rates("""
SELECT day_of_week, avg(daily_return) AS avg_return, avg(volatility_30d) AS avg_volatility,
  CAST(count(*) AS BIGINT) AS trading_days
FROM r GROUP BY day_of_week
ORDER BY list_position(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'], day_of_week)
""")

REGION_CORRELATION_SQL = common.over_rates(f"""
, x AS (
  SELECT trade_date, target_currency, daily_return, {_REGION.format(t="r")} AS region
  FROM r WHERE target_currency IS NOT NULL AND target_currency <> 'EUR')
SELECT a.region AS region1, b.region AS region2,
  {common.sql_corr("a.daily_return", "b.daily_return")} AS inter_region_correlation,
  CAST(count(*) AS BIGINT) AS overlapping_days
FROM x a JOIN x b ON a.trade_date = b.trade_date
  AND a.target_currency <> b.target_currency AND a.region < b.region
GROUP BY a.region, b.region
ORDER BY abs(inter_region_correlation) DESC NULLS LAST
""")

PAIR_CORRELATION_SQL = common.over_rates(f"""
, pairs AS (
  SELECT a.target_currency AS currency1, b.target_currency AS currency2,
    {common.sql_corr("a.daily_return", "b.daily_return")} AS c,
    CAST(count(*) AS BIGINT) AS overlapping_days
  FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.target_currency < b.target_currency
  GROUP BY a.target_currency, b.target_currency)
SELECT currency1, currency2, {common.sql_round("c", 4)} AS correlation, overlapping_days,
  CASE WHEN c > 0.8 THEN 'VERY_STRONG_POSITIVE' WHEN c > 0.6 THEN 'STRONG_POSITIVE'
       WHEN c > 0.4 THEN 'MODERATE_POSITIVE' WHEN c > 0.2 THEN 'WEAK_POSITIVE'
       WHEN c > -0.2 THEN 'NEUTRAL' WHEN c > -0.4 THEN 'WEAK_NEGATIVE'
       WHEN c > -0.6 THEN 'MODERATE_NEGATIVE' WHEN c > -0.8 THEN 'STRONG_NEGATIVE'
       ELSE 'VERY_STRONG_NEGATIVE' END AS correlation_strength
FROM pairs WHERE overlapping_days > 50 AND abs(c) > 0.3
ORDER BY abs(correlation) DESC
""")

PAIR_CORRELATION_WATCHLIST_SQL = f"""
SELECT * FROM ({PAIR_CORRELATION_SQL})
WHERE currency1 IN {WATCHLIST} OR currency2 IN {WATCHLIST}
ORDER BY abs(correlation) DESC
"""

GROUP_CORRELATION_SQL = common.over_rates(f"""
, x AS (
  SELECT trade_date, target_currency, daily_return, {_GROUP.format(t="r")} AS grp
  FROM r WHERE target_currency IS NOT NULL)
SELECT a.grp AS group1, b.grp AS group2,
  {common.sql_round(common.sql_corr("a.daily_return", "b.daily_return"), 4)} AS inter_group_correlation,
  CAST(count(*) AS BIGINT) AS overlapping_pairs
FROM x a JOIN x b ON a.trade_date = b.trade_date
  AND a.target_currency <> b.target_currency AND a.grp <= b.grp
GROUP BY a.grp, b.grp
ORDER BY group1, group2
""")

CURRENCY_GROUPS_SQL = common.over_rates(f"""
SELECT target_currency, {_GROUP.format(t="d")} AS currency_group
FROM (SELECT DISTINCT target_currency FROM r) d
""")

CURRENCY_REGIONS_SQL = common.over_rates(f"""
SELECT target_currency, {_REGION.format(t="d")} AS currency_region
FROM (SELECT DISTINCT target_currency FROM r) d
""")

_PLACED_SQL = f"""
, placed AS (
  SELECT *, row_number() OVER w AS place, lag(volatility_30d) OVER w AS usual_volatility,
    lag(coalesce({common.sql_round("moving_avg_7d", 6)} > {common.sql_round("moving_avg_30d", 6)}, false)) OVER w AS above
  FROM r WINDOW w AS (PARTITION BY target_currency ORDER BY {common.SERIES_ORDER_SQL}))
"""

VOLATILITY_ALERTS_SQL = common.over_rates(f"""{_PLACED_SQL}
SELECT trade_date, base_currency, target_currency, exchange_rate,
  {common.sql_label("target_currency", lookups.MARKET_GROUPS)} AS currency_group, daily_return, usual_volatility,
  abs(daily_return) / usual_volatility AS times_usual
FROM placed WHERE place >= 31 AND usual_volatility > 0 AND abs(daily_return) > 3 * usual_volatility
""")

STRATEGY_BACKTEST_SQL = common.over_rates(f"""{_PLACED_SQL}
, traded AS (SELECT * FROM placed WHERE place >= 31 AND daily_return > -100),
strategies AS (SELECT unnest(['HOLD', 'MONDAY', 'NO_FRIDAY', 'MA_CROSSOVER']) AS strategy),
decided AS (
  SELECT *, CASE strategy WHEN 'HOLD' THEN true WHEN 'MONDAY' THEN isodow(trade_date) = 1
    WHEN 'NO_FRIDAY' THEN isodow(trade_date) <> 5 ELSE above END AS held
  FROM traded CROSS JOIN strategies)
SELECT target_currency, strategy, CAST(count(*) FILTER (WHERE held) AS BIGINT) AS days,
  coalesce(product(1 + daily_return / 100) FILTER (WHERE held), 1.0) AS growth,
  avg(CAST(daily_return > 0 AS INTEGER)) FILTER (WHERE held) AS win_share
FROM decided GROUP BY target_currency, strategy
""")
