"""Dashboard tables over the rate table R and the analysis frame F."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.operators import graph, marts, statistics
from fxspark.plans import common
from fxspark.session import run_folder

#: Database whose views are the current dashboard sheets.
SHEETS = "currency_dashboard"


def market_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.market_snapshot(common.rates(spark, tables_dir))


def rate_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.rate_trends(common.rates(spark, tables_dir))


def volatility_risk_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranking = statistics.volatility_ranking(common.frame(spark, tables_dir))
    return marts.volatility_risk_levels(ranking)


def ma_crossover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.ma_crossover(common.rates(spark, tables_dir))


def quarterly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.quarterly_performance(common.rates(spark, tables_dir))


def market_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.market_kpis(common.rates(spark, tables_dir), common.RUN_TS)


def correlation_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.correlation_clusters(common.rates(spark, tables_dir))


def dashboard_sheets(rates: DataFrame) -> dict[str, DataFrame]:
    """The six sheets and the headline tiles of one rate table."""
    frame = statistics.analysis_frame(rates)
    return {
        "market_snapshot": marts.market_snapshot(rates),
        "rate_trends": marts.rate_trends(rates),
        "volatility_risk_levels": marts.volatility_risk_levels(statistics.volatility_ranking(frame)),
        "risk_return": statistics.risk_return(frame),
        "ma_crossover": marts.ma_crossover(rates),
        "quarterly_performance": marts.quarterly_performance(rates),
        "market_kpis": marts.market_kpis(rates, common.RUN_TS),
    }


def dashboard_refresh(spark: SparkSession, tables_dir: str, database: str = SHEETS) -> DataFrame:
    """Write all sheets from one stored state of the rate table; returns (sheet, rows).

    Each run writes new folders. The views of ``database`` move to them once all sheets are
    written, so a refresh that fails leaves the previous dashboard as it was.
    """
    out = run_folder(spark, "dashboard")
    common.rates(spark, tables_dir).write.parquet(f"{out}/rates")
    rates = spark.read.parquet(f"{out}/rates")
    sheets = dashboard_sheets(rates)
    for name, sheet in sheets.items():
        sheet.write.parquet(f"{out}/{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in sheets:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{out}/{name}`")
    return reduce(DataFrame.unionAll, (
        spark.read.parquet(f"{out}/{name}").agg(F.lit(name).alias("sheet"), F.count(F.lit(1)).alias("rows"))
        for name in sheets))


# Expected results of the dashboard queries as DuckDB SQL.
_ORDER = common.SERIES_ORDER_SQL
_ORDER_DESC = "trade_date DESC, exchange_rate DESC NULLS LAST, base_currency DESC NULLS LAST"

MARKET_SNAPSHOT_SQL = common.over_rates(f"""
SELECT target_currency, trade_date, exchange_rate, daily_return, moving_avg_7d, moving_avg_30d,
  volatility_30d
FROM (SELECT *, row_number() OVER (PARTITION BY target_currency ORDER BY {_ORDER_DESC}) AS rp FROM r)
WHERE rp = 1
""")

RATE_TRENDS_SQL = common.over_rates(f"""
SELECT trade_date, target_currency, exchange_rate, moving_avg_7d, moving_avg_30d,
  CASE WHEN s = 0 THEN NULL ELSE exchange_rate * 100.0 / s END AS rebased_rate
FROM (SELECT *, first_value(exchange_rate) OVER (PARTITION BY target_currency ORDER BY {_ORDER}
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM r)
""")

VOLATILITY_RISK_LEVELS_SQL = common.over_rates(f"""
, vr AS (
  SELECT target_currency, {common.sql_round("avg(volatility_30d)", 6)} AS avg_volatility
  FROM f WHERE target_currency IS NOT NULL GROUP BY target_currency)
SELECT target_currency, avg_volatility,
  CAST(row_number() OVER o AS INTEGER) AS risk_rank,
  ['HIGH', 'MEDIUM', 'LOW'][ntile(3) OVER o] AS risk_level
FROM vr WINDOW o AS (ORDER BY avg_volatility DESC NULLS LAST, target_currency)
""")

MA_CROSSOVER_SQL = common.over_rates(f"""
, e AS (
  SELECT target_currency, trade_date, moving_avg_7d, moving_avg_30d,
    coalesce({common.sql_round("moving_avg_7d", 6)} > {common.sql_round("moving_avg_30d", 6)}, false) AS above,
    row_number() OVER (PARTITION BY target_currency ORDER BY {_ORDER}) AS pos
  FROM r),
g AS (
  SELECT *, lag(above) OVER (PARTITION BY target_currency ORDER BY pos) AS prev
  FROM e WHERE pos >= 30)
SELECT target_currency, trade_date, moving_avg_7d, moving_avg_30d,
  CASE WHEN above THEN 'CROSS_ABOVE' ELSE 'CROSS_BELOW' END AS signal
FROM g WHERE prev IS NOT NULL AND prev <> above
""")

QUARTERLY_PERFORMANCE_SQL = common.over_rates(f"""
SELECT target_currency, year, quarter, CAST(count(*) AS BIGINT) AS rows,
  avg(daily_return) AS avg_daily_return, any_value(fr) AS first_rate, any_value(lr) AS last_rate,
  CASE WHEN any_value(fr) = 0 THEN NULL
       ELSE (any_value(lr) - any_value(fr)) / any_value(fr) * 100 END AS quarter_change_percent
FROM (SELECT *,
        first_value(exchange_rate) OVER w AS fr, last_value(exchange_rate) OVER w AS lr
      FROM r WINDOW w AS (PARTITION BY target_currency, year, quarter ORDER BY {_ORDER}
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
GROUP BY target_currency, year, quarter
""")

MARKET_KPIS_SQL = common.over_rates("""
, d AS (SELECT * FROM r WHERE trade_date = (SELECT max(trade_date) FROM r))
SELECT (SELECT max(trade_date) FROM r) AS latest_date,
  CAST(count(DISTINCT target_currency) AS BIGINT) AS currencies_quoted,
  CAST(count(*) AS BIGINT) AS rows_on_date,
  CASE WHEN count(*) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE daily_return > 0) / count(*) END AS positive_share,
  CAST(DATE '2026-01-02' - (SELECT max(trade_date) FROM r) AS INTEGER) AS days_since
FROM d
""")

CORRELATION_CLUSTERS_SQL = common.over_rates("""
, pairs AS (
  SELECT a.target_currency AS u, b.target_currency AS v
  FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.target_currency < b.target_currency
  GROUP BY a.target_currency, b.target_currency
  HAVING count(*) > 50 AND regr_count(b.daily_return, a.daily_return) >= 2
     AND regr_sxx(b.daily_return, a.daily_return) > 0 AND regr_syy(b.daily_return, a.daily_return) > 0
     AND regr_sxy(b.daily_return, a.daily_return)
         / sqrt(regr_sxx(b.daily_return, a.daily_return) * regr_syy(b.daily_return, a.daily_return)) > 0.8),
edges AS (SELECT u, v FROM pairs UNION SELECT v, u FROM pairs),
reach AS (
  SELECT u AS node, u AS other FROM edges
  UNION
  SELECT reach.node, edges.v FROM reach JOIN edges ON reach.other = edges.u),
comp AS (SELECT node, min(other) AS cluster FROM reach GROUP BY node)
SELECT node AS target_currency, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size
FROM comp
""", recursive=True)


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.max_drawdown(common.rates(spark, tables_dir))


def rolling_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.rolling_drawdown(common.rates(spark, tables_dir))


def cross_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.cross_rates(common.rates(spark, tables_dir))


MAX_DRAWDOWN_SQL = common.over_rates(f"""
, p AS (
  SELECT target_currency, trade_date, exchange_rate, base_currency,
    max({{'rate': exchange_rate, 'neg_day': -(trade_date - DATE '1970-01-01')}}) OVER (
      PARTITION BY target_currency ORDER BY {_ORDER}
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM r WHERE target_currency IS NOT NULL AND exchange_rate IS NOT NULL),
d AS (
  SELECT *, (exchange_rate / peak.rate - 1.0) * 100.0 AS dd,
    row_number() OVER (PARTITION BY target_currency
      ORDER BY (exchange_rate / peak.rate - 1.0) * 100.0, {_ORDER}) AS rn
  FROM p WHERE peak.rate > 0)
SELECT target_currency, dd AS max_drawdown_percent,
  CAST(DATE '1970-01-01' + CAST(-peak.neg_day AS INTEGER) AS DATE) AS peak_date,
  peak.rate AS peak_rate, trade_date AS trough_date, exchange_rate AS trough_rate
FROM d WHERE rn = 1
""")

ROLLING_DRAWDOWN_SQL = common.over_rates("""
, p AS (
  SELECT *, max(exchange_rate) OVER (PARTITION BY target_currency
    ORDER BY trade_date, exchange_rate NULLS FIRST, base_currency NULLS FIRST
    ROWS UNBOUNDED PRECEDING) AS running_peak FROM r)
SELECT trade_date, base_currency, target_currency, exchange_rate, running_peak,
  CASE WHEN running_peak > 0 THEN (exchange_rate - running_peak) / running_peak * 100 END AS drawdown_percent
FROM p
""")

CROSS_RATES_SQL = common.over_rates("""
, daily AS (
  SELECT trade_date, base_currency, target_currency, max(exchange_rate) AS exchange_rate
  FROM r WHERE target_currency IS NOT NULL AND exchange_rate IS NOT NULL
  GROUP BY trade_date, base_currency, target_currency),
pv AS (
  SELECT trade_date, base_currency, exchange_rate AS pivot_rate FROM daily
  WHERE target_currency = 'USD' AND exchange_rate <> 0)
SELECT d.trade_date, 'USD' AS base_currency, d.target_currency,
  d.exchange_rate / p.pivot_rate AS exchange_rate, d.base_currency AS via_currency
FROM daily d JOIN pv p ON d.trade_date = p.trade_date AND d.base_currency = p.base_currency
WHERE d.target_currency <> 'USD' AND d.base_currency <> 'USD'
UNION ALL
SELECT trade_date, 'USD', target_currency, exchange_rate, base_currency FROM daily
WHERE base_currency = 'USD' AND target_currency <> 'USD'
UNION ALL
SELECT trade_date, 'USD', base_currency, 1.0 / pivot_rate, base_currency FROM pv
WHERE base_currency IS NOT NULL
""")
