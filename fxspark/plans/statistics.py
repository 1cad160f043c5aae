"""The statistics job's queries over the analysis frame F, and the whole job as a report."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fxspark.operators import correlation, forecast, statistics
from fxspark.plans import common, etl
from fxspark.schemas import ANALYSIS_COLUMNS
from fxspark.session import run_folder
from fxspark.sources import catalog, tables
from fxspark.sources.export import csv_export, pivot_wide

log = logging.getLogger(__name__)


def analysis_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.frame(spark, tables_dir)


def stats_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.stats_summary(common.frame(spark, tables_dir))


def returns_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.returns_pivot(common.frame(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.correlation_matrix(common.frame(spark, tables_dir))


def covariance_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.covariance_matrix(common.frame(spark, tables_dir))


def rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.rolling_stats(common.frame(spark, tables_dir, keep_order=True))


def volatility_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.volatility_ranking(common.frame(spark, tables_dir))


def performance_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.performance_metrics(common.frame(spark, tables_dir, keep_order=True))


def risk_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.risk_return(common.frame(spark, tables_dir))


def rate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.rate_forecast(common.frame(spark, tables_dir, keep_order=True),
                                  run_ts=common.RUN_TS)


def eda_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = common.frame(spark, tables_dir, keep_order=True)
    return statistics.eda_summary(f)


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.approx_return_quantiles(common.frame(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_backtest(common.frame(spark, tables_dir, keep_order=True))


def forecast_weight_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_weight_fit(common.frame(spark, tables_dir, keep_order=True))


def run_statistics_report(spark: SparkSession, table: str, out: str,
                          since=statistics.DEFAULT_SINCE, run_ts=common.RUN_TS) -> DataFrame:
    """The statistics job over a published rate table: all analyses exported as CSV.

    Reads the table from ``since`` on (the year predicate prunes partitions),
    forward-fills volatility with the NULL counts observed on the way, keeps
    the frame in memory and on disk for the seven exports, computes the pair
    moments behind both matrices once (written next to the exports), and writes
    the two matrices wide with a row-label column. Returns the report's headline row.
    """
    scanned = catalog.analysis_scan(spark.table(table), since)
    obs = Observation("volatility_fill")
    before = scanned.observe(obs, F.count_if(F.col("volatility_30d").isNull()).alias("null_before"))
    f = statistics.forward_fill(before, "volatility_30d").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        filled_nulls = f.agg(F.count_if(F.col("volatility_30d").isNull())).first()[0]
        frame = f.select(*ANALYSIS_COLUMNS)
        ranking = statistics.volatility_ranking(frame)
        performance = statistics.performance_metrics(f)
        correlation.zero_filled_moments(frame).write.parquet(f"{out}/_pair_moments")
        moments = spark.read.parquet(f"{out}/_pair_moments")
        corr = correlation.correlation_from_moments(moments)
        cov = correlation.covariance_from_moments(moments)
        outputs = {
            "summary_statistics": statistics.stats_summary(frame),
            "correlation_matrix": pivot_wide(corr, "currency1", "currency2", "correlation"),
            "covariance_matrix": pivot_wide(cov, "currency1", "currency2", "covariance"),
            "rolling_statistics": statistics.rolling_stats(f),
            "volatility_analysis": ranking,
            "performance_metrics": performance,
            "forecast": forecast.rate_forecast(f, run_ts=run_ts),
        }
        for name, df in outputs.items():
            csv_export(df, f"{out}/{name}")
        summary = statistics.eda_summary(frame, ranking, performance)
        csv_export(summary, f"{out}/report")
        log.info("volatility NULLs before fill %s, after fill %s", obs.get.get("null_before"),
                 filled_nulls)
        return spark.read.option("header", True).schema(summary.schema).csv(f"{out}/report")
    finally:
        f.unpersist()


def eda_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the rate table, then run the statistics job over it end to end."""
    out = run_folder(spark, "eda_report")
    report = etl.publish_rate_table(tables.snapshot_quotes(spark, tables_dir), f"{out}/table")
    return run_statistics_report(spark, report.table, f"{out}/exports")


# Expected results of the statistics queries as DuckDB SQL. The zero-filled matrices
# are computed over the explicit dense grid, an independent check of the
# moment formulas used by the Spark plans.
_ORDER = common.SERIES_ORDER_SQL
_ORDER_DESC = "trade_date DESC, exchange_rate DESC NULLS LAST, base_currency DESC NULLS LAST"


def _R6(expr: str) -> str:
    return common.sql_round(expr, 6)


_GRID = """
, cells AS (
  SELECT trade_date, target_currency, avg(daily_return) AS x FROM f
  WHERE target_currency IS NOT NULL AND daily_return IS NOT NULL GROUP BY 1, 2),
dates AS (SELECT DISTINCT trade_date FROM f WHERE daily_return IS NOT NULL),
codes AS (SELECT DISTINCT target_currency FROM cells),
grid AS (
  SELECT d.trade_date, c.target_currency, coalesce(cells.x, 0.0) AS daily_return
  FROM dates d CROSS JOIN codes c LEFT JOIN cells
    ON cells.trade_date = d.trade_date AND cells.target_currency = c.target_currency)
"""

_RANKING_BODY = f"""
SELECT target_currency, {_R6("avg(volatility_30d)")} AS avg_volatility,
  {_R6("max(volatility_30d)")} AS max_volatility,
  {_R6("stddev_samp(volatility_30d)")} AS volatility_std,
  CAST(count(volatility_30d) AS BIGINT) AS volatility_30d_count,
  {_R6("stddev_samp(daily_return)")} AS return_volatility,
  {_R6("avg(daily_return)")} AS daily_return_mean,
  {_R6("min(daily_return)")} AS daily_return_min, {_R6("max(daily_return)")} AS daily_return_max
FROM f WHERE target_currency IS NOT NULL GROUP BY target_currency
"""

_PERFORMANCE_BODY = f"""
SELECT target_currency AS currency,
  {common.sql_round("CASE WHEN any_value(s) = 0 THEN NULL ELSE (any_value(e) - any_value(s)) / any_value(s) * 100 END", 4)}
    AS total_return_percent,
  any_value(s) AS start_rate, any_value(e) AS end_rate, CAST(count(*) AS BIGINT) AS total_days,
  avg(daily_return) AS avg_daily_return, avg(volatility_30d) AS avg_volatility,
  CASE WHEN stddev_samp(daily_return) > 0 THEN avg(daily_return) / stddev_samp(daily_return)
       ELSE 0.0 END AS sharpe_ratio
FROM (
  SELECT *, first_value(exchange_rate) OVER w AS s, last_value(exchange_rate) OVER w AS e
  FROM f WHERE target_currency IS NOT NULL
  WINDOW w AS (PARTITION BY target_currency ORDER BY {_ORDER}
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
GROUP BY target_currency HAVING count(*) >= 2
"""

_POINTS = f"""
, p AS (
  SELECT target_currency AS currency, row_number() OVER w AS i,
    count(*) OVER (PARTITION BY target_currency) AS m, exchange_rate AS c,
    avg(exchange_rate) OVER (PARTITION BY target_currency ORDER BY {_ORDER}
                             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS a,
    lead(exchange_rate) OVER w AS y
  FROM f WHERE target_currency IS NOT NULL
  WINDOW w AS (PARTITION BY target_currency ORDER BY {_ORDER})),
pts AS (SELECT * FROM p WHERE i > 30 AND i < m AND c IS NOT NULL AND a IS NOT NULL AND y IS NOT NULL)
"""

ANALYSIS_FRAME_SQL = common.ANALYSIS_FRAME_SQL

STATS_SUMMARY_SQL = common.over_rates(f"""
SELECT target_currency,
  CAST(count(exchange_rate) AS BIGINT) AS exchange_rate_count,
  {_R6("avg(exchange_rate)")} AS exchange_rate_mean, {_R6("stddev_samp(exchange_rate)")} AS exchange_rate_std,
  {_R6("min(exchange_rate)")} AS exchange_rate_min, {_R6("max(exchange_rate)")} AS exchange_rate_max,
  {_R6("median(exchange_rate)")} AS exchange_rate_median,
  {_R6("avg(daily_return)")} AS daily_return_mean, {_R6("stddev_samp(daily_return)")} AS daily_return_std,
  {_R6("min(daily_return)")} AS daily_return_min, {_R6("max(daily_return)")} AS daily_return_max,
  {_R6("median(daily_return)")} AS daily_return_median,
  {_R6("avg(volatility_30d)")} AS volatility_30d_mean, {_R6("max(volatility_30d)")} AS volatility_30d_max,
  {_R6("stddev_samp(volatility_30d)")} AS volatility_30d_std,
  CAST(count(volatility_30d) AS BIGINT) AS volatility_30d_count
FROM f WHERE target_currency IS NOT NULL GROUP BY target_currency
""")

RETURNS_PIVOT_SQL = common.over_rates(_GRID + "SELECT * FROM grid")

CORRELATION_MATRIX_SQL = common.over_rates(_GRID + """
SELECT a.target_currency AS currency1, b.target_currency AS currency2,
  CASE WHEN count(*) >= 2 AND var_samp(a.daily_return) > 0 AND var_samp(b.daily_return) > 0
       THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM grid a JOIN grid b ON a.trade_date = b.trade_date
GROUP BY a.target_currency, b.target_currency
""")

COVARIANCE_MATRIX_SQL = common.over_rates(_GRID + """
SELECT a.target_currency AS currency1, b.target_currency AS currency2,
  covar_samp(a.daily_return, b.daily_return) AS covariance
FROM grid a JOIN grid b ON a.trade_date = b.trade_date
GROUP BY a.target_currency, b.target_currency
""")

ROLLING_STATS_SQL = common.over_rates(f"""
SELECT trade_date, target_currency AS currency, exchange_rate,
  CASE WHEN count(*) OVER w7 = 7 AND count(exchange_rate) OVER w7 = 7
       THEN avg(exchange_rate) OVER w7 END AS rolling_mean_7d,
  CASE WHEN count(*) OVER w7 = 7 AND count(exchange_rate) OVER w7 = 7
       THEN stddev_samp(exchange_rate) OVER w7 END AS rolling_std_7d,
  CASE WHEN count(*) OVER w30 = 30 AND count(exchange_rate) OVER w30 = 30
       THEN avg(exchange_rate) OVER w30 END AS rolling_mean_30d,
  CASE WHEN count(*) OVER w7 = 7 AND count(volatility_30d) OVER w7 = 7
       THEN avg(volatility_30d) OVER w7 END AS rolling_volatility_30d,
  daily_return, volatility_30d
FROM f WHERE target_currency IN ('USD', 'GBP', 'JPY', 'CAD', 'AUD', 'CHF')
WINDOW w7 AS (PARTITION BY target_currency ORDER BY {_ORDER} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY target_currency ORDER BY {_ORDER} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
""")

VOLATILITY_RANKING_SQL = common.over_rates(
    _RANKING_BODY + "ORDER BY avg_volatility DESC NULLS LAST, target_currency")

PERFORMANCE_METRICS_SQL = common.over_rates(_PERFORMANCE_BODY)

RISK_RETURN_SQL = common.over_rates("""
SELECT target_currency, avg(daily_return) AS mean_return, stddev_samp(daily_return) AS return_std,
  CASE WHEN stddev_samp(daily_return) > 0 THEN avg(daily_return) / stddev_samp(daily_return)
       ELSE 0.0 END AS sharpe_ratio,
  CAST(count(*) AS BIGINT) AS rows
FROM f WHERE target_currency IS NOT NULL GROUP BY target_currency
""")

RATE_FORECAST_SQL = common.over_rates(f"""
, o AS (
  SELECT target_currency, exchange_rate,
    row_number() OVER (PARTITION BY target_currency ORDER BY {_ORDER_DESC}) AS rp
  FROM f WHERE target_currency IN ('USD', 'INR', 'AUD', 'GBP', 'SGD', 'JPY'))
SELECT target_currency AS currency, '2026-01-03' AS forecast_date,
  {_R6("0.7::DOUBLE * max(CASE WHEN rp = 1 THEN exchange_rate END) + 0.3::DOUBLE * avg(CASE WHEN rp <= 7 THEN exchange_rate END)")}
    AS predicted_rate,
  max(CASE WHEN rp = 1 THEN exchange_rate END) AS current_rate,
  {_R6("avg(CASE WHEN rp <= 7 THEN exchange_rate END)")} AS "7_day_average",
  {_R6("avg(CASE WHEN rp <= 30 THEN exchange_rate END)")} AS "30_day_average",
  '2026-01-02 15:00:00' AS forecast_timestamp
FROM o GROUP BY target_currency HAVING count(*) > 30
""")

EDA_SUMMARY_SQL = common.over_rates(f"""
, vr AS ({_RANKING_BODY}), pm AS ({_PERFORMANCE_BODY})
SELECT CAST(count(*) AS BIGINT) AS total_records,
  CAST(count(DISTINCT target_currency) AS BIGINT) AS currencies,
  min(trade_date) AS earliest_date, max(trade_date) AS latest_date,
  CAST(count(DISTINCT trade_date) AS BIGINT) AS distinct_dates,
  avg(exchange_rate) AS avg_exchange_rate, avg(daily_return) AS avg_daily_return,
  avg(volatility_30d) AS avg_volatility,
  coalesce((SELECT target_currency FROM vr WHERE avg_volatility IS NOT NULL
            ORDER BY avg_volatility DESC, target_currency LIMIT 1), 'N/A') AS most_volatile_currency,
  coalesce((SELECT currency FROM pm WHERE total_return_percent IS NOT NULL
            ORDER BY total_return_percent DESC, currency LIMIT 1), 'N/A') AS best_performing_currency
FROM f
""")

FORECAST_BACKTEST_SQL = common.over_rates(_POINTS + """
SELECT currency, CAST(count(*) AS BIGINT) AS points,
  avg(abs(y - (0.7::DOUBLE * c + 0.3::DOUBLE * a))) AS mean_abs_error,
  sqrt(avg(pow(y - (0.7::DOUBLE * c + 0.3::DOUBLE * a), 2))) AS rmse,
  avg(CASE WHEN y <> 0 THEN abs(y - (0.7::DOUBLE * c + 0.3::DOUBLE * a)) / abs(y) * 100 END)
    AS mean_abs_pct_error
FROM pts GROUP BY currency
""")

FORECAST_WEIGHT_FIT_SQL = common.over_rates(_POINTS + """
, wt AS (
  SELECT currency, CASE WHEN sum((c - a) * (c - a)) <> 0
    THEN sum((y - a) * (c - a)) / sum((c - a) * (c - a)) END AS w
  FROM pts GROUP BY currency)
SELECT currency, CAST(count(*) AS BIGINT) AS points, any_value(w) AS weight,
  sqrt(avg(pow(y - (w * c + (1.0 - w) * a), 2))) AS rmse_fitted,
  sqrt(avg(pow(y - (0.7::DOUBLE * c + 0.3::DOUBLE * a), 2))) AS rmse_fixed
FROM pts JOIN wt USING (currency) GROUP BY currency
""")

EDA_REPORT_SQL = EDA_SUMMARY_SQL
