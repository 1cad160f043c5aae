"""Shared entry points: the rate table R and the analysis frame F built from stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fxspark.operators import features, statistics
from fxspark.sources import tables

RUN_TS = dt.datetime(2026, 1, 2, 15, 0, 0)


def rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R: the 13-column rate table computed from the stored snapshot rows."""
    return features.processed_rates(tables.snapshot_quotes(spark, tables_dir))


def frame(spark: SparkSession, tables_dir: str, keep_order: bool = False) -> DataFrame:
    """F: the analysis frame (rows from 2023 on, volatility forward-filled)."""
    return statistics.analysis_frame(rates(spark, tables_dir), keep_order=keep_order)


def sql_round(expr: str, digits: int) -> str:
    """DuckDB rounding of a DOUBLE half away from zero on its shortest decimal text,
    the way Spark's ``round`` treats doubles."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), {digits}) AS DOUBLE)"


def sql_corr(x: str, y: str) -> str:
    """DuckDB Pearson correlation aggregate that is NULL below two pairs or at zero variance."""
    return (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 "
            f"AND regr_syy({y}, {x}) > 0 THEN regr_sxy({y}, {x}) / "
            f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


def sql_label(code: str, mapping: dict[str, tuple[str, ...]]) -> str:
    """DuckDB CASE mapping exact codes to labels, else 'OTHER'."""
    whens = " ".join(
        f"WHEN {code} IN ({', '.join(repr(c) for c in codes)}) THEN '{label}'"
        for label, codes in mapping.items())
    return f"CASE {whens} ELSE 'OTHER' END"


SERIES_ORDER_SQL = "trade_date, exchange_rate NULLS FIRST, base_currency NULLS FIRST"

# Good snapshot rows typed (DuckDB), the input of the deduplication.
TYPED_RATES_SQL = """
SELECT CAST(date AS DATE) AS trade_date, base_currency, target_currency, exchange_rate
FROM snapshot_quotes
WHERE _corrupt_record IS NULL
  AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_cast(date AS DATE) IS NOT NULL
"""

DEDUPE_RATES_SQL = f"SELECT DISTINCT * FROM ({TYPED_RATES_SQL})"


def rate_table_sql(quotes_sql: str = DEDUPE_RATES_SQL, keys: str = "target_currency",
                   order: str = SERIES_ORDER_SQL, calendar: bool = True) -> str:
    """DuckDB form of the rate-table transform over a query of distinct typed quotes."""
    w = f"PARTITION BY {keys} ORDER BY {order}"
    cal = """,
  strftime(trade_date, '%a') AS day_of_week, strftime(trade_date, '%B') AS month_name,
  CAST(quarter(trade_date) AS INTEGER) AS quarter, CAST(year(trade_date) AS INTEGER) AS year,
  CAST(month(trade_date) AS INTEGER) AS month""" if calendar else ""
    return f"""
WITH q AS ({quotes_sql}),
lagged AS (SELECT *, lag(exchange_rate) OVER ({w}) AS prev_rate FROM q),
ret AS (
  SELECT trade_date, base_currency, target_currency, exchange_rate,
    CASE WHEN prev_rate IS NULL THEN 0.0 WHEN prev_rate = 0 THEN NULL
         ELSE (exchange_rate - prev_rate) / prev_rate * 100 END AS daily_return
  FROM lagged)
SELECT trade_date, base_currency, target_currency, exchange_rate, daily_return,
  avg(exchange_rate) OVER ({w} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d,
  avg(exchange_rate) OVER ({w} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS moving_avg_30d,
  coalesce(stddev_samp(daily_return) OVER ({w} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 0.0)
    AS volatility_30d{cal}
FROM ret
"""


# The rate table R computed from snapshot_quotes (DuckDB).
PROCESSED_RATES_SQL = rate_table_sql()

# The analysis frame F with its series-order column kept (DuckDB).
ANALYSIS_FRAME_ORDERED_SQL = f"""
SELECT trade_date, target_currency, exchange_rate, daily_return,
  coalesce(volatility_30d, last_value(volatility_30d IGNORE NULLS) OVER (
    PARTITION BY target_currency ORDER BY {SERIES_ORDER_SQL}
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS volatility_30d,
  base_currency
FROM ({PROCESSED_RATES_SQL}) r
WHERE trade_date >= DATE '2023-01-01'
"""

ANALYSIS_FRAME_SQL = f"""
SELECT trade_date, target_currency, exchange_rate, daily_return, volatility_30d
FROM ({ANALYSIS_FRAME_ORDERED_SQL})
"""


def over_rates(body: str, recursive: bool = False) -> str:
    """Prefix a DuckDB query over ``r`` (the rate table) and ``f`` (the analysis frame)."""
    head = "WITH RECURSIVE" if recursive else "WITH"
    return f"{head} r AS ({PROCESSED_RATES_SQL}), f AS ({ANALYSIS_FRAME_ORDERED_SQL})\n{body}"
