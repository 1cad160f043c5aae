"""Streaming queries over the stored tables read as file streams.

Each run gets a fresh output and checkpoint folder under the session's
shared folder, consumes everything available, and returns the batch read of
its output table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fxspark.plans import common
from fxspark.plans import ingest as ingest_plans
from fxspark.schemas import PROCESSED_COLUMNS, QUOTE_KEY
from fxspark.session import run_folder
from fxspark.sources import tables
from fxspark.streaming import ingest, rate_table

LOG = logging.getLogger(__name__)


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    path = tables.table_path(tables_dir, name)
    return ingest.file_stream(spark, path, spark.read.parquet(path).schema)


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "incremental_ingest")
    run = ingest.incremental_ingest(_stream(spark, tables_dir, tables.SNAPSHOT_QUOTES), f"{out}/quotes",
                                    f"{out}/checkpoint", quarantine_path=f"{out}/quarantine")
    LOG.info("incremental ingest: %d rows in %d batches, quarantined %s", run.input_rows, run.batches, run.quarantined)
    return ingest.stored_quotes(spark, f"{out}/quotes").select(*QUOTE_KEY, "year", "month")


def rate_table_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published rate table after the stored snapshot rows have streamed in."""
    out = run_folder(spark, "rate_table_incremental")
    run = rate_table.rate_table_stream(_stream(spark, tables_dir, tables.SNAPSHOT_QUOTES), f"{out}/quotes", f"{out}/table",
                                       f"{out}/checkpoint", f"{out}/quarantine")
    LOG.info("rate table: %d rows in %d batches, quarantined %s", run.input_rows, run.batches, run.quarantined)
    return spark.read.parquet(f"{out}/table").select(*PROCESSED_COLUMNS)


def streaming_payload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "streaming_payload_ingest")
    ingest.payload_ingest_stream(_stream(spark, tables_dir, tables.RATE_PAYLOADS),
                                 f"{out}/quotes", f"{out}/checkpoint")
    return ingest.stored_quotes(spark, f"{out}/quotes").select(*QUOTE_KEY)


def streaming_market_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "streaming_market_snapshot")
    ingest.market_snapshot_stream(_stream(spark, tables_dir, tables.SNAPSHOT_QUOTES),
                                  f"{out}/log", f"{out}/checkpoint")
    return ingest.read_changelog(spark, f"{out}/log", ["target_currency"])


def streaming_snapshot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "streaming_snapshot_counts")
    ingest.snapshot_counts_stream(_stream(spark, tables_dir, tables.SNAPSHOT_QUOTES),
                                  f"{out}/log", f"{out}/checkpoint")
    return ingest.read_changelog(spark, f"{out}/log", ["snapshot_file"]).select(
        "snapshot_file", "run_year", "run_month", "rows", "corrupt_rows", "bad_date_rows",
        "null_rate_rows", "zero_rate_rows")


# Expected results of the final state of each streaming query as DuckDB SQL.
INCREMENTAL_INGEST_SQL = f"""
SELECT *, CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month
FROM ({common.DEDUPE_RATES_SQL})
"""

RATE_TABLE_INCREMENTAL_SQL = common.PROCESSED_RATES_SQL

STREAMING_PAYLOAD_INGEST_SQL = ingest_plans.PAYLOAD_QUOTES_SQL

STREAMING_MARKET_SNAPSHOT_SQL = """
SELECT target_currency, trade_date, exchange_rate, snapshot_file FROM (
  SELECT target_currency, CAST(date AS DATE) AS trade_date, exchange_rate, snapshot_file,
    row_number() OVER (PARTITION BY target_currency
                       ORDER BY CAST(date AS DATE) DESC, snapshot_file DESC, exchange_rate DESC) AS rn
  FROM snapshot_quotes
  WHERE _corrupt_record IS NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(date AS DATE) IS NOT NULL
    AND exchange_rate IS NOT NULL AND target_currency IS NOT NULL)
WHERE rn = 1
"""

STREAMING_SNAPSHOT_COUNTS_SQL = """
WITH t AS (
  SELECT *, coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND try_cast(date AS DATE) IS NOT NULL, false) AS dated
  FROM snapshot_quotes)
SELECT snapshot_file, max({'y': run_year, 'm': run_month}).y AS run_year,
  max({'y': run_year, 'm': run_month}).m AS run_month, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE _corrupt_record IS NOT NULL) AS BIGINT) AS corrupt_rows,
  CAST(count(*) FILTER (WHERE _corrupt_record IS NULL AND NOT dated) AS BIGINT) AS bad_date_rows,
  CAST(count(*) FILTER (WHERE _corrupt_record IS NULL AND dated AND exchange_rate IS NULL) AS BIGINT)
    AS null_rate_rows,
  CAST(count(*) FILTER (WHERE _corrupt_record IS NULL AND dated AND exchange_rate = 0) AS BIGINT)
    AS zero_rate_rows
FROM t GROUP BY snapshot_file
"""
