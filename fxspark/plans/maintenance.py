"""Maintenance queries: merge new quotes into the stored history and refresh published months."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.operators import compaction, features, reconcile, upsert
from fxspark.plans import common, etl, ingest
from fxspark.schemas import PROCESSED_COLUMNS, QUOTE_KEY, SNAPSHOT_QUOTES
from fxspark.session import run_folder
from fxspark.sources import catalog, tables

LOG = logging.getLogger(__name__)


def stored_history(spark: SparkSession, tables_dir: str, path: str) -> str:
    """Load the base-rate history, rows unchanged, into a writable partitioned table at ``path``."""
    history = tables.rate_history(spark, tables_dir)
    catalog.parquet_partitioned_write(history.select(*QUOTE_KEY, "year", "month"), path)
    return path


def quote_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history after merging in the deduplicated snapshot quotes."""
    out = run_folder(spark, "quote_upsert")
    path = stored_history(spark, tables_dir, f"{out}/history")
    LOG.info("quote upsert: %s", upsert.quote_upsert(spark, path, etl.dedupe_rates(spark, tables_dir)))
    return spark.read.parquet(path).select(*QUOTE_KEY, "year", "month")


def partition_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the table from history, merge snapshot quotes, then refresh only touched months.

    Returns the refreshed months as they now stand in the published table.
    """
    out = run_folder(spark, "partition_refresh")
    history_path = stored_history(spark, tables_dir, f"{out}/history")
    published = f"{out}/published"
    base = spark.read.parquet(history_path).select(*QUOTE_KEY)
    catalog.parquet_partitioned_write(features.rate_table(base), published)
    merged = upsert.quote_upsert(spark, history_path, etl.dedupe_rates(spark, tables_dir))
    upsert.refresh_partitions(spark.read.parquet(history_path), published, merged.first_month)
    table = spark.read.parquet(published).select(*PROCESSED_COLUMNS)
    if merged.first_month is None:
        return table.limit(0)
    y, m = merged.first_month
    return table.where(F.col("year") * 100 + F.col("month") >= y * 100 + m)


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of service responses, snapshots and stored history lack a quote, and where their rates disagree."""
    return reconcile.reconcile_quotes({
        "payloads": ingest.payload_quotes(tables.rate_payloads(spark, tables_dir)),
        "snapshots": etl.dedupe_rates(spark, tables_dir), "history": tables.rate_history(spark, tables_dir)})


def publish_compacted_snapshots(raw: DataFrame, path: str, database: str = "currency_raw",
                                table: str = "compacted_snapshots") -> str:
    """Write the compacted store to ``path`` in folders of run year and month and register it.

    The store counts only if it yields the same distinct quotes as ``raw``. Otherwise ``ValueError``
    is raised and the registered table stays on the store that it had.
    """
    spark, folders = raw.sparkSession, ("run_year", "run_month")
    catalog.parquet_partitioned_write(compaction.compact_snapshots(raw), path, folders)
    stored = spark.read.schema(SNAPSHOT_QUOTES).parquet(path)
    if not compaction.same_quotes(features.distinct_quotes(raw), features.distinct_quotes(stored)):
        raise ValueError(f"the compacted snapshots at {path} don't hold the same quotes as their source")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SNAPSHOT_QUOTES)
    return catalog.catalog_register(spark, path, database, table, ddl, folders)


def snapshot_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored snapshot rows, shrunk to those that bring something new."""
    name = publish_compacted_snapshots(tables.snapshot_quotes(spark, tables_dir), run_folder(spark, "compacted_snapshots"))
    return spark.table(name).select(*SNAPSHOT_QUOTES.fieldNames())


# Expected results of the merge and the refresh as DuckDB SQL.
_NEW_QUOTES = f"""
new_quotes AS (
  SELECT * FROM ({common.DEDUPE_RATES_SQL})
  EXCEPT SELECT trade_date, base_currency, target_currency, exchange_rate FROM rate_history)
"""

QUOTE_UPSERT_SQL = f"""
WITH {_NEW_QUOTES}
SELECT trade_date, base_currency, target_currency, exchange_rate, year, month FROM rate_history
UNION ALL
SELECT *, CAST(year(trade_date) AS INTEGER), CAST(month(trade_date) AS INTEGER) FROM new_quotes
"""

PARTITION_REFRESH_SQL = f"""
WITH {_NEW_QUOTES},
merged AS (
  SELECT trade_date, base_currency, target_currency, exchange_rate FROM rate_history
  UNION ALL SELECT * FROM new_quotes),
p AS ({common.rate_table_sql("SELECT * FROM merged")})
SELECT * FROM p
WHERE year * 100 + month >= (SELECT min(year(trade_date) * 100 + month(trade_date)) FROM new_quotes)
"""

SOURCE_RECONCILIATION_SQL = f"""
WITH q AS (
  SELECT *, 'p' AS source FROM ({ingest.PAYLOAD_QUOTES_SQL})
  UNION ALL SELECT *, 's' FROM ({common.DEDUPE_RATES_SQL})
  UNION ALL SELECT trade_date, base_currency, target_currency, exchange_rate, 'h' FROM rate_history),
known AS (
  SELECT trade_date, base_currency, target_currency, source,
    coalesce(list_sort(list(DISTINCT exchange_rate) FILTER (WHERE exchange_rate IS NOT NULL)), []) AS rates
  FROM q GROUP BY ALL)
SELECT q.trade_date, q.base_currency, q.target_currency, bool_or(q.source = 'p') AS in_payloads,
  bool_or(q.source = 's') AS in_snapshots, bool_or(q.source = 'h') AS in_history,
  CAST(count(DISTINCT exchange_rate) AS BIGINT) AS distinct_rates, min(exchange_rate) AS min_rate,
  max(exchange_rate) AS max_rate, count(DISTINCT rates) = 1 AS rates_agree
FROM q JOIN known k ON q.trade_date = k.trade_date AND q.source = k.source
  AND q.base_currency IS NOT DISTINCT FROM k.base_currency AND q.target_currency IS NOT DISTINCT FROM k.target_currency
GROUP BY q.trade_date, q.base_currency, q.target_currency
"""

SNAPSHOT_COMPACTION_SQL = f"""
WITH good AS (SELECT DISTINCT * FROM snapshot_quotes WHERE {etl.GOOD_ROW_SQL}),
states AS (
  SELECT date, base_currency, target_currency, snapshot_file,
    list_sort(list(DISTINCT coalesce(CAST(exchange_rate AS VARCHAR), 'none'))) AS state
  FROM good GROUP BY ALL),
marked AS (
  SELECT *, lag(state) OVER (PARTITION BY date, base_currency, target_currency ORDER BY snapshot_file) AS previous
  FROM states)
SELECT g.* FROM good g JOIN marked m ON g.date = m.date AND g.snapshot_file = m.snapshot_file
  AND g.base_currency IS NOT DISTINCT FROM m.base_currency AND g.target_currency IS NOT DISTINCT FROM m.target_currency
WHERE previous IS DISTINCT FROM state
UNION ALL SELECT * FROM snapshot_quotes WHERE NOT {etl.GOOD_ROW_SQL}
"""
