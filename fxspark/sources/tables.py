"""Readers for the stored input tables (one Parquet dataset per table).

Only the columns an operator uses are read: Catalyst prunes the rest from the
scan, and filters on them are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_QUOTES = "snapshot_quotes"
SNAPSHOT_FILES = "snapshot_files"
RATE_PAYLOADS = "rate_payloads"
RATE_HISTORY = "rate_history"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def snapshot_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows as a permissive JSON reader returned them."""
    return read_table(spark, tables_dir, SNAPSHOT_QUOTES)


def snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw snapshot file texts, one row per file."""
    return read_table(spark, tables_dir, SNAPSHOT_FILES)


def rate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate-service responses with their nested date -> code -> rate maps."""
    return read_table(spark, tables_dir, RATE_PAYLOADS)


def rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previously loaded, deduplicated base rates."""
    return read_table(spark, tables_dir, RATE_HISTORY)
