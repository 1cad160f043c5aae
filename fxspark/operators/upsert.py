"""Incremental maintenance of the stored tables: insert-only merge and partition refresh.

The base-rate history is append-only: a merge inserts the quotes it lacks
(compared on all four columns, NULLs equal) and never updates or removes a
row, so a revised rate is a new row and running the merge twice changes
nothing. After a merge only the published months from the earliest touched
month onward can change; ``refresh_partitions`` recomputes just those, with
a short per-series warm-up tail so the row windows see the same history as a
full rebuild, and overwrites only those partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxspark.operators import features
from fxspark.schemas import PROCESSED_COLUMNS, QUOTE_KEY
from fxspark.session import shared_root
from fxspark.sources.catalog import parquet_partitioned_write


@dataclass
class MergeResult:
    """Rows inserted by a merge and the earliest (year, month) they touched."""

    inserted: int
    first_month: tuple[int, int] | None


def with_partitions(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("trade_date"), "month": F.month("trade_date")})


def missing_quotes(quotes: DataFrame, stored: DataFrame) -> DataFrame:
    """Quotes equal to no stored row on all four columns (NULL-safe anti-join)."""
    cond = [quotes[c].eqNullSafe(stored[c]) for c in QUOTE_KEY]
    return quotes.select(*QUOTE_KEY).join(stored.select(*QUOTE_KEY), cond, "left_anti")


def quote_upsert(spark: SparkSession, table_path: str, quotes: DataFrame) -> MergeResult:
    """Insert into the stored Parquet table at ``table_path`` every quote it lacks.

    ``quotes`` should already be distinct (see ``dedupe_rates``). The new rows
    are staged through a reliable checkpoint so the inserted set is computed
    once, then appended under their trade year and month partitions.
    """
    shared_root(spark)
    stored = spark.read.parquet(table_path)
    new = with_partitions(missing_quotes(quotes, stored)).checkpoint()
    summary = new.agg(F.count(F.lit(1)).alias("n"),
                      F.min(F.struct("year", "month")).alias("first")).first()
    if summary["n"]:
        parquet_partitioned_write(new.select(*QUOTE_KEY, "year", "month"), table_path, mode="append")
    first = (summary["first"]["year"], summary["first"]["month"]) if summary["n"] else None
    return MergeResult(int(summary["n"]), first)


def _month_key(col_year: str = "year", col_month: str = "month"):
    return F.col(col_year) * 100 + F.col(col_month)


def refreshed_rows(base: DataFrame, first_month: tuple[int, int], warmup: int = 30, by_partition: bool = False) -> DataFrame:
    """Rate-table rows from ``first_month`` on, computed from base rates with a warm-up tail.

    Each series keeps its last ``warmup`` rows before the month as history, so
    returns, 30-row averages and volatility match a full rebuild exactly. With ``by_partition``,
    ``base`` is partitioned by the year and month of its trade dates, and scans skip other months.
    """
    first_day = F.make_date(F.lit(first_month[0]), F.lit(first_month[1]), F.lit(1))
    later, earlier = F.col("trade_date") >= first_day, F.col("trade_date") < first_day
    if by_partition:
        key = first_month[0] * 100 + first_month[1]
        later, earlier = later & (_month_key() >= key), earlier & (_month_key() < key)
    back = Window.partitionBy("target_currency").orderBy(
        F.col("trade_date").desc(), F.col("exchange_rate").desc_nulls_last(),
        F.col("base_currency").desc_nulls_last())
    tail = (base.where(earlier).select(*QUOTE_KEY)
            .withColumn("_back", F.row_number().over(back))
            .where(F.col("_back") <= warmup).drop("_back"))
    rebuilt = features.rate_table(base.where(later).select(*QUOTE_KEY).unionByName(tail))
    return rebuilt.where(F.col("trade_date") >= first_day).select(*PROCESSED_COLUMNS)


def refresh_partitions(base: DataFrame, published_path: str, first_month: tuple[int, int] | None,
                       by_partition: bool = False) -> DataFrame | None:
    """Overwrite the published partitions from ``first_month`` on; earlier ones stay untouched."""
    if first_month is None:
        return None
    shared_root(base.sparkSession)
    rows = refreshed_rows(base, first_month, by_partition=by_partition).checkpoint()
    parquet_partitioned_write(rows, published_path, dynamic=True)
    return rows
