"""The published rate table, kept current by a stream of snapshot rows.

Two tables change with each batch: the quote table takes the quotes that it lacked, and the published
table is rebuilt from the first month they touch. A log joins the two steps: a batch is noted as
planned, with that month, before its quotes are stored, and as done once the published months are
rewritten. A run first repairs what an earlier one left planned but not done. So a stop at any
point, even with the checkpoint lost, leaves no month behind the quotes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.operators.upsert import refresh_partitions
from fxspark.session import path_exists
from fxspark.streaming.ingest import StreamRun, append_new_quotes, snapshot_loader, stored_quotes

LOG_SCHEMA = "batch string, first_month int, done boolean"


def _note(spark: SparkSession, log_path: str, batch: str, first_month: int, done: bool) -> None:
    spark.createDataFrame([(batch, first_month, done)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def unfinished_batches(spark: SparkSession, log_path: str) -> dict[str, int]:
    """Batches whose quotes may be stored but not published, with their first months."""
    if not path_exists(spark, log_path):
        return {}
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    state = log.groupBy("batch").agg(F.min("first_month").alias("month"), F.count_if("done").alias("done"),
                                     F.count_if(~F.col("done")).alias("planned"))
    return {r["batch"]: r["month"] for r in state.where("planned > done").collect()}


def publish_from(spark: SparkSession, quotes_path: str, table_path: str, first_month: int) -> None:
    """Rebuild the published months from ``first_month`` (year * 100 + month) on; earlier ones stay untouched."""
    if path_exists(spark, quotes_path):
        refresh_partitions(stored_quotes(spark, quotes_path), table_path, divmod(first_month, 100), by_partition=True)


def rate_table_stream(stream: DataFrame, quotes_path: str, table_path: str, checkpoint: str,
                      quarantine_path: str | None = None) -> StreamRun:
    """Keep the rate table at ``table_path`` equal to a full rebuild from all snapshot rows streamed so far.

    New quotes are added to the table at ``quotes_path``; a batch without any leaves both tables as
    they are. Late dates and revised rates change later rows of their currency, so all months from
    the first touched one on are rewritten. Bad rows are counted and, with ``quarantine_path``, kept there
    with their reason. Runs until the currently available input is consumed. One stream at a time
    may write to a pair of tables.
    """
    spark, log_path = stream.sparkSession, f"{table_path.rstrip('/')}-log"
    left = unfinished_batches(spark, log_path)
    if left:
        publish_from(spark, quotes_path, table_path, min(left.values()))
        for batch, month in left.items():
            _note(spark, log_path, batch, month, True)

    def both(batch: str, months: list[int], append: Callable[[], None]) -> None:
        if months:
            _note(spark, log_path, batch, months[0], False)
            append()
            publish_from(spark, quotes_path, table_path, months[0])
            _note(spark, log_path, batch, months[0], True)

    quotes, counts = snapshot_loader(stream)
    return append_new_quotes(stream, quotes, quotes_path, checkpoint, counts, quarantine_path, both)
