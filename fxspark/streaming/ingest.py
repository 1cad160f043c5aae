"""Structured Streaming loads: incremental quote ingest, payload ingest, live snapshot and counts.

All queries read files as they arrive and keep their progress in a
checkpoint folder, so a stopped or failed run resumes exactly where it left
off. None uses a watermark: snapshots replay old dates and revised rates can
arrive late, and both must still be applied. The loads of new quotes compare each
micro-batch with the stored quotes of its trade months, so they need no state of their own.

Aggregated views (latest quote, per-file counts) run in update mode and
append each micro-batch's changed rows to a change log keyed by batch id;
reading the log keeps the newest row per key. Rewriting a batch after a
failure replaces that batch's folder, so the log stays exactly-once.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxspark.functions.columns import iso_date, latest_run, run_parts
from fxspark.operators import quality
from fxspark.schemas import QUOTE_KEY
from fxspark.session import file_system, path_exists
from fxspark.sources.catalog import parquet_partitioned_write
from fxspark.sources.payloads import DEFAULT_START, payload_flatten

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
#: The quote table; year and month are those of the trade date.
QUOTE_TABLE = ("trade_date date, base_currency string, target_currency string, exchange_rate double, "
               "year int, month int, _batch string")


@dataclass
class StreamRun:
    """Rows read by one run of a streaming load, its micro-batches and quarantined rows."""

    input_rows: int
    batches: int
    quarantined: dict | None = None


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream files from a folder, or the files matching a file path's name in its folder."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    system, named = file_system(spark, path)
    if system.exists(named) and system.getFileStatus(named).isFile():
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def _run_name(spark: SparkSession, checkpoint: str) -> str:
    """A name kept inside the checkpoint, so that a new checkpoint never reuses the names of old batches."""
    path = f"{checkpoint}/run-name"
    if not path_exists(spark, path):
        spark.createDataFrame([(uuid.uuid4().hex[:12],)], "name string").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()[0]


def months_of(quotes: DataFrame) -> list[int]:
    """The trade months of quotes, as year * 100 + month; at most one for each month of the calendar."""
    return sorted(r[0] for r in quotes.select(F.col("year") * 100 + F.col("month")).distinct().collect())


def stored_quotes(spark: SparkSession, path: str, months: Sequence[int] | None = None) -> DataFrame:
    """The quote table, or the partitions of the given ``months`` alone."""
    stored = spark.read.schema(QUOTE_TABLE).parquet(path)
    return stored if months is None else stored.where((F.col("year") * 100 + F.col("month")).isin(*months))


def unseen_quotes(quotes: DataFrame, stored: DataFrame) -> DataFrame:
    """Quotes of a batch that equal no stored one, NULLs compared as equal."""
    same = [quotes[c].eqNullSafe(stored[c]) for c in [*QUOTE_KEY, "year", "month"]]
    return quotes.join(stored, reduce(and_, same), "left_anti")


def append_new_quotes(stream: DataFrame, to_quotes: Callable[[DataFrame], DataFrame], out_path: str, checkpoint: str,
                      counts: dict[str, Column], quarantine_path: str | None = None,
                      around: Callable[[str, list[int], Callable[[], None]], None] | None = None) -> StreamRun:
    """Append each micro-batch's quotes that no earlier batch has stored.

    The table is partitioned by year and month of the trade date and then by batch. Repeats
    within a batch collapse before the shuffle; the rest is compared with the stored quotes of
    the same months, except for the batch's own, so a batch that is retried rewrites itself in full.
    ``counts`` are aggregates over a batch's input; they are stored beside the checkpoint
    and add up over any number of batches. ``around`` gets the batch's name, the months of its new
    quotes and the step that appends them, for work that belongs with it.
    """
    spark, done = stream.sparkSession, []
    run = _run_name(spark, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"{run}-{batch_id}"
        quotes = to_quotes(batch).withColumns({"year": F.year("trade_date"), "month": F.month("trade_date")}).distinct().persist()
        fresh = quotes
        if path_exists(spark, out_path):
            stored = stored_quotes(spark, out_path, months_of(quotes)).where(F.col("_batch") != name)
            fresh = unseen_quotes(quotes, stored).persist()

        def append() -> None:
            parquet_partitioned_write(fresh.withColumn("_batch", F.lit(name)), out_path, ("year", "month", "_batch"), dynamic=True)

        if around is None:
            append()
        else:
            around(name, months_of(fresh), append)
        if quarantine_path is not None:
            quality.with_reason(batch).where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
                f"{quarantine_path}/_batch={name}")
        row = batch.agg(*(c.alias(n) for n, c in counts.items())).first()
        spark.createDataFrame([row]).write.mode("overwrite").parquet(f"{checkpoint}-counts/_batch={name}")
        done.append(row)
        fresh.unpersist()
        quotes.unpersist()

    (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    total = {n: sum(row[n] for row in done) for n in counts}
    rows = total.pop("input_rows")
    return StreamRun(rows, len(done), total or None)


def snapshot_loader(stream: DataFrame) -> tuple[Callable[[DataFrame], DataFrame], dict[str, Column]]:
    """How a batch of snapshot rows becomes typed quotes, and what is counted in it."""
    reason = quality.bad_reason(stream)
    return (lambda batch: quality.typed_rates(batch.where(quality.bad_reason(batch).isNull())), {
        "input_rows": F.count(F.lit(1)), "corrupt_rows": F.count_if(reason == quality.REASON_CORRUPT),
        "bad_date_rows": F.count_if(reason == quality.REASON_BAD_DATE)})


def incremental_ingest(stream: DataFrame, out_path: str, checkpoint: str,
                       quarantine_path: str | None = None) -> StreamRun:
    """Append quotes not seen before from streamed snapshot rows to a Parquet table.

    Good rows are typed, deduplicated on all four quote columns (NULLs equal)
    across all batches ever processed, and appended with year and month of
    the trade date. Bad rows go to ``quarantine_path`` with their reason; they
    are counted in any case. Runs until the currently available input is consumed.
    """
    quotes, counts = snapshot_loader(stream)
    return append_new_quotes(stream, quotes, out_path, checkpoint, counts, quarantine_path)


def payload_ingest_stream(stream: DataFrame, out_path: str, checkpoint: str,
                          start: str = DEFAULT_START) -> StreamRun:
    """Flatten streamed payloads and append only quotes not seen before.

    Dates outside start..fetch day are dropped, as are dates that are not
    real yyyy-MM-dd dates; a NULL base means EUR.
    """
    def quotes(batch: DataFrame) -> DataFrame:
        flat = payload_flatten(batch, start=start, keep_payload_id=False)
        return flat.select(iso_date("date").alias("trade_date"), "base_currency", "target_currency",
                           "exchange_rate").where(F.col("trade_date").isNotNull())

    return append_new_quotes(stream, quotes, out_path, checkpoint, {"input_rows": F.count(F.lit(1))})


def read_changelog(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """The newest row per key from an update-mode change log."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in key and c != "_batch"]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), "_batch").alias("_row"))
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in values])


def _run_update(agg: DataFrame, path: str, checkpoint: str) -> StreamRun:
    """Log each micro-batch's changed rows until the available input is consumed.

    A batch holds aggregates, so its input rows come from the query's progress reports. Spark keeps
    only the latest ones; they are read at each batch, before any can be dropped.
    """
    _use_rocksdb(agg.sparkSession)
    query, done, rows = None, [], {}

    def read_reports() -> None:
        if query is not None:
            rows.update({(p.batchId, p.timestamp): p.numInputRows for p in query.recentProgress})

    def write(batch: DataFrame, batch_id: int) -> None:
        read_reports()
        batch.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")
        done.append(batch_id)

    query = (agg.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    read_reports()
    return StreamRun(sum(rows.values()), len(done))


def market_snapshot_stream(stream: DataFrame, path: str, checkpoint: str) -> StreamRun:
    """Keep the latest quote per currency: greatest trade date, then greatest snapshot
    file carrying it, then largest rate. An old date arriving late never wins."""
    good = stream.where(quality.bad_reason(stream).isNull())
    quotes = good.select(iso_date("date").alias("trade_date"), "target_currency", "exchange_rate",
                         "snapshot_file").where(
        F.col("exchange_rate").isNotNull() & F.col("target_currency").isNotNull())
    latest = quotes.groupBy("target_currency").agg(
        F.max(F.struct("trade_date", "snapshot_file", "exchange_rate")).alias("best"))
    out = latest.select("target_currency", F.col("best.trade_date").alias("trade_date"),
                        F.col("best.exchange_rate").alias("exchange_rate"),
                        F.col("best.snapshot_file").alias("snapshot_file"))
    return _run_update(out, path, checkpoint)


def snapshot_counts_stream(stream: DataFrame, path: str, checkpoint: str) -> StreamRun:
    """Keep per-file intake counts: rows, corrupt, undated, NULL-rate and zero-rate rows.

    Should rows of one file disagree on its run year and month, the greatest
    (year, month) pair is reported.
    """
    reason = quality.bad_reason(stream)
    ok = reason.isNull()
    counts = stream.groupBy("snapshot_file").agg(
        latest_run().alias("run"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(reason == quality.REASON_CORRUPT).alias("corrupt_rows"),
        F.count_if(reason == quality.REASON_BAD_DATE).alias("bad_date_rows"),
        F.count_if(ok & F.col("exchange_rate").isNull()).alias("null_rate_rows"),
        F.count_if(ok & (F.col("exchange_rate") == 0)).alias("zero_rate_rows"),
    )
    out = counts.select("snapshot_file", *run_parts("run"), "rows", "corrupt_rows",
                        "bad_date_rows", "null_rate_rows", "zero_rate_rows")
    return _run_update(out, path, checkpoint)
