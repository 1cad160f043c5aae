"""Streaming loads: restarts from the checkpoint and replayed files change nothing,
and the final table equals the batch result, whatever the arrival order."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from fxspark.operators import features, quality
from fxspark.schemas import SNAPSHOT_QUOTES
from fxspark.sources import tables
from fxspark.streaming import ingest


def _land(spark, src, folder, files, tag):
    """Write the snapshot rows of the given files as one new Parquet file in ``folder``."""
    part = src.where(F.col("snapshot_file").isin(files))
    tmp = tempfile.mkdtemp(prefix="land-")
    part.coalesce(1).write.mode("overwrite").parquet(tmp)
    (name,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
    shutil.move(os.path.join(tmp, name), os.path.join(folder, f"{tag}.parquet"))


def _batch_quotes(src):
    good, _ = quality.corrupt_split(src)
    return features.dedupe_rates(quality.typed_rates(good))


def test_incremental_ingest_restarts_and_replays(spark, sf001, tmp_path):
    src = tables.snapshot_quotes(spark, sf001)
    files = sorted(r[0] for r in src.select("snapshot_file").distinct().collect())
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    # Later runs arrive first: order of arrival must not matter.
    half = len(files) // 2
    _land(spark, src, landing, files[half:], "b1")
    ingest.incremental_ingest(ingest.file_stream(spark, landing, SNAPSHOT_QUOTES), out, ckpt)
    first = spark.read.parquet(out).count()
    _land(spark, src, landing, files[:half], "b2")
    _land(spark, src, landing, files[:3], "b3-replay")
    run = ingest.incremental_ingest(ingest.file_stream(spark, landing, SNAPSHOT_QUOTES), out, ckpt,
                                    quarantine_path=str(tmp_path / "bad"))
    assert run.batches >= 1
    got = spark.read.parquet(out)
    want = _batch_quotes(src)
    cols = ["trade_date", "base_currency", "target_currency", "exchange_rate"]
    assert got.count() == want.count() > first
    assert got.select(*cols).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*cols)).count() == 0
    again = ingest.incremental_ingest(ingest.file_stream(spark, landing, SNAPSHOT_QUOTES), out, ckpt)
    assert again.input_rows == 0
    assert spark.read.parquet(out).count() == want.count()


def test_market_snapshot_ignores_late_old_dates(spark, sf001, tmp_path):
    src = tables.snapshot_quotes(spark, sf001)
    files = sorted(r[0] for r in src.select("snapshot_file").distinct().collect())
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land(spark, src, landing, files[-5:], "late-first")
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    ingest.market_snapshot_stream(ingest.file_stream(spark, landing, SNAPSHOT_QUOTES), log, ckpt)
    _land(spark, src, landing, files[:-5], "early-second")
    ingest.market_snapshot_stream(ingest.file_stream(spark, landing, SNAPSHOT_QUOTES), log, ckpt)
    got = {r.target_currency: (r.trade_date, r.snapshot_file)
           for r in ingest.read_changelog(spark, log, ["target_currency"]).collect()}
    good, _ = quality.corrupt_split(src)
    want = (good.where(F.col("exchange_rate").isNotNull() & F.col("target_currency").isNotNull())
            .groupBy("target_currency")
            .agg(F.max(F.struct(quality.iso_date("date").alias("d"), "snapshot_file")).alias("m")))
    assert got == {r.target_currency: (r.m.d, r.m.snapshot_file) for r in want.collect()}


def test_incremental_ingest_counts_quarantined_rows(spark, sf001, tmp_path):
    src = tables.snapshot_quotes(spark, sf001)
    run = ingest.incremental_ingest(
        ingest.file_stream(spark, tables.table_path(sf001, tables.SNAPSHOT_QUOTES), SNAPSHOT_QUOTES),
        str(tmp_path / "out"), str(tmp_path / "ckpt"), quarantine_path=str(tmp_path / "bad"))
    counts = quality.split_counts(src).first()
    assert run.quarantined == {"corrupt_rows": counts.corrupt_rows,
                               "bad_date_rows": counts.bad_date_rows}
    assert spark.read.parquet(str(tmp_path / "bad")).count() == counts.bad_rows


def test_snapshot_counts_sum_rows_of_more_batches_than_spark_reports(spark, tmp_path):
    # Made-up snapshot rows, two in each of five files.
    for i in range(5):
        spark.createDataFrame([{"snapshot_file": f"f{i}"}] * 2, SNAPSHOT_QUOTES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(kept, 2)
    try:
        stream = ingest.file_stream(spark, f"{tmp_path}/in", SNAPSHOT_QUOTES, max_files_per_trigger=1)
        run = ingest.snapshot_counts_stream(stream, f"{tmp_path}/log", f"{tmp_path}/checkpoint")
    finally:
        spark.conf.unset(kept)
    assert (run.input_rows, run.batches) == (10, 5)
