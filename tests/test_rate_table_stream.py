"""The streamed rate table equals a full rebuild after every batch and after a stop at each step."""

from __future__ import annotations

import datetime as dt
import glob
import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.operators import features
from fxspark.schemas import PROCESSED_COLUMNS, SNAPSHOT_QUOTES
from fxspark.streaming import ingest, rate_table

from cases import snapshot_rows

# Made-up rates: a first load, later days, a late quote with a revised rate, a replay and a new currency.
RATES = [1.0 + (i * 7 % 11) / 50 for i in range(90)]
BATCHES = [
    [({"GBP": RATES[:45], "USD": RATES[20:60]}, dt.date(2023, 1, 2))],
    [({"GBP": RATES[45:70]}, dt.date(2023, 3, 6)), ({None: [2.0, None, 3.0]}, dt.date(2023, 4, 3))],
    [({"GBP": [9.0]}, dt.date(2023, 2, 1)), ({"USD": [0.0]}, dt.date(2022, 12, 30))],
    [({"GBP": RATES[:45]}, dt.date(2023, 1, 2))],
    [({"JPY": RATES[:5]}, dt.date(2023, 3, 1))],
]


def batch_rows(spark, i) -> DataFrame:
    return reduce(DataFrame.unionAll, (snapshot_rows(spark, series, start) for series, start in BATCHES[i]))


class Job:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        os.makedirs(f"{folder}/in")

    def land(self, i):
        batch_rows(self.spark, i).coalesce(1).write.mode("append").parquet(f"{self.folder}/in")

    def run(self, checkpoint="checkpoint"):
        stream = ingest.file_stream(self.spark, f"{self.folder}/in", SNAPSHOT_QUOTES, max_files_per_trigger=1)
        return rate_table.rate_table_stream(stream, f"{self.folder}/quotes", f"{self.folder}/table", f"{self.folder}/{checkpoint}")

    def is_a_full_rebuild(self, upto):
        want = features.processed_rates(reduce(DataFrame.unionAll, (batch_rows(self.spark, i) for i in range(upto))))
        got = self.spark.read.parquet(f"{self.folder}/table").select(*PROCESSED_COLUMNS)
        rounded = lambda rows: rows.select(*(F.round(c, 9).alias(c) if t == "double" else c for c, t in rows.dtypes))
        return got.count() == want.count() and rounded(got).exceptAll(rounded(want)).count() == 0


def test_equals_a_full_rebuild_after_every_batch(spark, tmp_path):
    job, stamps = Job(spark, tmp_path), {}
    for i in range(len(BATCHES)):
        job.land(i)
        assert job.run().batches == 1
        assert job.is_a_full_rebuild(i + 1), i
        now = {f: os.path.getmtime(f) for f in glob.glob(f"{tmp_path}/table/*/*/*.parquet")}
        if i == 1:  # only months from the first new quote on are rewritten
            assert {f for f in stamps if now.get(f) == stamps[f]} == {f for f in stamps if "month=1/" in f or "month=2/" in f}
        if i == 3:  # a replay changes nothing
            assert now == stamps
        stamps = now


@pytest.mark.parametrize("step, checkpoint", [
    ("before quotes", "checkpoint"), ("after quotes", "checkpoint"), ("after quotes", "new-checkpoint"),
    ("within table", "checkpoint"), ("after table", "checkpoint")])
def test_a_stop_at_any_step_is_repaired(spark, tmp_path, monkeypatch, step, checkpoint):
    job = Job(spark, tmp_path)
    job.land(0)
    job.run()
    job.land(2)
    note, publish = rate_table._note, rate_table.publish_from

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        if step == "before quotes":
            broken.setattr(ingest, "parquet_partitioned_write", stop)
        elif step == "after quotes":
            broken.setattr(rate_table, "publish_from", stop)
        elif step == "within table":
            # The first month is gone from the published table when the job stops.
            def lose_a_month(*args):
                publish(*args)
                for f in glob.glob(f"{tmp_path}/table/year=2023/month=1/*"):
                    os.remove(f)
                stop()
            broken.setattr(rate_table, "publish_from", lose_a_month)
        else:
            broken.setattr(rate_table, "_note", lambda *args: stop() if args[-1] else note(*args))
        with pytest.raises(Exception, match="stopped"):
            job.run()
    job.run(checkpoint)
    want = features.processed_rates(batch_rows(spark, 0).unionAll(batch_rows(spark, 2)))
    got = spark.read.parquet(f"{tmp_path}/table").select(*PROCESSED_COLUMNS)
    assert got.count() == want.count()
    keys = ["trade_date", "target_currency", "exchange_rate", "daily_return"]
    assert got.select(*keys).exceptAll(want.select(*keys)).count() == 0
    assert rate_table.unfinished_batches(spark, f"{tmp_path}/table-log") == {}
    quotes = ingest.stored_quotes(spark, f"{tmp_path}/quotes")
    assert quotes.count() == quotes.drop("_batch").distinct().count() == want.count()


def test_known_quotes_are_sought_in_the_months_of_a_batch(spark, tmp_path):
    job = Job(spark, tmp_path)
    job.land(0)
    job.run()
    stored = ingest.stored_quotes(spark, f"{tmp_path}/quotes", [202302])
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "202302" in plan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    assert {r.month for r in stored.select("month").distinct().collect()} == {2}
