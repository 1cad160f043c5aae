"""Merge and refresh laws: the merge is idempotent and insert-only; the refresh
leaves earlier months untouched and equals a full rebuild."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from fxspark.operators import features, upsert
from fxspark.plans import etl, maintenance
from fxspark.schemas import PROCESSED_COLUMNS, QUOTE_KEY
from fxspark.sources import catalog, payloads, tables


def test_merge_is_idempotent_and_insert_only(spark, sf001, tmp_path):
    path = maintenance.stored_history(spark, sf001, str(tmp_path / "history"))
    before = spark.read.parquet(path).count()
    quotes = etl.dedupe_rates(spark, sf001)
    first = upsert.quote_upsert(spark, path, quotes)
    assert first.inserted > 0
    assert spark.read.parquet(path).count() == before + first.inserted
    again = upsert.quote_upsert(spark, path, quotes)
    assert again.inserted == 0 and again.first_month is None
    history = tables.rate_history(spark, sf001).select(*QUOTE_KEY)
    assert history.exceptAll(spark.read.parquet(path).select(*QUOTE_KEY)).count() == 0


def test_refresh_touches_only_later_months_and_equals_rebuild(spark, sf001, tmp_path):
    history = str(tmp_path / "history")
    published = str(tmp_path / "published")
    maintenance.stored_history(spark, sf001, history)
    # Only quotes from 2024-03 on are merged, so earlier months must stay as they are.
    late = etl.dedupe_rates(spark, sf001).where(F.col("trade_date") >= F.lit("2024-03-01").cast("date"))
    catalog.parquet_partitioned_write(
        features.rate_table(spark.read.parquet(history).select(*QUOTE_KEY)), published)
    stamps = {f: os.path.getmtime(f) for f in glob.glob(f"{published}/year=*/month=*/*.parquet")}
    merged = upsert.quote_upsert(spark, history, late)
    assert merged.first_month is not None and merged.first_month >= (2024, 3)
    upsert.refresh_partitions(spark.read.parquet(history), published, merged.first_month)
    y, m = merged.first_month
    for f, stamp in stamps.items():
        part = f.split("/")
        year = int(part[-3].split("=")[1])
        month = int(part[-2].split("=")[1])
        if (year, month) < (y, m):
            assert os.path.getmtime(f) == stamp
    rebuilt = features.rate_table(spark.read.parquet(history).select(*QUOTE_KEY))
    table = spark.read.parquet(published).select(*PROCESSED_COLUMNS)
    assert table.count() == rebuilt.count()
    assert table.exceptAll(rebuilt).count() == 0


def test_payload_scan_defaults(spark, tmp_path):
    # Made-up payload documents for the test.
    docs = [
        {"base": "EUR", "start_date": "2023-01-02", "end_date": "2023-01-03",
         "rates": {"2023-01-02": {"USD": 1.1, "JPY": 140}, "2023-01-03": {"USD": 1.2}}},
        {"start_date": "2023-01-04", "end_date": "2023-01-04"},
    ]
    for i, doc in enumerate(docs):
        with open(tmp_path / f"payload-{i}.json", "w") as fh:
            json.dump(doc, fh, indent=2)
    scanned = payloads.payload_scan(spark, str(tmp_path))
    rows = {r.start_date: r for r in scanned.collect()}
    assert rows["2023-01-04"].base == "EUR" and rows["2023-01-04"].rates == {}
    flat = payloads.payload_flatten(scanned, start="2023-01-01", end="2023-01-05")
    assert sorted((r.date, r.target_currency, r.exchange_rate) for r in flat.collect()) == [
        ("2023-01-02", "JPY", 140.0), ("2023-01-02", "USD", 1.1), ("2023-01-03", "USD", 1.2)]
