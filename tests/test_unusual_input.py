"""Inputs that ordinary tables rarely hold: odd file texts, dates and codes, constant series, many batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fxspark.functions.columns import iso_date, pearson_from_moments
from fxspark.operators.marts import cross_rates
from fxspark.operators.ranking import global_row_number
from fxspark.schemas import SNAPSHOT_QUOTES
from fxspark.sources.export import CSV_OPTIONS, csv_export
from fxspark.streaming import ingest

RECORD = '{"date":"2024-01-02","target_currency":"USD","exchange_rate":%s}'


def test_dates_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("2023-01-02",), ("2023-01-02\n",)], "d string")
    assert [r[0] is None for r in rows.select(iso_date("d")).collect()] == [False, True]


def test_csv_keeps_spaces(spark, tmp_path):
    path = str(tmp_path / "codes")
    csv_export(spark.createDataFrame([("GBP ",), ("GBP",), (" x",)], "code string"), path)
    assert {r[0] for r in spark.read.options(**CSV_OPTIONS).csv(path).collect()} == {"GBP ", "GBP", " x"}


def test_constant_returns_have_no_correlation(spark):
    rows = spark.range(1, 40).select((F.col("id") * 0 + 0.1).alias("x"), (F.col("id") % 7 * 1.0).alias("y"))
    s = rows.agg(F.count("x").cast("double").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                 F.sum(F.col("x") ** 2).alias("sxx"), F.sum(F.col("y") ** 2).alias("syy"),
                 F.sum(F.col("x") * F.col("y")).alias("sxy"))
    assert s.select(pearson_from_moments(*map(F.col, s.columns))).first()[0] is None


def test_positions_are_complete_without_reused_shuffles(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(200_000).select(F.xxhash64("id").alias("key"), F.col("id").alias("extra"))
        numbered = global_row_number(rows, [F.col("key")])
        assert numbered.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()[:] == (
            200_000, 1, 200_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_quotes_with_the_new_base_are_kept(spark):
    rates = spark.createDataFrame([("d", "USD", "GBP", 0.8), ("d", "EUR", "USD", 1.25), ("d", "EUR", "JPY", 150.0)],
                                  "trade_date string, base_currency string, target_currency string, exchange_rate double")
    assert {(r.target_currency, r.exchange_rate, r.via_currency) for r in cross_rates(rates).collect()} == {
        ("GBP", 0.8, "USD"), ("JPY", 120.0, "EUR"), ("EUR", 0.8, "EUR")}


def test_counts_add_up_over_more_batches_than_spark_reports(spark, tmp_path):
    names = [f.name for f in SNAPSHOT_QUOTES.fields]
    for i in range(5):
        row = dict.fromkeys(names) | {"date": "2023-01-02" if i else "02.01.2023", "target_currency": "USD", "exchange_rate": 1.0}
        spark.createDataFrame([tuple(row[n] for n in names)] * 3, SNAPSHOT_QUOTES).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "in"))
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        stream = ingest.file_stream(spark, str(tmp_path / "in"), SNAPSHOT_QUOTES, max_files_per_trigger=1)
        run = ingest.incremental_ingest(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert (run.input_rows, run.batches, run.quarantined) == (15, 5, {"corrupt_rows": 0, "bad_date_rows": 3})
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
