"""The daily run loses no response, and running it again replaces its outputs."""

from __future__ import annotations

import datetime as dt
import os

from cases import weekdays

from fxspark.plans import daily

PAYLOADS = "payload_id long, fetched_at timestamp, base string, start_date string, end_date string, rates map<string,map<string,double>>"


def test_repeated_runs_and_responses(spark, tmp_path):
    fetched = dt.datetime(2024, 6, 3, 12, 0, 0)
    days = [d.isoformat() for d in weekdays(dt.date(2024, 1, 1), 40)]
    first = {d: {"USD": 1.0 + i % 3, "GBP": 2.0 + i % 5} for i, d in enumerate(days)}
    second = {d: {"JPY": 3.0 + i % 7} for i, d in enumerate(days)}
    # Both responses are fetched in the same second.
    rows = [(1, fetched, "EUR", days[0], days[-1], first), (2, fetched, "EUR", days[0], days[-1], second)]
    root = str(tmp_path)
    run = lambda given: dict(daily.run_day(spark.createDataFrame(given, PAYLOADS), root, table="daily_run_test").collect())
    once = run(rows)
    assert len(once) == 23 and once["processed_rates"] == once["rate_trends"] == 120 and once["stats_summary"] == 3
    assert sorted(os.listdir(f"{root}/exports")) == sorted(daily.EXPORTED)
    exported = spark.read.option("header", True).csv(f"{root}/exports/stats_summary")
    assert exported.count() == 3 and exported.columns == spark.read.parquet(f"{root}/results/stats_summary").columns
    assert run([*rows, (3, fetched, "EUR", days[0], days[-1], second)]) == once
