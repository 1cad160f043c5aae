"""Quote versions and the rate calendar on small cases, and the dashboard written twice."""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame

from fxspark.operators import versions
from fxspark.plans import dashboard

from cases import snapshot_rows

FILES = ["year=2023/month=01/a.json", "year=2023/month=01/b.json", "year=2023/month=02/a.json",
         "year=2023/month=02/b.json", "year=2023/month=03/a.json"]


def test_a_rate_that_returns_is_a_new_version(spark):
    raw = None
    for file, rate in zip(FILES, [1.0, 1.0, 1.0, 2.0, 1.0]):
        rows = snapshot_rows(spark, {"GBP": [rate]}, file=file)
        raw = rows.unionAll(rows) if raw is None else raw.unionAll(rows)
    found = versions.quote_versions(raw).orderBy("version").collect()
    assert [(r.version, r.exchange_rate, r.valid_from, r.valid_to, r.files) for r in found] == [
        (1, 1.0, FILES[0], FILES[3], 3), (2, 2.0, FILES[3], FILES[4], 1), (3, 1.0, FILES[4], None, 1)]


def test_latest_rate_by_run_time_without_sorting_raw_rows(spark):
    name = "year=2023/month=01/currency_data_202301{}.json".format
    files = {name("09_150000"): 1.0, name("10_093000"): 2.0, name("10_092959"): 3.0, "year=2022/month=12/z.json": 4.0}
    raw = reduce(DataFrame.unionAll, (snapshot_rows(spark, {"GBP": [rate]}, file=file) for file, rate in files.items()))
    latest = versions.latest_rates(raw)
    assert [r.exchange_rate for r in latest.collect()] == [2.0]
    assert versions.latest_rates(raw.unionAll(snapshot_rows(spark, {"GBP": [5.0]}, file="year=2023/month=01/d"))).first().exchange_rate == 5.0
    # Plans are printed from the result down, so the last aggregate is the one next to the raw rows.
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    assert re.findall(r"(\w+Aggregate)\(", plan)[-1] == "HashAggregate"


def test_calendar_fills_weekends_with_the_last_rate(spark):
    # Friday, Monday (no rate) and Tuesday; the second file revises Friday's rate.
    raw = snapshot_rows(spark, {"GBP": [1.0, None, 3.0]}, dt.date(2023, 1, 6), FILES[0]).unionAll(
        snapshot_rows(spark, {"GBP": [2.0]}, dt.date(2023, 1, 6), FILES[1]))
    found = versions.daily_rate_calendar(raw).orderBy("calendar_date").collect()
    assert [(r.calendar_date.day, r.exchange_rate, r.rate_date.day, r.days_old) for r in found] == [
        (6, 2.0, 6, 0), (7, 2.0, 6, 1), (8, 2.0, 6, 2), (9, 2.0, 6, 3), (10, 3.0, 10, 0)]


def test_dashboard_is_replaced_not_doubled(spark, sf001):
    first = {r.sheet: r.rows for r in dashboard.dashboard_refresh(spark, sf001, "sheets_test").collect()}
    again = {r.sheet: r.rows for r in dashboard.dashboard_refresh(spark, sf001, "sheets_test").collect()}
    assert first == again and len(first) == 7 and first["market_kpis"] == 1
    assert {name: spark.table(f"sheets_test.{name}").count() for name in first} == first
    assert first["rate_trends"] == dashboard.rate_trends(spark, sf001).count()
