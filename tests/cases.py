"""Builders for small hand-made inputs used by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fxspark.schemas import SNAPSHOT_QUOTES


def weekdays(start: dt.date, n: int) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def snapshot_rows(spark: SparkSession, series: dict[str, list[float | None]],
                  start: dt.date = dt.date(2023, 1, 2), file: str = "year=2023/month=01/f.json",
                  base: str = "EUR") -> DataFrame:
    """Snapshot rows for currency -> consecutive weekday rates (None = NULL rate)."""
    rows = []
    for code, rates in series.items():
        for d, r in zip(weekdays(start, len(rates)), rates):
            iso = d.isoformat()
            rows.append((file, 2023, 1, iso, base, code, r, iso[:4], iso[5:7], None))
    return spark.createDataFrame(rows, SNAPSHOT_QUOTES)
