"""Round trips through files: snapshot writing and reading, file-text parsing,
publishing and registering the table, CSV export and raw schema discovery."""

from __future__ import annotations

import glob
import json
import os

import pytest
from fxspark.plans import common, etl, statistics
from fxspark.schemas import PROCESSED_COLUMNS
from fxspark.sources import catalog


def _parse_like_a_reader(key, body):
    """Expected rows of one file text, from Python's own JSON parser."""
    import re
    year = int(re.search(r"year=(\d+)/", key).group(1))
    month = int(re.search(r"month=(\d+)/", key).group(1))
    try:
        recs = json.loads(body)
        ok = isinstance(recs, list) and all(isinstance(r, dict) for r in recs)
    except ValueError:
        ok = False
    if not ok:
        return [(key, year, month, None, None, None, None, None, None, body)]
    out = []
    for r in recs:
        rate = r.get("exchange_rate")
        if isinstance(rate, str):
            try:
                rate = float(rate)
            except ValueError:
                rate = None
        text = [None if r.get(k) is None else str(r.get(k))
                for k in ("date", "base_currency", "target_currency")]
        out.append((key, year, month, *text, None if rate is None else float(rate),
                    None if r.get("year") is None else str(r["year"]),
                    None if r.get("month") is None else str(r["month"]), None))
    return out


def test_published_table_is_registered_with_partitions(spark, sf001):
    parts = etl.catalog_partitions(spark, sf001).collect()
    r = common.rates(spark, sf001)
    assert sum(p.row_count for p in parts) == r.count()
    name = f"{catalog.DEFAULT_DATABASE}.{catalog.DEFAULT_TABLE}"
    specs = catalog.catalog_partition_specs(spark, name)
    assert len(specs) == len(parts)
    assert spark.table(name).select(*PROCESSED_COLUMNS).exceptAll(r).count() == 0


def test_statistics_report_exports(spark, sf001):
    summary = statistics.eda_report(spark, sf001).first()
    out = sorted(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/eda_report-*/exports"))[-1]
    names = {os.path.basename(p) for p in glob.glob(f"{out}/*")}
    assert {"summary_statistics", "correlation_matrix", "covariance_matrix", "rolling_statistics",
            "volatility_analysis", "performance_metrics", "forecast", "report"} <= names
    corr = spark.read.option("header", True).csv(f"{out}/correlation_matrix")
    codes = sorted(corr.columns[1:])
    assert corr.columns[0] == "target_currency" and corr.columns[1:] == codes
    assert corr.count() == len(codes)
    assert summary.total_records == statistics.analysis_frame(spark, sf001).count()
