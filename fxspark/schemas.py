"""Schemas of the library's inputs and outputs.

Passing these to readers avoids a schema-inference pass over the raw files
and keeps column types stable when fields drift between files.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

# A rate payload: date text -> (target code -> rate).
PAYLOAD = T.StructType([
    T.StructField("base", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("rates", T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))),
])

# One record of a raw JSON snapshot file.
SNAPSHOT_RECORD = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("target_currency", T.StringType()),
    T.StructField("exchange_rate", T.DoubleType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
])

# Snapshot rows as the permissive reader returns them.
SNAPSHOT_QUOTES = T.StructType([
    T.StructField("snapshot_file", T.StringType()),
    T.StructField("run_year", T.IntegerType()),
    T.StructField("run_month", T.IntegerType()),
    *SNAPSHOT_RECORD.fields,
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

QUOTE_KEY = ["trade_date", "base_currency", "target_currency", "exchange_rate"]

# The published rate table, in column order.
PROCESSED_COLUMNS = [
    "trade_date", "base_currency", "target_currency", "exchange_rate",
    "daily_return", "moving_avg_7d", "moving_avg_30d", "volatility_30d",
    "day_of_week", "month_name", "quarter", "year", "month",
]

PROCESSED_RATES_DDL = (
    "trade_date DATE, base_currency STRING, target_currency STRING, exchange_rate DOUBLE, "
    "daily_return DOUBLE, moving_avg_7d DOUBLE, moving_avg_30d DOUBLE, volatility_30d DOUBLE, "
    "day_of_week STRING, month_name STRING, quarter INT, year INT, month INT"
)

ANALYSIS_COLUMNS = ["trade_date", "target_currency", "exchange_rate", "daily_return",
                    "volatility_30d"]
