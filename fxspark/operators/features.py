"""The nightly rate-table transform: dedupe, returns, moving averages, volatility, calendar.

A series is one target currency (or any key columns passed in) ordered by
trade date, then rate with NULL first, then base currency; the trailing
rate columns make the order total even when a revised quote leaves two rates
on one date. All window expressions share one window specification, so Spark
plans a single exchange on the series key and a single sort for all of them.
Windows are row frames: "7d" and "30d" mean 7 and 30 rows, and partial
frames at the start of a series count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from fxspark.functions.columns import calendar_columns, iso_date, percent_change
from fxspark.schemas import CORRUPT_COLUMN, PROCESSED_COLUMNS, QUOTE_KEY

SERIES_KEY = ("target_currency",)


def series_order(date_col: str = "trade_date", rate_col: str = "exchange_rate",
                 tie_cols: Sequence[str] = ("base_currency",)) -> list:
    return [F.col(date_col).asc(), F.col(rate_col).asc_nulls_first(),
            *[F.col(c).asc_nulls_first() for c in tie_cols]]


def series_window(keys: Sequence[str] = SERIES_KEY, date_col: str = "trade_date",
                  rate_col: str = "exchange_rate",
                  tie_cols: Sequence[str] = ("base_currency",)) -> WindowSpec:
    """Window over one series in its canonical order."""
    return Window.partitionBy(*keys).orderBy(*series_order(date_col, rate_col, tie_cols))


def dedupe_rates(typed: DataFrame, key: Sequence[str] = tuple(QUOTE_KEY)) -> DataFrame:
    """Rows equal on all key columns kept once (NULLs equal); revised rates stay separate.

    Planned as a hash aggregate with a map-side partial step, so replays of the
    same quote collapse inside each input partition before any shuffle.
    """
    return typed.select(*key).dropDuplicates(list(key))


def add_series_features(base: DataFrame, keys: Sequence[str] = SERIES_KEY,
                        short: int = 7, long: int = 30, vol: int = 30,
                        rate_col: str = "exchange_rate",
                        tie_cols: Sequence[str] = ("base_currency",),
                        keep_frame_counts: bool = False) -> DataFrame:
    """Daily return, two moving averages and rolling volatility per series.

    - daily_return: 0 at the start of a series or after a NULL rate; otherwise
      the percent change from the previous row, NULL when this rate is NULL
      or the previous one is 0.
    - moving_avg_{short}d / moving_avg_{long}d: mean of the non-NULL rates of
      the row and up to short-1 / long-1 preceding rows.
    - volatility_{vol}d: sample standard deviation of non-NULL returns over
      the row and up to vol-1 preceding rows, 0 below two values.
    """
    w = series_window(keys, rate_col=rate_col, tie_cols=tie_cols)
    prev = F.lag(rate_col).over(w)
    with_return = base.withColumn(
        "daily_return",
        F.when(prev.isNull(), F.lit(0.0)).otherwise(percent_change(rate_col, prev)),
    )
    vol_frame = w.rowsBetween(-(vol - 1), 0)
    out = with_return.select(
        "*",
        F.avg(rate_col).over(w.rowsBetween(-(short - 1), 0)).alias(f"moving_avg_{short}d"),
        F.avg(rate_col).over(w.rowsBetween(-(long - 1), 0)).alias(f"moving_avg_{long}d"),
        F.coalesce(F.stddev_samp("daily_return").over(vol_frame), F.lit(0.0))
        .alias(f"volatility_{vol}d"),
    )
    if keep_frame_counts:
        out = out.withColumn("volatility_inputs", F.count("daily_return").over(vol_frame))
    return out


def add_calendar(df: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Append day_of_week, month_name, quarter, year and month derived from the trade date."""
    return df.withColumns(calendar_columns(date_col))


def rate_table(deduped: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """The 13-column rate table from deduplicated typed quotes."""
    return add_calendar(add_series_features(deduped, keys)).select(*PROCESSED_COLUMNS)


RAW_QUOTE = ["date", "base_currency", "target_currency", "exchange_rate"]


def distinct_quotes(raw: DataFrame, rows_seen: Observation | None = None,
                    dates_seen: Observation | None = None) -> DataFrame:
    """Deduplicated typed quotes straight from raw snapshot rows.

    Replays are collapsed on the raw text first (a map-side partial
    aggregate), and dates are validated and parsed only on the distinct rows
    afterwards. A valid date has exactly one yyyy-MM-dd spelling, so this is
    the same as typing every row and then deduplicating, at a fraction of the
    parsing work. Corrupt rows and rows without a real date are dropped. The
    optional observations collect, during the first action, the input and
    corrupt row counts (``rows_seen``) and the undated and good row counts
    (``dates_seen``).
    """
    rows = raw
    has_corrupt = CORRUPT_COLUMN in raw.columns
    if rows_seen is not None:
        corrupt = F.col(CORRUPT_COLUMN).isNotNull() if has_corrupt else F.lit(False)
        rows = rows.observe(rows_seen, F.count(F.lit(1)).alias("input_rows"),
                            F.count_if(corrupt).alias("corrupt_rows"))
    if has_corrupt:
        rows = rows.where(F.col(CORRUPT_COLUMN).isNull())
    grouped = rows.groupBy(*RAW_QUOTE).agg(F.count(F.lit(1)).alias("_rows"))
    # Tying the parse to the aggregate's output keeps the optimizer from
    # pushing the date check below the aggregate, onto every raw row.
    typed = grouped.withColumn("trade_date", F.when(F.col("_rows") > 0, iso_date("date")))
    if dates_seen is not None:
        dated = F.col("trade_date").isNotNull()
        typed = typed.observe(
            dates_seen,
            F.coalesce(F.sum(F.when(~dated, F.col("_rows"))), F.lit(0)).alias("bad_date_rows"),
            F.coalesce(F.sum(F.when(dated, F.col("_rows"))), F.lit(0)).alias("good_rows"),
        )
    return typed.where(F.col("trade_date").isNotNull()).select(*QUOTE_KEY)


def processed_rates(raw: DataFrame) -> DataFrame:
    """The whole transform from raw snapshot rows to the published 13-column table.

    Corrupt and undated rows are dropped (``quality.corrupt_split`` lists them).
    """
    return rate_table(distinct_quotes(raw))
