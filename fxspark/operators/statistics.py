"""The statistics job's analyses over the analysis frame.

The analysis frame is the rate table from a cut-off date on, with missing
volatility carried forward per currency. Windows here use the same series key
and order as the rate table, so when the frame comes straight from the rate
transform Spark reuses its partitioning and sort instead of shuffling again.
Statistics skip NULLs; standard deviations are the sample form.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark import lookups
from fxspark.functions.columns import round_half_up, sharpe
from fxspark.operators.features import series_order, series_window
from fxspark.schemas import ANALYSIS_COLUMNS

DEFAULT_SINCE = dt.date(2023, 1, 1)
ORDER_TIE = "base_currency"


def forward_fill(df: DataFrame, column: str, keys: Sequence[str] = ("target_currency",),
                 default: float = 0.0) -> DataFrame:
    """Replace NULLs in ``column`` by the last earlier non-NULL value of the same series, else ``default``."""
    w = series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(column, F.coalesce(F.last(column, ignorenulls=True).over(w),
                                            F.lit(default)))


def analysis_frame(rates: DataFrame, since: dt.date | str = DEFAULT_SINCE,
                   keep_order: bool = False) -> DataFrame:
    """Rate rows from ``since`` on with volatility forward-filled per currency.

    The filter runs after the rate table's windows, so earlier history still
    feeds them. With ``keep_order`` the base currency is kept as the last
    series-order column for operators that need a total order.
    """
    cutoff = F.lit(since).cast("date")
    kept = rates.where(F.col("trade_date") >= cutoff)
    filled = forward_fill(kept, "volatility_30d")
    cols = ANALYSIS_COLUMNS + ([ORDER_TIE] if keep_order else [])
    return filled.select(*cols)


def _frame_window(frame: DataFrame, key: str = "target_currency"):
    ties = (ORDER_TIE,) if ORDER_TIE in frame.columns else ()
    return series_window((key,), tie_cols=ties)


def _order_struct(frame: DataFrame) -> Column:
    """Struct whose ordering (ascending, NULL first) is the frame's series order."""
    fields = ["trade_date", "exchange_rate"] + ([ORDER_TIE] if ORDER_TIE in frame.columns else [])
    return F.struct(*fields)


def stats_summary(frame: DataFrame, digits: int | None = 6) -> DataFrame:
    """Fifteen statistics per currency: count, mean, std, min, max, median of rate and return; volatility mean, max, std, count."""
    r, ret, vol = F.col("exchange_rate"), F.col("daily_return"), F.col("volatility_30d")
    aggs = [
        F.count(r).alias("exchange_rate_count"),
        F.avg(r).alias("exchange_rate_mean"), F.stddev_samp(r).alias("exchange_rate_std"),
        F.min(r).alias("exchange_rate_min"), F.max(r).alias("exchange_rate_max"),
        F.median(r).alias("exchange_rate_median"),
        F.avg(ret).alias("daily_return_mean"), F.stddev_samp(ret).alias("daily_return_std"),
        F.min(ret).alias("daily_return_min"), F.max(ret).alias("daily_return_max"),
        F.median(ret).alias("daily_return_median"),
        F.avg(vol).alias("volatility_30d_mean"), F.max(vol).alias("volatility_30d_max"),
        F.stddev_samp(vol).alias("volatility_30d_std"), F.count(vol).alias("volatility_30d_count"),
    ]
    out = frame.where(F.col("target_currency").isNotNull()).groupBy("target_currency").agg(*aggs)
    counts = {"exchange_rate_count", "volatility_30d_count"}
    return out.select("target_currency", *[
        F.col(c) if c in counts else round_half_up(c, digits).alias(c)
        for c in out.columns[1:]
    ])


def volatility_ranking(frame: DataFrame, digits: int | None = 6) -> DataFrame:
    """Per currency: volatility mean, max, std, count; return std, mean, min, max; highest mean volatility first."""
    vol, ret = F.col("volatility_30d"), F.col("daily_return")
    out = frame.where(F.col("target_currency").isNotNull()).groupBy("target_currency").agg(
        F.avg(vol).alias("avg_volatility"), F.max(vol).alias("max_volatility"),
        F.stddev_samp(vol).alias("volatility_std"), F.count(vol).alias("volatility_30d_count"),
        F.stddev_samp(ret).alias("return_volatility"), F.avg(ret).alias("daily_return_mean"),
        F.min(ret).alias("daily_return_min"), F.max(ret).alias("daily_return_max"),
    )
    out = out.select("target_currency", *[
        F.col(c) if c == "volatility_30d_count" else round_half_up(c, digits).alias(c)
        for c in out.columns[1:]
    ])
    return out.orderBy(F.col("avg_volatility").desc_nulls_last(), "target_currency")


def performance_metrics(frame: DataFrame, min_rows: int = 2, digits: int | None = 4) -> DataFrame:
    """Start and end rate, total return, mean return and volatility, Sharpe ratio per currency.

    First and last rows follow the frame's series order; the Sharpe ratio is
    unannualised and has no risk-free rate.
    """
    order = _order_struct(frame)
    sd = F.stddev_samp("daily_return")
    out = frame.where(F.col("target_currency").isNotNull()).groupBy("target_currency").agg(
        F.min_by("exchange_rate", order).alias("start_rate"),
        F.max_by("exchange_rate", order).alias("end_rate"),
        F.count(F.lit(1)).alias("total_days"),
        F.avg("daily_return").alias("avg_daily_return"),
        F.avg("volatility_30d").alias("avg_volatility"),
        sharpe(F.avg("daily_return"), sd).alias("sharpe_ratio"),
    ).where(F.col("total_days") >= min_rows)
    total = F.try_divide(F.col("end_rate") - F.col("start_rate"), F.col("start_rate")) * 100.0
    return out.select(
        F.col("target_currency").alias("currency"),
        round_half_up(total, digits).alias("total_return_percent"),
        "start_rate", "end_rate", "total_days", "avg_daily_return", "avg_volatility", "sharpe_ratio",
    )


def risk_return(frame: DataFrame) -> DataFrame:
    """Mean daily return, its sample standard deviation and the Sharpe ratio per currency."""
    sd = F.stddev_samp("daily_return")
    return frame.where(F.col("target_currency").isNotNull()).groupBy("target_currency").agg(
        F.avg("daily_return").alias("mean_return"),
        sd.alias("return_std"),
        sharpe(F.avg("daily_return"), sd).alias("sharpe_ratio"),
        F.count(F.lit(1)).alias("rows"),
    )


def _full_frame(agg: Column, value: str, w, n: int) -> Column:
    """``agg`` over the frame only when it holds n rows and none of them is NULL."""
    return F.when((F.count(F.lit(1)).over(w) == n) & (F.count(value).over(w) == n), agg)


def rolling_stats(frame: DataFrame, codes: Sequence[str] = lookups.ROLLING_WATCHLIST,
                  short: int = 7, long: int = 30) -> DataFrame:
    """Full-frame rolling statistics for the listed currencies.

    rolling_mean_7d / rolling_std_7d over 7 rates, rolling_mean_30d over 30
    rates, and rolling_volatility_30d = mean volatility over 7 rows (a 7-row
    mean despite the name). Each is NULL until its frame is full and free of NULLs.
    """
    w = _frame_window(frame)
    w_short = w.rowsBetween(-(short - 1), 0)
    w_long = w.rowsBetween(-(long - 1), 0)
    rows = frame.where(F.col("target_currency").isin(*codes))
    return rows.select(
        "trade_date",
        F.col("target_currency").alias("currency"),
        "exchange_rate",
        _full_frame(F.avg("exchange_rate").over(w_short), "exchange_rate", w_short, short)
        .alias("rolling_mean_7d"),
        _full_frame(F.stddev_samp("exchange_rate").over(w_short), "exchange_rate", w_short, short)
        .alias("rolling_std_7d"),
        _full_frame(F.avg("exchange_rate").over(w_long), "exchange_rate", w_long, long)
        .alias("rolling_mean_30d"),
        _full_frame(F.avg("volatility_30d").over(w_short), "volatility_30d", w_short, short)
        .alias("rolling_volatility_30d"),
        "daily_return",
        "volatility_30d",
    )


def approx_return_quantiles(frame: DataFrame, probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate return quartiles per currency (rank error about 1/accuracy), exact n, min and max.

    A per-group mergeable sketch: no group's values are ever collected in one place.
    """
    q = F.percentile_approx("daily_return", list(probabilities), accuracy)
    out = (frame.where(F.col("target_currency").isNotNull() & F.col("daily_return").isNotNull())
           .groupBy("target_currency")
           .agg(F.count("daily_return").alias("n"), q.alias("qs"),
                F.min("daily_return").alias("min_return"),
                F.max("daily_return").alias("max_return")))
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    return out.select("target_currency", "n", *[F.col("qs")[i].alias(nm) for i, nm in enumerate(names)],
                      "min_return", "max_return")


def _top_code(df: DataFrame, value: str, code: str) -> Column:
    """Scalar: the code with the highest non-NULL ``value``, ties to the lowest code; 'N/A' if none."""
    best = df.where(F.col(value).isNotNull()).agg(
        F.min_by(code, F.struct(-F.col(value), F.col(code))).alias("best"))
    return F.coalesce(best.scalar(), F.lit("N/A"))


def eda_summary(frame: DataFrame, ranking: DataFrame | None = None,
                performance: DataFrame | None = None) -> DataFrame:
    """The report's headline figures as one row.

    most_volatile_currency and best_performing_currency come from the
    published (rounded) ranking and performance tables as scalar subqueries,
    so no join of one-row frames is needed.
    """
    ranking = volatility_ranking(frame) if ranking is None else ranking
    performance = performance_metrics(frame) if performance is None else performance
    return frame.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("target_currency").alias("currencies"),
        F.min("trade_date").alias("earliest_date"),
        F.max("trade_date").alias("latest_date"),
        F.count_distinct("trade_date").alias("distinct_dates"),
        F.avg("exchange_rate").alias("avg_exchange_rate"),
        F.avg("daily_return").alias("avg_daily_return"),
        F.avg("volatility_30d").alias("avg_volatility"),
    ).select(
        "*",
        _top_code(ranking, "avg_volatility", "target_currency").alias("most_volatile_currency"),
        _top_code(performance, "total_return_percent", "currency").alias("best_performing_currency"),
    )


def last_rows_mean(value: str, n: int, position: Column) -> Column:
    """Mean of non-NULL ``value`` among rows whose position from the end is at most n."""
    return F.avg(F.when(position <= n, F.col(value)))


def series_positions(frame: DataFrame, key: str = "target_currency") -> DataFrame:
    """Add 1-based positions from the start (pos) and from the end (rpos) of each series.

    Both come from the one series window (a running row number and the series
    size), so no second sort is needed.
    """
    ties = [ORDER_TIE] if ORDER_TIE in frame.columns else []
    w = series_window((key,), tie_cols=ties)
    size = F.count(F.lit(1)).over(Window.partitionBy(key))
    return (frame.withColumn("pos", F.row_number().over(w))
            .withColumn("rpos", size - F.col("pos") + 1))


__all__ = [
    "analysis_frame", "forward_fill", "stats_summary", "volatility_ranking", "performance_metrics",
    "risk_return", "rolling_stats", "approx_return_quantiles", "eda_summary", "series_positions",
    "last_rows_mean", "series_order",
]
