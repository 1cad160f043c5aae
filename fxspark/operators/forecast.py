"""Next-day rate forecasts: the 70/30 blend rule, its backtest and a fitted blend weight.

The rule predicts the next rate as w * latest rate + (1 - w) * mean of the
last seven rates, with w = 0.7. All three operators work per currency on the
analysis frame's series order with window functions, so each currency's
history is processed where it already lives after the frame's shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark import lookups
from fxspark.functions.columns import round_half_up, run_clock
from fxspark.operators.statistics import ORDER_TIE, last_rows_mean, series_positions
from fxspark.operators.features import series_window

DEFAULT_RUN_TS = dt.datetime(2026, 1, 2, 15, 0, 0)


def _complement(weight: float) -> float:
    """1 - weight without binary noise (1 - 0.7 is 0.30000000000000004 otherwise)."""
    return round(1.0 - weight, 12)


def rate_forecast(frame: DataFrame, codes: Sequence[str] = lookups.FORECAST_WATCHLIST,
                  run_ts: dt.datetime | str = DEFAULT_RUN_TS, weight: float = 0.7,
                  short: int = 7, long: int = 30, min_rows: int = 30,
                  digits: int | None = 6) -> DataFrame:
    """Forecast for each listed currency with more than ``min_rows`` rows.

    predicted_rate = weight * current_rate + (1 - weight) * mean of the last
    ``short`` rates; the ``long``-row mean is reported only. The forecast is
    dated the day after the run (``run_ts`` is a UTC instant).
    """
    rows = frame.where(F.col("target_currency").isin(*codes))
    positioned = series_positions(rows)
    per = positioned.groupBy("target_currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("rpos") == 1, F.struct("exchange_rate"))).alias("last"),
        last_rows_mean("exchange_rate", short, F.col("rpos")).alias("a_short"),
        last_rows_mean("exchange_rate", long, F.col("rpos")).alias("a_long"),
    ).where(F.col("n") > min_rows)
    ts = run_clock(run_ts)
    current = F.col("last.exchange_rate")
    predicted = F.lit(weight) * current + F.lit(_complement(weight)) * F.col("a_short")
    return per.select(
        F.col("target_currency").alias("currency"),
        F.date_format(F.date_add(F.to_date(ts), 1), "yyyy-MM-dd")
        .alias("forecast_date"),
        round_half_up(predicted, digits).alias("predicted_rate"),
        current.alias("current_rate"),
        round_half_up("a_short", digits).alias(f"{short}_day_average"),
        round_half_up("a_long", digits).alias(f"{long}_day_average"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("forecast_timestamp"),
    )


def forecast_points(frame: DataFrame, short: int = 7, warmup: int = 30) -> DataFrame:
    """Every point where the rule would have predicted: (currency, c, a, y).

    For row i of a series of m rows with warmup < i < m: c = rate of row i,
    a = mean of non-NULL rates of rows i-short+1..i, y = rate of row i+1.
    Points with any of them NULL are skipped.
    """
    rows = frame.where(F.col("target_currency").isNotNull())
    ties = [ORDER_TIE] if ORDER_TIE in rows.columns else []
    w = series_window(("target_currency",), tie_cols=ties)
    pts = rows.select(
        F.col("target_currency").alias("currency"),
        F.row_number().over(w).alias("i"),
        F.col("exchange_rate").alias("c"),
        F.avg("exchange_rate").over(w.rowsBetween(-(short - 1), 0)).alias("a"),
        F.lead("exchange_rate").over(w).alias("y"),
        F.lead(F.lit(1)).over(w).alias("has_next"),
    )
    return pts.where((F.col("i") > warmup) & F.col("has_next").isNotNull()
                     & F.col("c").isNotNull() & F.col("a").isNotNull() & F.col("y").isNotNull()
                     ).select("currency", "i", "c", "a", "y")


def forecast_backtest(frame: DataFrame, weight: float = 0.7, short: int = 7,
                      warmup: int = 30) -> DataFrame:
    """Error of every prediction the blend rule would have made, per currency."""
    pts = forecast_points(frame, short, warmup)
    err = F.col("y") - (F.lit(weight) * F.col("c") + F.lit(_complement(weight)) * F.col("a"))
    return pts.groupBy("currency").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(F.col("y") != 0, F.abs(err) / F.abs(F.col("y")) * 100.0)).alias("mean_abs_pct_error"),
    )


def forecast_weight_fit(frame: DataFrame, fixed_weight: float = 0.7, short: int = 7,
                        warmup: int = 30) -> DataFrame:
    """Least-squares blend weight per currency, with the fitted and fixed-weight RMSE.

    The weight is a per-currency window sum over the points (same partitioning
    as the points themselves), then one aggregation scores both weights.
    """
    pts = forecast_points(frame, short, warmup)
    d = F.col("c") - F.col("a")
    per = Window.partitionBy("currency")
    denom = F.sum(d * d).over(per)
    w = F.when(denom != 0, F.sum((F.col("y") - F.col("a")) * d).over(per) / denom)
    scored = pts.withColumn("w", w)

    def sq_err(weight: Column, rest: Column) -> Column:
        e = F.col("y") - (weight * F.col("c") + rest * F.col("a"))
        return e * e

    fitted = sq_err(F.col("w"), F.lit(1.0) - F.col("w"))
    fixed = sq_err(F.lit(fixed_weight), F.lit(_complement(fixed_weight)))
    return scored.groupBy("currency").agg(
        F.count(F.lit(1)).alias("points"),
        F.first("w").alias("weight"),
        F.sqrt(F.avg(fitted)).alias("rmse_fitted"),
        F.sqrt(F.avg(fixed)).alias("rmse_fixed"),
    )
