"""Dashboard tables: market snapshot, trends, risk levels, crossovers, quarters, KPI tiles.

Each takes an already filtered rate table or analysis frame, so a dashboard's
cross-filters are plain ``where`` clauses upstream of these operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.columns import percent_change, round_half_up, run_clock
from fxspark.operators.features import series_window
from fxspark.operators.ranking import global_row_number, tile_of

ORDER_FIELDS = ("trade_date", "exchange_rate", "base_currency")
RISK_LEVELS = ("HIGH", "MEDIUM", "LOW")


def _order_key() -> F.Column:
    """Struct ordered like the series (trade date, rate with NULL first, base)."""
    return F.struct(*ORDER_FIELDS)


def market_snapshot(rates: DataFrame) -> DataFrame:
    """Latest row per currency (NULL code included) with its rate, return, averages and volatility."""
    values = ["trade_date", "exchange_rate", "daily_return", "moving_avg_7d", "moving_avg_30d",
              "volatility_30d"]
    latest = rates.groupBy("target_currency").agg(
        F.max_by(F.struct(*values), _order_key()).alias("last"))
    return latest.select("target_currency", *[F.col(f"last.{c}").alias(c) for c in values])


def rate_trends(rates: DataFrame) -> DataFrame:
    """Every row with both averages and the rate rebased to 100 at the series' first row."""
    w = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_rate = F.first("exchange_rate").over(w)
    rebased = F.try_divide(F.col("exchange_rate") * 100.0, first_rate)
    return rates.select("trade_date", "target_currency", "exchange_rate", "moving_avg_7d",
                        "moving_avg_30d", rebased.alias("rebased_rate"))


def volatility_risk_levels(ranking: DataFrame, levels=RISK_LEVELS) -> DataFrame:
    """Rank currencies by mean volatility (ties by code) and cut them into equal tiles.

    Positions come from a range-partitioned global numbering, not a window
    over a single partition.
    """
    order = [F.col("avg_volatility").desc_nulls_last(), F.col("target_currency").asc_nulls_last()]
    ranked = global_row_number(ranking.select("target_currency", "avg_volatility"), order,
                               "risk_rank")
    total = ranking.select(F.count(F.lit(1))).scalar()
    tile = tile_of(F.col("risk_rank"), total, len(levels))
    label = F.element_at(F.array(*[F.lit(x) for x in levels]), tile)
    return ranked.select("target_currency", "avg_volatility", "risk_rank",
                         label.alias("risk_level"))


def average_above(short: int = 7, long: int = 30, digits: int = 6) -> F.Column:
    """Whether a row's short moving average lies above the long one, rounded; never with a NULL average."""
    return F.coalesce(round_half_up(f"moving_avg_{short}d", digits) > round_half_up(f"moving_avg_{long}d", digits),
                      F.lit(False))


def ma_crossover(rates: DataFrame, short: int = 7, long: int = 30, digits: int = 6) -> DataFrame:
    """Rows where the short moving average moves above, or stops being above, the long one.

    Starts once both frames are full (position ``long`` or later) and compares
    values rounded to ``digits``; a NULL average counts as not above.
    """
    w = series_window()
    ma_s, ma_l = f"moving_avg_{short}d", f"moving_avg_{long}d"
    eligible = (rates.withColumn("_pos", F.row_number().over(w))
                .where(F.col("_pos") >= long)
                .withColumn("_above", average_above(short, long, digits)))
    prev = F.lag("_above").over(w)
    flagged = eligible.withColumn("_prev", prev)
    return flagged.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("_above"))).select(
        "target_currency", "trade_date", ma_s, ma_l,
        F.when(F.col("_above"), F.lit("CROSS_ABOVE")).otherwise(F.lit("CROSS_BELOW")).alias("signal"),
    )


def quarterly_performance(rates: DataFrame) -> DataFrame:
    """Rows, mean daily return and first-to-last rate change per currency, year and quarter."""
    out = rates.groupBy("target_currency", "year", "quarter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("daily_return").alias("avg_daily_return"),
        F.min_by("exchange_rate", _order_key()).alias("first_rate"),
        F.max_by("exchange_rate", _order_key()).alias("last_rate"),
    )
    return out.withColumn("quarter_change_percent", percent_change("last_rate", "first_rate"))


def market_kpis(rates: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Headline tiles for the latest trade date: currencies, rows, share rising, data age.

    One pass: rows are summarised per trade date (one small row per date),
    then the latest date's summary is picked by ``max_by``.
    """
    per_day = rates.groupBy("trade_date").agg(
        F.count_distinct("target_currency").alias("currencies_quoted"),
        F.count(F.lit(1)).alias("rows_on_date"),
        F.count_if(F.col("daily_return") > 0).alias("rising"),
    )
    day = per_day.agg(F.max_by(F.struct(*per_day.columns), "trade_date").alias("d")).select("d.*")
    return day.select(
        F.col("trade_date").alias("latest_date"),
        "currencies_quoted",
        "rows_on_date",
        F.try_divide(F.col("rising"), F.col("rows_on_date").cast("double")).alias("positive_share"),
        F.datediff(F.to_date(run_clock(run_ts)), F.col("trade_date")).alias("days_since"),
    )


def max_drawdown(rates: DataFrame) -> DataFrame:
    """Worst peak-to-trough fall of each currency's quote, in percent.

    Per non-NULL code in series order: the running peak is the highest rate so
    far (earliest date on ties); drawdown = (rate / peak - 1) * 100; the
    trough is the row with the lowest drawdown (earliest on ties). Rows with a
    NULL rate are skipped; a series whose peak is not positive has no row.
    One window pass over the series' existing partitioning plus one aggregate.
    """
    rows = rates.where(F.col("target_currency").isNotNull() & F.col("exchange_rate").isNotNull())
    running = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = F.datediff("trade_date", F.lit("1970-01-01").cast("date"))
    peak = F.max(F.struct(F.col("exchange_rate").alias("rate"), (-days).alias("neg_day"))).over(running)
    marked = rows.withColumn("_peak", peak).where(F.col("_peak.rate") > 0)
    drawdown = (F.col("exchange_rate") / F.col("_peak.rate") - 1.0) * 100.0
    scored = marked.withColumn("_dd", drawdown)
    order = F.struct(F.col("_dd"), F.col("trade_date"), F.col("exchange_rate"), F.col("base_currency"))
    worst = scored.groupBy("target_currency").agg(
        F.min_by(F.struct("_dd", "trade_date", "exchange_rate", "_peak"), order).alias("w"))
    return worst.select(
        "target_currency",
        F.col("w._dd").alias("max_drawdown_percent"),
        F.date_add(F.lit("1970-01-01").cast("date"), -F.col("w._peak.neg_day")).alias("peak_date"),
        F.col("w._peak.rate").alias("peak_rate"),
        F.col("w.trade_date").alias("trough_date"),
        F.col("w.exchange_rate").alias("trough_rate"),
    )


def rolling_drawdown(rates: DataFrame) -> DataFrame:
    """Every row of the rate table with its series' highest rate so far and the fall from it in percent.

    The fall is NULL where the rate is, or where the peak is missing or not above 0. It runs
    over the window that the rate table's own features use, so it adds no shuffle to them.
    """
    running = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak, rate = F.col("running_peak"), F.col("exchange_rate")
    return rates.withColumn("running_peak", F.max("exchange_rate").over(running)).select(
        "trade_date", "base_currency", "target_currency", "exchange_rate", "running_peak",
        F.when(peak > 0, (rate - peak) / peak * 100).alias("drawdown_percent"))


def cross_rates(rates: DataFrame, new_base: str = "USD") -> DataFrame:
    """Quotes re-based on ``new_base`` through same-day quotes of the same original base.

    Each (trade_date, base, target) is first reduced to one rate, the largest
    non-NULL one (the last in series order when a quote was revised). Then
    rate(new_base -> X) = rate(base -> X) / rate(base -> new_base), and the
    original base itself appears as 1 / rate(base -> new_base). Quotes that already
    have base ``new_base`` are kept as they are, beside those derived through another
    base; ``via_currency`` tells them apart. The join is on
    (trade_date, base_currency), one pivot row per key, so no key gathers more
    than one day's quotes.
    """
    daily = (rates.where(F.col("target_currency").isNotNull() & F.col("exchange_rate").isNotNull())
             .groupBy("trade_date", "base_currency", "target_currency")
             .agg(F.max("exchange_rate").alias("exchange_rate")))
    pivot = (daily.where(F.col("target_currency") == new_base)
             .select("trade_date", "base_currency", F.col("exchange_rate").alias("pivot_rate"))
             .where(F.col("pivot_rate") != 0))
    others = (daily.where(F.col("target_currency") != new_base)
              .join(pivot, ["trade_date", "base_currency"])
              .select("trade_date", "target_currency",
                      (F.col("exchange_rate") / F.col("pivot_rate")).alias("exchange_rate"),
                      F.col("base_currency").alias("via_currency")))
    base_row = pivot.where(F.col("base_currency").isNotNull()).select(
        "trade_date", F.col("base_currency").alias("target_currency"),
        (F.lit(1.0) / F.col("pivot_rate")).alias("exchange_rate"),
        F.col("base_currency").alias("via_currency"))
    direct = daily.where((F.col("base_currency") == new_base) & (F.col("target_currency") != new_base)).select(
        "trade_date", "target_currency", "exchange_rate", F.col("base_currency").alias("via_currency"))
    return others.where(~F.col("via_currency").eqNullSafe(new_base)).unionByName(base_row).unionByName(direct).select(
        "trade_date", F.lit(new_base).alias("base_currency"), "target_currency", "exchange_rate",
        "via_currency")
