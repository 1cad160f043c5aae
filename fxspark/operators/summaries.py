"""Aggregate views of the rate table: overview, top volatility, monthly and weekday effects.

Each is a single grouped aggregation; Spark runs it as a map-side partial
aggregate followed by one exchange on the grouping keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark import lookups
from fxspark.functions.columns import label_lookup, weekday_position


def overview(rates: DataFrame) -> DataFrame:
    """One row: rows, distinct currencies, first and last date, mean rate over all currencies."""
    return rates.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("target_currency").alias("unique_currencies"),
        F.min("trade_date").alias("earliest_date"),
        F.max("trade_date").alias("latest_date"),
        F.avg("exchange_rate").alias("avg_exchange_rate"),
    )


def top_volatile(rates: DataFrame, k: int = 10) -> DataFrame:
    """The k currencies with the highest mean volatility, with largest daily gain and loss.

    Rows with NULL volatility are ignored; ties go to the lower code and a NULL
    code sorts last. Planned as a top-k (no global sort of the groups).
    """
    per_currency = (
        rates.where(F.col("volatility_30d").isNotNull())
        .groupBy("target_currency")
        .agg(
            F.avg("volatility_30d").alias("avg_volatility"),
            F.max("daily_return").alias("max_daily_gain"),
            F.min("daily_return").alias("max_daily_loss"),
        )
    )
    return per_currency.orderBy(
        F.col("avg_volatility").desc_nulls_last(), F.col("target_currency").asc_nulls_last()
    ).limit(k)


def monthly_performance(rates: DataFrame) -> DataFrame:
    """Mean rate, return and volatility per (year, month, currency) of the trade date."""
    return (
        rates.groupBy("year", "month", "target_currency")
        .agg(
            F.avg("exchange_rate").alias("avg_rate"),
            F.avg("daily_return").alias("avg_daily_return"),
            F.avg("volatility_30d").alias("avg_volatility"),
        )
        .orderBy("year", "month", "target_currency")
    )


def weekday_effect(rates: DataFrame) -> DataFrame:
    """Mean return and volatility per weekday, Monday first.

    ``trading_days`` counts rows over all currencies, not distinct dates.
    """
    return (
        rates.groupBy("day_of_week")
        .agg(
            F.avg("daily_return").alias("avg_return"),
            F.avg("volatility_30d").alias("avg_volatility"),
            F.count(F.lit(1)).alias("trading_days"),
        )
        .orderBy(weekday_position("day_of_week"))
    )


def currency_groups(rates: DataFrame,
                    groups: dict[str, tuple[str, ...]] = lookups.MARKET_GROUPS) -> DataFrame:
    """Each distinct currency (NULL included) with its market group, 'OTHER' if unlisted."""
    return (rates.select("target_currency").distinct()
            .withColumn("currency_group", label_lookup("target_currency", groups)))


def currency_regions(rates: DataFrame,
                     regions: dict[str, tuple[str, ...]] = lookups.REGIONS) -> DataFrame:
    """Each distinct currency (NULL included) with its region, 'OTHER' if unlisted."""
    return (rates.select("target_currency").distinct()
            .withColumn("currency_region", label_lookup("target_currency", regions)))
