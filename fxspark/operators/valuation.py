"""Amounts and holdings in many currencies, valued by the stored rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.lookups import DEFAULT_BASE
from fxspark.operators.correlation import return_dates, returns_pivot


def convert_amounts(amounts: DataFrame, quotes: DataFrame, to: str = DEFAULT_BASE) -> DataFrame:
    """Adds ``rate_date``, ``exchange_rate`` and ``converted`` to rows of ``amount_date, currency, amount``.

    ``quotes`` holds one rate for each trade_date, base_currency and target_currency. An amount takes
    its currency's latest rate of base ``to`` on or before its date, however old. Amounts without such
    a rate stay, with NULLs. Rates are looked up once for each currency and day that occurs, and the
    few days found are joined to the amounts, so a currency that most amounts are in needs no large window.
    Quotes of currencies without amounts are dropped first; the broadcast lets Spark do so below the
    aggregates that ``quotes`` comes from.
    """
    held = F.broadcast(amounts.select(F.col("currency").alias("target_currency")).distinct())
    rates = quotes.where(F.col("base_currency") == to).join(held, "target_currency", "left_semi").select(
        F.col("target_currency").alias("currency"), F.col("trade_date").alias("amount_date"),
        F.struct(F.col("trade_date").alias("rate_date"), "exchange_rate").alias("_rate"))
    asked = amounts.select("currency", "amount_date").where("currency IS NOT NULL AND amount_date IS NOT NULL").distinct()
    until = Window.partitionBy("currency").orderBy("amount_date", F.col("_rate").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    known = (rates.unionByName(asked, allowMissingColumns=True)
             .withColumn("_known", F.last("_rate", ignorenulls=True).over(until))
             .where(F.col("_rate").isNull()).drop("_rate"))
    same = F.col("currency") == to
    return (amounts.join(known, ["currency", "amount_date"], "left")
            .withColumns({"rate_date": F.when(same, F.col("amount_date")).otherwise(F.col("_known.rate_date")),
                          "exchange_rate": F.when(same, 1.0).otherwise(F.col("_known.exchange_rate"))})
            .withColumn("converted", F.try_divide("amount", "exchange_rate")).drop("_known"))


def portfolio_risk(holdings: DataFrame, frame: DataFrame) -> DataFrame:
    """What each book of ``book, currency, value`` rows could lose in a day, by every past day's returns.

    A rising quote means a weaker currency, so a day's profit is minus the value times the return of
    the zero-filled return grid. Returns of -100 percent or less come from unusable rates and are left
    out. ``var_95`` and ``var_99`` are the losses that one day in 20 and one in 100 reached,
    ``expected_shortfall_95`` is the mean loss of the worst day in 20; all are NULL without a grid.
    Holdings are summed by book and currency first, and a book's profits are as many as the grid has days.
    """
    usable = frame.where(F.coalesce(F.col("daily_return") > -100, F.lit(True)))
    returns = returns_pivot(usable).withColumnRenamed("target_currency", "currency")
    days = return_dates(usable).select(F.count(F.lit(1))).scalar()
    positions = (holdings.groupBy("book", "currency").agg(F.sum("value").alias("value"))
                 .withColumn("net_value", F.sum("value").over(Window.partitionBy("book"))))
    profits = positions.join(returns, "currency", "left").groupBy("book", "trade_date").agg(
        F.max("net_value").alias("net_value"), F.sum(-F.col("value") * F.col("daily_return") / 100).alias("profit"))
    books = profits.groupBy("book").agg(
        F.max("net_value").alias("net_value"), F.array_sort(F.collect_list("profit")).alias("_profits")).withColumn("days", days)

    def worst(share: int) -> Column:
        return F.ceil(F.col("days") / share).cast("int")

    def loss(share: int) -> Column:
        """A book without any currency of the grid has no profits listed: all of them are 0."""
        return F.when(F.col("days") > 0, 0.0 - F.coalesce(F.get("_profits", worst(share) - 1), F.lit(0.0)))

    total = F.aggregate(F.slice("_profits", 1, worst(20)), F.lit(0.0), lambda sum_, profit: sum_ + profit)
    return books.select("book", "net_value", "days", loss(20).alias("var_95"), loss(100).alias("var_99"),
                        F.try_divide(0.0 - total, worst(20)).alias("expected_shortfall_95"))
