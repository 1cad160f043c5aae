"""Signals on the rate table: unusual moves, and trading rules tested on history.

Both read a currency's series through the window that the rate table's own features use, so on a
freshly built table they add no shuffle. A row is judged by what was known before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark import lookups
from fxspark.functions.columns import label_lookup
from fxspark.operators.features import series_window
from fxspark.operators.marts import average_above

#: Rows of a series before its moving figures cover full frames; none of them is judged.
WARM_UP = 30


def volatility_alerts(rates: DataFrame, limit: float = 3.0) -> DataFrame:
    """Quotes that moved more than ``limit`` times as far as their currency usually had until the row before.

    The usual move is the preceding row's 30-row volatility, so a jump doesn't hide itself. Rows
    without a return, or after a series that didn't move at all, raise no alert.
    """
    series = series_window()
    judged = rates.withColumns({"_place": F.row_number().over(series),
                                "usual_volatility": F.lag("volatility_30d").over(series)})
    usual, move = F.col("usual_volatility"), F.abs("daily_return")
    return judged.where((F.col("_place") > WARM_UP) & (usual > 0) & (move > limit * usual)).select(
        "trade_date", "base_currency", "target_currency", "exchange_rate",
        label_lookup("target_currency", lookups.MARKET_GROUPS).alias("currency_group"),
        "daily_return", "usual_volatility", (move / usual).alias("times_usual"))


def strategy_backtest(rates: DataFrame) -> DataFrame:
    """What four rules of holding a currency's quote would have earned over its history.

    HOLD keeps the quote on all days, MONDAY on Mondays only, NO_FRIDAY on all days but Fridays and
    MA_CROSSOVER on days after one whose short moving average lay above the long one. Days without
    a return, and those that fall to a rate of zero, are no trades. A rule that never held has
    growth 1 and no share of winning days.
    """
    series = series_window()
    traded = rates.withColumns({"_place": F.row_number().over(series), "_above": F.lag(average_above()).over(series)}).where(
        (F.col("_place") > WARM_UP) & (F.col("daily_return") > -100))
    holds = {"HOLD": F.lit(True), "MONDAY": F.col("day_of_week") == "Mon", "NO_FRIDAY": F.col("day_of_week") != "Fri",
             "MA_CROSSOVER": F.col("_above")}
    results = traded.groupBy("target_currency").agg(*[F.struct(
        F.lit(name).alias("strategy"), F.count_if(held).alias("days"),
        F.product(F.when(held, 1 + F.col("daily_return") / 100)).alias("growth"),
        F.count_if(held & (F.col("daily_return") > 0)).alias("wins")).alias(name) for name, held in holds.items()])
    return results.select("target_currency", F.inline(F.array(*holds))).select(
        "target_currency", "strategy", "days", F.coalesce("growth", F.lit(1.0)).alias("growth"),
        F.try_divide(F.col("wins").cast("double"), F.col("days")).alias("win_share"))
