"""The rates a quote carried over time, and the rate that holds on each calendar day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.columns import iso_date
from fxspark.operators import quality

QUOTE = ["trade_date", "base_currency", "target_currency"]
#: Leading characters of a file path that name its run month. Paths that share them are neighbours in path order.
MONTH_PREFIX = 19
#: The last 20 characters of a file path that ends with its run time.
RUN_TIME = r"^[0-9]{8}_[0-9]{6}\.json\z"


def run_parts(path: str = "snapshot_file") -> dict[str, Column]:
    """A file path as ``_folder``, the text before its run time, and ``_run``, the run time as a number.

    Paths with the same ``_folder`` are in the order of ``_run``. Its extremes are found by hashing, where those of
    texts need every row sorted. A path without a run time is ``_folder`` as a whole, with -1.
    """
    end = F.right(path, F.lit(20))
    stamped = end.rlike(RUN_TIME)
    return {"_folder": F.when(stamped, F.left(path, F.char_length(path) - 20)).otherwise(F.col(path)),
            "_run": F.when(stamped, F.translate(end, "_.json", "").try_cast("long")).otherwise(-1)}


def run_path(run: str) -> Column:
    """The file path that ``run_parts`` took apart."""
    digits = F.lpad(F.col(run).cast("string"), 14, "0")
    return F.when(F.col(run) < 0, F.col("_folder")).otherwise(
        F.concat("_folder", F.left(digits, F.lit(8)), F.lit("_"), F.right(digits, F.lit(6)), F.lit(".json")))


def rated_quotes(raw: DataFrame) -> DataFrame:
    """(quote, snapshot_file, exchange_rate) of the good snapshot rows that hold a rate."""
    good, _ = quality.corrupt_split(raw)
    return good.where(F.col("exchange_rate").isNotNull()).select(
        iso_date("date").alias("trade_date"), *QUOTE[1:], "snapshot_file", "exchange_rate")


def unchanged_runs(rates: DataFrame, keys: list[str]) -> DataFrame:
    """Join rows of one key that follow each other (by ``valid_from``) with the same rate, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy("valid_from")
    changed = ~F.lag("exchange_rate").over(order).eqNullSafe(F.col("exchange_rate"))
    return (rates.withColumn("_changed", changed.cast("int"))
            .withColumn("version", F.sum("_changed").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "version")
            .agg(F.max("exchange_rate").alias("exchange_rate"), F.min("valid_from").alias("valid_from"),
                 F.sum("files").alias("files")))


def quote_versions(raw: DataFrame) -> DataFrame:
    """One row for each rate a quote carried: from which file on, until which, and in how many files.

    Files count in path order, which is run order; a file with several rates of a quote counts with
    the largest. Runs of equal rates are joined within each run month first, so a quote that every
    file repeats arrives as a few rows where its months meet.
    """
    by_month = [*QUOTE, "_month"]
    rates = (rated_quotes(raw).withColumn("_month", F.left("snapshot_file", F.lit(MONTH_PREFIX)))
             .repartition(*by_month)
             .groupBy(*by_month, F.col("snapshot_file").alias("valid_from"))
             .agg(F.max("exchange_rate").alias("exchange_rate"), F.lit(1).cast("long").alias("files")))
    versions = unchanged_runs(unchanged_runs(rates, by_month).drop("version", "_month"), QUOTE)
    following = F.lead("valid_from").over(Window.partitionBy(*QUOTE).orderBy("version"))
    return versions.select(*QUOTE, F.col("version").cast("int"), "exchange_rate", "valid_from",
                           following.alias("valid_to"), "files")


def latest_rates(raw: DataFrame) -> DataFrame:
    """Every quote with the rate it has in the latest file that carries it, the largest one there.

    Each rate is reduced to its last run in a folder first, which takes no sort of the raw rows.
    """
    last = rated_quotes(raw).withColumns(run_parts()).groupBy(*QUOTE, "exchange_rate", "_folder").agg(F.max("_run").alias("_run"))
    return last.groupBy(*QUOTE).agg(
        F.max(F.struct(run_path("_run").alias("file"), "exchange_rate"))["exchange_rate"].alias("exchange_rate"))


def daily_rate_calendar(raw: DataFrame) -> DataFrame:
    """The rate of each currency pair on every day from its first to its last quote.

    A quote's rate is the one in the latest file that carries it. It holds until the day before the
    pair's next quote, so weekends and gaps take the last known rate and nothing is carried back.
    """
    latest = latest_rates(raw)
    series = Window.partitionBy("base_currency", "target_currency").orderBy("trade_date")
    until = F.coalesce(F.date_sub(F.lead("trade_date").over(series), 1), "trade_date")
    days = latest.withColumn("_until", until).withColumn(
        "calendar_date", F.explode(F.sequence("trade_date", "_until")))
    return days.select("calendar_date", "base_currency", "target_currency", "exchange_rate",
                       F.col("trade_date").alias("rate_date"),
                       F.datediff("calendar_date", "trade_date").alias("days_old"))
