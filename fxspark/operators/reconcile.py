"""Compare the quotes that several sources hold: who lacks a quote, and whose rates differ."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUOTE = ["trade_date", "base_currency", "target_currency"]


def reconcile_quotes(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each quote found in any of ``sources`` (name -> trade_date, codes, exchange_rate).

    ``in_<name>`` tells whether the source has a row for the quote, even one without a rate.
    ``rates_agree`` holds where all sources that have the quote know the same set of rates, so a
    revision known to all is no disagreement. Repeated rows change nothing. All sources meet in two
    aggregations, the first of which collapses repeats before anything is shuffled.
    """
    rows = reduce(DataFrame.unionAll, (
        table.select(*QUOTE, "exchange_rate", F.lit(1 << i).alias("_source")) for i, table in enumerate(sources.values())))
    # A bit for each source: those that know this rate of the quote.
    by_rate = rows.groupBy(*QUOTE, "exchange_rate").agg(F.bit_or("_source").alias("_known"))
    rated = F.when(F.col("exchange_rate").isNotNull(), F.col("_known"))
    found = by_rate.groupBy(*QUOTE).agg(
        F.bit_or("_known").alias("_any"), F.bit_and(rated).alias("_all"), F.count("exchange_rate").alias("distinct_rates"),
        F.min("exchange_rate").alias("min_rate"), F.max("exchange_rate").alias("max_rate"))
    return found.select(
        *QUOTE, *((F.col("_any").bitwiseAND(F.lit(1 << i)) != 0).alias(f"in_{name}") for i, name in enumerate(sources)),
        "distinct_rates", "min_rate", "max_rate",
        ((F.col("distinct_rates") == 0) | (F.col("_all") == F.col("_any"))).alias("rates_agree"))
