"""fxspark: exchange-rate analytics on Spark.

The library turns raw rate payloads and JSON snapshot files into a clean,
deduplicated daily rate table (returns, moving averages, volatility and
calendar parts), publishes it as a partitioned Parquet table, and computes
summaries, correlations, rankings, forecasts and dashboard tables on it.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
operators, so Catalyst plans, prunes and pushes down the whole chain.
"""

__version__ = "0.1.0"
