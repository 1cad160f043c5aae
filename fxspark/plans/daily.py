"""The whole daily run: from the responses of the rate service to every analysis, report and dashboard table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.operators import correlation, forecast, statistics, summaries
from fxspark.plans import analysis, common, dashboard, etl, ingest
from fxspark.plans import statistics as report
from fxspark.session import run_folder
from fxspark.sources import snapshots, tables
from fxspark.sources.export import csv_export
from fxspark.sources.ingest import raw_snapshot_write
from fxspark.sources.payloads import payload_file_name

#: Result tables that are also exported as CSV.
EXPORTED = ("stats_summary", "correlation_matrix", "covariance_matrix", "rolling_stats", "volatility_ranking",
            "performance_metrics", "rate_forecast")


def result_tables(rates: DataFrame) -> dict[str, DataFrame]:
    """Every analysis, report and dashboard table of one rate table, by name."""
    frame = statistics.analysis_frame(rates, keep_order=True)
    return {
        "overview": summaries.overview(rates),
        "top_volatile": summaries.top_volatile(rates),
        "monthly_performance": summaries.monthly_performance(rates),
        "weekday_effect": summaries.weekday_effect(rates),
        "region_correlation": correlation.region_correlation(rates),
        "pair_correlation": correlation.pair_correlation(rates),
        "group_correlation": correlation.group_correlation(rates),
        "stats_summary": statistics.stats_summary(frame),
        "correlation_matrix": correlation.correlation_matrix(frame),
        "covariance_matrix": correlation.covariance_matrix(frame),
        "rolling_stats": statistics.rolling_stats(frame),
        "volatility_ranking": statistics.volatility_ranking(frame),
        "performance_metrics": statistics.performance_metrics(frame),
        "rate_forecast": forecast.rate_forecast(frame, run_ts=common.RUN_TS),
        "eda_summary": statistics.eda_summary(frame),
    } | dashboard.dashboard_sheets(rates)


def run_day(payload_rows: DataFrame, root: str, table: str = "daily_currency_rates") -> DataFrame:
    """Run the day's work under ``root``; returns (output, rows) for the rate table and each result table.

    Responses are stored as snapshot files under the year and month of their fetch, one file each, and
    read back. Bad rows are counted and set aside, and the run fails if no good row is left. The rate
    table is replaced and registered, and all results come from that one stored state. They stand as
    Parquet under ``results``, those of ``EXPORTED`` also as CSV under ``exports``. Another run with
    the same root replaces them.
    """
    spark = payload_rows.sparkSession
    raw_snapshot_write(payload_rows, f"{root}/snapshots", file_name=payload_file_name("fetched_at", "payload_id"))
    etl.publish_rate_table(snapshots.raw_json_scan(spark, f"{root}/snapshots"), f"{root}/rates", table=table,
                           quarantine_path=f"{root}/quarantine")
    places = {"processed_rates": f"{root}/rates"}
    for name, result in result_tables(spark.read.parquet(f"{root}/rates")).items():
        places[name] = f"{root}/results/{name}"
        result.write.mode("overwrite").parquet(places[name])
        if name in EXPORTED:
            csv_export(spark.read.parquet(places[name]), f"{root}/exports/{name}")
    return reduce(DataFrame.unionAll, (
        spark.read.parquet(place).agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows"))
        for name, place in places.items()))


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run over all stored service responses."""
    return run_day(tables.rate_payloads(spark, tables_dir), run_folder(spark, "daily_run"))


_RESULTS_SQL = {
    "processed_rates": common.PROCESSED_RATES_SQL,
    "overview": analysis.OVERVIEW_SQL,
    "top_volatile": analysis.TOP_VOLATILE_SQL,
    "monthly_performance": analysis.MONTHLY_PERFORMANCE_SQL,
    "weekday_effect": analysis.WEEKDAY_EFFECT_SQL,
    "region_correlation": analysis.REGION_CORRELATION_SQL,
    "pair_correlation": analysis.PAIR_CORRELATION_SQL,
    "group_correlation": analysis.GROUP_CORRELATION_SQL,
    "stats_summary": report.STATS_SUMMARY_SQL,
    "correlation_matrix": report.CORRELATION_MATRIX_SQL,
    "covariance_matrix": report.COVARIANCE_MATRIX_SQL,
    "rolling_stats": report.ROLLING_STATS_SQL,
    "volatility_ranking": report.VOLATILITY_RANKING_SQL,
    "performance_metrics": report.PERFORMANCE_METRICS_SQL,
    "rate_forecast": report.RATE_FORECAST_SQL,
    "eda_summary": report.EDA_SUMMARY_SQL,
    "market_snapshot": dashboard.MARKET_SNAPSHOT_SQL,
    "rate_trends": dashboard.RATE_TRENDS_SQL,
    "volatility_risk_levels": dashboard.VOLATILITY_RISK_LEVELS_SQL,
    "risk_return": report.RISK_RETURN_SQL,
    "ma_crossover": dashboard.MA_CROSSOVER_SQL,
    "quarterly_performance": dashboard.QUARTERLY_PERFORMANCE_SQL,
    "market_kpis": dashboard.MARKET_KPIS_SQL,
}

# Expected row counts as DuckDB SQL: each table's own SQL over the flattened responses in place of snapshot rows.
DAILY_RUN_SQL = (f"WITH snapshot_quotes AS MATERIALIZED (SELECT *, NULL AS _corrupt_record FROM ({ingest.PAYLOAD_FLATTEN_SQL}))\n"
                 + "\nUNION ALL\n".join(f"SELECT '{name}' AS output, CAST(count(*) AS BIGINT) AS rows FROM ({sql})"
                                        for name, sql in _RESULTS_SQL.items()))
