"""The nightly ETL job and the quality and audit views around it.

``publish_rate_table`` is the job: quarantine bad rows, fail when nothing is
left, build the rate table, count missing volatility, write partitioned
Parquet and register it in the catalog. The counts are collected with
``observe`` during the write itself, so the job makes one pass over the
input instead of one per check.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fxspark.operators import audit, features, quality, versions
from fxspark.plans import common
from fxspark.schemas import PROCESSED_COLUMNS
from fxspark.session import run_folder
from fxspark.sources import catalog, snapshots, tables

log = logging.getLogger(__name__)


@dataclass
class PublishReport:
    """What one run of the rate-table job did."""

    table: str
    path: str
    quality: dict = field(default_factory=dict)
    volatility: dict = field(default_factory=dict)


def publish_rate_table(raw: DataFrame, path: str, database: str = catalog.DEFAULT_DATABASE,
                       table: str = catalog.DEFAULT_TABLE,
                       quarantine_path: str | None = None) -> PublishReport:
    """Run the ETL over raw snapshot rows and publish the partitioned rate table at ``path``.

    Bad rows (corrupt files, unusable dates) are counted and, when
    ``quarantine_path`` is given, written there with their reason. Raises
    ``NoValidRowsError`` when no good row remains.
    """
    spark = raw.sparkSession
    rows_seen, dates_seen = Observation("rows"), Observation("dates")
    # Emptiness is tested on raw rows: the scan stops at the first good row
    # instead of running the whole deduplication an extra time.
    good, _ = quality.corrupt_split(raw)
    quality.require_rows(good, "valid snapshot rows")
    base = features.distinct_quotes(raw, rows_seen, dates_seen)
    built = features.add_calendar(features.add_series_features(base, keep_frame_counts=True))
    vol_obs = Observation("volatility")
    observed = built.observe(
        vol_obs,
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("volatility_inputs") < 2).alias("null_before_fill"),
        F.count_if(F.col("volatility_30d").isNull()).alias("null_after_fill"),
    )
    catalog.parquet_partitioned_write(observed.select(*PROCESSED_COLUMNS), path)
    if quarantine_path is not None:
        _, bad = quality.corrupt_split(raw)
        bad.write.mode("overwrite").parquet(quarantine_path)
    name = catalog.catalog_register(spark, path, database, table)
    report = PublishReport(name, path, {**rows_seen.get, **dates_seen.get}, dict(vol_obs.get))
    log.info("published %s", asdict(report))
    return report


def processed_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the rate table from the stored snapshot rows and return it as registered."""
    out = run_folder(spark, "processed_rates")
    report = publish_rate_table(tables.snapshot_quotes(spark, tables_dir), f"{out}/table",
                                quarantine_path=f"{out}/quarantine")
    return spark.table(report.table).select(*PROCESSED_COLUMNS)


def snapshot_file_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same job straight from raw snapshot file texts."""
    out = run_folder(spark, "snapshot_file_etl")
    raw = snapshots.snapshot_file_scan(tables.snapshot_files(spark, tables_dir))
    report = publish_rate_table(raw, f"{out}/table", table="processed_currency_rates_from_files",
                                quarantine_path=f"{out}/quarantine")
    return spark.table(report.table).select(*PROCESSED_COLUMNS)


def catalog_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions of the published table, as registered, with their row counts."""
    out = run_folder(spark, "catalog_partitions")
    report = publish_rate_table(tables.snapshot_quotes(spark, tables_dir), f"{out}/table")
    return catalog.table_partitions(spark, report.table)


def corrupt_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows that are corrupt or undated, with the reason."""
    _, bad = quality.corrupt_split(tables.snapshot_quotes(spark, tables_dir))
    return bad


def typed_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = quality.corrupt_split(tables.snapshot_quotes(spark, tables_dir))
    return quality.typed_rates(good)


def dedupe_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.distinct_quotes(tables.snapshot_quotes(spark, tables_dir))


def calendar_check(spark: SparkSession, tables_dir: str, lo: str = "2022-12-30",
                   hi: str = "2023-01-05") -> DataFrame:
    """Calendar columns of rate-table rows around the 2022/2023 boundary."""
    r = common.rates(spark, tables_dir)
    return (r.where(F.col("trade_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
            .select("trade_date", "year", "month", "quarter", "month_name", "day_of_week"))


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing volatility before and after the ETL's zero fill and the frame's forward fill."""
    return audit.null_audit(tables.snapshot_quotes(spark, tables_dir))


def rate_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.rate_revisions(tables.snapshot_quotes(spark, tables_dir))


def quote_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.quote_versions(tables.snapshot_quotes(spark, tables_dir))


def daily_rate_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.daily_rate_calendar(tables.snapshot_quotes(spark, tables_dir))


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.series_coverage(dedupe_rates(spark, tables_dir))


def snapshot_replay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.snapshot_replay_audit(tables.snapshot_quotes(spark, tables_dir))


def approx_distinct_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.approx_distinct_quotes(tables.snapshot_quotes(spark, tables_dir))


# Expected results of the ETL and audit queries as DuckDB SQL.
_GOOD_DATE = ("coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
              "AND try_cast(date AS DATE) IS NOT NULL, false)")
GOOD_ROW_SQL = f"(_corrupt_record IS NULL AND {_GOOD_DATE})"

PROCESSED_RATES_SQL = common.PROCESSED_RATES_SQL
TYPED_RATES_SQL = common.TYPED_RATES_SQL
DEDUPE_RATES_SQL = common.DEDUPE_RATES_SQL

CORRUPT_SPLIT_SQL = f"""
SELECT *, CASE WHEN _corrupt_record IS NOT NULL THEN 'corrupt' ELSE 'bad_date' END AS reason
FROM snapshot_quotes WHERE NOT {GOOD_ROW_SQL}
"""

CATALOG_PARTITIONS_SQL = common.over_rates("""
SELECT year, month, CAST(count(*) AS BIGINT) AS row_count FROM r GROUP BY year, month
ORDER BY year, month
""")

CALENDAR_CHECK_SQL = common.over_rates("""
SELECT trade_date, year, month, quarter, month_name, day_of_week FROM r
WHERE trade_date BETWEEN DATE '2022-12-30' AND DATE '2023-01-05'
""")

NULL_AUDIT_SQL = common.over_rates(f"""
, c AS (
  SELECT count(daily_return) OVER (PARTITION BY target_currency ORDER BY {common.SERIES_ORDER_SQL}
         ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS inputs, volatility_30d
  FROM r)
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE inputs < 2) AS BIGINT) AS null_before_fill,
  CAST(count(*) FILTER (WHERE volatility_30d IS NULL) AS BIGINT) AS null_after_fill,
  (SELECT CAST(count(*) FILTER (WHERE volatility_30d IS NULL) AS BIGINT) FROM f)
    AS frame_null_after_fill
FROM c
""")

RATE_REVISIONS_SQL = f"""
WITH g AS (
  SELECT CAST(date AS DATE) AS trade_date, base_currency, target_currency, exchange_rate, snapshot_file
  FROM snapshot_quotes WHERE {GOOD_ROW_SQL} AND exchange_rate IS NOT NULL),
latest AS (
  SELECT trade_date, base_currency, target_currency, exchange_rate AS latest_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_date, base_currency, target_currency
                                 ORDER BY snapshot_file DESC, exchange_rate DESC) AS rn FROM g)
  WHERE rn = 1)
SELECT g.trade_date, g.base_currency, g.target_currency,
  CAST(count(DISTINCT g.exchange_rate) AS BIGINT) AS versions,
  min(g.exchange_rate) AS min_rate, max(g.exchange_rate) AS max_rate,
  any_value(l.latest_rate) AS latest_rate,
  CAST(count(DISTINCT g.snapshot_file) AS BIGINT) AS files
FROM g JOIN latest l ON g.trade_date = l.trade_date
  AND g.base_currency IS NOT DISTINCT FROM l.base_currency
  AND g.target_currency IS NOT DISTINCT FROM l.target_currency
GROUP BY g.trade_date, g.base_currency, g.target_currency
HAVING count(DISTINCT g.exchange_rate) >= 2
"""

QUOTE_VERSIONS_SQL = f"""
WITH g AS (
  SELECT CAST(date AS DATE) AS trade_date, base_currency, target_currency, snapshot_file,
    max(exchange_rate) AS exchange_rate
  FROM snapshot_quotes WHERE {GOOD_ROW_SQL} AND exchange_rate IS NOT NULL
  GROUP BY 1, 2, 3, 4),
l AS (
  SELECT *, lag(exchange_rate) OVER (PARTITION BY trade_date, base_currency, target_currency
                                     ORDER BY snapshot_file) AS previous FROM g),
v AS (
  SELECT *, count(*) FILTER (WHERE previous IS DISTINCT FROM exchange_rate) OVER (
    PARTITION BY trade_date, base_currency, target_currency ORDER BY snapshot_file) AS version FROM l)
SELECT trade_date, base_currency, target_currency, CAST(version AS INTEGER) AS version,
  min(exchange_rate) AS exchange_rate, min(snapshot_file) AS valid_from,
  lead(min(snapshot_file)) OVER (PARTITION BY trade_date, base_currency, target_currency
                                 ORDER BY version) AS valid_to,
  CAST(count(*) AS BIGINT) AS files
FROM v GROUP BY trade_date, base_currency, target_currency, version
"""

DAILY_RATE_CALENDAR_SQL = f"""
WITH known AS (SELECT * FROM ({QUOTE_VERSIONS_SQL}) WHERE valid_to IS NULL),
days AS (
  SELECT base_currency, target_currency,
    unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS day
  FROM known GROUP BY base_currency, target_currency)
SELECT CAST(day AS DATE) AS calendar_date, d.base_currency, d.target_currency,
  arg_max(exchange_rate, trade_date) AS exchange_rate, max(trade_date) AS rate_date,
  CAST(date_diff('day', max(trade_date), CAST(day AS DATE)) AS INTEGER) AS days_old
FROM days d JOIN known k ON k.base_currency IS NOT DISTINCT FROM d.base_currency
  AND k.target_currency IS NOT DISTINCT FROM d.target_currency AND k.trade_date <= d.day
GROUP BY day, d.base_currency, d.target_currency
"""

SERIES_COVERAGE_SQL = f"""
WITH q AS ({common.DEDUPE_RATES_SQL}),
s AS (
  SELECT target_currency, min(trade_date) AS first_date, max(trade_date) AS last_date,
    CAST(count(DISTINCT trade_date) AS BIGINT) AS quote_days, CAST(count(*) AS BIGINT) AS rows,
    count(DISTINCT trade_date) FILTER (WHERE isodow(trade_date) <= 5) AS weekday_days,
    CAST(count(*) FILTER (WHERE exchange_rate IS NULL) AS BIGINT) AS null_rate_rows
  FROM q WHERE target_currency IS NOT NULL GROUP BY target_currency),
rev AS (
  SELECT target_currency, count(*) AS revised_days FROM (
    SELECT target_currency, trade_date FROM q
    WHERE target_currency IS NOT NULL AND exchange_rate IS NOT NULL
    GROUP BY target_currency, trade_date HAVING count(DISTINCT exchange_rate) >= 2)
  GROUP BY target_currency)
SELECT s.target_currency, first_date, last_date, quote_days, rows,
  CAST((SELECT count(*) FROM generate_series(first_date, last_date, INTERVAL 1 DAY) t(d)
        WHERE isodow(d) <= 5) - weekday_days AS BIGINT) AS missing_weekdays,
  CAST(coalesce(revised_days, 0) AS BIGINT) AS revised_days, null_rate_rows
FROM s LEFT JOIN rev ON s.target_currency = rev.target_currency
"""

SNAPSHOT_REPLAY_AUDIT_SQL = f"""
WITH t AS (SELECT *, {GOOD_ROW_SQL} AS good FROM snapshot_quotes),
files AS (
  SELECT snapshot_file, max({{'y': run_year, 'm': run_month}}).y AS run_year,
    max({{'y': run_year, 'm': run_month}}).m AS run_month, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE good) AS BIGINT) AS good_rows
  FROM t GROUP BY snapshot_file),
pf AS (
  SELECT DISTINCT snapshot_file, CAST(date AS DATE) AS trade_date, base_currency, target_currency,
    exchange_rate FROM t WHERE good),
dq AS (SELECT snapshot_file, count(*) AS distinct_quotes FROM pf GROUP BY snapshot_file),
fs AS (SELECT min(snapshot_file) AS snapshot_file FROM pf
       GROUP BY trade_date, base_currency, target_currency, exchange_rate),
nq AS (SELECT snapshot_file, count(*) AS new_quotes FROM fs GROUP BY snapshot_file)
SELECT files.snapshot_file, run_year, run_month, rows, good_rows,
  CAST(coalesce(distinct_quotes, 0) AS BIGINT) AS distinct_quotes,
  CAST(coalesce(new_quotes, 0) AS BIGINT) AS new_quotes
FROM files LEFT JOIN dq ON files.snapshot_file = dq.snapshot_file
  LEFT JOIN nq ON files.snapshot_file = nq.snapshot_file
"""
