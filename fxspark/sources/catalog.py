"""Publishing the rate table: partitioned Parquet, catalog registration, analysis scan.

The table is partitioned by the trade date's year and month. Before writing,
rows are rebalanced on those columns (an adaptive shuffle that splits large
months and merges small ones), so each month lands in a few well-sized files
instead of one file per task per month, and no single task has to write a
whole busy month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.schemas import ANALYSIS_COLUMNS, PROCESSED_RATES_DDL
from fxspark.session import qualified

DEFAULT_DATABASE = "currency_analytics_processed"
DEFAULT_TABLE = "processed_currency_rates"
PARTITION_COLUMNS = ("year", "month")


def parquet_partitioned_write(df: DataFrame, path: str,
                              partition_cols=PARTITION_COLUMNS, mode: str = "overwrite",
                              dynamic: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols``.

    ``dynamic`` replaces only the partitions present in ``df`` and leaves the
    others untouched; otherwise ``overwrite`` replaces the whole table.
    """
    writer = (df.hint("rebalance", *partition_cols).write.mode(mode)
              .partitionBy(*partition_cols))
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def catalog_register(spark: SparkSession, path: str, database: str = DEFAULT_DATABASE,
                     table: str = DEFAULT_TABLE, ddl: str = PROCESSED_RATES_DDL,
                     partition_cols=PARTITION_COLUMNS) -> str:
    """Create the database and an external Parquet table over ``path``, then load its partitions.

    An existing table that points elsewhere is re-pointed; being external,
    dropping its definition leaves every data file in place.
    """
    name = f"{database}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(name):
        location = (spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
                    .where(F.col("col_name") == "Location").select("data_type").first())
        if location is None or location[0].rstrip("/") != qualified(spark, path).rstrip("/"):
            spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    return name


def table_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Partitions the catalog knows for ``name`` with their row counts, from the table itself."""
    return (spark.table(name).groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("year", "month"))


def catalog_partition_specs(spark: SparkSession, name: str) -> list[str]:
    """Partition specs as the catalog lists them (``year=2023/month=1``)."""
    return [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]


def analysis_scan(rates: DataFrame, since: dt.date | str = dt.date(2023, 1, 1)) -> DataFrame:
    """The five analysis columns from ``since`` on, with the implied year filter for partition pruning.

    The table is partitioned by year and month but filtered on trade_date, so
    the extra ``year >= year(since)`` predicate lets the scan skip whole years.
    """
    cutoff = F.lit(since).cast("date")
    cols = ANALYSIS_COLUMNS + [c for c in ("base_currency",) if c in rates.columns]
    return (rates.where((F.col("year") >= F.year(cutoff)) & (F.col("trade_date") >= cutoff))
            .select(*cols))


def raw_schema_discovery(spark: SparkSession, root: str, database: str = "currency_raw",
                         table: str = "raw_currency_data", multi_line: bool = True,
                         partition_cols=PARTITION_COLUMNS) -> str:
    """Infer the union schema and folder partitions of the JSON files under ``root`` and
    register them as a raw table.

    The record schema is inferred by a distributed pass over every file (fields
    that appear in only some files are included; unparsable files add the
    corrupt-record column). The ``year=``/``month=`` folders become integer
    partition columns and replace record fields of the same name, as for any
    partitioned table. Partitions are loaded afterwards, so folders that
    arrived since the last discovery are picked up.
    """
    reader = (spark.read.option("multiLine", multi_line).option("mode", "PERMISSIVE")
              .option("pathGlobFilter", "*.json"))
    records = reader.option("recursiveFileLookup", True).json(root).schema
    data = [f"`{f.name}` {f.dataType.simpleString()}" for f in records.fields
            if f.name not in partition_cols]
    ddl = ", ".join(data + [f"`{c}` int" for c in partition_cols])
    name = f"{database}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    partitioned = f"PARTITIONED BY ({', '.join(partition_cols)}) " if partition_cols else ""
    spark.sql(
        f"CREATE TABLE {name} ({ddl}) USING json "
        f"OPTIONS (multiLine '{str(multi_line).lower()}', mode 'PERMISSIVE', pathGlobFilter '*.json') "
        f"{partitioned}LOCATION '{root}'")
    if partition_cols:
        spark.catalog.recoverPartitions(name)
    return name
