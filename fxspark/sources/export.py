"""CSV export of result tables, long or pivoted wide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Texts are written and read back exactly, spaces included.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files with header lines, replacing ``path``.

    Every task writes its own part, so the last stage of the result runs in parallel.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def pivot_wide(long: DataFrame, row: str, column: str, value: str,
               label: str = "target_currency") -> DataFrame:
    """Pivot a long (row, column, value) matrix to one row per ``row``, columns in code order.

    The row label column is named ``label``. The column values are found by
    Spark itself; a wide export only makes sense for a modest number of codes.
    """
    codes = sorted(r[0] for r in long.select(column).distinct().collect())
    wide = long.groupBy(row).pivot(column, codes).agg(F.first(value))
    return wide.withColumnRenamed(row, label).orderBy(label)
