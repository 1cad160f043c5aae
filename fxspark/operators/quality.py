"""Input quality: quarantine unusable snapshot rows, type the rest, audit gaps.

Snapshot rows come from a permissive JSON reader: a file that cannot be
parsed yields one row whose ``_corrupt_record`` holds the text, and some
records carry dates that are not real calendar dates. Those rows are split off
with a reason instead of failing the run or silently vanishing.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fxspark.functions.columns import iso_date
from fxspark.schemas import CORRUPT_COLUMN

REASON_CORRUPT = "corrupt"
REASON_BAD_DATE = "bad_date"


class NoValidRowsError(RuntimeError):
    """Raised when a run has no usable row left to publish."""


def bad_reason(df: DataFrame, date_col: str = "date") -> Column:
    """'corrupt' for unparsed files, 'bad_date' for rows without a real yyyy-MM-dd date, else NULL."""
    reason = F.when(iso_date(date_col).isNull(), F.lit(REASON_BAD_DATE))
    if CORRUPT_COLUMN in df.columns:
        reason = F.when(F.col(CORRUPT_COLUMN).isNotNull(), F.lit(REASON_CORRUPT)).otherwise(reason)
    return reason


def with_reason(raw: DataFrame, date_col: str = "date") -> DataFrame:
    """The raw rows with a ``reason`` column, NULL on good rows."""
    return raw.withColumn("reason", bad_reason(raw, date_col))


def corrupt_split(raw: DataFrame, date_col: str = "date",
                  observation: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Split raw snapshot rows into (good, bad).

    Good rows keep the input columns; bad rows add ``reason``. Good plus bad
    is exactly the input. When an ``Observation`` is passed, the good and bad
    counts are collected as a side effect of the first action on the tagged
    frame, so no extra pass over the data is spent on counting.
    """
    tagged = with_reason(raw, date_col)
    if observation is not None:
        tagged = tagged.observe(
            observation,
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(F.col("reason").isNull()).alias("good_rows"),
            F.count_if(F.col("reason") == REASON_CORRUPT).alias("corrupt_rows"),
            F.count_if(F.col("reason") == REASON_BAD_DATE).alias("bad_date_rows"),
        )
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def split_counts(raw: DataFrame, date_col: str = "date") -> DataFrame:
    """One row of good and bad counts, by reason, in a single pass."""
    reason = bad_reason(raw, date_col)
    return raw.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(reason.isNull()).alias("good_rows"),
        F.count_if(reason.isNotNull()).alias("bad_rows"),
        F.count_if(reason == REASON_CORRUPT).alias("corrupt_rows"),
        F.count_if(reason == REASON_BAD_DATE).alias("bad_date_rows"),
    )


def typed_rates(good: DataFrame, date_col: str = "date") -> DataFrame:
    """Typed base rates from good rows: date as DATE, codes and rate unchanged, repeats kept."""
    return good.select(
        iso_date(date_col).alias("trade_date"),
        F.col("base_currency").cast("string"),
        F.col("target_currency").cast("string"),
        F.col("exchange_rate").cast("double"),
    )


def require_rows(df: DataFrame, what: str = "valid rows") -> None:
    """Fail the run when ``df`` is empty (one cheap limit-1 job)."""
    if df.isEmpty():
        raise NoValidRowsError(f"no {what} remain after quality checks")
