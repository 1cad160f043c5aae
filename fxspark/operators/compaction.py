"""Shrinks the raw snapshot store to the rows that bring something new."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.operators import quality
from fxspark.operators.versions import MONTH_PREFIX, run_parts, run_path
from fxspark.session import run_folder

#: What a row quotes; good rows spell a date in one way only.
QUOTED = ["date", "base_currency", "target_currency"]


def compact_snapshots(raw: DataFrame) -> DataFrame:
    """The snapshot rows without those that repeat what an earlier run already said.

    A quote's state in a file is the set of rates that it has there, a missing one included. Its rows
    stay in the first file that carries it and in each whose state differs from that in the file
    before, so a rate that comes back later stays visible. Rows equal in all columns stay once.
    Corrupt and undated rows all stay.

    For most quotes the first and last file of each rate tell all of this, so repeats are dropped where
    they are read. Only quotes whose rates alternate within a folder are compared file by file.
    """
    good, bad = quality.corrupt_split(raw)
    path = f"{run_folder(raw.sparkSession, 'compaction')}/spans"
    rate_spans(good).where("_open OR _kept").write.parquet(path)
    spans = raw.sparkSession.read.parquet(path)
    settled = spans.where("NOT _open").withColumnRenamed("_first", "snapshot_file")
    alternating = spans.where("_open").select(*(F.col(c).alias(f"_{c}") for c in QUOTED)).distinct()
    same_quote = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in QUOTED))
    compared = changes_by_file(good.join(alternating, same_quote, "left_semi"))
    return reduce(DataFrame.unionByName, (rows.select(*raw.columns) for rows in (settled, compared, bad)))


def rate_spans(good: DataFrame) -> DataFrame:
    """Distinct rows of each folder with the first and last file that hold them, ``_first`` and ``_last``.

    Spans of a quote that overlap form a chain. ``_open`` marks all spans of quotes with a chain of several
    rates, which only their single files can tell apart. Elsewhere a chain is one state, and ``_kept`` marks the
    rows of its first file if the state differs from that of the chain before.
    """
    rate = F.col("exchange_rate")
    order = Window.partitionBy(*QUOTED).orderBy("_first")
    chain = Window.partitionBy(*QUOTED, "_chain")
    spans = (good.withColumns(run_parts()).groupBy(*(c for c in good.columns if c != "snapshot_file"), "_folder")
             .agg(F.min("_run").alias("_from"), F.max("_run").alias("_to"))
             .withColumns({"_first": run_path("_from"), "_last": run_path("_to")}).drop("_folder", "_from", "_to"))
    chained = spans.withColumns({
        "_until": F.max("_last").over(order.rowsBetween(Window.unboundedPreceding, -1)), "_before": F.lag(rate).over(order)}).withColumn(
        "_starts", F.col("_until").isNull() | (F.col("_first") > F.col("_until"))).withColumns({
            "_chain": F.sum(F.col("_starts").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)),
            "_new": F.col("_starts") & (F.col("_until").isNull() | ~F.col("_before").eqNullSafe(rate))})
    several = ~F.min(rate).over(chain).eqNullSafe(F.max(rate).over(chain)) | (
        F.count(rate).over(chain).between(1, F.count(F.lit(1)).over(chain) - 1))
    return (chained.withColumns({"_several": several, "_kept": F.max("_new").over(chain) & (F.col("_first") == F.min("_first").over(chain))})
            .withColumn("_open", F.max("_several").over(Window.partitionBy(*QUOTED)))
            .drop("_until", "_before", "_starts", "_chain", "_new", "_several"))


def changes_by_file(good: DataFrame) -> DataFrame:
    """The rows of each quote's first file and of those files where its state changes.

    Files of the same run month are compared first. Only what is left of each month is compared with
    other months, so a quote that every run repeats never gathers in one task.
    """
    monthly = [*QUOTED, "_month"]
    others = [c for c in good.columns if c not in (*QUOTED, "snapshot_file")]
    states = (good.dropDuplicates().withColumn("_month", F.left("snapshot_file", F.lit(MONTH_PREFIX)))
              .repartition(*monthly).groupBy(*monthly, "snapshot_file")
              .agg(F.collect_list(F.struct(*others)).alias("_rows"))
              .withColumn("_state", F.array_sort(F.array_distinct(F.transform("_rows", lambda r: r["exchange_rate"])))))
    files = Window.partitionBy(*monthly).orderBy("snapshot_file")
    whole = files.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_month = states.withColumns({"_before": F.lag("_state").over(files), "_last": F.last("_state").over(whole)}).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("_state")))
    month_before = F.lag("_last").over(Window.partitionBy(*QUOTED).orderBy("snapshot_file"))
    kept = in_month.withColumn("_earlier", month_before).where(
        F.col("_before").isNotNull() | F.col("_earlier").isNull() | (F.col("_earlier") != F.col("_state")))
    return kept.select(*QUOTED, "snapshot_file", F.inline("_rows"))


def same_quotes(one: DataFrame, other: DataFrame) -> bool:
    """Whether two frames of the same columns hold the same distinct rows, NULLs equal."""
    sides = one.withColumn("_side", F.lit(1)).unionByName(other.withColumn("_side", F.lit(2)))
    return sides.groupBy(*one.columns).agg(F.bit_or("_side").alias("_sides")).where("_sides != 3").isEmpty()
