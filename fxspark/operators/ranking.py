"""Global positions over a total order without funnelling rows through one task.

A window with no PARTITION BY moves every row to a single partition. Here the
rows are range-partitioned on the order columns instead; each partition
numbers its own rows and adds the number of rows in all earlier partitions.
The partitioned rows are checkpointed, because range boundaries are sampled: both
the local numbers and the offsets must come from the same partitioning.
Only one count per partition reaches the driver-side offset table, so the
broadcast is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.session import shared_root


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must be total)."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """Tile number (1..tiles) of a 1-based position when ``total`` rows are cut into
    ``tiles`` consecutive tiles whose sizes differ by at most one, larger tiles first."""
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((position - big - 1) / F.greatest(q, F.lit(1))) + 1).cast("int")
