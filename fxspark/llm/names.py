"""Keeping helper columns apart from the columns of the caller."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_names(frame: DataFrame, *names: str) -> list[str]:
    """``names`` with as many underscores in front as keep them apart from the columns of ``frame``."""
    taken, mark = {c.lower() for c in frame.columns}, "_"
    while any(f"{mark}{name}".lower() in taken for name in names):
        mark += "_"
    return [f"{mark}{name}" for name in names]


def with_result(documents: DataFrame, work: Callable[[DataFrame], DataFrame], result: str, into: str | None = None) -> DataFrame:
    """``documents`` with column ``result`` of ``work``, named ``into``, which may replace an input column.

    ``work`` gets the text alone and the whole row packed beside it, so its columns can have any names.
    """
    packed = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("_packed_row"), "text")
    into = into or result
    return work(packed).select(*(F.col(f"_packed_row.`{c}`") for c in documents.columns if c != into), F.col(result).alias(into))
