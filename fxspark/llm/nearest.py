"""Nearest neighbours by a block matrix join with quantised distances.

In each tile both sides are quantised to int8 and multiplied as whole matrices. The length of
what quantisation cuts off each vector bounds how far a quantised distance can be from the true
one, so only pairs whose lower bound is within the k-th smallest upper bound can be among the
nearest. Those few are computed again from the original doubles, and the lists of all tiles are
merged by heaps. The result is exact: nothing is lost to the quantisation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.vector_tiles import best_in_tiles, usable_vectors

#: Queries of a tile that are multiplied at a time.
BLOCK = 256


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 vectors, the step of each, and the length of the part that rounding removed."""
    step = np.abs(vectors).max(axis=1) / 127
    step[step == 0] = 1
    small = np.rint(vectors / step[:, None]).astype(np.int8)
    return small, step, np.linalg.norm(vectors - small * step[:, None], axis=1)


def nearest_in_tile(queries: np.ndarray, candidates: np.ndarray, k: int,
                    own: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the candidates that can be among its ``k`` nearest, with exact distances."""
    (q8, q_step, q_cut), (c8, c_step, c_cut) = quantised(queries), quantised(candidates)
    # Sums of int8 products stay whole numbers in float32 up to 1,040 components.
    kind = np.float32 if queries.shape[1] <= 1040 else np.float64
    c_wide = c8.astype(kind).T
    c_square = (c8.astype(np.float64) ** 2).sum(axis=1) * c_step**2
    q_square = (q8.astype(np.float64) ** 2).sum(axis=1) * q_step**2
    for start in range(0, len(queries), BLOCK):
        rows = slice(start, start + BLOCK)
        product = (q8[rows].astype(kind) @ c_wide).astype(np.float64) * q_step[rows, None] * c_step
        square = q_square[rows, None] + c_square - 2 * product
        # The double arithmetic itself is off by some units in the last place.
        slack = 1e-12 * (q_square[rows, None] + c_square)
        near = np.sqrt(np.maximum(square - slack, 0)) - q_cut[rows, None] - c_cut
        far = np.sqrt(np.maximum(square + slack, 0)) + q_cut[rows, None] + c_cut
        for i, lower, upper in zip(range(start, start + BLOCK), near, far):
            if own[i] >= 0:
                lower[own[i]] = upper[own[i]] = np.inf
            limit = np.partition(upper, k - 1)[k - 1] if len(upper) > k else np.inf
            left = np.flatnonzero((lower <= limit * (1 + 1e-9)) & (np.arange(len(lower)) != own[i]))
            yield i, left, np.sqrt(((candidates[left] - queries[i]) ** 2).sum(axis=1))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of every query, by Euclidean distance.

    ``vectors`` has vec_id and embedding, ``is_query`` is a condition on vec_id. Returns
    query_id, rank (from 1), vec_id and score; ties go to smaller ids, and a query with fewer
    candidates gets them all. Null, zero and non-finite vectors take no part.
    """
    return best_in_tiles(usable_vectors(vectors, nonzero=True), is_query, k, nearest_in_tile, "double")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all embeddings."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
