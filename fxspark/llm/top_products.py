"""Exact top-k search by inner product, one term at a time.

Vectors are documents over terms (their components) with whole-number weights. A tile turns
its candidates into posting lists, one for each term: which rows have it, and with what weight.
A query is a sparse row of weighted terms; each of its terms scatters weight times posting into
a dense array of scores. When all terms are in, a partial selection takes the best rows, and
the lists of all tiles are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.vector_tiles import best_in_tiles, usable_vectors

#: Queries whose dense score arrays are filled at a time.
BLOCK = 128


def products_in_tile(queries: np.ndarray, candidates: np.ndarray, k: int,
                     own: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the rows with the ``k`` highest products and any ties, as negated scores."""
    weights, columns = queries.astype(np.int64), np.ascontiguousarray(candidates.astype(np.int64).T)
    postings = [(rows, column[rows]) for column in columns for rows in [np.flatnonzero(column)]]
    for start in range(0, len(weights), BLOCK):
        block = weights[start:start + BLOCK]
        scores = np.zeros((len(block), len(candidates)), np.int64)
        for term, (rows, values) in enumerate(postings):
            for q in np.flatnonzero(block[:, term]):
                if len(rows) == len(candidates):
                    scores[q] += block[q, term] * values
                else:
                    scores[q, rows] += block[q, term] * values
        for q, row in enumerate(scores, start):
            others = np.flatnonzero(np.arange(len(row)) != own[q])
            if len(others) > k:
                least = np.partition(row[others], len(others) - k)[len(others) - k]
                others = others[row[others] >= least]
            yield q, others, -row[others]


def highest_products(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` other vectors with the highest inner product with each query.

    ``vectors`` has vec_id and embedding (whole numbers), ``is_query`` is a condition on vec_id.
    Returns query_id, rank (from 1), vec_id and score (long); ties go to smaller ids. Null and
    non-finite vectors take no part, zero vectors do.
    """
    best = best_in_tiles(usable_vectors(vectors, nonzero=False), is_query, k, products_in_tile, "long")
    return best.withColumn("score", -F.col("score"))


def highest_embedding_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five best matches of every fiftieth embedding, with components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(finite)
    return highest_products(vectors.select("vec_id", steps.alias("embedding")), F.col("vec_id") % 50 == 0)
