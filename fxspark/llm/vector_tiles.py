"""Exhaustive vector search laid out as a grid of tiles.

Queries and candidates are dealt into groups by a hash of their id, and every pair of groups
meets in one task. Group sizes are fixed, so a tile's memory has a bound at any table size;
more rows make more tiles. A tile returns its best few candidates for each query, and the
partial lists of a query are merged with a heap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a group, about: a tile holds both groups and their distances block by block.
QUERIES, CANDIDATES = 2048, 16384


def usable_vectors(vectors: DataFrame, nonzero: bool) -> DataFrame:
    """(vec_id, embedding as doubles) of the vectors that can be compared.

    Null, empty or non-finite vectors and null ids take no part, with ``nonzero`` nor do zero
    vectors. An id has one vector: repeated rows count once, and of several vectors the
    smallest (in array order) stands for the id.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    kept = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & finite))
    if nonzero:
        kept = kept.where(F.exists(x, lambda v: v != 0))
    return kept.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as one array."""
    flat = column.combine_chunks()
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def best_in_tiles(vectors: DataFrame, is_query, k: int, kernel: Callable, score_type: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` smallest scores of each query, ties to smaller ids.

    ``kernel(queries, candidates, k, own)`` gets two matrices and, for each query, the row of its
    own vector among the candidates (-1: not there). It yields (query row, candidate rows, scores) with at least
    the ``k`` smallest scores of the tile. Vectors of different length aren't compared.
    """
    total = vectors.agg(F.count_if(is_query), F.count(F.lit(1))).first()
    grid = (-(-max(total[0], 1) // QUERIES), -(-max(total[1], 1) // CANDIDATES))
    vectors = vectors.withColumn("size", F.size("embedding"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = (vectors.where(is_query).withColumn("q", F.pmod(F.xxhash64("vec_id"), F.lit(grid[0])).cast("int"))
            .withColumn("c", every(grid[1])))
    right = (vectors.withColumn("c", F.pmod(F.xxhash64("vec_id"), F.lit(grid[1])).cast("int"))
             .withColumn("q", every(grid[0])))
    kind = pa.float64() if score_type == "double" else pa.int64()
    partial = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", kind)])

    def tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not (queries.num_rows and candidates.num_rows):
            return partial.empty_table()
        ids, others = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
        order = np.argsort(others)
        at = np.minimum(np.searchsorted(others, ids, sorter=order), len(others) - 1)
        own = np.where(others[order[at]] == ids, order[at], -1)
        found = [(np.full(len(rows), ids[q]), others[rows], scores)
                 for q, rows, scores in kernel(matrix(queries["embedding"]), matrix(candidates["embedding"]), k, own)]
        if not found:
            return partial.empty_table()
        out = []
        for query, rows, scores in found:
            best = np.lexsort((rows, scores))[:k]
            out.append((query[best], rows[best], scores[best]))
        return pa.table([np.concatenate(x) for x in zip(*out)], schema=partial)

    keys = ("q", "c", "size")
    lists = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        tile, f"query_id long, vec_id long, score {score_type}")
    return merge_lists(lists, k, kind, score_type)


def merge_lists(lists: DataFrame, k: int, kind: pa.DataType, score_type: str) -> DataFrame:
    """The ``k`` smallest scores of each query over all its partial lists, with their ranks.

    Rows arrive sorted by query, so a task holds one heap of ``k`` entries at a time.
    """
    schema = pa.schema([("query_id", pa.int64()), ("rank", pa.int32()), ("vec_id", pa.int64()), ("score", kind)])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, heap, done = None, [], []

        def close():
            best = sorted((-score, -vec) for score, vec in heap)
            done.extend((current, rank, vec, score) for rank, (score, vec) in enumerate(best, 1))

        def packed():
            rows = [list(x) for x in zip(*done)] or [[], [], [], []]
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(rows, schema)], schema=schema)

        for batch in batches:
            for query, vec, score in zip(*(c.to_pylist() for c in batch.columns)):
                if query != current:
                    close()
                    current, heap = query, []
                entry = (-score, -vec)
                if len(heap) < k:
                    heappush(heap, entry)
                elif entry > heap[0]:
                    heapreplace(heap, entry)
            yield packed()
            done = []
        close()
        yield packed()

    return (lists.repartition("query_id").sortWithinPartitions("query_id")
            .mapInArrow(merge, f"query_id long, rank int, vec_id long, score {score_type}"))
