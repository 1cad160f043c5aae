"""Vector compression: each part of a vector becomes the number of the nearest entry in a codebook.

The codebooks come from Lloyd's rounds: assign every part to its nearest entry, then move each
entry to the mean of its parts. Every task grows cover trees over its own vectors, once, and stores
them; a round then assigns whole subtrees and adds up their cumulative sums. Only these sums, one
for each entry, leave the tasks, so vectors are never shuffled, whatever their distribution.
All arithmetic is on whole numbers, so results don't depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.cover_tree import NODE, assign, grow, ranges
from fxspark.session import run_folder

#: Vectors whose trees are grown together.
BLOCK = 4096
#: Largest size of a scaled component; sums of squares then stay exact.
LARGEST = (1 << 24) - 1
BLOCKS = "points binary, places binary, nodes binary"


def scaled_parts(vectors: np.ndarray, scale: int, parts: int) -> np.ndarray:
    """(parts, vectors, components): whole numbers floor(scale * x)."""
    whole = np.clip(np.floor(vectors * scale), -LARGEST, LARGEST).astype(np.int32)
    return np.ascontiguousarray(whole.reshape(len(vectors), parts, vectors.shape[1] // parts).transpose(1, 0, 2))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as rows of one array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def grow_trees(vectors: DataFrame, scale: int, parts: int) -> DataFrame:
    """Blocks of vectors with their trees; the other columns travel along in ``rows``."""
    others = [f for f in vectors.schema.fields if f.name != "embedding"]
    kind = f"struct<{', '.join(f'`{f.name}`: {f.dataType.simpleString()}' for f in others)}>"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                points = scaled_parts(matrix(part["embedding"]), scale, parts)
                order, nodes = grow(points)
                rows = pa.StructArray.from_arrays([pa.concat_arrays([part[f.name]]) for f in others], [f.name for f in others])
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                     *(pa.array([x.tobytes()], pa.binary()) for x in (points, order, nodes))],
                    ["rows", "points", "places", "nodes"])

    return vectors.mapInArrow(run, f"rows array<{kind}>, {BLOCKS}")


def read_block(row: dict, parts: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Points, order and nodes of a stored block."""
    return (np.frombuffer(row["points"], np.int32).reshape(parts, -1, width), np.frombuffer(row["places"], np.int32),
            np.frombuffer(row["nodes"], NODE))


def moved_entries(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; entries without parts stay."""
    parts, entries, width = books.shape
    shared = blocks.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                points, order, nodes = read_block(row, parts, width)
                size = points.shape[1]
                ordered = points.reshape(-1, width)[order].astype(np.int64)
                sums = np.concatenate((np.zeros((1, width), np.int64), np.cumsum(ordered, axis=0)))
                starts, ends, near, places, nearest = assign(points, order, nodes, shared.value)
                np.add.at(total, starts // size * entries + near, np.column_stack((ends - starts, sums[ends] - sums[starts])))
                np.add.at(total, places // size * entries + nearest, np.column_stack((np.ones_like(places), ordered[places])))
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
             pa.array(np.repeat(total[used, 0], width)), pa.array(total[used, 1:].reshape(-1))], ["entry", "place", "n", "total"])

    sums = (blocks.select("points", "places", "nodes").mapInArrow(run, "entry long, place long, n long, total long")
            .groupBy("entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow())
    moved = books.reshape(-1, width).copy()
    moved[sums["entry"].to_numpy(), sums["place"].to_numpy()] = sums["total"].to_numpy() // sums["n"].to_numpy()
    return moved.reshape(books.shape)


def coded_rows(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """The rows of all blocks with ``code`` and ``error``."""
    parts, _, width = books.shape
    shared = blocks.sparkSession.sparkContext.broadcast(books)
    fields = blocks.schema["rows"].dataType.elementType.fields

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in ("points", "places", "nodes")}
                points, order, nodes = read_block(row, parts, width)
                starts, ends, near, places, nearest = assign(points, order, nodes, shared.value)
                codes = np.empty(len(order), np.int64)
                codes[order[ranges(starts, ends)]] = np.repeat(near, ends - starts)
                codes[order[places]] = nearest
                codes = codes.reshape(parts, -1)
                chosen = shared.value[np.arange(parts)[:, None], codes]
                error = ((points.astype(np.int64) - chosen) ** 2).sum(axis=(0, 2))
                digits = codes.T.astype(np.uint8).tobytes().hex()
                rows = batch["rows"].slice(i, 1).flatten()
                yield pa.RecordBatch.from_arrays(
                    [*rows.flatten(), pa.array([digits[j:j + 2 * parts] for j in range(0, len(digits), 2 * parts)], pa.string()),
                     pa.array(error)], [*(f.name for f in fields), "code", "error"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return blocks.mapInArrow(run, f"{columns}, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """(coded vectors, codebooks) of ``vectors`` (vec_id, embedding and any other columns).

    Components become whole numbers floor(scale * x), vectors are cut into ``parts`` equal parts.
    Codebooks start as the parts of the vectors with the smallest ids. The coded vectors have
    ``code``, two hexadecimal digits for each part, and ``error``, the squared distance to what the
    code stands for, in place of the embedding; input columns of these names are replaced. The codebooks
    are whole numbers by part, entry and place.

    Vectors that are null or hold null or non-finite components take no part, nor do those that can't be
    cut equally or are of another length than the one with the smallest id. Repeated rows count
    each time; null ids come last. Scaled components beyond 2^24 count as that limit.
    """
    if not 0 < entries <= 256:
        raise ValueError("two digits name at most 256 entries")
    spark, x = vectors.sparkSession, F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    kept = (vectors.drop("code", "error").withColumn("embedding", x.cast("array<double>"))
            .where((F.size(x) > 0) & (F.size(x) % parts == 0) & finite))
    by_id = [F.col("vec_id").asc_nulls_last(), F.col("embedding")]
    smallest = kept.orderBy(*by_id).select(F.size("embedding")).first()
    length = smallest[0] if smallest else parts
    kept = kept.where(F.size("embedding") == length)
    first = np.array([r[0] for r in kept.orderBy(*by_id).select("embedding").limit(entries).collect()]).reshape(-1, length)
    books = scaled_parts(first, scale, parts).astype(np.int64)
    root = run_folder(spark, "codes")
    grow_trees(kept, scale, parts).write.parquet(f"{root}/trees")
    blocks = spark.read.parquet(f"{root}/trees")
    for _ in range(rounds if len(first) else 0):
        books = moved_entries(blocks, books)
    coded_rows(blocks, books).write.parquet(f"{root}/codes")
    return spark.read.parquet(f"{root}/codes"), books


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors, and the errors summed by label."""
    coded, books = compress_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
