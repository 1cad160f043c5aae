"""Near copies among whole texts: a join on the Jaccard similarity of word shingles.

Two sets of, say, 85 % similarity share at least one of the first 15 % of their shingles in any fixed
order, here from rare to frequent. Documents that share such a shingle and are of about the same
size meet in a tile. In each tile hashed bitmaps are compared first: the bits that one set has and
the other lacks bound their overlap from above. Only documents that keep a possible partner bring
their whole sorted shingle arrays to a second tile, where intersections decide.

Nothing is lost to hashing or limits, and nothing grows with the square of a group's size: equal
sets are one node from the start, tiles with the same members are compared once, and a tile returns
one link for each document that joins a component in it, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxspark.llm.shingles import are_near, prefix_length, shingle_set
from fxspark.operators.graph import connected_components
from fxspark.session import run_folder

#: Words of a shingle, and the least similarity (Jaccard, percent) of near copies, unless a caller names others.
WIDTH, PERCENT = 4, 85
#: Counters that estimate how frequent a shingle is; they only order shingles, collisions do no harm.
COUNTERS = 1 << 18
#: Documents up to which the holders of a shingle are counted together in one task.
FREQUENT = 1000
#: Bits that tell which documents' shingle sets are needed; a prime, so that regular ids spread.
SLOTS = 33_554_393
#: Documents, and shingles of all of them, in a tile block, about; a larger tile is split into pairs of blocks.
BLOCK, BLOCK_SHINGLES = 4096, 4_000_000


def size_band(n: int, percent: int) -> int:
    """Near copies lie in the same band of sizes or in neighbouring ones."""
    return int(math.log(n) / math.log(100 / percent) + 1e-9)


def bitmap(shingles: np.ndarray, band: int, percent: int) -> np.ndarray:
    """The shingles as bits, two for each of the largest set of the band or more.

    The number of bits is a power of two, so a longer bitmap folds into a shorter one.
    """
    largest = (100 / percent) ** (band + 1)
    words = 1 << max(0, math.ceil(math.log2(largest / 32)))
    bits = np.zeros(words * 64, np.uint8)
    bits[(shingles >> np.uint64(8)) % np.uint64(words * 64)] = 1
    return np.packbits(bits)


def shingle_frequencies(documents: DataFrame, width: int) -> np.ndarray:
    """Number of documents by hashed shingle, over all documents: ``COUNTERS`` numbers in all."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, (shingle_set(text.as_py(), width) % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["counter", "n"])

    found = documents.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    table = found.toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[table["counter"].to_numpy()] = table["n"].to_numpy()
    return counts


SUMMARY = "doc_id long, n long, a long, b long, prefix array<long>, frequent array<long>, band int, bits binary"


def summarise(documents: DataFrame, frequencies: np.ndarray, width: int, percent: int) -> DataFrame:
    """For each document the size, fingerprint, prefix and bitmaps of its shingle set.

    Shingles of the prefix that may lie in more than ``FREQUENT`` documents are listed apart.
    """
    shared, frequent = documents.sparkSession.sparkContext.broadcast(frequencies), FREQUENT

    def one(doc_id: int | None, text: str | None) -> tuple:
        own = shingle_set(text, width)
        if not len(own):
            return doc_id, 0, 0, 0, [], [], 0, b""
        counts = shared.value[(own % np.uint64(COUNTERS)).astype(np.int64)]
        first = np.lexsort((own, counts))[:prefix_length(len(own), percent)]
        often = counts[first] > frequent
        band = size_band(len(own), percent)
        spread = own * (own >> np.uint64(32) | np.uint64(1))
        return (doc_id, len(own), int(own.sum().view(np.int64)), int(spread.sum().view(np.int64)),
                own[first[~often]].view(np.int64), own[first[often]].view(np.int64), band, bitmap(own, band + 1, percent).tobytes())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                 pa.int32(), pa.binary()]
        names = [part.split(" ")[0] for part in SUMMARY.split(", ")]
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = [one(i.as_py(), t.as_py()) for i, t in zip(*part.columns)]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    return documents.select("doc_id", "text").mapInArrow(run, SUMMARY)


def in_blocks(members: DataFrame, *keys: str) -> DataFrame:
    """Drop groups of one and split large ones: columns i and j name the pair of blocks a row is in.

    ``members`` has node and n, the size of its shingle set. Groups are measured by an aggregate
    and joined back, so no task has to hold one.
    """
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    groups = (members.groupBy(*keys).agg(F.count(F.lit(1)).alias("_members"), blocks.alias("_blocks"))
              .where("_members > 1").drop("_members"))
    own = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    return (members.join(groups, list(keys)).withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("i", F.least("_own", "_other")).withColumn("j", F.greatest("_own", "_other"))
            .drop("_blocks", "_own", "_other"))


def tiles(nodes: DataFrame) -> DataFrame:
    """(tile, band, i, j, node, n): documents that share a prefix shingle and lie within two size bands.

    Shingles with the same members give the same tile, named by a hash of these.
    """
    members = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("node").cast("decimal(20,0)")))
    holders = F.count(F.lit(1)).over(Window.partitionBy("token"))
    # Most shingles are in one document only and go here. Frequent ones, few and always shared, pass uncounted.
    shared = (nodes.select("node", "n", "band", F.explode("prefix").alias("token")).withColumn("_n", holders).where("_n > 1").drop("_n")
              .unionByName(nodes.select("node", "n", "band", F.explode("frequent").alias("token"))))
    banded = shared.select("token", "node", "n", F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    named = banded.groupBy("token", "band").agg(members.alias("m")).where("m.col1 > 1").select(
        F.col("token").alias("t"), F.col("band").alias("at"), F.xxhash64("m.col1", "m.col2").alias("tile"))
    distinct = banded.join(named, (F.col("token") == F.col("t")) & (F.col("band") == F.col("at"))).select(
        "tile", "band", "node", "n").distinct()
    return in_blocks(distinct, "tile", "band")


def possible_partners(table: pa.Table, percent: int) -> pa.Table:
    """The documents of a tile whose bitmap leaves room for a near copy.

    They are named by the smallest of them, so groups that overlap mostly become one.
    """
    sizes, nodes = table["n"].to_numpy(), table["node"].to_numpy()
    maps = [np.frombuffer(x, np.uint64) for x in table["bits"].to_pylist()]
    words = min(map(len, maps))
    bits = np.array([np.bitwise_or.reduce(x.reshape(-1, words)) for x in maps])
    possible = np.zeros(len(sizes), bool)
    step = max(1, (1 << 21) // bits.size)
    for start in range(0, len(sizes), step):
        own = slice(start, start + step)
        missing = np.bitwise_count(bits[own, None] & ~bits[None]).sum(axis=2, dtype=np.int64)
        lacking = np.bitwise_count(~bits[own, None] & bits[None]).sum(axis=2, dtype=np.int64)
        most = np.minimum(sizes[own, None] - missing, sizes[None] - lacking)
        room = are_near(most, sizes[own, None], sizes[None], percent) & (nodes[own, None] != nodes[None])
        possible[own] |= room.any(axis=1)
        possible |= room.any(axis=0)
    kept = nodes[possible]
    return pa.table({"tile": pa.array(np.full(len(kept), kept.min(initial=np.iinfo(np.int64).max))), "node": pa.array(kept),
                     "n": pa.array(sizes[possible])})


def links(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect the near copies of a tile: one for each document that joins a component."""
    nodes = table["node"].to_numpy()
    sets = [np.asarray(x.values.to_numpy(zero_copy_only=False)).view(np.uint64) for x in table["shingles"].combine_chunks()] \
        if table.num_rows else []
    order = np.argsort([len(s) for s in sets], kind="stable")
    nodes, sets = nodes[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    component, found = np.arange(len(sets)), []
    for i, own in enumerate(sets):
        # Larger sets up to the size limit that aren't connected yet; one search finds all their common shingles.
        last = np.searchsorted(sizes, 100 * len(own) // percent, side="right")
        others = i + 1 + np.flatnonzero(component[i + 1:last] != component[i])
        for part in np.array_split(others, max(1, sizes[others].sum() // 2_000_000)):
            if not len(part):
                continue
            flat = np.concatenate([sets[j] for j in part])
            at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
            common = np.add.reduceat((own[at] == flat).astype(np.int64), np.concatenate(([0], np.cumsum(sizes[part])[:-1])))
            for j in part[are_near(common, len(own), sizes[part], percent)]:
                if component[i] != component[j]:
                    component[component == component[j]] = component[i]
                    found.append((nodes[i], nodes[j]))
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"src": pa.array(pairs[:, 0]), "dst": pa.array(pairs[:, 1])})


def shingles_of(documents: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """(_node, shingles): the sorted shingle sets of the documents in ``nodes``, and few others.

    A bitmap of fixed size tells tasks which documents can be meant, so the others' texts and
    shingles are never shuffled. With very many nodes it tells less, and the join after it does all.
    """
    slot = F.pmod("node", F.lit(SLOTS)) + 1  # Spark's bitmap functions count positive values from 1
    packed = nodes.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    marks = np.zeros((SLOTS // 32768 + 1, 4096), np.uint8)
    for row in packed:
        marks[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = nodes.sparkSession.sparkContext.broadcast(marks.reshape(-1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            at = batch.column(0).to_numpy() % SLOTS
            meant = np.flatnonzero(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1)
            for start in range(0, len(meant), 500):
                part = batch.take(pa.array(meant[start:start + 500]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(
                    [shingle_set(t.as_py(), width).view(np.int64) for t in part.column(1)], pa.list_(pa.int64()))],
                    ["_node", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, "_node long, shingles array<long>")


def near_duplicates(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    Near copies are texts whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.
    ``component_id`` is the smallest id that can be reached over links between near copies, the
    document's own included. Texts without words are linked with nothing. Rows that share an id count
    as one document; rows without an id link nothing and take the component of an equal text, if any.
    """
    spark = documents.sparkSession
    root = run_folder(spark, "near_duplicates")
    summarise(documents, shingle_frequencies(documents, width), width, percent).write.parquet(f"{root}/summaries")
    summaries = spark.read.parquet(f"{root}/summaries")
    equal = ["a", "b", "n"]
    (summaries.where("n > 0 and doc_id is not null").groupBy(*equal).agg(
        F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("prefix", "frequent", "band", "bits")))
     .write.parquet(f"{root}/nodes"))
    nodes = spark.read.parquet(f"{root}/nodes")

    signed = nodes.select(F.col("node").alias("_node"), "bits")
    first = tiles(nodes).join(signed, F.col("node") == F.col("_node")).select("tile", "band", "i", "j", "node", "n", "bits")
    kept = first.groupBy("tile", "band", "i", "j").applyInArrow(lambda tile: possible_partners(tile, percent), "tile long, node long, n long")
    kept.distinct().write.parquet(f"{root}/possible")
    possible = spark.read.parquet(f"{root}/possible")

    sets = shingles_of(documents, possible, width)
    second = in_blocks(possible, "tile").join(sets, F.col("node") == F.col("_node")).select("tile", "i", "j", "node", "shingles")
    second.groupBy("tile", "i", "j").applyInArrow(lambda tile: links(tile, percent), "src long, dst long").distinct().write.parquet(f"{root}/links")
    components = connected_components(spark.read.parquet(f"{root}/links"))

    of_set = nodes.select(*equal, "node").join(components, "node", "left").select(
        *equal, F.coalesce("component", "node").alias("component_id"))
    return summaries.select("doc_id", *equal).join(of_set, equal, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def without_near_duplicates(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``documents`` with exactly one row of each component of near copies: one of the smallest id.

    Rows that share an id but not the text count as different documents. Rows without an id or
    without words stay as they are.
    """
    spark = documents.sparkSession
    root = run_folder(spark, "distinct")
    rows = documents.withColumn("_row", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), width, percent)
    components = found.where("n_shingles > 0 and doc_id is not null").select(F.col("doc_id").alias("_row"), "component_id")
    named = rows.where("_row is not null").groupBy("_row").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    components.distinct().join(named, "_row").write.parquet(f"{root}/members")
    members = spark.read.parquet(f"{root}/members")
    first = members.groupBy("component_id").agg(F.min(F.struct("id", "_row", "copies")).alias("first")).select("first.*")
    # Of equal rows with the same id all are taken out and one is put back.
    members.join(first.where("copies = 1"), "_row", "left_anti").select("_row").write.parquet(f"{root}/out")
    first.where("copies > 1").select("_row").write.parquet(f"{root}/back")
    out, back = (spark.read.parquet(f"{root}/{x}") for x in ("out", "back"))
    one_each = rows.join(back, "_row", "left_semi").dropDuplicates(["_row"])
    return rows.join(out, "_row", "left_anti").unionByName(one_each).drop("_row")
