"""Byte-pair encoding and decoding of whole texts.

A word starts as a doubly linked list of byte symbols. A priority queue holds the
merge rank of every neighbouring pair; the lowest rank (leftmost on ties) is merged
first, its new neighbours join the queue, and entries whose pair has meanwhile
changed are skipped when they surface. Decoding concatenates the vocabulary strings.

Words repeat, so each Python worker keeps one memo of encoded words and runs of words, bounded in bytes. Texts are
handled in pieces of about a megabyte, and encoding and decoding share one pass, so a worker's
memory depends on neither the table nor the size of Spark's batches. Tasks need only their own
rows: no shuffle, and a lost executor costs its running tasks.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.names import free_names
from fxspark.llm.vocabulary import WHITE_SPACE, RecentValues, byte_characters, parsed, token_bytes, tokenizer_text

#: Bytes of the texts, or of the ids, that are handled at a time; a longer text is handled alone.
PIECE = 1 << 20
#: Bytes of each generation of the memo of encoded words.
MEMO = 24 << 20
#: How byte-level vocabularies split a text into words: contractions, then runs of letters,
#: numbers or other signs with at most one leading space, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def merge_symbols(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply ranked ``merges`` {(left, right): (rank, merged)} to a word's symbols."""
    end = len(symbols)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    queue = [(merges[pair][0], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapify(queue)
    while queue:
        rank, i = heappop(queue)
        j = after[i]
        if symbols[i] < 0 or j == end:
            continue
        found = merges.get((symbols[i], symbols[j]))
        if found is None or found[0] != rank:
            continue
        symbols[i], symbols[j] = found[1], -1
        after[i] = k = after[j]
        if k < end:
            before[k] = i
            right = merges.get((found[1], symbols[k]))
            if right:
                heappush(queue, (right[0], i))
        h = before[i]
        if h >= 0:
            left = merges.get((symbols[h], found[1]))
            if left:
                heappush(queue, (left[0], h))
    return [s for s in symbols if s >= 0]


class BytePairEncoder:
    """Encoder for one byte-level BPE tokenizer file (its JSON text).

    The memo holds ids as packed 32-bit integers, so a text's ids are one concatenation of bytes.
    """

    def __init__(self, spec: str):
        content = parsed(spec)
        vocabulary = content["model"]["vocab"]
        pairs = (p if isinstance(p, list) else p.split(" ") for p in content["model"]["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
                       for rank, (a, b) in enumerate(pairs)}
        self.byte_ids = [vocabulary[c] for c in byte_characters()]
        self.special = {t["content"]: packed([t["id"]]) for t in content["added_tokens"]}
        self.split_special = re.compile(
            "(" + "|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")"
        ) if self.special else None
        self.runs = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+").findall
        self.words = regex.compile(WORDS.replace(r"[^\s", f"[^{WHITE_SPACE}").replace(r"\S", f"[^{WHITE_SPACE}]")
                                   .replace(r"\s", f"[{WHITE_SPACE}]")).findall
        self.of_run = RecentValues(self._run, MEMO)

    def _run(self, run: str) -> bytes:
        """A single word is merged; the words of a longer run are runs themselves and share its memo."""
        words = self.words(run)
        if len(words) > 1:
            return b"".join(map(self.of_run.__getitem__, words))
        return packed(merge_symbols([self.byte_ids[b] for b in run.encode()], self.merges))

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.of_run.__getitem__, self.runs(text)))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text. Special strings in it become their own id."""
        if any(s in text for s in self.special):
            ids = b"".join(self.special.get(part) or self._plain(part) for part in self.split_special.split(text))
        else:
            ids = self._plain(text)
        return np.frombuffer(ids, np.int32)


def packed(ids: list[int]) -> bytes:
    """Token ids as 32-bit integers."""
    return array("i", ids).tobytes()


@lru_cache(maxsize=2)
def encoder(spec: str) -> BytePairEncoder:
    """One encoder (and word memo) per tokenizer file and Python worker."""
    return BytePairEncoder(spec)


@lru_cache(maxsize=2)
def vocabulary_strings(spec: str) -> dict[int, bytes]:
    """The bytes of every token id, special tokens included."""
    content = parsed(spec)
    strings = {i: token_bytes(t) for t, i in content["model"]["vocab"].items()}
    return strings | {t["id"]: t["content"].encode() for t in content["added_tokens"]}


def decode_ids(ids: list[int], strings: dict[int, bytes]) -> str:
    """The text of token ids; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(strings.__getitem__, ids)).decode("utf-8", "replace")


def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows in slices of about ``PIECE`` bytes."""
    for batch in batches:
        text = pa.types.is_string(batch.type) or pa.types.is_large_string(batch.type)
        sizes = pc.fill_null(pc.binary_length(batch) if text else pc.multiply(pc.list_value_length(batch), 4), 0)
        numbers = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // PIECE
        edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def token_ids(texts: pa.Array, own: BytePairEncoder) -> pa.ListArray:
    """Token ids of texts; a repeated text that follows its copy isn't encoded again."""
    ids, last = [np.empty(0, np.int32)], ""
    for text in texts:
        text = text.as_py() or ""
        ids.append(ids[-1] if text == last else own.encode(text))
        last = text
    ends = np.cumsum([0, *map(len, ids[1:])], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))


def texts_of(ids: pa.ListArray, strings: dict[int, bytes]) -> pa.Array:
    """The texts that lists of token ids stand for."""
    return pa.array([decode_ids(x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else [], strings)
                     for x in ids], pa.string())


def encode(spark: SparkSession, text: Column | str, spec: str) -> Column:
    """Token ids (array<int>) of a string column; null and empty texts give an empty array."""
    shared = spark.sparkContext.broadcast(spec)

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (token_ids(texts, encoder(shared.value)) for texts in pieces(batches))

    return ids_of(text)


def decode(spark: SparkSession, ids: Column | str, spec: str) -> Column:
    """The text of an array of token ids; a null array gives an empty text."""
    shared = spark.sparkContext.broadcast(spec)

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (texts_of(lists, vocabulary_strings(shared.value)) for lists in pieces(batches))

    return text_of(ids)


def round_trip(spark: SparkSession, text: Column | str, spec: str) -> Column:
    """struct<ids, decoded>: token ids of a string column and the text decoded from them, in one pass."""
    shared = spark.sparkContext.broadcast(spec)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in pieces(batches):
            ids = token_ids(texts, encoder(shared.value))
            yield pa.StructArray.from_arrays([ids, texts_of(ids, vocabulary_strings(shared.value))], ["ids", "decoded"])

    return both(text)


def encode_documents(documents: DataFrame, spec: str) -> DataFrame:
    """``documents`` with ``ids``, the token ids of each whole text.

    An input column named ``ids`` is replaced; all other columns, repeated rows and
    rows with null keys are kept as they are.
    """
    return documents.withColumn("ids", encode(documents.sparkSession, "text", spec))


def decode_documents(encoded: DataFrame, spec: str) -> DataFrame:
    """Encoded documents with ``decoded``, the text their ``ids`` stand for."""
    # The coalesce keeps Spark from chaining both functions, which would encode every text twice.
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return encoded.withColumn("decoded", decode(encoded.sparkSession, ids, spec))


def encode_and_decode(documents: DataFrame, spec: str) -> DataFrame:
    """``documents`` with ``ids`` and ``decoded``, as the two functions above give them, by one Python step."""
    (both,) = free_names(documents, "both")
    return (documents.withColumn(both, round_trip(documents.sparkSession, "text", spec))
            .withColumns({"ids": F.col(f"{both}.ids"), "decoded": F.col(f"{both}.decoded")}).drop(both))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    spec = tokenizer_text("byte_bpe_50k.json")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(documents, spec).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
