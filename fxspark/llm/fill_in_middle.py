"""Fill-in-the-middle examples: a text is cut in three and its middle moves to the end.

Cuts fall between lines or characters, while the text itself is UTF-8 bytes. A sparse index
holds only the characters of several bytes: their positions and the bytes that they take beyond
one. A binary search in it converts a cut from bytes to code points or back; between the
entries, and so in all of an ASCII text, both counts move together and plain arithmetic does.
Each row is handled on its own, without a shuffle.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.names import free_names

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Forms of the result: the text as it is, prefix-suffix-middle, suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"
RESULT = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                    ("output", pa.string())])


class WideCharacters:
    """The characters of a UTF-8 text that take more than one byte."""

    def __init__(self, data: np.ndarray):
        self.at_byte = np.flatnonzero(data >= 0xC0)
        first = data[self.at_byte]
        self.excess = np.concatenate(([0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))))
        self.at_point = self.at_byte - self.excess[:-1]

    def points(self, at: np.ndarray) -> np.ndarray:
        """Code points before byte positions ``at``, which lie between characters."""
        return at - self.excess[np.searchsorted(self.at_byte, at)]

    def bytes(self, at: np.ndarray) -> np.ndarray:
        """Bytes before code-point positions ``at``."""
        return at + self.excess[np.searchsorted(self.at_point, at)]


def line_edges(data: np.ndarray) -> np.ndarray:
    """Byte positions where lines begin, and the end of the text; a line keeps its line break."""
    ends = np.flatnonzero(data == 0x0A) + 1
    rest = [len(data)] if len(data) and (not len(ends) or ends[-1] < len(data)) else []
    return np.concatenate(([0], ends, rest)).astype(np.int64)


def rearranged(text: bytes, key: str, unit: str, percent: int, spm_percent: int) -> tuple:
    """The fields of ``RESULT`` for one text; ``key`` decides where it is cut and in which form."""
    data = np.frombuffer(text, np.uint8)
    wide = WideCharacters(data)
    edges = line_edges(data) if unit == "line" else None
    n = int(wide.points(len(data))) if edges is None else len(edges) - 1
    digest = sha256(key.encode()).hexdigest()
    first, second, chosen, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= percent or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, text
    cuts = np.sort([first % (n + 1), second % (n + 1)])
    a, b = wide.bytes(cuts) if edges is None else edges[cuts]
    before, upto = cuts if edges is None else wide.points(edges[cuts])
    form = SPM if order % 100 < spm_percent else PSM
    parts = [(PREFIX, text[:a]), (SUFFIX, text[b:])]
    ordered = [*(parts if form == PSM else parts[::-1]), (MIDDLE, text[a:b])]
    return n, form, int(before), int(upto - before), b"".join(mark.encode() + part for mark, part in ordered)


def fill_in_middle(documents: DataFrame, unit: str = "line", seed: int = 7, percent: int = 100,
                   spm_percent: int = 50) -> DataFrame:
    """``documents`` (doc_id, text) with their texts rearranged for fill-in-the-middle training.

    Adds n (the text's lines or characters, by ``unit``), form, prefix_chars and middle_chars
    (code points, null if plain) and output; input columns of these names are replaced. About
    ``percent`` of the texts are rearranged, ``spm_percent`` of these with the suffix first. Texts
    that are empty or hold one of the marks stay plain, so every output can be read back. A null
    text is empty, a null id an empty key; rows with the same id are cut alike.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unit is line or character, not {unit!r}")

    @F.arrow_udf("struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>")
    def rows(texts: pa.Array, keys: pa.Array) -> pa.Array:
        made = [rearranged(text.as_buffer().to_pybytes() if text.is_valid else b"", key, unit, percent, spm_percent)
                for text, key in zip(texts, keys.to_pylist())]
        columns = zip(*made) if made else [[]] * RESULT.num_fields
        return pa.StructArray.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, RESULT)], fields=list(RESULT))

    (made,) = free_names(documents, "made")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    kept = [c for c in documents.columns if c not in RESULT.names]
    return documents.withColumn(made, rows("text", key)).select(*kept, *(f"{made}.{name}" for name in RESULT.names))


def restored(output: Column | str, form: Column | str) -> Column:
    """The original text of an output of ``fill_in_middle``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == PSM, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SPM, F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def middle_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document is cut by lines, with digests of the output and of the text read back from it."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(documents).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
