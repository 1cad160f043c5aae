"""Vector codes against plain Lloyd rounds over all pairs, with ties, copies and unusable vectors."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from fxspark.llm import codes
from fxspark.llm.codes import compress_vectors, vector_codes


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks of vectors in the order of their ids."""
    pieces = np.floor(vectors.astype(np.float64) * 256).astype(np.int64).reshape(len(vectors), parts, -1)
    books = pieces[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = ((pieces[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = distance.argmin(axis=2)
        if turn < rounds:
            for p in range(parts):
                for e in set(nearest[:, p].tolist()):
                    own = pieces[nearest[:, p] == e, p]
                    books[p, e] = own.sum(axis=0) // len(own)
    return ["".join(f"{c:02x}" for c in row) for row in nearest], distance.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("block", [4096, 70])
def test_codes_are_those_of_plain_rounds(spark, monkeypatch, block):
    monkeypatch.setattr(codes, "BLOCK", block)
    random = np.random.default_rng(8)
    vectors = np.concatenate([random.normal(0, 0.2, (900, 12)), random.integers(-2, 3, (500, 12)) / 4, np.zeros((100, 12))])
    vectors = random.permutation(vectors)
    unusable = [(5000, None), (5001, [1.0, None] + [0.0] * 10), (5002, [float("inf")] * 12), (5003, [0.0] * 9), (5004, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + unusable
    table = spark.createDataFrame([(i, v, "x", i % 3) for i, v in rows], "vec_id long, embedding array<double>, code string, places int")
    coded, books = compress_vectors(table.repartition(3), parts=4, entries=20, rounds=3)
    want, errors, want_books = plain_codes(vectors, 4, 20, 3)
    assert (books == want_books).all()
    got = {r.vec_id: (r.code, r.error, r.places) for r in coded.collect()}
    assert got == {i: (c, e, i % 3) for i, (c, e) in enumerate(zip(want, errors))}


def test_few_repeated_and_no_vectors(spark):
    table = spark.createDataFrame([(None, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>")
    coded, books = compress_vectors(table, parts=2)
    assert sorted((r.vec_id or 0, r.code, r.error) for r in coded.collect()) == [(0, "0202", 0), (1, "0000", 0), (1, "0000", 0)]
    assert books.tolist() == [[[128], [128], [256]], [[128], [128], [0]]]
    assert compress_vectors(table.limit(0), parts=2)[0].count() == 0


def test_stored_embeddings(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
        kept = sorted((r for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)), key=lambda r: r.vec_id)
        want, errors, books = plain_codes(np.array([r.embedding for r in kept]), 16, 64, 2)
        by_label = defaultdict(int)
        for r, e in zip(kept, errors):
            by_label[r.label] += int(e)
        digest = sha256(",".join(map(str, books.reshape(-1))).encode()).hexdigest()
        assert sorted(map(tuple, vector_codes(spark, folder).collect())) == [
            (r.vec_id, c, e, by_label[r.label], digest) for r, c, e in zip(kept, want, errors)]
