"""Token ids, decoded texts and token counts against the tokenizers library, on made-up odd texts too."""

from __future__ import annotations

import hashlib
import os
import random
from sys import getsizeof

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fxspark.llm import bpe
from fxspark.llm.bpe import decode_documents, decode_ids, encode_documents, encoder, vocabulary_strings
from fxspark.llm.token_counts import count_tokens, token_counts, transducer
from fxspark.llm.vocabulary import RecentValues, tokenizer_text

BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"
ODD = ["", " ", "  \n\t x", "a  <|endoftext|> b", "x \n<|endoftext|>  y<|startoftext|>  ", "I'll it's THE Ünïcode ٣½ 世界 😀", "x" * 5000]


def made_up_texts() -> list[str]:
    random.seed(3)
    signs = ["a", "T", "'s", " ", "  ", "\n", "\x1c", "\x85", "é", "é", "İ", "Σ", "世", "٣", "!", "<|endoftext|>", "the", "ing", " "]
    return ODD + ["".join(random.choices(signs, k=random.randint(0, 40))) for _ in range(1500)]


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def stored(spark, sf001, odd):
    return [r[0] or "" for folder in (sf001, odd)
            for r in spark.read.parquet(f"{folder}/documents.parquet").select("text").limit(300).collect()]


def test_ids_and_decoded_texts(stored):
    spec, other = tokenizer_text(BYTE_BPE), library(BYTE_BPE)
    for text in made_up_texts() + stored:
        ids = other.encode(text, add_special_tokens=False).ids
        assert encoder(spec).encode(text).tolist() == ids
        assert decode_ids(ids, vocabulary_strings(spec)) == other.decode(ids, skip_special_tokens=False)


def test_counts(stored):
    own, other = transducer(tokenizer_text(WORD_BPE)), library(WORD_BPE)
    for text in made_up_texts() + stored:
        assert sum(map(own.of_chunk.__getitem__, own.chunks(text))) == len(other.encode(text, add_special_tokens=False).ids)


def test_columns_keep_rows_and_clashing_names(spark):
    rows = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "a b", None)], "doc_id long, text string, ids string")
    spec = tokenizer_text(BYTE_BPE)
    got = decode_documents(encode_documents(rows, spec), spec)
    assert sorted((r.doc_id or 0, len(r.ids), r.decoded) for r in got.collect()) == [(0, 2, "a b"), (1, 0, ""), (1, 0, "")]
    assert encode_documents(rows.limit(0), spec).count() == 0
    counted = rows.withColumn("n", count_tokens(spark, "text", tokenizer_text(WORD_BPE)))
    assert sorted(r.n for r in counted.collect()) == [0, 0, 2]


def test_one_pass_gives_ids_and_decoded_texts(spark, documents, monkeypatch):
    monkeypatch.setattr(bpe, "PIECE", 1000)
    spec, texts = tokenizer_text(BYTE_BPE), [None, "a", "a", "x" * 3000, "", "a <|endoftext|>"] + made_up_texts()[:300]
    rows = documents(*texts).withColumn("decoded", F.lit(1)).withColumn("_both", F.lit(2))
    for r in bpe.encode_and_decode(rows, spec).collect():
        assert r.ids == encoder(spec).encode(texts[r.doc_id] or "").tolist()
        assert (r.decoded, r["_both"]) == (texts[r.doc_id] or "", 2)


def test_digests_are_those_of_the_library(spark, odd):
    other, digest = library(BYTE_BPE), lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    rows = bpe.token_digests(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = other.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), digest(",".join(map(str, ids))), digest(other.decode(ids, skip_special_tokens=False)))


def test_memo_is_bounded_in_bytes():
    memo = RecentValues(lambda key: key.encode(), size=100_000)
    for i in range(20_000):
        assert memo[f"word {i}"] == f"word {i}".encode() and memo["often"] == b"often"
    assert memo["x" * 5000] == b"x" * 5000 and "x" * 5000 not in memo
    held = sum(getsizeof(k) + getsizeof(v) for part in (memo, memo.old) for k, v in part.items())
    assert 50_000 < held < 200_000 and "often" in memo


def test_encoder_holds_each_word_once(monkeypatch):
    monkeypatch.setattr(bpe, "MEMO", 100_000)
    own = bpe.BytePairEncoder(tokenizer_text(BYTE_BPE))
    for i in range(5000):
        own.encode(f" made{i} up{i}, word{i}!")
    memos = [m for m in vars(own).values() if isinstance(m, RecentValues)]
    held = sum(getsizeof(k) + getsizeof(v) + m.ENTRY for m in memos for part in (m, m.old) for k, v in part.items())
    assert 100_000 < held < 210_000


def test_any_cut_of_a_run_gives_the_same_count():
    random.seed(5)
    own, other = transducer(tokenizer_text(WORD_BPE)), library(WORD_BPE)
    runs = ["x" * 3000, "ab" * 900, "".join(random.choices("etaoinshr", k=2500)), "".join(random.choices("aé世1!'s", k=1200)), "the" * 500]
    for run in runs:
        count, words = len(other.encode(run, add_special_tokens=False).ids), own.words(run)
        assert {own.count_pieces(words, size) for size in (1, 2, 7, 100, 1999, 10_000)} == {count}
    long = "".join(random.choices("etaoinshr", k=60_000))
    assert own.of_chunk[long] == len(other.encode(long, add_special_tokens=False).ids)


def test_counts_of_stored_texts(spark, odd):
    other = library(WORD_BPE)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    rows = token_counts(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(other.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 2048)
