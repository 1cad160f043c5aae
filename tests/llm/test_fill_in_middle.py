"""Rearranged texts against plain slicing of Python strings, on made-up odd texts too."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from fxspark.llm.fill_in_middle import fill_in_middle, middle_examples, restored

ODD = [None, "", "a", "\n", "\n\n", "a\nb", "é\n😀世界\nß", "no <M> mark\nx", "<\n<S\n>", "\r\n\x85 x\n", "x" * 300_000 + "\né" * 1000]


def expected(doc_id, text, unit):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    n, digest = len(units), hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    before, middle, after = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{after}<P>{before}<M>{middle}" if form == "spm" else f"<P>{before}<S>{after}<M>{middle}"
    return n, form, len(before), len(middle), output


@pytest.mark.parametrize("unit", ["line", "character"])
def test_outputs_and_restored_texts(documents, unit):
    texts = ODD + [t for t in ODD if t] * 3
    rows = fill_in_middle(documents(*texts), unit).withColumn("restored", restored("output", "form")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id], unit)
        assert r.restored == (texts[r.doc_id] or "")


def test_stored_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
        rows = middle_examples(spark, folder).collect()
        assert len(rows) == len(texts)
        for r in rows:
            *counts, output = expected(r.doc_id, texts[r.doc_id], "line")
            assert [r.n, r.form, r.prefix_chars, r.middle_chars] == counts
            assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
            assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_clashing_columns_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a\nb", 5, "x")] * 2, "doc_id long, text string, n int, _made string")
    got = fill_in_middle(rows).collect()
    assert len(got) == 2 and got[0] == got[1] and (got[0].n, got[0]["_made"]) == (2, "x")
    assert fill_in_middle(rows.limit(0)).count() == 0
    assert fill_in_middle(rows, percent=0).where(F.col("form") != "plain").count() == 0
