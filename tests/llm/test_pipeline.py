"""The corpus pipeline as a whole: what each stage decides shows in the next one's input."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from fxspark.llm import quality


def test_stages_build_on_each_other(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    docs, counts = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == documents.columns
        counts.append(docs.select("doc_id").distinct().count())
    assert documents.count() > counts[0] > counts[1] == counts[2] >= counts[3] > 0
    encoded = corpus_pipeline.encoded_documents(spark, docs, sf001)
    assert encoded.where("not lossless or n_tokens <> size(ids)").count() == 0
    assert encoded.count() == docs.count()


def test_copies_with_a_fifth_of_text_appended_are_removed(spark, documents):
    words = [f"w{i}" for i in range(120)]
    docs = documents(" ".join(words[:100]), " ".join(words), " ".join(words[:60]))
    assert {r.doc_id for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()} == {0, 2}


def test_quality_stage_keeps_all_documents_without_enough_labels(spark, documents, tmp_path):
    docs = documents(*(f"text {i}" for i in range(10)))
    docs.selectExpr("doc_id", "int(doc_id = 0) as quality").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.good_documents(spark, docs, str(tmp_path)).count() == 10
    model = quality.fit_rules(docs, spark.read.parquet(f"{tmp_path}/labels.parquet"))
    score = quality.score_quality(docs, model).first().score
    assert abs(score - 2 / 12) < 1e-9


def test_clashing_columns_and_empty_documents(spark, documents, tmp_path):
    names = ["secrets", "statistics", "score", "ids", "decoded"]
    # Made-up texts and a made-up password.
    docs = documents(None, "", "password=abcdef and more", "some words", "some words").withColumns({n: F.lit(n) for n in names})
    docs.selectExpr("doc_id", "1 as quality").write.parquet(f"{tmp_path}/labels.parquet")
    for rows, want in ((docs, {2: "[assign] and more", 3: "some words"}), (docs.limit(0), {})):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, str(tmp_path)).checkpoint()
            assert rows.columns == docs.columns
        assert {r.doc_id: r.text for r in rows.collect()} == want
        assert all(r[n] == n for r in rows.collect() for n in names)
        encoded = corpus_pipeline.encoded_documents(spark, rows, str(tmp_path)).collect()
        assert {r.doc_id for r in encoded} == set(want) and all(r.lossless and r.n_tokens == len(r.ids) for r in encoded)
