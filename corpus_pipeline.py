"""From raw documents to token ids for a training run, in five stages.

1. quality: texts that the rule ensemble, learned from labelled documents, rejects are removed.
2. near duplicates: one document of each group of near copies stays.
3. secrets: passwords, keys and linked credential parts are replaced by their kind.
4. mixing: documents are repeated or left out to meet the target weights of the corpus tree.
5. encoding: texts become token ids, checked by decoding them again.

A stage reads what the one before it wrote, so a lost executor costs only work of its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm import bpe, mixing, near_duplicates, quality, secrets
from fxspark.llm.vocabulary import tokenizer_text
from fxspark.session import run_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is more likely good than bad; all of them if the labels are too few to tell."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~quality.held_out(F.col("doc_id")))
    model = quality.fit_rules(docs, labels)
    if not model.rules:
        return docs
    scored = quality.score_quality(docs, model)
    return scored.where("score >= 0.5").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: texts that share 80 % of their five-word shingles."""
    return near_duplicates.without_near_duplicates(docs, width=5, percent=80).select(docs.columns)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with secrets replaced; n_chars follows the new text."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target mix, one row for each epoch that reads them."""
    return mixing.mix_corpus(docs).select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    spec = tokenizer_text("byte_bpe_50k.json")
    return bpe.encode_and_decode(docs, spec).select(
        "doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", documents_without_secrets),
    ("mixing", mixed_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's result."""
    root = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
