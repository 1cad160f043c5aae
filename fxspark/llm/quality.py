"""Text quality by a sparse ensemble of rules.

Boosted trees are grown on cheap statistics of labelled texts. Every path in them is a
conjunctive rule ("few distinct words and many signs"); a lasso logistic regression weighs
all rules and leaves most of them at zero. The rest compile into one column expression, so
scoring a corpus is a projection without Python, shuffles or a model to load.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add, and_

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.names import free_names
from fxspark.llm.trees import conditions, grown_trees
from fxspark.session import shared_root

#: Labelled rows that the classifier is fitted on, at most.
TRAINING_ROWS = 20_000
SIGNS = r"[!-/:-@\[-`{-~]"


def statistics(text: Column) -> dict[str, Column]:
    """What the rules look at: shares and lengths of a whole text, 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.char_length(text), F.lit(1))
    words = F.split(text, " ")
    return {
        "length": F.log1p(F.char_length(text)),
        "signs": F.regexp_count(text, F.lit(SIGNS)) / length,
        "capitals": F.regexp_count(text, F.lit("[A-ZÀ-Þ]")) / length,
        "digits": F.regexp_count(text, F.lit("[0-9]")) / length,
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "word_length": length / F.size(words),
    }


def with_statistics(documents: DataFrame, into: str = "statistics") -> DataFrame:
    """``documents`` with the array column ``into``."""
    return documents.withColumn(into, F.array(*(c.cast("double") for c in statistics(F.col("text")).values())))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctions of (statistic, limit, whether above it) and an intercept."""

    intercept: float
    rules: tuple[tuple[float, tuple], ...]

    def score(self, values: Column) -> Column:
        """Probability of good quality from an array of statistics.

        ``values`` stands in the expression once. A filter on the score, which Spark moves below the
        projection, would otherwise compute all statistics again for every condition.
        """
        def probability(v: Column) -> Column:
            terms = (F.when(holds(rule, v), F.lit(weight)).otherwise(0.0) for weight, rule in self.rules)
            return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))

        return F.transform(F.array(values), probability)[0]


def holds(rule: tuple, values: Column) -> Column:
    """Whether all conditions of a rule hold."""
    return reduce(and_, (values[i] > limit if above else values[i] <= limit for i, limit, above in rule))


def fit_rules(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, trees: int = 12, depth: int = 3,
              penalty: float = 0.001) -> RuleEnsemble:
    """Fit a rule ensemble on ``documents`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1).

    At most ``rows`` labels are used, chosen by a hash of their id; null ids and labels aren't.
    With fewer than ten rows of either label there is nothing to learn, and every text gets the
    smoothed share of good labels as its score.
    """
    shared_root(documents.sparkSession)
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
              .select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    # The chosen labels are a bounded few, so the texts stay where they are.
    known = with_statistics(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    # A fit is hundreds of short passes over these few numbers, so one partition holds them.
    training = known.select("label", "statistics", array_to_vector("statistics").alias("features")).repartition(1).checkpoint()
    counts = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if min(good, bad) < 10:
        return RuleEnsemble(log((good + 1) / (bad + 1)), ())
    grown = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(training)
    rules = sorted({rule for _, tree in grown_trees(grown) for rule in conditions(tree)})
    told = training.select("label", array_to_vector(F.array(
        *(holds(rule, F.col("statistics")).cast("double") for rule in rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(told)
    return RuleEnsemble(float(lasso.intercept), tuple(
        (float(w), rule) for w, rule in zip(lasso.coefficients, rules) if abs(w) > 1e-6))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``documents`` with ``score``, the probability (0 to 1) that a text is good.

    Null texts score as empty ones. An input column named ``score`` is replaced, all others stay.
    """
    (told,) = free_names(documents, "statistics")
    return with_statistics(documents, told).withColumn("score", model.score(F.col(told))).drop(told)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out third."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return score_quality(documents, fit_rules(documents, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
