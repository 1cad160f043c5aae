"""Toxicity by a weighted lexicon, matched however its words are disguised.

Texts are folded first: look-alike letters of other scripts and digits that stand for letters
become plain ones, signs become spaces. An Aho-Corasick automaton then finds all words, stems and
phrases of the lexicon in one pass. A word inside an exception phrase ("killer whale") doesn't
count. The weights found, over the logarithm of the text's length, give the score.

The lexicon is learned from labelled texts. A word, or a stem with any ending, belongs in it if toxic
texts use it far more often than chance allows. Texts that use it in the same surroundings count
once, so copies of one text don't make its words suspicious.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from functools import lru_cache
from math import log

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.names import free_names
from fxspark.session import run_folder, shared_root

#: Labelled rows that lexicon and score are fitted on, at most.
TRAINING_ROWS = 20_000
#: Letters of other scripts by the Latin letter they look like.
LOOK_ALIKES = {"a": "аαɑ", "b": "ьβ", "c": "сϲ", "d": "ԁ", "e": "еε", "g": "ɡ", "h": "һ", "i": "іιı", "j": "ј", "k": "кκ",
               "l": "ӏ", "m": "м", "n": "ո", "o": "оοσ", "p": "рρ", "q": "ԛ", "s": "ѕ", "t": "тτ", "u": "υս", "v": "ѵν",
               "w": "ԝω", "x": "хχ", "y": "уγ"}
#: Digits by the letter they are written for.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
FOLDS = str.maketrans({sign: letter for letter, signs in LOOK_ALIKES.items() for sign in signs} | DIGITS)
SIGNS = re.compile(r"[\W_]+")
#: Characters of the shortest and longest stems. In a lexicon, a stem ends in a hyphen.
STEMS = (3, 12)


def folded(text: str) -> str:
    """The words of a text in plain small letters, with one space before, between and after them."""
    return f" {SIGNS.sub(' ', unicodedata.normalize('NFKC', text).lower().translate(FOLDS)).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of words and stems, phrases in which they are harmless, and how a score follows from both."""

    weights: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = ()
    intercept: float = 0.0
    slope: float = 1.0


@lru_cache(maxsize=4)
def automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """One automaton per lexicon and process: length, weight (none for exceptions) and whether it is a stem."""
    found = ahocorasick.Automaton()
    for phrase, weight in [*lexicon.weights, *((e, None) for e in lexicon.exceptions)]:
        stem = phrase.endswith("-")
        padded = folded(phrase)[:-1] if stem else folded(phrase)
        found.add_word(padded, (len(padded), weight, stem))
    found.make_automaton()
    return found


def matched_weight(text: str, lexicon: Lexicon) -> float:
    """Sum of the weights of all lexicon words in a folded text that lie in no exception phrase."""
    if not lexicon.weights:
        return 0.0
    spans = [(end + 1 - length, end + 1, weight) for end, (length, weight, stem) in automaton(lexicon).iter(text)
             if not stem or text[end + 1] != " "]
    harmless = sorted((start, end) for start, end, weight in spans if weight is None)
    if not harmless:
        return float(sum(weight for _, _, weight in spans))
    total, i, reach = 0.0, 0, 0
    for start, end, weight in sorted((s for s in spans if s[2] is not None), key=lambda s: s[0]):
        while i < len(harmless) and harmless[i][0] <= start:
            reach = max(reach, harmless[i][1])
            i += 1
        total += weight if end > reach else 0.0
    return total


def strength(text: Column | str, lexicon: Lexicon) -> Column:
    """Matched weight over the logarithm of the number of words, 0 for null and empty texts."""
    @F.arrow_udf("struct<weight: double, words: long>")
    def search(texts: pa.Array) -> pa.Array:
        weights, words = [], []
        for text in texts:
            plain = folded(text.as_py() or "")
            weights.append(matched_weight(plain, lexicon))
            words.append(max(plain.count(" ") - 1, 0))
        return pa.StructArray.from_arrays([pa.array(weights, pa.float64()), pa.array(words, pa.int64())], ["weight", "words"])

    # The array keeps Spark from searching a text once for each field.
    return F.transform(F.array(search(text)), lambda found: found["weight"] / F.log2(found["words"] + 2))[0]


def labelled_texts(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(text, label, key, words) of at most ``rows`` labels, chosen by a hash of their id; ``words`` is folded."""
    @F.arrow_udf("array<string>")
    def fold(column: pa.Array) -> pa.Array:
        return pa.array([folded(text.as_py() or "").split() for text in column], pa.list_(pa.string()))

    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
              .select("doc_id", F.col("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", "label", F.xxhash64("text").alias("key"), fold("text").alias("words"))


def terms(word: Column) -> Column:
    """A word, and every stem that it continues."""
    longest = F.least(F.char_length(word) - 1, F.lit(STEMS[1]))
    stems = F.transform(F.sequence(F.lit(STEMS[0]), longest), lambda n: F.concat(F.substring(word, F.lit(1), n), F.lit("-")))
    return F.when(longest >= STEMS[0], F.concat(F.array(word), stems)).otherwise(F.array(word))


def toxic_and_clean(of: str) -> list[Column]:
    """Aggregates t and c: distinct values of ``of`` among toxic and clean rows."""
    return [F.count_distinct(F.when(F.col("label") == label, F.col(of))).alias(name) for label, name in ((1, "t"), (0, "c"))]


def most_telling(found: dict[str, float]) -> list[str]:
    """Of terms {term: surprise} that contain each other, the one with the greatest surprise, the longest on ties."""
    covers = lambda stem, term: stem.endswith("-") and term != stem and term.startswith(stem[:-1])
    ranked = sorted(found, key=lambda term: (-round(found[term], 6), -len(term.rstrip("-")), term.endswith("-"), term))
    kept = []
    for term in ranked:
        if not any(covers(k, term) or covers(term, k) for k in kept):
            kept.append(term)
    return kept


def fit_lexicon(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, ratio: float = 10.0,
                least_clean: int = 3, size: int = 2000) -> Lexicon:
    """Learn a lexicon from ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    A word or stem is taken if it is at least ``ratio`` times as frequent among toxic texts as among
    clean ones, and in so many of them that chance would not bring forth a single such term. The
    ``size`` most telling are compared with each other. A word with its neighbour is an exception if
    ``least_clean`` clean texts and no toxic one hold them. At most ``rows`` labels are used; null ids
    and labels aren't. Without labels of both kinds, or without such words, every text gets the
    smoothed share of toxic labels as its score.
    """
    spark = documents.sparkSession
    root = run_folder(spark, "lexicon")
    labelled_texts(documents, labels, rows).write.parquet(f"{root}/texts")
    texts = spark.read.parquet(f"{root}/texts")
    toxic, clean = texts.agg(*toxic_and_clean("key")).first()
    nothing = Lexicon((), (), log((toxic + 1) / (clean + 1)), 0.0)
    if not (toxic and clean):
        return nothing
    share = toxic / (toxic + clean)
    own = texts.dropDuplicates(["key", "label"]).select("label", F.array_distinct("words").alias("words"))
    own.select("label", F.explode(F.array_distinct(F.flatten(F.transform("words", terms)))).alias("term")).groupBy("term").agg(
        F.count_if(F.col("label") == 1).alias("t"), F.count_if(F.col("label") == 0).alias("c")).write.parquet(f"{root}/terms")
    counts = spark.read.parquet(f"{root}/terms")
    least = log(100 * max(counts.count(), 1))
    # Terms that clean texts hold half as often aren't looked at closer, whatever their phrases.
    likely = counts.where((F.col("t") * log(1 / share) > least) & (F.col("t") * clean >= 2 * F.col("c") * toxic)).select("term")
    members = (counts.where(~F.col("term").endswith("-")).select(F.col("term").alias("word"))
               .select("word", F.explode(terms(F.col("word"))).alias("term")).join(likely, "term"))

    around = F.transform("words", lambda word, i: F.struct(
        word.alias("word"), F.coalesce(F.get("words", i - 1), F.lit("")).alias("before"),
        F.coalesce(F.get("words", i + 1), F.lit("")).alias("after")))
    (texts.select("label", "key", F.explode(around).alias("use")).select("label", "key", "use.*").join(members, "word")
     .write.parquet(f"{root}/uses"))
    uses = spark.read.parquet(f"{root}/uses")
    harmless = [uses.where(F.col(side) != "").groupBy("word", side).agg(*toxic_and_clean("key"))
                .where((F.col("t") == 0) & (F.col("c") >= least_clean)).select("word", side) for side in ("after", "before")]
    # Uses in harmless phrases say nothing about the word elsewhere. One of a text's other uses stands
    # for the text, the same one in all its copies.
    told = uses.join(harmless[0], ["word", "after"], "left_anti").join(harmless[1], ["word", "before"], "left_anti")
    found = (told.groupBy("term", "key", "label").agg(F.min(F.xxhash64("before", "after")).alias("use"))
             .groupBy("term").agg(*toxic_and_clean("use")))
    n = F.col("t") + F.col("c")
    # Chernoff's bound on the chance that so many of the texts with a term are toxic ones.
    surprise = (F.col("t") * F.log(F.col("t") / n / share)
                + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / n / (1 - share))).otherwise(0.0))
    weight = F.log((F.col("t") + 0.5) / toxic) - F.log((F.col("c") + 0.5) / clean)
    telling = {r["term"]: r for r in found.where("t > 0").select("term", weight.alias("weight"), surprise.alias("surprise"))
               .where((F.col("weight") >= log(ratio)) & (F.col("surprise") > least))
               .orderBy(F.desc("surprise"), "term").limit(size).collect()}
    if not telling:
        return nothing
    weights = tuple((t, round(telling[t]["weight"], 4)) for t in most_telling({t: r["surprise"] for t, r in telling.items()}))
    taken = F.broadcast(spark.createDataFrame([(t,) for t, _ in weights], "term string"))
    phrases = (harmless[0].select("word", F.concat_ws(" ", "word", "after").alias("phrase"))
               .unionByName(harmless[1].select("word", F.concat_ws(" ", "before", "word").alias("phrase")))
               .join(members.join(taken, "term").select("word").distinct(), "word")
               .select("phrase").distinct().orderBy("phrase").limit(20 * size).collect())
    lexicon = Lexicon(weights, tuple(r["phrase"] for r in phrases))
    # A fit is many short passes over one number a text, so one partition holds them.
    shared_root(spark)
    told = (texts.select(F.col("label").cast("double"), array_to_vector(F.array(strength("text", lexicon))).alias("features"))
            .repartition(1).checkpoint())
    fitted = LogisticRegression(maxIter=100).fit(told)
    return Lexicon(lexicon.weights, lexicon.exceptions, float(fitted.intercept), float(fitted.coefficients[0]))


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``documents`` with ``score``, the probability (0 to 1) that a text is toxic.

    Null texts score as empty ones. Repeated rows and other columns are kept; an input column
    named ``score`` is replaced.
    """
    (found,) = free_names(documents, "strength")
    score = 1 / (1 + F.exp(-(F.lit(lexicon.intercept) + lexicon.slope * F.col(found))))
    return documents.withColumn(found, strength("text", lexicon)).withColumn("score", score).drop(found)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return score_toxicity(documents, fit_lexicon(documents, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
