"""Personal data: rules for exact formats, boosted trees for what only resembles them.

Addresses, card and phone numbers that pass their format's checks are always reported. Wider
generators also propose overlapping candidates: any longer group of digits, and e-mail
addresses written out with "at" and "dot". Boosted trees judge these by format and context;
they learn from the same corpus. Positive examples are confirmed phone numbers and addresses,
rewritten as people write them without the exact format; negative ones are candidates that look
like none of these. A threshold calibrated on held-out examples decides what is added.
The trees compile into column expressions, so the scan of the corpus stays in Spark's engine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxspark.llm.names import with_result
from fxspark.llm.spans import add_matches, ordered, overlaps, redacted, written
from fxspark.llm.trees import Leaf, Split, grown_trees, tree_column
from fxspark.session import shared_root

#: Nothing in a pattern gives back what it took, so long texts need no stack; and a run of fitting characters
#: is tried from its start or from the end of the last match, not from each of its characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: The whole run counts, so a pattern with a least length finds the same spans.
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE = ["email", "ip", "card", "phone"]
#: Candidates: digit groups of any make, and addresses in words.
NUMBER = r"[+(]?[0-9][0-9 ().-]{7,}[0-9]"
WORDED = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]{2,}+ ?[\[(]at[\])] ?[A-Za-z0-9-]++"
          r"(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++")
EXTRA = ["number", "worded"]
#: Characters before a candidate that count as its context, and words there that announce personal data.
CONTEXT = 24
ANNOUNCED = r"(?i)phone|tel|call|fax|mobil|card|account|iban|contact|mail|address"


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a card number have the right check digit."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    def step(total, i):
        digit = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), step) % 10 == 0


def digit_count(value: Column) -> Column:
    """Number of ASCII digits in a string."""
    return F.char_length(F.regexp_replace(value, "[^0-9]", ""))


def find_candidates(documents: DataFrame) -> DataFrame:
    """``documents`` with ``_base`` (spans that pass their format's checks) and ``_wide`` (other candidates)."""
    text = "_scan_text"
    rows = documents.withColumn(text, F.coalesce("text", F.lit("")))
    rows = add_matches(rows, text, "_email", "email", EMAIL, "@")
    rows = add_matches(rows, text, "_ip", "ip", IP)
    rows = add_matches(rows, text, "_card", "card", CARD)
    rows = add_matches(rows, text, "_phone", "phone", PHONE, "+")
    rows = add_matches(rows, text, "_number", "number", NUMBER)
    rows = add_matches(rows, text, "_worded", "worded", WORDED, "at")
    checked = F.concat(
        F.col("_email"), F.filter("_ip", lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        F.filter("_card", lambda s: digit_count(s["value"]).between(16, 19) & passes_luhn(s["value"])),
        F.filter("_phone", lambda s: digit_count(s["value"]).between(8, 15)))
    return (rows.withColumn("_base", checked).withColumn("_wide", F.concat("_number", "_worded"))
            .drop(*(f"_{k}" for k in BASE + EXTRA)))


def features(text: Column, span: Column) -> Column:
    """Format and context of a candidate, as an array of numbers."""
    value = span["value"]
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    before = F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1,
                         F.least(span["start"], F.lit(CONTEXT)))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    return F.array(*(c.cast("double") for c in (
        F.char_length(value), count("[0-9]"), count("[.]"), count("[ -]"), count("[()]"), count("[0-9]+"),
        value.startswith("+"), before.rlike(ANNOUNCED), before.rlike(r"[A-Za-z0-9]$"), after.rlike("[A-Za-z0-9]"),
        span["kind"] == "worded")))


def rewritten(span: Column) -> Column:
    """A confirmed phone number or e-mail address as a candidate without the exact format; others have a null value.

    Numbers lose the plus sign, the country code or the brackets; addresses are written in words.
    """
    value = span["value"]
    local = F.regexp_replace(value, r"^\+(?:[0-9]{1,3}(?:[ .-]+|(?=\()))?", "")
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    ways = F.when(span["kind"] == "phone", F.array(F.ltrim(value, F.lit("+")), local, F.translate(local, "()", ""))).when(
        span["kind"] == "email", F.array(F.concat(name, F.lit(" [at] "), F.replace(host, F.lit("."), F.lit(" [dot] "))),
                                         F.concat(name, F.lit("(at)"), host)))
    return F.struct(F.when(span["kind"] == "phone", "number").otherwise("worded").alias("kind"), span["start"], span["end"],
                    F.get(ways, F.pmod(F.hash(value, span["start"]), F.size(ways))).alias("value"))


def outline(span: Column) -> Column:
    """How a candidate is grouped, with 9 for digits and - for separators; null for digits alone, which have no form."""
    groups = F.regexp_replace(F.regexp_replace(span["value"], "[0-9]", "9"), "[ .-]", "-")
    return F.when(span["kind"] == "worded", "worded").when(groups.rlike("[^9]"), groups)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees over candidate features, and the score from which a candidate counts."""

    trees: tuple[tuple[float, Leaf | Split], ...]
    threshold: float

    def score(self, values: Column) -> Column:
        """Probability that a candidate is personal data."""
        own = [values[i] for i in range(11)]
        total = reduce(add, (weight * tree_column(tree, own) for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * total))


def fit_spans(documents: DataFrame, precision: float = 0.98) -> SpanModel:
    """Learn from the candidates of all documents.

    A candidate with the outline of a rewritten number or address may be personal data itself, so
    it is no example of either kind. A quarter of the examples is held out. The threshold is the
    lowest score from which on at least ``precision`` of them are positive. If no score reaches
    that, or there are fewer than ten examples of either kind, nothing is added to the exact formats.
    Examples that look the same to the trees are counted and become one weighted row.
    """
    shared_root(documents.sparkSession)
    found = find_candidates(documents.select("text"))
    def example(span: Column, label: float) -> Column:
        return F.struct(features(F.col("_scan_text"), span).alias("values"), outline(span).alias("outline"),
                        (F.pmod(F.xxhash64(span["value"], span["start"]), F.lit(4)) == 0).alias("held"), F.lit(label).alias("label"))

    known = F.filter(F.transform("_base", rewritten), lambda s: s["value"].rlike(f"^(?:{NUMBER}|{WORDED})$"))
    others = F.filter("_wide", lambda s: ~F.exists("_base", lambda b: overlaps(b, s)))
    told = found.select(F.explode(F.concat(
        F.transform(known, lambda s: example(s, 1.0)), F.transform(others, lambda s: example(s, 0.0)))).alias("x")).groupBy(
        "x.values", "x.outline", "x.held", "x.label").agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint()
    positive = told.where("label = 1")
    examples = positive.unionByName(told.where("label = 0").join(positive.select("outline").distinct(), "outline", "left_anti")).groupBy(
        "values", "held", "label").agg(F.sum("weight").alias("weight")).withColumn("features", array_to_vector("values")).checkpoint()
    counts = {r["label"]: r["n"] for r in examples.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) < 10:
        return SpanModel((), 2.0)
    grown = GBTClassifier(maxIter=8, maxDepth=3, seed=7, weightCol="weight").fit(examples.where("not held"))
    model = SpanModel(tuple(grown_trees(grown)), 2.0)
    # Trees give few distinct scores: one row each, and running sums from the highest down.
    by_score = examples.where("held").groupBy(F.round(model.score(F.col("values")), 6).alias("score")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all"))
    down = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    limit = (by_score.withColumn("share", F.sum("right").over(down) / F.sum("all").over(down))
             .where(F.col("share") >= precision).agg(F.min("score")).first()[0])
    return SpanModel(model.trees, 2.0 if limit is None else limit - 1e-6)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``documents`` with ``personal``: spans of personal data, by kind, then start.

    All spans of exact formats are kept, even where kinds overlap; a candidate is added if its
    score reaches the threshold and it overlaps none of them. Null and empty texts have none.
    Repeated rows and other columns are kept; an input column named ``personal`` is replaced.
    """
    return with_result(documents, lambda rows: add_personal_data(rows, model), "personal")


def add_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """The same for a frame whose other columns can't clash with those in use here."""
    rows = find_candidates(documents)
    judged = F.transform(F.filter("_wide", lambda s: ~F.exists("_base", lambda b: overlaps(b, s))),
                         lambda s: F.struct(s.alias("span"), features(F.col("_scan_text"), s).alias("values")))
    added = F.transform(F.filter(judged, lambda c: model.score(c["values"]) >= model.threshold), lambda c: c["span"])
    return rows.withColumn("personal", ordered(F.concat("_base", added) if model.trees else F.col("_base"), BASE + EXTRA, False))


def redact_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``documents`` with all personal data replaced by its kind in brackets; all other columns stay."""
    spans = ordered(F.col("personal"), BASE + EXTRA, True)
    clean = lambda rows: add_personal_data(rows, model).withColumn("text", redacted(F.col("text"), spans))
    return with_result(documents, clean, "text").select(documents.columns)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents, fit_spans(documents))
    base = F.filter("personal", lambda s: s["kind"].isin(BASE))
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("personal")).alias("spans"))
