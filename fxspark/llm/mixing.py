"""Mixing sources to target weights by budgets on a tree.

Documents are leaves' content in a tree such as domain, language, source. The token budget of
a node is shared among its children by weight. A child that can't supply its share (all its
tokens, ``max_epochs`` times) gets what it has, and its siblings take over the shortage by their
weights; only what a whole subtree lacks is passed to the subtree's own siblings, one level up.

Each leaf then reads its documents in seeded random order, epoch after epoch with a new order
each, until its budget is met. The place where the last epoch stops is found without ordering a
source, which may hold a third of all rows: token sums over hash ranges give the range in
which the budget ends, sums over finer ranges the part of it, and only the ids and token counts of
that part, one in some 16 million, are ordered one by one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxspark.session import run_folder

#: Bits of a document's place that name its range, and as many again for the finer one.
RANGE_BITS = 12
#: Leaves whose plan is broadcast, at most; above it, plan and documents are joined by a shuffle.
BROADCAST_LEAVES = 50_000


def share_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                  budget: Column) -> DataFrame:
    """``leaves`` (one row each: ``levels`` and ``supply``) with ``quota``, its part of ``budget``.

    ``weights`` gives the target weight of values by level; values without one weigh 1. Among
    siblings the quota is the smaller of supply and weight times a common rate. That rate is the
    largest of (budget left) / (weight left) as siblings are met in the order of supply by weight.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    supply = leaves.agg(F.sum("supply").alias("_all"))
    nodes = leaves.crossJoin(F.broadcast(supply)).withColumn("quota", F.least(budget, "_all").cast("double")).drop("_all")
    for depth, (level, name) in enumerate(zip(levels, names)):
        path = [F.col(x) for x in levels[:depth + 1]]
        given = weights.get(level, {})
        weight = F.coalesce(F.create_map(*(F.lit(x) for kv in given.items() for x in kv))[F.col(level)],
                            F.lit(1.0)) if given else F.lit(1.0)
        children = nodes.groupBy(*path).agg(F.sum("supply").alias("_supply"), F.first("quota").alias("_parent"))
        children = children.withColumn("_weight", weight.cast("double"))
        siblings = Window.partitionBy(*path[:-1])
        order = siblings.orderBy(F.try_divide("_supply", "_weight").asc_nulls_last(), *path)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        left = F.col("_parent") - F.coalesce(F.sum("_supply").over(before), F.lit(0))
        children = (children.withColumn("_try", F.try_divide(left, F.sum("_weight").over(rest)))
                    .withColumn("_rate", F.coalesce(F.max("_try").over(siblings), F.lit(0.0)))
                    .select(*(c.alias(f"_key{i}") for i, c in enumerate(path)),
                            F.least("_supply", F.col("_rate") * F.col("_weight")).cast("double").alias("_quota")))
        same = [nodes[x].eqNullSafe(children[f"_key{i}"]) for i, x in enumerate(levels[:depth + 1])]
        nodes = nodes.join(children, same).withColumn("quota", F.col("_quota")).select(*leaves.columns, "quota")
    return nodes


def mix(documents: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
        budget_share: float = 1.0, max_epochs: int = 4, seed: int = 1, tokens: Column | None = None) -> DataFrame:
    """Documents drawn so that the leaves of a tree reach their target shares of tokens.

    ``levels`` names the tree's levels from the root, each with its value for a document; null
    values are a group of their own. ``budget_share`` is the size of the result as a share of all
    tokens. ``tokens`` counts a document's tokens (default: a quarter of its bytes, rounded up).

    Returns the columns of ``documents``, one row for each epoch that reads the document, and
    ``epoch`` (from 1, replacing an input column of that name). A document is read if its first
    token lies within the budget of its leaf, so a leaf exceeds it by less than one document. Rows
    that repeat both id and text are read together.
    Texts without tokens can't fill a budget and are left out, as are weights of 0.
    """
    spark = documents.sparkSession
    names = [f"_leaf{i}" for i in range(len(levels))]
    size = F.ceil(F.octet_length("text") / 4) if tokens is None else tokens
    rows = (documents.withColumns(dict(zip(names, levels.values())))
            .withColumn("_tokens", F.coalesce(size.cast("long"), F.lit(0))).where("_tokens > 0"))
    root = run_folder(spark, "mixing")
    # What the budgets need to know of a document; its text is read again only at the end.
    rows.select(*names, "_tokens", "doc_id", F.xxhash64("text").alias("_print")).write.parquet(f"{root}/sizes")
    sizes = spark.read.parquet(f"{root}/sizes")
    totals = sizes.groupBy(*names).agg(F.sum("_tokens").alias("total"))
    leaves = totals.withColumn("supply", F.col("total") * max_epochs)
    every = sizes.agg((F.sum("_tokens") * budget_share).alias("_every"))
    named = {name: weights.get(level, {}) for name, level in zip(names, levels)}
    quotas = share_budgets(leaves.crossJoin(F.broadcast(every)), names, named, F.col("_every"))
    (quotas.withColumn("_full", F.floor(F.col("quota") / F.col("total")).cast("int"))
     .withColumn("_left", F.col("quota") - F.col("_full") * F.col("total"))
     .select(*names, "_full", "_left").write.parquet(f"{root}/quotas"))
    plan = spark.read.parquet(f"{root}/quotas")
    few = plan.count() <= BROADCAST_LEAVES

    def with_plan(left: DataFrame, right: DataFrame) -> DataFrame:
        keyed = right.select(*(F.col(n).alias(f"{n}_") for n in names), *(c for c in right.columns if c not in names))
        same = [left[n].eqNullSafe(keyed[f"{n}_"]) for n in names]
        return left.join(F.broadcast(keyed) if few else keyed, same).drop(*(f"{n}_" for n in names))

    def ordered(documents: DataFrame) -> DataFrame:
        """Documents with ``_at``, their place in the leaf's last epoch: range, finer range, hash, id and text."""
        place = F.xxhash64(F.lit(seed), F.col("_full") + 1, F.col("doc_id"), F.col("_print"))
        part = lambda shift: F.pmod(F.shiftrightunsigned(place, shift), F.lit(1 << RANGE_BITS)).cast("int")
        return documents.withColumn("_at", F.struct(part(0).alias("range"), part(RANGE_BITS).alias("finer"),
                                                    place.alias("place"), "doc_id", "_print"))

    last = ordered(with_plan(sizes, plan.where("_left > 0"))).withColumn("_before", F.lit(0).cast("long"))
    for level in ("range", "finer"):
        sums = last.groupBy(*names, "_left", "_before", F.col(f"_at.{level}").alias("_range")).agg(F.sum("_tokens").alias("_sum"))
        earlier = Window.partitionBy(*names).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        cut = (sums.withColumn("_upto", F.col("_before") + F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
               .where(F.col("_upto") < F.col("_left")).groupBy(*names)
               .agg(F.max("_range").alias("_cut"), F.max("_upto").alias("_before")))
        last = with_plan(last.drop("_before"), cut).where(F.col(f"_at.{level}") == F.col("_cut")).drop("_cut")
    one_by_one = Window.partitionBy(*names).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    ends = (last.withColumn("_start", F.col("_before") + F.coalesce(F.sum("_tokens").over(one_by_one), F.lit(0)))
            .where(F.col("_start") < F.col("_left")).groupBy(*names).agg(F.max("_at").alias("_end")))
    keyed = ends.select(*(F.col(n).alias(f"{n}_") for n in names), "_end")
    plan.join(keyed, [plan[n].eqNullSafe(keyed[f"{n}_"]) for n in names], "left").select(
        *plan.columns, "_end").write.parquet(f"{root}/ends")

    planned = ordered(with_plan(rows.withColumn("_print", F.xxhash64("text")), spark.read.parquet(f"{root}/ends")))
    reads = F.col("_full") + F.coalesce(F.col("_at") <= F.col("_end"), F.lit(False)).cast("int")
    columns = [c for c in documents.columns if c != "epoch"]
    return planned.withColumn("_reads", reads).where("_reads > 0").select(
        *columns, F.explode(F.sequence(F.lit(1), F.col("_reads"))).alias("epoch"))


#: Text forms by number of characters, the top level of the corpus tree.
FORMS = {"note": 1_000, "article": 10_000}
#: Target weights: long texts are rare and wanted, English is the main language.
WEIGHTS = {"form": {"note": 1.0, "article": 6.0, "book": 3.0}, "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}}


def form(text: Column) -> Column:
    """note, article or book, by length."""
    length = F.char_length(text)
    return F.when(length < FORMS["note"], "note").when(length < FORMS["article"], "article").otherwise("book")


def mix_corpus(documents: DataFrame, budget_share: float = 1.0) -> DataFrame:
    """``documents`` mixed to the corpus' target weights over text form, language and source."""
    levels = {"form": form(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    return mix(documents, levels, WEIGHTS, budget_share)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents a training run reads, and in which epoch."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_corpus(documents).select("doc_id", "lang", "source", "epoch",
                                        F.ceil(F.octet_length("text") / 4).alias("n_tokens"))
