"""Budgets of documents of different sizes against plain shares and running sums."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fxspark.llm import mixing
from fxspark.llm.mixing import mix

WEIGHTS = {"lang": {"a": 3.0, "b": 1.0}, "source": {"s1": 2.0}}


def plain_shares(supply: dict[str, float], weight: dict[str, float], budget: float) -> dict[str, float]:
    """Shares by weight; what a child can't supply goes to the others."""
    open_, quota, left = set(supply), {}, min(budget, sum(supply.values()))
    while open_:
        rate = left / sum(weight[c] for c in open_)
        short = {c for c in open_ if supply[c] <= rate * weight[c]}
        for c in short or open_:
            quota[c] = supply[c] if short else rate * weight[c]
        left -= sum(quota[c] for c in short)
        open_ = open_ - short if short else set()
    return quota


@pytest.mark.parametrize("bits, share, epochs", [(12, 0.6, 2), (2, 0.6, 2), (1, 1.7, 4)])
def test_every_leaf_meets_its_budget(spark, monkeypatch, bits, share, epochs):
    monkeypatch.setattr(mixing, "RANGE_BITS", bits)
    random.seed(bits)
    rows = [(i, "x" * random.choice([4, 40, 400, 4000]), random.choice("aaab"), random.choice(["s1", "s2", "s2", None])) for i in range(900)]
    rows += [(-1, None, "a", "s1"), (-2, "", "b", "s2")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    read = mix(table, levels, WEIGHTS, share, epochs).collect()

    size = {i: len(text or "") // 4 for i, text, _, _ in rows}
    leaves = defaultdict(list)
    for i, text, lang, source in rows:
        leaves[lang, source].append(i)
    total = {leaf: sum(size[i] for i in ids) for leaf, ids in leaves.items()}
    langs = {lang: epochs * sum(t for (x, _), t in total.items() if x == lang) for lang in "ab"}
    by_lang = plain_shares(langs, WEIGHTS["lang"], share * sum(total.values()))
    for lang in "ab":
        supply = {source: epochs * t for (x, source), t in total.items() if x == lang}
        quotas = plain_shares(supply, {s: 2.0 if s == "s1" else 1.0 for s in supply}, by_lang[lang])
        for source, quota in quotas.items():
            own = [r for r in read if (r.lang, r.source) == (lang, source)]
            times, tokens = Counter(r.doc_id for r in own), sum(size[r.doc_id] for r in own)
            assert quota - 1e-6 <= tokens < quota + 1000, (lang, source)
            # Whole epochs first: no document is read twice more often than another.
            assert max(times.values()) - min(times.get(i, 0) for i in leaves[lang, source] if size[i]) <= 1
            assert all(sorted(r.epoch for r in own if r.doc_id == i) == list(range(1, n + 1)) for i, n in times.items())
