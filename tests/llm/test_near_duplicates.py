"""Components of near copies against comparing all pairs, with tiles split into blocks, and odd texts."""

from __future__ import annotations

import random

import pytest

from fxspark.llm import near_duplicates


def plain_components(texts, width, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and component[i] != component[j]:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}


def varied_copies(count: int) -> list[str]:
    """Made-up texts in families of chained near copies, all with one common passage."""
    random.seed(9)
    passage, texts = " ".join(f"p{i}" for i in range(12)), [None, "", "a", "a b", "A  B", " \t"]
    while len(texts) < count:
        words = [f"w{random.randrange(400)}" for _ in range(random.choice([8, 40, 41, 90]))]
        for _ in range(random.choice([1, 2, 9])):
            texts.append(f"{' '.join(words)} {passage}")
            words[random.randrange(len(words))] = f"w{random.randrange(400)}"
    return texts


@pytest.mark.parametrize("block, shingles, frequent", [(4096, 4_000_000, 1000), (7, 4_000_000, 3), (4096, 500, 1000)])
def test_components_are_those_of_all_pairs(spark, documents, monkeypatch, block, shingles, frequent):
    monkeypatch.setattr(near_duplicates, "FREQUENT", frequent)
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", shingles)
    texts = varied_copies(220)
    found = near_duplicates.near_duplicates(documents(*texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_components(texts, 4, 85)


def test_very_long_texts(spark, documents):
    words = [f"w{i * 7919 % 1_000_003}" for i in range(150_000)]
    texts = [" ".join(words), " ".join(words[:-900]), " ".join(words[:90_000]), "x" * 2_000_000, "same " * 200_000, "same " * 300_000]
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(*texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 4}
