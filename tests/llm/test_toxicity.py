"""Lexicon matching against a plain search, learning on made-up texts, and accuracy on held-out labels."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fxspark.llm.toxicity import Lexicon, fit_lexicon, folded, held_out, matched_weight, score_toxicity

# Made-up insults.
LEXICON = Lexicon((("grobnik", 2.0), ("zark-", 1.0), ("old toad", 4.0)), ("happy grobnik", "grobnik zarking"), -1.0, 5.0)


def test_disguised_words_are_found():
    for text in ["Grobnik", "GR0BN1K!", "a grоbnik.", "ｇｒｏｂｎｉｋ", "x\ngrobnik,y"]:
        assert matched_weight(folded(text), LEXICON) == 2.0, text
    for text in ["", "grobniks", "agrobnik", "zark", "old  frog"]:
        assert matched_weight(folded(text), LEXICON) == 0.0, text


def test_matches_are_those_of_a_plain_search():
    random.seed(4)
    for _ in range(500):
        words = random.choices(["grobnik", "happy", "zarking", "zark", "old", "toad", "x"], k=random.randint(0, 9))
        harmless = {i for i, pair in enumerate(zip(words, words[1:])) if pair in {("happy", "grobnik"), ("grobnik", "zarking")}}
        harmless |= {i + 1 for i in harmless}
        want = sum({"grobnik": 2.0, "zarking": 1.0}.get(w, 0.0) for i, w in enumerate(words) if i not in harmless)
        want += sum(4.0 for pair in zip(words, words[1:]) if pair == ("old", "toad"))
        assert matched_weight(folded(" ".join(words)), LEXICON) == want, words


def test_odd_rows_have_a_score(spark):
    rows = spark.createDataFrame([(1, None, "x", 0), (1, None, "x", 0), (None, "", "y", 0), (3, "grobnik " + "a " * 200_000, "z", 0)],
                                 "doc_id long, text string, score string, _strength int")
    scored = score_toxicity(rows, LEXICON).collect()
    assert len(scored) == 4 and {r["_strength"] for r in scored} == {0}
    calm = {r.score for r in scored if r.doc_id != 3}
    assert len(calm) == 1 and calm.pop() < min(r.score for r in scored if r.doc_id == 3)
    assert score_toxicity(rows.limit(0), LEXICON).count() == 0


def test_learned_words_stems_and_exceptions(spark, documents):
    random.seed(6)
    plain = lambda n: [f"w{random.randrange(60)}" for _ in range(n)]
    texts, labels = [], []
    for i in range(240):
        toxic = i % 4 == 0
        bad = random.choice(["grobnik", f"zarking{random.choice('abcdefgh')}"]) if toxic else "happy grobnik" if i % 14 == 1 else "w1"
        texts.append(" ".join(plain(15) + [bad] + plain(15)))
        labels.append((i, int(toxic)))
    # Many copies of one text that is labelled toxic don't make its words suspicious.
    copied = " ".join(["copied"] + plain(20))
    texts += [f"{copied} {i}" for i in range(60)]
    labels += [(i, 1) for i in range(240, 300)]
    told = spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, toxic int")
    lexicon = fit_lexicon(documents(*texts), told)
    assert {term for term, _ in lexicon.weights} == {"grobnik", "zarking-"}
    assert "happy grobnik" in lexicon.exceptions
    new = documents("w1 w2 grobnik w3", "w1 happy grobnik w3", "w3 zarkingx w4", "w1 copied w4", None)
    assert [r.doc_id for r in score_toxicity(new, lexicon).where("score >= 0.5").collect()] == [0, 2]
    nothing = fit_lexicon(documents(*texts), told.limit(0))
    assert {r.score for r in score_toxicity(new, nothing).collect()} == {0.5}


def test_accuracy_on_held_out_labels(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    lexicon = fit_lexicon(documents, labels.where(~held_out(F.col("doc_id"))))
    told = score_toxicity(documents, lexicon).join(labels.where(held_out(F.col("doc_id"))), "doc_id")
    right = told.groupBy("toxic").agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("int")).alias("share"))
    assert {r.toxic: r.share > limit for r, limit in zip(right.orderBy("toxic").collect(), (0.99, 0.6))} == {0: True, 1: True}
