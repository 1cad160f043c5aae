"""Very long and odd texts, clashing column names and empty tables in the scans. All personal data and secrets are made up."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from fxspark.llm.personal_data import SpanModel, find_personal_data, redact_personal_data
from fxspark.llm.quality import RuleEnsemble, score_quality
from fxspark.llm.secrets import find_secrets, redact_secrets

NO_MODEL = SpanModel((), 2.0)
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"


def test_long_runs_take_seconds(documents):
    texts = ["a@b" + ".c" * 100_000, "x" * 1_000_000 + " a@b.example", "1" * 1_000_000 + ".2 ", "a@" * 200_000, "+1" + " " * 500_000,
             "ab [at] c" + ".d" * 100_000]
    start = time.monotonic()
    found = {r.doc_id: [(s.kind, s.end - s.start) for s in r.personal] for r in find_personal_data(documents(*texts), NO_MODEL).collect()}
    assert found == {0: [("email", 200_003)], 1: [("email", 11)], 2: [], 3: [], 4: [], 5: []}
    assert time.monotonic() - start < 60


def test_addresses_are_those_of_the_plain_patterns(documents):
    random.seed(2)
    parts = ["a", "b-", "@", ".", "c.d", "_", "1", "23.4", "255", " ", "é", "+"]
    texts = ["".join(random.choices(parts, k=random.randint(1, 30))) for _ in range(3000)]
    for r in find_personal_data(documents(*texts), NO_MODEL).collect():
        text = texts[r.doc_id]
        emails = [m.span() for m in re.finditer(EMAIL, text)]
        ips = [m.span() for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [(s.start, s.end) for s in r.personal if s.kind == "email"] == emails, text
        assert [(s.start, s.end) for s in r.personal if s.kind == "ip"] == ips, text


@pytest.mark.parametrize("work", [
    find_secrets, redact_secrets, lambda d: find_personal_data(d, NO_MODEL), lambda d: redact_personal_data(d, NO_MODEL),
    lambda d: score_quality(d, RuleEnsemble(0.5, ()))])
def test_clashing_columns_stay_and_empty_tables_pass(documents, work):
    names = ["_base", "_scan_text", "_email", "_assign", "statistics", "_statistics", "row"]
    rows = documents("password=abcdef a@b.example", None, "").withColumns({n: F.lit(n) for n in names})
    got = work(rows).collect()
    assert len(got) == 3 and all(r[n] == n for r in got for n in names)
    assert {r.doc_id for r in got} == {0, 1, 2}
    assert work(rows.limit(0)).count() == 0
    kept = work(rows.withColumns({"secrets": F.lit(1), "personal": F.lit(2)}))
    assert kept.count() == 3 and {"secrets", "personal"} <= set(kept.columns)
