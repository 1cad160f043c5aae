"""Publishing the rate table from saved responses, broken documents included. All documents are made up for the test."""

from __future__ import annotations

import json

import pytest

from fxspark.operators.quality import NoValidRowsError
from fxspark.sources import payloads

GOOD = {
    "payload_20230105_120000_1.json": {"base": "EUR", "rates": {"2023-01-02": {"USD": 1.0, "JPY": None}, "2023-01-03": {"USD": 1.1}}},
    "payload_20230105_120000_2.json": {"rates": {"2023-01-04": {"USD": "2.2"}, "2023-02-30": {"USD": 9}, "2023-01-06": {"USD": 9}}},
    "payload_20230106_000000_3.json": {"base": "USD", "rates": {"2023-01-02": {"EUR": 0.5}}},
    "payload_20230106_000000_4.json": {},
}
BROKEN = {"cut.json": '{"base": "EUR", "rates": {"2023-01-02": {"USD"', "list.json": "[]", "two.json": "{} {}", "blank.json": " ",
          "text.json": '"EUR"', "null.json": "null", "joined.json": "{},{}", "listed.json": '[{"base": "EUR"}]'}


def save(folder, documents):
    folder.mkdir(exist_ok=True)
    for name, text in documents.items():
        (folder / name).write_text(text if isinstance(text, str) else json.dumps(text, indent=2))
    return str(folder)


def test_fetch_date_comes_from_the_name(spark, tmp_path):
    rows = spark.sql("select timestamp'2024-03-01 23:30:00Z' as fetched_at, 7L as payload_id")
    name = rows.select(payloads.payload_file_name("fetched_at", "payload_id")).first()[0]
    assert name == "year=2024/month=03/payload_20240301_233000_7.json"
    save(tmp_path / "one", {name.split("/")[-1]: {}, "other.json": {}})
    assert {r.fetched_on for r in payloads.payload_scan(spark, f"{tmp_path}/one").collect()} == {"2024-03-01", None}
