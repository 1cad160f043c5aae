"""The compacted snapshot store says the same as the whole one."""

from __future__ import annotations

import random

import pytest

from fxspark.operators import compaction, features, quality, versions
from fxspark.plans import maintenance
from fxspark.schemas import SNAPSHOT_QUOTES
from fxspark.sources import tables


def row(month: int, run: int, rate: float | None, date: str = "2024-01-05", bad: str | None = None):
    return f"year=2024/month={month:02d}/f{run}.json", 2024, month, date, "EUR", "USD", rate, "2024", "01", bad


def kept(spark, rows):
    out = compaction.compact_snapshots(spark.createDataFrame(rows, SNAPSHOT_QUOTES))
    return sorted(((r.snapshot_file[16:], r.exchange_rate) for r in out.collect()), key=str)


def test_only_changed_states_stay(spark):
    rows = [row(1, 1, 1.0), row(1, 1, 1.0), row(1, 2, 1.0), row(2, 1, 1.0), row(2, 2, 2.0), row(3, 1, 2.0), row(4, 1, 1.0)]
    assert kept(spark, rows) == [("01/f1.json", 1.0), ("02/f2.json", 2.0), ("04/f1.json", 1.0)]


def test_a_missing_rate_is_part_of_the_state(spark):
    rows = [row(1, 1, 1.0), row(1, 2, 1.0), row(1, 2, None), row(2, 1, None), row(2, 1, 1.0), row(2, 2, None)]
    assert kept(spark, rows) == [("01/f1.json", 1.0), ("01/f2.json", 1.0), ("01/f2.json", None), ("02/f2.json", None)]


def test_bad_rows_all_stay(spark):
    rows = [row(1, 1, 1.0, "soon"), row(1, 1, 1.0, "soon"), row(1, 2, None, bad="[{"), row(1, 3, None, bad="[{")]
    assert len(kept(spark, rows)) == 4


def stamped(quote: int, run: int, rate: float | None, note: str = "2024"):
    month = run // 10 + 1
    file = f"year=2024/month={month:02d}/currency_data_2024{month:02d}{run % 10 + 1:02d}_150000.json"
    return file, 2024, month, f"2024-01-{quote + 1:02d}", "EUR", "USD" if quote % 2 else None, rate, note, "01", None


def test_spans_of_rates_tell_the_same_as_single_files(spark):
    # Quotes that hold one rate, change it once, return to it, lose it, or have several in a file.
    draw = random.Random(5)
    rates = [lambda run: 1.0, lambda run: 1.0 + (run > 14), lambda run: float(run in (3, 4, 17)), lambda run: draw.choice([1.0, 2.0, None]),
             lambda run: None if run < 20 else 1.0]
    rows = [stamped(quote, run, rates[quote % 5](run), draw.choice(["2024", "24"]))
            for quote in range(20) for run in range(40) for _ in range(draw.choice([0, 1, 2]))]
    raw = spark.createDataFrame(rows, SNAPSHOT_QUOTES).cache()
    small, single = compaction.compact_snapshots(raw), compaction.changes_by_file(raw).select(*raw.columns)
    assert small.exceptAll(single).isEmpty() and single.exceptAll(small).isEmpty()


def test_only_alternating_rates_are_compared_by_file(spark):
    rows = [stamped(0, run, 1.0 + (run > 5)) for run in range(10)] + [stamped(1, run, 1.0 + run % 2) for run in range(10)]
    small = compaction.compact_snapshots(spark.createDataFrame(rows, SNAPSHOT_QUOTES))
    assert small.count() == 2 + 10
    plan = small._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("collect_list") < plan.index("Join LeftSemi")


def test_tables_built_from_it_are_the_same(spark, odd):
    raw = tables.snapshot_quotes(spark, odd)
    small = spark.createDataFrame(compaction.compact_snapshots(raw).collect(), SNAPSHOT_QUOTES).cache()
    same = lambda a, b: a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert 0 < small.count() < raw.count()
    assert same(features.distinct_quotes(small), features.distinct_quotes(raw))
    assert same(quality.corrupt_split(small)[1], quality.corrupt_split(raw)[1])
    assert same(versions.quote_versions(small).drop("files"), versions.quote_versions(raw).drop("files"))
    assert same(compaction.compact_snapshots(small), small)


def test_a_store_that_lost_a_quote_is_not_published(spark, tmp_path, monkeypatch):
    raw = spark.createDataFrame([row(1, 1, 1.0), row(1, 2, 2.0)], SNAPSHOT_QUOTES)
    name = maintenance.publish_compacted_snapshots(raw, str(tmp_path / "good"), table="compaction_test")
    monkeypatch.setattr(compaction, "compact_snapshots", lambda rows: rows.where("exchange_rate = 1"))
    with pytest.raises(ValueError, match="same quotes"):
        maintenance.publish_compacted_snapshots(raw, str(tmp_path / "bad"), table="compaction_test")
    assert spark.table(name).count() == 2
