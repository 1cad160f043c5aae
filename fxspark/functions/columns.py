"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxspark import lookups

#: Ends at the very end of the text; ``$`` would also accept a final line break.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
#: A variance below this share of the sum of squares is rounding noise of a constant series.
CONSTANT_SHARE = 1e-12


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text: str | Column) -> Column:
    """The text as a DATE when it is a real calendar date written yyyy-MM-dd, else NULL.

    The pattern check rejects forms the cast alone would accept (single-digit
    parts, time suffixes, spaces); the cast rejects impossible days such as
    2024-02-30.
    """
    t = col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def round_half_up(c: str | Column, digits: int | None) -> Column:
    """Round to ``digits`` places, ties away from zero; ``None`` keeps the value."""
    return col(c) if digits is None else F.round(col(c), digits)


def percent_change(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous * 100; NULL when previous is 0 or either is NULL."""
    cur, prev = col(current), col(previous)
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def label_lookup(code: str | Column, mapping: dict[str, tuple[str, ...]],
                 default: str = lookups.OTHER) -> Column:
    """Map a code to its label through a map literal; unknown and NULL codes get ``default``."""
    pairs = lookups.code_to_label(mapping)
    literal = F.create_map(*[F.lit(x) for kv in sorted(pairs.items()) for x in kv])
    return F.coalesce(F.try_element_at(literal, col(code)), F.lit(default))


def strength_band(c: str | Column,
                  bands: Iterable[tuple[float, str]] = lookups.STRENGTH_BANDS,
                  weakest: str = lookups.WEAKEST_BAND) -> Column:
    """Label a correlation by the first threshold it strictly exceeds."""
    x = col(c)
    expr = None
    for threshold, label in bands:
        expr = F.when(x > threshold, label) if expr is None else expr.when(x > threshold, label)
    return expr.otherwise(weakest) if expr is not None else F.lit(weakest)


def pearson_from_moments(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column,
                         sxy: Column) -> Column:
    """Pearson correlation from raw moments; NULL below two points or with zero variance.

    Used where the moments are summed over pre-aggregated cells instead of
    materialised pairs. Subtracting large sums leaves rounding noise where a
    series is constant, so a variance tiny relative to its sum of squares is zero.
    """
    cov = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    varies = (vx > CONSTANT_SHARE * n * sxx) & (vy > CONSTANT_SHARE * n * syy)
    return F.when((n >= 2) & varies, cov / F.sqrt(vx * vy))


def sharpe(mean: Column, sd: Column) -> Column:
    """Mean over standard deviation when the deviation is positive, else 0."""
    return F.when(sd > 0, mean / sd).otherwise(F.lit(0.0))


def calendar_columns(date_col: str | Column = "trade_date") -> dict[str, Column]:
    """Weekday abbreviation, month name, quarter, year and month of a date."""
    d = col(date_col)
    return {
        "day_of_week": F.date_format(d, "E"),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "month": F.month(d),
    }


def weekday_position(day: str | Column, names: Iterable[str] = lookups.WEEKDAYS) -> Column:
    """1-based position of a weekday abbreviation in Monday-first order (0 if unknown)."""
    return F.array_position(F.array(*[F.lit(n) for n in names]), col(day))


def utc_text(ts: str | Column, fmt: str) -> Column:
    """Format a TIMESTAMP (an instant) as its UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(col(ts), F.current_timezone()), fmt)


def run_clock(run_ts: dt.datetime | str) -> Column:
    """A run time as a UTC wall-clock TIMESTAMP_NTZ literal.

    Aware datetimes are converted to UTC; naive ones and text are taken as UTC.
    Using a zone-less value keeps run-date arithmetic independent of the
    session time zone.
    """
    if isinstance(run_ts, dt.datetime):
        if run_ts.tzinfo is not None:
            run_ts = run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        run_ts = run_ts.isoformat(sep=" ")
    return F.lit(str(run_ts)).cast("timestamp_ntz")


def latest_run(year: str = "run_year", month: str = "run_month") -> Column:
    """Aggregate: the greatest (year, month) pair, encoded as year * 100 + month.

    An integer maximum keeps the aggregation on the fast hash-based path; a
    maximum over a struct would force a sort-based aggregate.
    """
    return F.max(col(year) * 100 + col(month))


def run_parts(encoded: str | Column) -> list[Column]:
    """Split a ``latest_run`` value back into run_year and run_month columns."""
    e = col(encoded)
    return [(e / 100).cast("int").alias("run_year"), (e % 100).cast("int").alias("run_month")]
