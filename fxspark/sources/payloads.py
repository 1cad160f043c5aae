"""Rate payloads: decode, flatten to quotes, and summarise per response.

A payload maps date text -> (target code -> rate). Flattening is two
``explode`` calls with the date-range filter between them, so dates outside
the requested range are dropped before their inner maps are expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxspark.functions.columns import col, utc_text
from fxspark.lookups import DEFAULT_BASE
from fxspark.schemas import CORRUPT_COLUMN, PAYLOAD
from fxspark.sources.snapshots import rate_from_text

DEFAULT_START = "2023-01-01"
_TEXT_PAYLOAD = T.StructType([*PAYLOAD.fields[:3], T.StructField(
    "rates", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType())))])
_WRAPPED_PAYLOADS = T.StructType([T.StructField("r", T.ArrayType(_TEXT_PAYLOAD))])


def payload_file_name(fetched_at: str | Column, payload_id: str | Column) -> Column:
    """``year=YYYY/month=MM/payload_YYYYMMDD_HHMMSS_<id>.json`` for a response fetched at a UTC instant."""
    stamp = lambda fmt: utc_text(fetched_at, fmt)
    return F.concat(F.lit("year="), stamp("yyyy"), F.lit("/month="), stamp("MM"), F.lit("/payload_"),
                    stamp("yyyyMMdd_HHmmss"), F.lit("_"), col(payload_id).cast("string"), F.lit(".json"))


def payload_scan(spark: SparkSession, path: str) -> DataFrame:
    """Saved rate-service responses, one JSON document a file, with the readable ones decoded.

    Missing ``base`` becomes EUR, missing ``rates`` empty; a rate may be written as a number or as a
    string. ``fetched_on`` is the UTC date in names by ``payload_file_name``, else NULL. A
    file that holds anything but one JSON object has all of these NULL and its whole text in
    ``_corrupt_record``. Every file is parsed on its own, so a broken one costs no other. Spark
    passes over files of no length.
    """
    texts = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json").text(path, wholetext=True)
    name = F.col("_metadata.file_name")
    # As the only element of an outer array, whatever follows the document breaks the syntax or makes a second element.
    documents = F.from_json(F.concat(F.lit('{"r":['), "value", F.lit("]}")), _WRAPPED_PAYLOADS)["r"]
    parsed = texts.select(name.alias("file"), "value", documents.alias("_documents"))
    document = F.when((F.size("_documents") == 1) & F.ltrim(F.regexp_replace("value", r"^\s+", "")).startswith("{"),
                      F.col("_documents")[0])
    stamp = F.regexp_extract("file", r"payload_([0-9]{4})([0-9]{2})([0-9]{2})_[0-9]{6}_", 0)
    rates = F.transform_values("_document.rates", lambda _, day: F.transform_values(day, lambda _, rate: rate_from_text(rate)))
    found = lambda value, default: F.when(F.col("_document").isNotNull(), F.coalesce(value, default))
    return parsed.withColumn("_document", document).select(
        "file", F.when(stamp != "", F.concat_ws("-", F.substring(stamp, 9, 4), F.substring(stamp, 13, 2), F.substring(stamp, 15, 2)))
        .alias("fetched_on"),
        found(F.col("_document.base"), F.lit(DEFAULT_BASE)).alias("base"),
        F.col("_document.start_date").alias("start_date"), F.col("_document.end_date").alias("end_date"),
        found(rates, F.create_map().cast(PAYLOAD["rates"].dataType)).alias("rates"),
        F.when(F.col("_document").isNull(), F.col("value")).alias(CORRUPT_COLUMN))


def payload_flatten(payloads: DataFrame, start: str | Column = DEFAULT_START,
                    end: str | Column | None = None, keep_payload_id: bool = True) -> DataFrame:
    """One row per (payload, date, target) with start <= date <= end compared as text.

    ``end`` defaults to the UTC date of ``fetched_at``. Codes and date text are
    kept exactly; a NULL base means EUR; nothing is deduplicated.
    """
    start_c = F.lit(start) if isinstance(start, str) else start
    end_c = utc_text("fetched_at", "yyyy-MM-dd") if end is None else (
        F.lit(end) if isinstance(end, str) else end)
    id_cols = ["payload_id"] if keep_payload_id and "payload_id" in payloads.columns else []
    days = payloads.select(
        *id_cols,
        F.coalesce(col("base"), F.lit(DEFAULT_BASE)).alias("base_currency"),
        start_c.alias("_start"), end_c.alias("_end"),
        F.explode("rates").alias("date", "quotes"),
    ).where((F.col("date") >= F.col("_start")) & (F.col("date") <= F.col("_end")))
    quotes = days.select(
        *id_cols, "date", "base_currency",
        F.explode("quotes").alias("target_currency", "exchange_rate"),
    )
    return quotes.select(
        *id_cols, "date", "base_currency", "target_currency",
        F.col("exchange_rate").cast("double").alias("exchange_rate"),
        F.substring("date", 1, 4).alias("year"),
        F.substring("date", 6, 2).alias("month"),
    )


def _size_or_zero(m: Column) -> Column:
    """Number of entries of a map, 0 when the map is NULL (independent of ANSI settings)."""
    return F.when(m.isNull(), F.lit(0).cast("long")).otherwise(F.size(m).cast("long"))


def ingest_summary(payloads: DataFrame) -> DataFrame:
    """Receipt per payload: base, stated range, number of dates and of quotes (NULL rates count)."""
    inner_sizes = F.aggregate(F.map_values("rates"), F.lit(0).cast("long"),
                              lambda acc, m: acc + _size_or_zero(m))
    return payloads.select(
        "payload_id",
        F.coalesce("base", F.lit(DEFAULT_BASE)).alias("base_currency"),
        "start_date", "end_date",
        _size_or_zero(F.col("rates")).alias("total_days"),
        F.coalesce(inner_sizes, F.lit(0).cast("long")).alias("total_records"),
    )
