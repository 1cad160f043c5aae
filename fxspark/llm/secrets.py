"""Secret scan that links the parts of a credential.

Assigned passwords and tokens, access identifiers and long hexadecimal keys are secrets by
their form alone. Other parts are only suspicious: a mixed string of 32 or more characters, a
user or client name, the address of an endpoint. They are reported only where complementary
parts lie together: an interval join within each text looks for a partner with at most ``SCOPE``
characters in between. Everything runs in Spark expressions on the row that holds the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.names import with_result
from fxspark.llm.spans import add_matches, ordered, overlaps, redacted, written

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: The whole run counts, so a shorter pattern with a least length finds the same spans.
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
#: Weak parts of a credential: keys without a name, who signs in, and where.
KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}+={0,2}"
ACCOUNT = r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}+"""
ENDPOINT = r"[a-z][a-z0-9+.-]{1,15}+://[A-Za-z0-9.-]+(?::[0-9]+)?"
BASE, WEAK = ["assign", "access", "hex"], ["key", "account", "endpoint"]
SCOPE = 300


def near(span: Column, others: Column) -> Column:
    """Whether at most ``SCOPE`` characters lie between ``span`` and one of ``others``."""
    return F.exists(others, lambda o: F.greatest(o["start"] - span["end"], span["start"] - o["end"]) <= SCOPE)


def find_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with ``secrets``: the spans of all reported secrets, by start, then kind.

    Null and empty texts have none. Repeated rows and other columns are kept; an input column
    named ``secrets`` is replaced.
    """
    return with_result(documents, add_secrets, "secrets")


def add_secrets(documents: DataFrame) -> DataFrame:
    """The same for a frame whose other columns can't clash with those in use here."""
    text, whole = "_scan_text", F.col("_scan_text")
    rows = documents.withColumn(text, F.coalesce("text", F.lit("")))
    rows = add_matches(rows, text, "_assign", "assign", ASSIGN)
    rows = rows.withColumn("_assign", F.filter("_assign", lambda s: F.char_length(
        F.regexp_extract(s["value"], ASSIGN, 1)) >= 6))
    rows = add_matches(rows, text, "_access", "access", ACCESS, "AKIA")
    rows = add_matches(rows, text, "_hex", "hex", HEX)
    rows = add_matches(rows, text, "_account", "account", ACCOUNT)
    rows = add_matches(rows, text, "_endpoint", "endpoint", ENDPOINT, "://")
    rows = rows.withColumn("_base", F.concat("_assign", "_access", "_hex")).withColumn(
        "_partners", F.concat("_access", "_account", "_endpoint")).withColumn(
        "_weak_text", F.when(F.size("_partners") > 0, whole).otherwise(""))
    rows = add_matches(rows, "_weak_text", "_key", "key", KEY)
    # A key without a name needs digits and both cases, and must not repeat a secret found by its form.
    rows = rows.withColumn("_key", F.filter("_key", lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Z]")
                                            & s["value"].rlike("[a-z]")
                                            & ~F.exists("_base", lambda b: overlaps(b, s))))
    linked = F.filter("_key", lambda s: near(s, F.col("_partners")))
    # A hexadecimal name is no partner of itself.
    signed = F.filter(F.concat("_account", "_endpoint"), lambda s: near(s, F.concat(
        "_key", "_assign", "_access", F.filter("_hex", lambda h: ~overlaps(h, s)))))
    return (rows.withColumn("secrets", ordered(F.concat("_base", linked, signed), BASE + WEAK, True))
            .drop(text, "_weak_text", "_partners", "_base", *(f"_{k}" for k in BASE + WEAK)))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every reported secret replaced by its kind in brackets; all other columns stay."""
    clean = lambda rows: add_secrets(rows).withColumn("text", redacted(F.col("text"), F.col("secrets")))
    return with_result(documents, clean, "text").select(documents.columns)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(BASE))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
