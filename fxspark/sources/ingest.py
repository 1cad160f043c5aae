"""The daily ingest job: flatten payloads and store each as a JSON snapshot file.

Each payload becomes one JSON array file under the year and month of its
fetch time. The array text is built per payload (bounded by one service
response), and files are written from the executors; two payloads fetched
in the same second share a file name and the later payload id wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.lookups import DEFAULT_BASE
from fxspark.sources.payloads import DEFAULT_START, payload_flatten
from fxspark.sources.snapshots import (
    RECORD_FIELDS,
    records_json,
    snapshot_file_name,
    write_text_files,
)


def raw_snapshot_write(payloads: DataFrame, root: str, start: str = DEFAULT_START,
                       file_name: Column | None = None) -> DataFrame:
    """Write one snapshot file per payload with records under ``root``; return the receipts.

    ``file_name`` names the files in place of the fetch second, for callers that need every payload kept.

    Receipt per payload: payload_id, base_currency, records, written and
    snapshot_file (NULL when the payload had no records in range). The
    receipts are materialised after the files are written.
    """
    flat = payload_flatten(payloads, start=start)
    per_payload = payloads.select(
        "payload_id",
        F.coalesce("base", F.lit(DEFAULT_BASE)).alias("base_currency"),
        (snapshot_file_name("fetched_at") if file_name is None else file_name).alias("file"),
    )
    bodies = (flat.groupBy("payload_id")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.array_sort(F.collect_list(F.struct(*RECORD_FIELDS))).alias("recs")))
    receipts = (per_payload.join(bodies, "payload_id", "left")
                .select("payload_id", "base_currency", "file",
                        F.coalesce("records", F.lit(0)).cast("long").alias("records"), "recs"))
    winners = (receipts.where(F.col("records") > 0).groupBy("file")
               .agg(F.max_by("recs", "payload_id").alias("recs"))
               .select(F.col("file").alias("path"), records_json(F.col("recs")).alias("text")))
    write_text_files(winners, root)
    written = F.col("records") > 0
    return receipts.select(
        "payload_id", "base_currency", "records", written.alias("written"),
        F.when(written, F.col("file")).alias("snapshot_file"),
    )
