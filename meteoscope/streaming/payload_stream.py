"""Landed API responses ingested as streams: snapshots, latest readings, archive days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.plans.store import TableStore
from meteoscope.schemas import ARCHIVE_PAYLOADS, CURRENT_PAYLOADS, CURRENT_SNAPSHOT_COLUMNS
from meteoscope.sources import payloads
from meteoscope.streaming.common import file_stream, run_until_caught_up, upsert_keyed

CURRENT_GROUP, ARCHIVE_GROUP, READING_GROUP = "current_stream", "archive_stream", "latest_stream"


def _quarantine(store: TableStore, group: str, parsed: DataFrame) -> None:
    upsert_keyed(store, group, "rejects", payloads.rejects(parsed), ["payload_id"],
                 ["fetched_at"], F.year("fetched_at"))


def stream_current_snapshots(spark: SparkSession, landing: str, store_root: str,
                             checkpoint: str, max_files_per_trigger: int | None = None
                             ) -> DataFrame:
    """Latest accepted reading per (ville, run day) as responses land; rejects quarantined.

    The stored rows keep their fetch time and payload id, so a response arriving
    late replaces a row only when it ranks later.
    """
    store = TableStore(spark, store_root)

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        parsed = payloads.parse_current(batch)
        _quarantine(store, CURRENT_GROUP, parsed)
        latest = payloads.latest_current(parsed)
        upsert_keyed(store, CURRENT_GROUP, "snapshots", latest, ["ville", "date_donnees"],
                     ["date_extraction", "payload_id"], F.year("date_donnees"))

    run_until_caught_up(file_stream(spark, landing, CURRENT_PAYLOADS, max_files_per_trigger),
                        on_batch, checkpoint)
    out = store.read(CURRENT_GROUP, "snapshots")
    return None if out is None else out.select(*CURRENT_SNAPSHOT_COLUMNS)


def stream_latest_reading(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Each city's most recent accepted observation, kept as responses land.

    The per-city winner is a streaming aggregate held in the state store (one
    entry per city); each micro-batch's updated cities are merged into the
    published table, so a stale observation arriving later never wins.
    """
    store = TableStore(spark, store_root)
    parsed = payloads.parse_current(
        file_stream(spark, landing, CURRENT_PAYLOADS, max_files_per_trigger))
    winners = payloads.latest_reading(parsed)

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        upsert_keyed(store, READING_GROUP, "latest", batch, ["ville"],
                     ["timestamp_donnees", "fetched_at", "payload_id"], F.lit(0))

    (winners.writeStream.outputMode("update").foreachBatch(on_batch)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .start().awaitTermination())
    out = store.read(READING_GROUP, "latest")
    return None if out is None else out.select(
        "ville", "payload_id", "timestamp_donnees", "temperature", "conditions", "fetched_at")


def stream_archive_ingest(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Every accepted archive response upserted per (ville, date) as responses land; the
    element of the latest fetch, then greatest payload id, wins whole."""
    store = TableStore(spark, store_root)

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        parsed = payloads.parse_archive(batch)
        _quarantine(store, ARCHIVE_GROUP, parsed)
        days = payloads.archive_days(parsed)
        upsert_keyed(store, ARCHIVE_GROUP, "days", days, ["ville", "date"],
                     ["date_import", "payload_id"], F.year("date"))

    run_until_caught_up(file_stream(spark, landing, ARCHIVE_PAYLOADS, max_files_per_trigger),
                        on_batch, checkpoint)
    out = store.read(ARCHIVE_GROUP, "days")
    return None if out is None else out.select(*payloads.ARCHIVE_DAY_COLUMNS)
