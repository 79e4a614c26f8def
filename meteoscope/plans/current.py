"""Merged snapshots, landed payloads and the flagship climate analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.operators import as_known, indicators
from meteoscope.plans.inputs import current_table, history_table, snapshot_lines
from meteoscope.sources import fields, payloads, snapshot_files
from meteoscope.sources.landing import read_landed


def merge_current_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Last typed reading per city and file date, from the readable snapshot files."""
    return current_table(spark, root)


def typed_snapshot_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the readable snapshot files, typed, before deduplication."""
    return snapshot_files.typed_lines(snapshot_lines(spark, root))


def snapshot_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed snapshot file: read, ignored by its name, or skipped as malformed."""
    return snapshot_files.file_report(snapshot_lines(spark, root))


def climate_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Each current snapshot beside its city's history statistics, variability and stability."""
    return indicators.climate_analysis(current_table(spark, root), history_table(spark, root))


def current_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot against its city's historical normal for the same calendar month."""
    return indicators.current_anomaly(current_table(spark, root), history_table(spark, root))


def city_monthly_normals(spark: SparkSession, root: str) -> DataFrame:
    """Per city and calendar month: the normal daily temperature and its spread."""
    return indicators.monthly_normals(history_table(spark, root))


def _current_parsed(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_current(read_landed(spark, root, "current_payloads"))


def _archive_parsed(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_archive(read_landed(spark, root, "archive_payloads"))


def ingest_current_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Accepted current-weather responses flattened, latest per city and run day."""
    return payloads.latest_current(_current_parsed(spark, root))


def current_payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Current-weather responses that cannot be used, with the reason."""
    return payloads.rejects(_current_parsed(spark, root))


def current_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Per run day: responses landed, accepted and rejected, and whether the run succeeded."""
    return payloads.run_status(_current_parsed(spark, root))


def latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """Each city's most recent accepted observation."""
    return payloads.latest_reading(_current_parsed(spark, root))


def ingest_archive_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each city's latest accepted archive response, one row per day."""
    return payloads.latest_archive(_archive_parsed(spark, root))


def archive_payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Archive responses that cannot be used, with the reason."""
    return payloads.rejects(_archive_parsed(spark, root))


def archive_payload_history(spark: SparkSession, root: str) -> DataFrame:
    """All accepted archive responses upserted per (ville, date), the latest fetch winning."""
    parsed = _archive_parsed(spark, root)
    return payloads.archive_upsert(payloads.archive_days(parsed))


def anomaly_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted reading against the monthly normal known when it was taken."""
    return as_known.anomaly_as_known(_current_parsed(spark, root), _archive_parsed(spark, root))


def response_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every field that the two weather services send, with its types, share and first day."""
    columns = ["source", "payload_id", "http_status", "fetched_at", "body"]
    landed = [read_landed(spark, root, f"{source}_payloads").withColumn("source", F.lit(source))
              .select(columns) for source in ("current", "archive")]
    return fields.field_inventory(landed[0].unionByName(landed[1]))
