"""Shared building blocks: the landed tables and the tables every report derives from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoscope.operators import conform, current, history, star
from meteoscope.sources import snapshot_files
from meteoscope.sources.landing import read_landed


def archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """Delivered archive lines in stored form (day parsed, ordering columns kept)."""
    return history.delivered_lines(read_landed(spark, root, "archive_rows"))


def delivered_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored history over every delivery, with its ordering columns."""
    return history.upsert_history(archive_lines(spark, root))


def history_table(spark: SparkSession, root: str) -> DataFrame:
    """Stored history as published: one row per (ville, date), eight columns."""
    return history.history_view(delivered_history(spark, root))


def snapshot_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "snapshot_rows")


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """Merged current snapshots: the last reading per city and run date."""
    return current.merge_snapshots(snapshot_files.typed_lines(snapshot_lines(spark, root)))


def cities(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "cities")


def daily_rows(spark: SparkSession, root: str) -> DataFrame:
    """Unified daily rows, one per (ville, date), current readings first."""
    return conform.unify_sources(current_table(spark, root), history_table(spark, root))


def city_days(spark: SparkSession, root: str) -> DataFrame:
    """Unified rows of known cities with country, calendar parts and amplitude."""
    return star.fact_city_days(daily_rows(spark, root), cities(spark, root))
