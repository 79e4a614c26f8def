"""Merged current snapshots: the last reading per city and run date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meteoscope.operators.latest import latest_per_key
from meteoscope.schemas import CURRENT_COLUMNS, SNAPSHOT_FIELDS

KEY = ["ville", "date_donnees"]


def merge_snapshots(typed: DataFrame) -> DataFrame:
    """One row per (ville, date_donnees): the typed line with the greatest (file_path, line_no)."""
    rest = [f for f, _ in SNAPSHOT_FIELDS if f != "ville"]
    return latest_per_key(typed, KEY, ["file_path", "line_no"], rest,
                          deal_first=True).select(*CURRENT_COLUMNS)
