"""Stored history kept up to date from a stream of landed archive-line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.operators import history
from meteoscope.plans.store import TableStore
from meteoscope.schemas import ARCHIVE_ROWS
from meteoscope.streaming.common import file_stream, run_until_caught_up, upsert_keyed

GROUP, TABLE = "history", "historical_global"


def apply_lines(store: TableStore, lines: DataFrame) -> None:
    """Upsert delivered lines (stored form) into the published history.

    The latest delivery of a city-day wins whatever the order of arrival, so a file's
    lines may come in any number of batches and applying lines again changes nothing.
    """
    upsert_keyed(store, GROUP, TABLE, lines, history.KEY, history.HISTORY_ORDER, F.year("date"))


def stored_history(store: TableStore) -> DataFrame:
    """The published history; empty, with its columns, before the first delivery."""
    stored = store.read(GROUP, TABLE)
    if stored is None:
        none = store.spark.createDataFrame([], ARCHIVE_ROWS)
        stored = history.upsert_history(history.delivered_lines(none))
    return history.history_view(stored)


def stream_history(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every archive-line file landed in ``landing`` so far, then return the history."""
    store = TableStore(spark, store_root)

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        apply_lines(store, history.delivered_lines(batch))

    run_until_caught_up(file_stream(spark, landing, ARCHIVE_ROWS, max_files_per_trigger),
                        on_batch, checkpoint)
    return stored_history(store)
