"""The flagship analysis kept current while snapshot files and history files stream in.

Per-city statistics are a published table of their own.  A history batch
recomputes them only for the cities whose lines it carried (a correction years
late included), keeps the others, and republishes the analysis with them in the
same commit; a snapshot batch only rejoins the current rows to the statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.operators import current, history, indicators
from meteoscope.plans.store import TableStore
from meteoscope.schemas import (
    ANALYSIS_COLUMNS,
    ARCHIVE_ROWS,
    CURRENT_COLUMNS,
    HISTORY_COLUMNS,
    SNAPSHOT_ROWS,
)
from meteoscope.sources import snapshot_files
from meteoscope.streaming.common import (
    PARTITION,
    file_stream,
    run_until_caught_up,
    upsert_keyed,
)
from meteoscope.streaming.history_stream import apply_lines, stored_history

LINES_GROUP, CURRENT_GROUP, ANALYSIS_GROUP = "snapshot_lines", "current_lines", "analysis"


def apply_snapshot_lines(store: TableStore, lines: DataFrame) -> None:
    """Merge newly landed snapshot lines into the stored current table.

    A file's lines may arrive in any number of batches, and one malformed line rules out the whole
    file.  So all lines are stored with their mark, and the last reading per (ville, run date) is
    chosen anew in the years that the batch touches.  A file's run date comes from its name, so its
    lines never lie in different years.
    """
    years = upsert_keyed(store, LINES_GROUP, "snapshot_lines", snapshot_files.marked_lines(lines),
                         ["file_path", "line_no"], ["malformed"], F.year("date_donnees"))
    if not years:
        return
    published = store.manifest(CURRENT_GROUP)
    marked = store.read(LINES_GROUP, "snapshot_lines", partitions=years)
    merged = current.merge_snapshots(snapshot_files.lines_of_whole_files(marked))
    store.publish(CURRENT_GROUP, {"current_stored": merged.withColumn(PARTITION,
                                                                      F.year("date_donnees"))},
                  partitions={"current_stored": (PARTITION, years)},
                  sort_by={"current_stored": current.KEY}, since=published)


def _analysis(cur: DataFrame, stats: DataFrame) -> DataFrame:
    return cur.select(*CURRENT_COLUMNS).join(stats, "ville", "left").select(*ANALYSIS_COLUMNS)


def refresh_city_stats(spark: SparkSession, store: TableStore, touched: DataFrame) -> None:
    """Recompute the statistics of the ``touched`` cities (one-column DataFrame) from the
    stored history, keep those of other cities, and republish them with the analysis."""
    published = store.manifest(ANALYSIS_GROUP)
    hist = stored_history(store)
    fresh = indicators.city_baseline(
        hist.select(*HISTORY_COLUMNS).join(touched, "ville", "left_semi"))
    old = store.read(ANALYSIS_GROUP, "city_stats", at=published)
    stats = fresh if old is None else old.join(touched, "ville", "left_anti").unionByName(fresh)
    tables = {"city_stats": stats}
    cur = store.read(CURRENT_GROUP, "current_stored")
    if cur is not None:
        tables["climate_analysis"] = _analysis(cur, stats)
    store.publish(ANALYSIS_GROUP, tables, since=published)


def republish_analysis(spark: SparkSession, store: TableStore) -> None:
    """Rejoin the stored current rows to the published statistics and publish the analysis."""
    published = store.manifest(ANALYSIS_GROUP)
    cur = store.read(CURRENT_GROUP, "current_stored")
    if cur is None:
        return
    stats = store.read(ANALYSIS_GROUP, "city_stats", at=published)
    if stats is None:
        stats = indicators.city_baseline(history.history_view(history.upsert_history(
            history.delivered_lines(spark.createDataFrame([], ARCHIVE_ROWS)))))
    store.publish(ANALYSIS_GROUP, {"climate_analysis": _analysis(cur, stats)},
                  since=published)


def stream_climate_analysis(spark: SparkSession, snapshot_landing: str, archive_landing: str,
                            store_root: str, checkpoint_root: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every snapshot file and history file landed so far, republishing the analysis
    after each applied batch, and return the published analysis."""
    store = TableStore(spark, store_root)

    def on_snapshots(batch: DataFrame, _epoch: int) -> None:
        apply_snapshot_lines(store, batch)
        republish_analysis(spark, store)

    def on_history(batch: DataFrame, _epoch: int) -> None:
        lines = history.delivered_lines(batch).persist()
        try:
            apply_lines(store, lines)
            refresh_city_stats(spark, store, lines.select("ville").distinct())
        finally:
            lines.unpersist()

    run_until_caught_up(file_stream(spark, snapshot_landing, SNAPSHOT_ROWS, max_files_per_trigger),
                        on_snapshots, f"{checkpoint_root}/snapshots")
    run_until_caught_up(file_stream(spark, archive_landing, ARCHIVE_ROWS, max_files_per_trigger),
                        on_history, f"{checkpoint_root}/history")
    return store.read(ANALYSIS_GROUP, "climate_analysis")
