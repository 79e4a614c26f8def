"""The daily run: ingest both landings, merge, build the star schema and the analysis,
publish every table atomically and validate what was published.

Only this module and the streaming jobs trigger actions; the plans they run are
the lazy DataFrames of the other modules.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.functions import city_slug
from meteoscope.operators import conform, current, history, indicators, star
from meteoscope.plans.store import TableStore, new_version
from meteoscope.schemas import FACT_COLUMNS, HISTORY_COLUMNS
from meteoscope.scratch import stored
from meteoscope.session import shared_dir
from meteoscope.sources import payloads, snapshot_files
from meteoscope.sources.landing import read_landed
from meteoscope.streaming.common import PARTITION
from meteoscope.streaming.history_stream import GROUP as HISTORY_GROUP
from meteoscope.streaming.history_stream import TABLE as HISTORY_TABLE
from meteoscope.streaming.history_stream import apply_lines, stored_history

# Groups committed together; history shares its group with the streaming upsert.
CURRENT_GROUP, ANALYSIS_GROUP, STAR_GROUP = "current", "analysis", "star"

# Every table the daily run publishes, with the group it is committed in.
REQUIRED_TABLES = [
    ("current_global", CURRENT_GROUP), (HISTORY_TABLE, HISTORY_GROUP),
    ("climate_analysis", ANALYSIS_GROUP), ("fact_weather", STAR_GROUP),
    ("dim_ville", STAR_GROUP), ("dim_temps", STAR_GROUP), ("dim_climat", STAR_GROUP),
]


@dataclass
class Outputs:
    """Folders of one deployment: the versioned store and the partitioned exports."""

    root: str

    @property
    def store(self) -> str:
        return f"{self.root}/tables"

    @property
    def current_snapshots(self) -> str:
        return f"{self.root}/current_snapshots"

    @property
    def archive_days(self) -> str:
        return f"{self.root}/archive_days"

    @property
    def history_by_city(self) -> str:
        return f"{self.root}/export/history_by_city"

    def quarantine(self, source: str) -> str:
        return f"{self.root}/quarantine/{source}"

    @property
    def snapshot_files(self) -> str:
        return f"{self.root}/reports/snapshot_files"


def _overwrite_partitions(df: DataFrame, path: str, *columns: str, fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", "true").partitionBy(*columns).format(fmt).save(path))


def _by_slug_and_date(df: DataFrame) -> DataFrame:
    """Range-partition by (slug, date) so a hot city is written by several tasks, each file
    holding a date range; sorting by both keeps the writer from re-sorting by slug."""
    return df.repartitionByRange("slug", "date").sortWithinPartitions("slug", "date")


def _received(spark: SparkSession, landing: str, name: str, since: dt.date | None) -> DataFrame:
    """Landed responses fetched on ``since`` or later, or all of them."""
    rows = read_landed(spark, landing, name)
    return rows if since is None else rows.filter(
        F.col("fetched_at") >= F.lit(since).cast("timestamp_ntz"))


def ingest_current(spark: SparkSession, landing: str, out: Outputs,
                   since: dt.date | None = None) -> int:
    """Quarantine rejected current responses and write the snapshots, one row per run day and
    city, in a folder for each run day, sorted by city.

    With ``since``, only run days from that date on are read and rewritten.
    Bodies are parsed once; the parsed rows (without bodies) are kept on the
    executors for the quarantine, the snapshots and the accepted count.  Returns
    the number of accepted payloads; the run fails only when none is.
    """
    parsed = payloads.parse_current(_received(spark, landing, "current_payloads", since))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = payloads.rejects(parsed).withColumn("run_date", F.to_date("fetched_at"))
        _overwrite_partitions(rejected.repartition("run_date"), out.quarantine("current"),
                              "run_date")
        latest = payloads.latest_current(parsed).repartition("date_donnees")
        _overwrite_partitions(latest.sortWithinPartitions("date_donnees", "ville"),
                              out.current_snapshots, "date_donnees")
        accepted = (parsed.select("payload_id", "reason").dropDuplicates(["payload_id"])
                    .filter(F.col("reason").isNull()).count())
    finally:
        parsed.unpersist()
    if accepted == 0:
        raise RuntimeError("no current-weather payload was accepted")
    return accepted


def ingest_archive(spark: SparkSession, landing: str, out: Outputs,
                   since: dt.date | None = None) -> None:
    """Quarantine rejected archive responses and write each city's latest days per slug.

    With ``since``, only responses fetched from that date on are read, and cities without an
    accepted one keep their days.
    """
    parsed = payloads.parse_archive(_received(spark, landing, "archive_payloads", since))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = payloads.rejects(parsed).withColumn("run_date", F.to_date("fetched_at"))
        _overwrite_partitions(rejected.repartition("run_date"), out.quarantine("archive"),
                              "run_date")
        days = payloads.latest_archive(parsed).withColumn("slug", city_slug("ville"))
        _overwrite_partitions(_by_slug_and_date(days), out.archive_days, "slug")
    finally:
        parsed.unpersist()


def publish_daily_tables(spark: SparkSession, landing: str, out: Outputs,
                         archive_lines: DataFrame | None = None,
                         side_outputs: bool = True) -> TableStore:
    """Merge snapshots, upsert history, export it per city, and publish the analysis and
    the star schema; each group is committed only after all of its tables are written.

    ``archive_lines`` (stored form) defaults to every landed archive line; lines of
    delivery files already applied to the published history are skipped.  With
    ``side_outputs=False`` the snapshot file report and the per-city history export
    are not written (the published tables are the same).
    """
    store = TableStore(spark, out.store)
    if archive_lines is None:
        archive_lines = history.delivered_lines(read_landed(spark, landing, "archive_rows"))
    snapshot_lines = read_landed(spark, landing, "snapshot_rows")
    if side_outputs:
        (snapshot_files.file_report(snapshot_lines).write.mode("overwrite")
         .parquet(out.snapshot_files))
    current_global = current.merge_snapshots(snapshot_files.typed_lines(snapshot_lines))
    store.publish(CURRENT_GROUP, {"current_global": current_global})

    apply_lines(store, archive_lines)
    hist = stored_history(store)
    cur = store.read(CURRENT_GROUP, "current_global")

    if side_outputs:
        export = hist.select(city_slug("ville").alias("slug"), *HISTORY_COLUMNS)
        _overwrite_partitions(_by_slug_and_date(export), out.history_by_city, "slug", fmt="csv")

    store.publish(ANALYSIS_GROUP, {"climate_analysis": indicators.climate_analysis(cur, hist)})
    publish_star(spark, store, cur, hist, read_landed(spark, landing, "cities"))
    return store


def publish_star(spark: SparkSession, store: TableStore, cur: DataFrame, hist: DataFrame,
                 cities: DataFrame) -> None:
    """Build and publish the fact (one folder per year) and its three dimensions together,
    all from one stored copy of the unified daily rows."""
    # Stored days are dealt out by key, so that no task sorts a whole piece of a compressed file.
    daily = stored(conform.unify_sources(cur, hist.repartition(*history.KEY)))
    ville = star.dim_ville(daily, cities)
    fact = (star.fact_weather(daily, ville).select(*FACT_COLUMNS)
            .withColumn(PARTITION, F.substring("date_id", 1, 4).cast("int")))
    store.publish(STAR_GROUP, {
        "fact_weather": fact, "dim_ville": ville, "dim_temps": star.dim_temps(daily),
        "dim_climat": star.dim_climat(spark),
    }, partitions={"fact_weather": (PARTITION, None)}, sort_by={"fact_weather": star.FACT_KEY})


def daily_refresh(spark: SparkSession, landing: str, outputs_root: str | None = None,
                  since: dt.date | None = None) -> DataFrame:
    """Run the whole daily job over the landed tables in ``landing``.

    ``since`` is the first day whose responses are new; earlier snapshots stay as written.
    Outputs go under ``outputs_root`` (default: a folder in the shared checkpoint
    folder).  Returns the validation report of the published tables and raises if
    one is missing or empty.
    """
    out = Outputs(outputs_root or f"{shared_dir(spark)}/meteoscope")
    ingest_current(spark, landing, out, since)
    ingest_archive(spark, landing, out, since)
    store = publish_daily_tables(spark, landing, out)
    return validate(spark, store, raise_on_failure=True)


def validation_report(spark: SparkSession, store: TableStore) -> DataFrame:
    """One row per required table: its published row count (0 if missing) and whether it has rows."""
    rows = [(name, store.row_count(group, name)) for name, group in REQUIRED_TABLES]
    return (spark.createDataFrame(rows, "table_name string, row_count bigint")
            .withColumn("ok", F.col("row_count") > 0))


def validate(spark: SparkSession, store: TableStore, raise_on_failure: bool = True) -> DataFrame:
    report = validation_report(spark, store)
    failed = [r.table_name for r in report.filter(~F.col("ok")).collect()]
    if failed and raise_on_failure:
        raise ValueError(f"tables missing or empty: {', '.join(failed)}")
    return report


def run_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Daily run over the landed tables in ``root`` into a fresh output folder."""
    return daily_refresh(spark, root, f"{shared_dir(spark)}/meteoscope-run-{new_version()}")


def validate_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily tables built from ``root`` into a fresh output folder and report,
    per required table, its published rows; raises naming any table that is not ok."""
    out = Outputs(f"{shared_dir(spark)}/meteoscope-run-{new_version()}")
    store = publish_daily_tables(spark, root, out, side_outputs=False)
    return validate(spark, store, raise_on_failure=True)
