"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from meteoscope.operators.latest import latest_per_key
from meteoscope.plans.store import TableStore

PARTITION = "partition_year"


def file_stream(spark: SparkSession, landing: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet files as a stream, with their declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def run_until_caught_up(stream: DataFrame, on_batch: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str | None = None) -> None:
    """Process every file landed so far in micro-batches, then stop.

    Progress is kept in ``checkpoint``; calling again later picks up only the
    files landed since.
    """
    writer = (stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def upsert_keyed(store: TableStore, group: str, name: str, rows: DataFrame,
                 keys: Sequence[str], order: Sequence[str], partition: Column,
                 extra: dict[str, DataFrame] | None = None) -> list:
    """Merge ``rows`` into the published table ``name``: one row per key, the greatest
    ``order`` tuple winning whole.  Only the partitions (``partition`` values) the
    rows touch are read and rewritten; ``extra`` tables are committed with it.
    A key always maps to one partition value, so merging within partitions is
    merging the whole table.  If another job changes the table meanwhile, this one fails with
    ``PublishConflict`` and is to be run again.  Returns the touched partition values."""
    rows = rows.withColumn(PARTITION, partition).persist()
    try:
        touched = [r[0] for r in rows.select(PARTITION).distinct().collect()]
        if not touched:
            return touched
        published = store.manifest(group)
        stored = store.read(group, name, partitions=touched, at=published)
        base = rows
        if stored is not None:
            base = stored.withColumn(PARTITION, partition).unionByName(rows)
        rest = [c for c in rows.columns if c not in keys and c != PARTITION]
        merged = (latest_per_key(base, list(keys), list(order), rest, deal_first=True)
                  .withColumn(PARTITION, partition))
        store.publish(group, {name: merged, **(extra or {})},
                      partitions={name: (PARTITION, touched)}, sort_by={name: list(keys)},
                      since=published)
        return touched
    finally:
        rows.unpersist()
