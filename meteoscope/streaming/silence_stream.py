"""Alerts for cities whose readings stop, kept up to date as responses land.

The published state holds one light row for each response, without its body, and for each city
the pauses between its readings.  The pause after a city's last reading is stored before it is
due, and becomes an alert once any city's response is fetched late enough, so no reading of the
silent city itself is awaited.  A late reading changes the pauses of its own city only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoscope.plans.store import TableStore
from meteoscope.schemas import CURRENT_PAYLOADS
from meteoscope.sources import payloads
from meteoscope.streaming.common import file_stream, run_until_caught_up, upsert_keyed

GROUP, EVENTS, PAUSES = "silences", "responses", "pauses"
BUCKETS = 64


def pauses(responses: DataFrame, heures: int = 48) -> DataFrame:
    """Per city, each pause of more than ``heures`` hours after a reading, and the open one after
    its last, with the responses refused meanwhile.

    ``responses`` has one row (ville, fetched_at, accepte) for each response.
    """
    city = Window.partitionBy("ville").orderBy("fetched_at")
    times = (responses.groupBy("ville", "fetched_at").agg(
        F.count_if("accepte").alias("lus"), F.count_if(~F.col("accepte")).alias("refus"))
        .withColumn("_up_to", F.sum("refus").over(city))
        .withColumn("_all", F.sum("refus").over(Window.partitionBy("ville")))
        .where("lus > 0")
        .withColumn("_next", F.lead(F.struct("fetched_at", (F.col("_up_to") - F.col("refus"))
                                             .alias("before"))).over(city)))
    due = F.col("fetched_at") + F.expr(f"INTERVAL '{int(heures)}' HOUR")
    return times.select(
        "ville", F.col("fetched_at").alias("derniere"), due.alias("alerte"),
        F.col("_next.fetched_at").alias("reprise"),
        (F.coalesce("_next.before", "_all") - F.col("_up_to")).alias("refus"),
    ).where("reprise is null or reprise > alerte")


def due_alerts(found: DataFrame, newest) -> DataFrame:
    """The pauses that are over, or due because a response was fetched after their alert time."""
    return found.where(F.col("reprise").isNotNull() | (F.col("alerte") < newest))


def apply_responses(store: TableStore, batch: DataFrame, heures: int = 48) -> None:
    """Add landed responses and recompute the pauses of the groups of cities they belong to.

    Cities are dealt into ``BUCKETS`` fixed groups, and only touched groups are read and
    rewritten.  Responses that landed before change nothing.
    """
    group = F.pmod(F.xxhash64("ville"), F.lit(BUCKETS)).cast("int")
    new = (payloads.parse_current(batch).dropDuplicates(["payload_id"])
           .select("payload_id", "ville", "fetched_at", F.col("reason").isNull().alias("accepte"))
           .persist())
    try:
        touched = [r[0] for r in new.select(group.alias("g")).distinct().collect()]
        if not touched:
            return
        upsert_keyed(store, GROUP, EVENTS, new, ["payload_id", "ville"], ["fetched_at"], group)
        published = store.manifest(GROUP)
        known = store.read(GROUP, EVENTS, partitions=touched, at=published)
        store.publish(GROUP, {PAUSES: pauses(known, heures).withColumn("groupe", group)},
                      partitions={PAUSES: ("groupe", touched)}, since=published)
    finally:
        new.unpersist()


def alerts(store: TableStore) -> DataFrame | None:
    """The alerts as of the newest response; None before the first one."""
    published = store.manifest(GROUP)
    found = store.read(GROUP, PAUSES, at=published)
    if found is None:
        return None
    newest = store.read(GROUP, EVENTS, at=published).agg(F.max("fetched_at")).scalar()
    return due_alerts(found, newest)


def stream_silent_cities(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, heures: int = 48
                         ) -> DataFrame | None:
    """Apply every response landed so far and return the alerts that are due."""
    store = TableStore(spark, store_root)
    run_until_caught_up(file_stream(spark, landing, CURRENT_PAYLOADS, max_files_per_trigger),
                        lambda batch, _epoch: apply_responses(store, batch, heures), checkpoint)
    return alerts(store)
