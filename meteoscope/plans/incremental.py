"""Refresh a published star schema with new history deliveries, touching only what changed.

New lines change history only in the years of their days, so only those fact
years are rebuilt from the unified rows.  A city new to the dimension renumbers
the cities after it; fact rows of renumbered cities in other years are rewritten
by remapping their ids, without recomputing their rows.  Fact and dimensions are
committed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.functions import epoch_to_utc_date
from meteoscope.operators import conform, history, star
from meteoscope.plans.store import TableStore
from meteoscope.schemas import FACT_COLUMNS
from meteoscope.scratch import stored
from meteoscope.streaming.common import PARTITION
from meteoscope.streaming.history_stream import GROUP as HISTORY_GROUP
from meteoscope.streaming.history_stream import TABLE as HISTORY_TABLE
from meteoscope.streaming.history_stream import apply_lines

STAR_GROUP, CURRENT_GROUP = "star", "current"


def _year_filter(col, years: list) -> F.Column:
    known = [y for y in years if y is not None]
    cond = col.isin(known) if known else F.lit(False)
    return cond | col.isNull() if None in years else cond


def refresh_star(spark: SparkSession, store: TableStore, new_lines: DataFrame,
                 cities: DataFrame) -> None:
    """Apply delivered lines (stored form) to the published history and star schema."""
    years = [r[0] for r in new_lines.select(F.year("date")).distinct().collect()]
    if not years:
        return
    apply_lines(store, new_lines)
    published = store.manifest(STAR_GROUP)
    hist = history.history_view(store.read(HISTORY_GROUP, HISTORY_TABLE, partitions=years))
    cur = store.read(CURRENT_GROUP, "current_global")
    # Stored days are dealt out by key, so that no task sorts a whole piece of a compressed file.
    daily = stored(conform.unify_sources(
        cur.filter(_year_filter(F.year(epoch_to_utc_date("timestamp_donnees")), years)),
        hist.repartition(*history.KEY)))

    old_dim = store.read(STAR_GROUP, "dim_ville", at=published)
    names = old_dim.select("ville").unionByName(
        daily.select("ville").filter(F.col("ville").isNotNull())).distinct()
    new_dim = star.dim_ville(names, cities).persist()
    remap = (old_dim.select("ville", F.col("ville_id").alias("old_id"))
             .join(new_dim.select("ville", F.col("ville_id").alias("new_id")), "ville"))
    changed = remap.filter(F.col("old_id") != F.col("new_id"))

    moved_years = []
    if not changed.isEmpty():
        old_fact = store.read(STAR_GROUP, "fact_weather", at=published).withColumn(
            PARTITION, F.substring("date_id", 1, 4).cast("int"))
        moved_years = [r[0] for r in old_fact.join(
            changed.select(F.col("old_id").alias("ville_id")), "ville_id", "left_semi")
            .select(PARTITION).distinct().collect()]
    only_moved = [y for y in moved_years if y not in years]

    fact = star.fact_weather(daily, new_dim).select(*FACT_COLUMNS)
    if only_moved:
        remapped = (store.read(STAR_GROUP, "fact_weather", partitions=only_moved, at=published)
                    .join(remap.select(F.col("old_id").alias("ville_id"), "new_id"), "ville_id",
                          "left")
                    .withColumn("ville_id", F.coalesce("new_id", "ville_id"))
                    .select(*FACT_COLUMNS))
        fact = fact.unionByName(remapped)
    fact = fact.withColumn(
        PARTITION, F.substring("date_id", 1, 4).cast("int"))
    dates = (store.read(STAR_GROUP, "dim_temps", at=published)
             .unionByName(star.dim_temps(daily))
             .dropDuplicates(["date_id"]))
    store.publish(STAR_GROUP, {"fact_weather": fact, "dim_ville": new_dim, "dim_temps": dates},
                  partitions={"fact_weather": (PARTITION, sorted(set(years) | set(moved_years),
                                                                 key=lambda y: (y is None, y)))},
                  sort_by={"fact_weather": star.FACT_KEY}, since=published)
    new_dim.unpersist()
