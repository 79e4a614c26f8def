"""Conform current and historical rows to one daily shape and unify them.

Current rows carry a one-hour precipitation figure and historical rows a daily
sum, so each keeps its own column until the unified row is chosen; the winner
then keeps its own value whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoscope.functions import climate_category, epoch_to_utc_date, midrange
from meteoscope.operators.latest import latest_per_key
from meteoscope.schemas import DAILY_COLUMNS



def _null(kind: str):
    return F.lit(None).cast(kind)

_AS_DOUBLE = ["humidite", "pression", "vent_vitesse", "couverture_nuageuse"]

CONFORMED_CURRENT_COLUMNS = [
    "ville", "date", "date_donnees", "temperature", "temp_min", "temp_max", *_AS_DOUBLE,
    "description", "precipitation_current", "pluie", "neige", "source_type", "climat_id"]
CONFORMED_HISTORICAL_COLUMNS = [
    "ville", "date", "temperature", "temp_min", "temp_max", *_AS_DOUBLE, "description",
    "precipitation_historical", "pluie", "neige", "source_type", "climat_id"]

# Source ranks when both sources have a day: a current reading wins.
CURRENT_RANK, HISTORICAL_RANK = 1, 2


def _current_daily(current: DataFrame) -> DataFrame:
    return current.select(
        "ville",
        epoch_to_utc_date("timestamp_donnees").alias("date"),
        "date_donnees", "timestamp_donnees", "temperature", "temp_min", "temp_max",
        *[F.col(c).cast("double").alias(c) for c in _AS_DOUBLE],
        F.col("conditions").alias("description"),
        F.col("precipitation").alias("precipitation_current"),
        _null("double").alias("pluie"), _null("double").alias("neige"),
        F.lit("current").alias("source_type"),
        climate_category("temperature").alias("climat_id"),
    )


def conform_current(current: DataFrame) -> DataFrame:
    """Merged snapshots in daily shape; the date is the UTC day of the observation."""
    return _current_daily(current).select(*CONFORMED_CURRENT_COLUMNS)


def conform_historical(history: DataFrame) -> DataFrame:
    """Stored history in daily shape; the temperature is the mid-range of the extremes."""
    mid = midrange("temp_max", "temp_min")
    return history.select(
        "ville", "date", mid.alias("temperature"), "temp_min", "temp_max",
        *[_null("double").alias(c) for c in _AS_DOUBLE],
        _null("string").alias("description"),
        F.col("precipitation").alias("precipitation_historical"),
        "pluie", "neige",
        F.lit("historical").alias("source_type"),
        climate_category(mid).alias("climat_id"),
    )


def unify_sources(current: DataFrame, history: DataFrame) -> DataFrame:
    """One row per (ville, date) from merged snapshots and stored history.

    A current row beats a historical one; among current rows of a day the
    earliest date_donnees (NULL last) wins, then the earliest timestamp_donnees.
    The winner is kept whole.  Rows without a date are left out.
    """
    shared = [c for c in DAILY_COLUMNS if c != "precipitation"]
    # Hash-partitioning the (small) current side on the output key lets the union keep
    # the (ville, date) partitioning of the history upsert, so history is not shuffled
    # a second time for this ranking.
    cur = _current_daily(current).repartition("ville", "date").select(
        *shared, F.col("precipitation_current").alias("precipitation"),
        F.lit(CURRENT_RANK).alias("_rank"), F.col("date_donnees").isNull().alias("_late"),
        "date_donnees", "timestamp_donnees")
    hist = conform_historical(history).select(
        *shared, F.col("precipitation_historical").alias("precipitation"),
        F.lit(HISTORICAL_RANK).alias("_rank"), F.lit(False).alias("_late"),
        F.lit(None).cast("date").alias("date_donnees"),
        F.lit(None).cast("bigint").alias("timestamp_donnees"))
    rows = cur.unionByName(hist).filter(F.col("date").isNotNull())
    rest = [c for c in DAILY_COLUMNS if c not in ("ville", "date")]
    order = ["_rank", "_late", "date_donnees", "timestamp_donnees"]
    return (latest_per_key(rows, ["ville", "date"], order, rest, greatest=False)
            .select(*DAILY_COLUMNS))


def source_overlap(current: DataFrame, history: DataFrame) -> DataFrame:
    """Per city: days with a current row, days with a historical row, days with both."""
    cur = (_current_daily(current).select("ville", "date")
           .withColumn("_cur", F.lit(1)).withColumn("_hist", F.lit(0)))
    hist = (history.select("ville", "date")
            .withColumn("_cur", F.lit(0)).withColumn("_hist", F.lit(1)))
    days = (cur.unionByName(hist)
            .filter(F.col("ville").isNotNull() & F.col("date").isNotNull())
            .groupBy("ville", "date")
            .agg(F.max("_cur").alias("_cur"), F.max("_hist").alias("_hist")))
    return (days.groupBy("ville")
            .agg(F.sum("_cur").cast("bigint").alias("current_days"),
                 F.sum("_hist").cast("bigint").alias("historical_days"),
                 F.sum(F.col("_cur") * F.col("_hist")).cast("bigint").alias("shared_days")))


def source_bias(current: DataFrame, history: DataFrame) -> DataFrame:
    """Per city: how far current readings stray from the historical values they replace.

    Compares the current row that :func:`unify_sources` keeps with the historical row of the
    same day; each figure covers the days on which both values are known.
    """
    rest = ["temperature", "precipitation_current"]
    kept = latest_per_key(
        _current_daily(current).withColumn("_late", F.col("date_donnees").isNull()),
        ["ville", "date"], ["_late", "date_donnees", "timestamp_donnees"], rest, greatest=False)
    past = conform_historical(history).select(
        "ville", "date", F.col("temperature").alias("_temperature"), "precipitation_historical")
    gap = F.col("temperature") - F.col("_temperature")
    return kept.join(past, ["ville", "date"]).groupBy("ville").agg(
        F.count(F.lit(1)).alias("jours"), F.avg(gap).alias("biais_temperature"),
        F.sqrt(F.avg(gap * gap)).alias("rmse_temperature"),
        F.avg(F.col("precipitation_current") - F.col("precipitation_historical"))
        .alias("biais_precipitation"))
