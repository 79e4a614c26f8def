"""Per-city indicators placed beside current snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoscope.functions import midrange, stability_index, variability_index
from meteoscope.operators.history import city_history_stats
from meteoscope.schemas import ANALYSIS_COLUMNS


def city_baseline(history: DataFrame) -> DataFrame:
    """History statistics per city with the variability and stability indices."""
    stats = city_history_stats(history)
    v = variability_index("temp_max_std", "temp_min_std")
    return (stats.withColumn("variabilite_climatique", v)
            .withColumn("stabilite_climatique", stability_index("variabilite_climatique")))


def climate_analysis(current: DataFrame, history: DataFrame) -> DataFrame:
    """Each current snapshot with its city's all-time statistics, variability and stability.

    The per-city side has one row per city; the join is left so a city without
    history keeps its snapshot with NULL statistics.  Adaptive execution
    broadcasts the per-city side when its measured size allows.
    """
    return current.join(city_baseline(history), "ville", "left").select(*ANALYSIS_COLUMNS)


def monthly_normals(history: DataFrame) -> DataFrame:
    """Per city and calendar month (any year): mean and sample deviation of the daily
    mid-range temperature over days with both extremes known."""
    return (history.filter(F.col("temp_max").isNotNull() & F.col("temp_min").isNotNull()
                           & F.col("ville").isNotNull() & F.col("date").isNotNull())
            .withColumn("_mid", midrange("temp_max", "temp_min"))
            .groupBy("ville", F.month("date").alias("mois"))
            .agg(F.avg("_mid").alias("normale"), F.stddev_samp("_mid").alias("ecart_type"),
                 F.count(F.lit(1)).alias("jours")))


def current_anomaly(current: DataFrame, history: DataFrame) -> DataFrame:
    """Each snapshot against its city's normal for the same calendar month.

    The normal is the mean of daily mid-range temperatures of that month over all
    years; it is aggregated per (ville, month) before the join, so the join side
    has at most twelve rows per city.
    """
    normals = monthly_normals(history).select(
        "ville", F.col("mois").alias("_mois"), "normale", "ecart_type")
    snaps = (current.filter(F.col("ville").isNotNull() & F.col("date_donnees").isNotNull())
             .select("ville", "date_donnees", "temperature",
                     F.month("date_donnees").alias("_mois")))
    # A normal without spread rests on too few days to measure a difference against.
    anomalie = F.when(F.col("ecart_type") != 0, F.col("temperature") - F.col("normale"))
    z = F.try_divide(anomalie, F.col("ecart_type"))
    return (snaps.join(normals, ["ville", "_mois"], "left")
            .select("ville", "date_donnees", "temperature", "normale", "ecart_type",
                    anomalie.alias("anomalie"), z.alias("z")))
