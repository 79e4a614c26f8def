"""Stored daily history and its audits, from the landed archive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.functions import city_slug
from meteoscope.operators import calendar, deliveries, regional, trends
from meteoscope.operators import history as ops
from meteoscope.operators.indicators import city_baseline
from meteoscope.plans.inputs import archive_lines, cities, history_table
from meteoscope.schemas import HISTORY_COLUMNS, HISTORY_STATS_COLUMNS
from meteoscope.scratch import stored
from meteoscope.sources.landing import read_landed


def merge_history_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered line upserted into history: one row per (ville, day), latest delivery whole."""
    return history_table(spark, root)


def history_as_of_batch(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """History as it stood after delivery ``batch_id``.

    Without a parameter the midpoint of the delivered batch range is used,
    computed by Spark as a scalar subquery so the choice grows with the data.
    """
    lines = archive_lines(spark, root)
    if batch_id is None:
        bounds = lines.agg(F.expr("(min(batch_id) + max(batch_id)) div 2").alias("b"))
        bound = bounds.scalar()
    else:
        bound = F.lit(int(batch_id))
    return ops.history_view(ops.upsert_history(ops.up_to_batch(lines, bound)))


def trailing_window_history(spark: SparkSession, root: str, as_of: str = "2026-12-31",
                            days: int = 1095) -> DataFrame:
    """History restricted to [as_of - days, as_of]."""
    return ops.trailing_window(history_table(spark, root), as_of, days)


def city_history_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-city all-time statistics of stored history."""
    return ops.city_history_stats(history_table(spark, root)).select("ville", *HISTORY_STATS_COLUMNS)


def city_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Per-city statistics with variability and stability indices."""
    return city_baseline(history_table(spark, root))


def history_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered line that changed a stored value of its (ville, day)."""
    return ops.corrections(archive_lines(spark, root))


def history_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per-city span, days present, gaps and days lacking temperatures."""
    return ops.coverage(history_table(spark, root))


def delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: lines, distinct lines, cities, city-days and first-time city-days."""
    return ops.delivery_summary(archive_lines(spark, root))


def approx_distinct_days(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct delivered days per city."""
    return ops.approx_distinct_days(archive_lines(spark, root))


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily maximum temperature per city."""
    return ops.temperature_quantiles(history_table(spark, root))


def export_history_by_city(spark: SparkSession, root: str) -> DataFrame:
    """History with the city slug that names its export folder."""
    h = history_table(spark, root)
    return h.select(city_slug("ville").alias("slug"), *HISTORY_COLUMNS)


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per city, each run of missing calendar days inside its stored history."""
    return ops.gaps(history_table(spark, root))


def heat_waves(spark: SparkSession, root: str, min_jours: int = 3) -> DataFrame:
    """Every run of at least ``min_jours`` days that were hot for their city and month."""
    return ops.heat_waves(history_table(spark, root), min_jours)


def revision_by_age(spark: SparkSession, root: str) -> DataFrame:
    """How much delivered values still change, by the age of the day: how far to refetch."""
    return ops.revision_by_age(archive_lines(spark, root))


def city_climate_type(spark: SparkSession, root: str) -> DataFrame:
    """The climate type of each city as a whole, from its monthly normals."""
    return ops.climate_types(history_table(spark, root))


def rolling_delivery_profile(spark: SparkSession, root: str, duree: int = 12) -> DataFrame:
    """Per city and month: days delivered and temperature percentiles over the trailing
    ``duree`` months of deliveries, from stored summaries."""
    summaries = stored(deliveries.delivery_summaries(read_landed(spark, root, "archive_rows")))
    return deliveries.delivery_profile(summaries, duree)


def regional_heat_waves(spark: SparkSession, root: str, rayon_km: float = 1000.0) -> DataFrame:
    """Heat waves of neighbouring cities joined into regional events."""
    return regional.regional_events(heat_waves(spark, root), cities(spark, root), rayon_km)


def warming_significance(spark: SparkSession, root: str) -> DataFrame:
    """Per city, a warming trend that seasons and outliers don't sway, and its significance."""
    return trends.warming_significance(history_table(spark, root))


def climate_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Per city, the month in which its temperature level most likely shifted."""
    return trends.climate_breaks(history_table(spark, root))


def heat_return_levels(spark: SparkSession, root: str) -> DataFrame:
    """Per city, the daily maximum to expect once in 10 and once in 50 years."""
    return trends.heat_return_levels(history_table(spark, root))


def filled_history(spark: SparkSession, root: str, max_trou: int = 3) -> DataFrame:
    """An unbroken daily calendar of each city, with short temperature gaps filled."""
    return calendar.filled_history(history_table(spark, root), max_trou)


def yearly_climate_indices(spark: SparkSession, root: str) -> DataFrame:
    """Per city and year: frost, heat, tropical nights, heavy rain, dry and wet spells."""
    return calendar.yearly_indices(history_table(spark, root))


def archive_request_plan(spark: SparkSession, root: str, as_of: str = "2026-12-31",
                         days: int = 1095, provisoire: int = 10, ecart: int = 30) -> DataFrame:
    """The ranges of days to request again: missing, incomplete or still provisional ones."""
    return calendar.request_plan(history_table(spark, root), cities(spark, root), as_of, days,
                                 provisoire, ecart)
