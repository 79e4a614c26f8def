"""The star schema and the tables around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.operators import conform, star
from meteoscope.plans.inputs import cities, city_days, current_table, daily_rows, history_table
from meteoscope.schemas import FACT_COLUMNS
from meteoscope.scratch import stored


def conform_current(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_current(current_table(spark, root))


def conform_historical(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_historical(history_table(spark, root))


def dedup_source_priority(spark: SparkSession, root: str) -> DataFrame:
    """One row per (ville, date), current readings replacing the day whole."""
    return daily_rows(spark, root)


def source_overlap(spark: SparkSession, root: str) -> DataFrame:
    return conform.source_overlap(current_table(spark, root), history_table(spark, root))


def dim_ville(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_ville(daily_rows(spark, root), cities(spark, root))


def dim_temps(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_temps(daily_rows(spark, root))


def dim_climat(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_climat(spark)


def star_schema(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The fact and its three dimensions, from one stored copy of the unified rows."""
    daily = stored(daily_rows(spark, root))
    ville = star.dim_ville(daily, cities(spark, root))
    return {
        "fact_weather": star.fact_weather(daily, ville).select(*FACT_COLUMNS),
        "dim_ville": ville,
        "dim_temps": star.dim_temps(daily),
        "dim_climat": star.dim_climat(spark),
    }


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """The daily weather fact with city, date and climate-category keys."""
    return star_schema(spark, root)["fact_weather"]


def fact_city_days(spark: SparkSession, root: str) -> DataFrame:
    return city_days(spark, root)


def unmatched_cities(spark: SparkSession, root: str) -> DataFrame:
    return star.unmatched_cities(daily_rows(spark, root), cities(spark, root))


def category_day_counts(spark: SparkSession, root: str) -> DataFrame:
    return star.category_day_counts(daily_rows(spark, root), star.dim_climat(spark))


def lookup_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Cities that can be requested from the archive ('ok') and those missing a coordinate."""
    c = cities(spark, root)
    ok = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return c.select("city_id", "ville", "latitude", "longitude",
                    F.when(ok, "ok").otherwise("missing_coordinates").alias("status"))


def source_bias(spark: SparkSession, root: str) -> DataFrame:
    """Per city, how far current readings stray from the archive days they replace."""
    return conform.source_bias(current_table(spark, root), history_table(spark, root))
