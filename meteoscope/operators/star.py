"""Star schema: the daily weather fact and its city, date and climate dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.functions import calendar_parts, iso_date, season_of, thermal_amplitude
from meteoscope.operators.numbering import number_rows
from meteoscope.schemas import FACT_COLUMNS

UNKNOWN_COUNTRY = "Inconnu"
UNKNOWN_KEY = -1
FACT_KEY = ["date_id", "ville_id"]

# The five climate categories: id, type, temperature range label, description.
CLIMATE_CATEGORIES = [
    (1, "Tropical", "25-35°C", "Chaud et humide"),
    (2, "Sec", "20-40°C", "Chaud et sec"),
    (3, "Tempéré", "10-25°C", "Doux"),
    (4, "Continental", "-10-30°C", "Variations saisonnières"),
    (5, "Polaire", "-40-10°C", "Froid"),
]

DIM_TEMPS_COLUMNS = ["date_id", "date", "jour", "mois", "mois_nom", "annee", "saison",
                     "jour_semaine"]


def geography(cities: DataFrame) -> DataFrame:
    """One geography row per exact city name (the lowest city_id if a name repeats)."""
    return (cities.filter(F.col("ville").isNotNull())
            .groupBy("ville")
            .agg(F.min_by(F.struct("pays", "latitude", "longitude"), "city_id").alias("_g"))
            .select("ville", "_g.pays", "_g.latitude", "_g.longitude"))


def dim_ville(daily: DataFrame, cities: DataFrame) -> DataFrame:
    """Every non-NULL city of the unified rows, numbered from 1 in binary name order,
    with country ('Inconnu' if unknown) and coordinates."""
    names = daily.select("ville").filter(F.col("ville").isNotNull()).distinct()
    numbered = number_rows(names, [F.col("ville")], "ville_id")
    return (numbered.join(geography(cities), "ville", "left")
            .select("ville_id", "ville",
                    F.coalesce("pays", F.lit(UNKNOWN_COUNTRY)).alias("pays"),
                    "latitude", "longitude"))


def dim_temps(daily: DataFrame) -> DataFrame:
    """One row per observed date with calendar parts, English names and season."""
    dates = daily.select("date").filter(F.col("date").isNotNull()).distinct()
    parts = calendar_parts("date")
    return dates.select(*[(parts[c] if c in parts else F.col(c)).alias(c)
                          for c in DIM_TEMPS_COLUMNS])


def dim_climat(spark: SparkSession) -> DataFrame:
    """The five constant climate categories."""
    return spark.createDataFrame(
        CLIMATE_CATEGORIES,
        "climat_id int, type string, plage_temp string, description string")


def fact_weather(daily: DataFrame, cities_dim: DataFrame) -> DataFrame:
    """One fact row per unified row, keyed by city id (-1 for a NULL city) and date key."""
    ids = cities_dim.select("ville", "ville_id")
    return (daily.join(ids, "ville", "left")
            .select(F.coalesce("ville_id", F.lit(UNKNOWN_KEY)).cast("int").alias("ville_id"),
                    iso_date("date").alias("date_id"),
                    *[c for c in FACT_COLUMNS if c not in ("ville_id", "date_id")]))


def fact_city_days(daily: DataFrame, cities: DataFrame) -> DataFrame:
    """Unified rows of known cities with country, calendar parts and thermal amplitude.

    Equal to the fact (without the -1 city) joined to its city and date
    dimensions: the country is looked up exactly as the city dimension does, and
    the calendar parts are computed from the date instead of joined back.
    """
    return (daily.filter(F.col("ville").isNotNull())
            .join(geography(cities), "ville", "left")
            .select("ville", F.coalesce("pays", F.lit(UNKNOWN_COUNTRY)).alias("pays"), "date",
                    F.year("date").alias("annee"), F.month("date").alias("mois"),
                    season_of("date").alias("saison"), "climat_id", "temperature",
                    "temp_max", "temp_min",
                    thermal_amplitude("temp_max", "temp_min").alias("amplitude"),
                    "precipitation", "source_type"))


def unmatched_cities(daily: DataFrame, cities: DataFrame) -> DataFrame:
    """Cities of the unified rows with no exact match in the geography table."""
    known = cities.select("ville").filter(F.col("ville").isNotNull())
    return (daily.filter(F.col("ville").isNotNull()).join(known, "ville", "left_anti")
            .groupBy("ville")
            .agg(F.count(F.lit(1)).alias("days"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def category_day_counts(daily: DataFrame, climates: DataFrame) -> DataFrame:
    """Days per city and climate category, with the category name."""
    counts = (daily.filter(F.col("ville").isNotNull())
              .groupBy("ville", "climat_id").agg(F.count(F.lit(1)).alias("days")))
    return (counts.join(F.broadcast(climates.select("climat_id", "type")), "climat_id", "left")
            .select("ville", "climat_id", "type", "days"))
