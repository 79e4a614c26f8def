"""City comparison reports over the city-day rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.operators import reports as ops
from meteoscope.operators import star
from meteoscope.operators.history import city_history_stats
from meteoscope.plans.inputs import cities, city_days, history_table
from meteoscope.scratch import stored


def city_stability_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.stability_stats(city_days(spark, root))


def rank_by_stability(spark: SparkSession, root: str) -> DataFrame:
    """Cities from the steadiest daily temperature to the most variable."""
    return ops.rank(ops.stability_stats(city_days(spark, root)), "temperature_std",
                    descending=False)


def yearly_mean_temperature(spark: SparkSession, root: str) -> DataFrame:
    return ops.yearly_mean(city_days(spark, root))


def pivot_city_year(spark: SparkSession, root: str,
                    years: Sequence[int] = ops.DEFAULT_YEARS) -> DataFrame:
    return ops.pivot_city_year(city_days(spark, root), years)


def pivot_year_city(spark: SparkSession, root: str,
                    villes: Sequence[str] | None = None) -> DataFrame:
    """Year x city matrix; by default one column per city of the geography table.

    The column list has to be known when the plan is built, so the default names
    come from the geography lookup, which holds one row per city.
    """
    if villes is None:
        villes = sorted(r.ville for r in cities(spark, root).select("ville").distinct()
                        .filter(F.col("ville").isNotNull()).collect())
    return ops.pivot_year_city(city_days(spark, root), villes)


def mean_of_yearly_means(spark: SparkSession, root: str) -> DataFrame:
    return ops.mean_of_yearly_means(city_days(spark, root))


def rank_by_heat(spark: SparkSession, root: str) -> DataFrame:
    """Cities from hottest to coldest by the mean of yearly means."""
    return ops.rank(ops.mean_of_yearly_means(city_days(spark, root)),
                    "temperature_annuelle_moyenne", descending=True)


def warming_trend(spark: SparkSession, root: str) -> DataFrame:
    return ops.warming_trend(city_days(spark, root))


def rank_by_trend(spark: SparkSession, root: str) -> DataFrame:
    """Cities from fastest warming to fastest cooling."""
    return ops.rank(ops.warming_trend(city_days(spark, root)), "pente", descending=True)


def climate_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.climate_profile(city_days(spark, root))


def zscore_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.zscore_profile(ops.climate_profile(city_days(spark, root)))


def profile_long(spark: SparkSession, root: str) -> DataFrame:
    return ops.profile_long(ops.zscore_profile(ops.climate_profile(city_days(spark, root))))


def monthly_mean_temperature(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_mean(city_days(spark, root))


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.seasonal_profile(city_days(spark, root))


def rainy_days(spark: SparkSession, root: str, threshold: float = 0.0) -> DataFrame:
    return ops.rainy_days(city_days(spark, root), threshold)


def city_metric_map(spark: SparkSession, root: str, metric: str = "temperature") -> DataFrame:
    means = stored(ops.metric_means(city_days(spark, root), metric))
    return ops.city_metric_map(means, star.dim_ville(means, cities(spark, root)))


def interannual_stability(spark: SparkSession, root: str) -> DataFrame:
    return ops.interannual_stability(city_days(spark, root))


def temp_precip_correlation(spark: SparkSession, root: str) -> DataFrame:
    return ops.temp_precip_correlation(city_days(spark, root))


def rank_by_amplitude(spark: SparkSession, root: str) -> DataFrame:
    """Cities from the widest mean daily amplitude to the narrowest."""
    return ops.rank(ops.stability_stats(city_days(spark, root)), "amplitude_moyenne",
                    descending=True)


def slice_fact(spark: SparkSession, root: str, villes: Sequence[str] | None = None,
               annees: Sequence[int] | None = None, mois: Sequence[int] | None = None,
               climat_ids: Sequence[int] | None = None, metric: str = "temperature") -> DataFrame:
    """Dashboard slice; without ``villes`` every city of the geography table is chosen."""
    chosen = cities(spark, root).select("ville") if villes is None else villes
    return ops.slice_fact(city_days(spark, root), chosen, annees, mois, climat_ids, metric)


def city_climate_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One comparison row per city: four rankings, rainy days and the stability index."""
    days = stored(city_days(spark, root).select(
        "ville", "annee", "temperature", "amplitude", "precipitation"))
    figures = stored(ops.city_figures(days))
    return ops.scorecard(figures, star.dim_ville(figures, cities(spark, root)),
                         city_history_stats(history_table(spark, root)))


def record_days(spark: SparkSession, root: str) -> DataFrame:
    """Each city's hottest and coldest day."""
    return ops.record_days(city_days(spark, root))


def longest_dry_spell(spark: SparkSession, root: str, threshold: float = 0.0) -> DataFrame:
    """Each city's longest run of consecutive days without precipitation."""
    return ops.longest_dry_spell(city_days(spark, root), threshold)


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's figures for every combination of its four filters."""
    return ops.dashboard_cube(city_days(spark, root))


def unique_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Cities by how far their climate profile lies from the most similar one."""
    return ops.unique_profiles(ops.zscore_profile(ops.climate_profile(city_days(spark, root))))
