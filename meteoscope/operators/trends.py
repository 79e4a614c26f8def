"""Long-term change of each city's climate: robust trends, breaks and rare heat."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoscope.functions import midrange

MIN_DAYS = 20
MIN_MONTHS = 24
MIN_EPISODES = 10
NOISE = 1e-9


def monthly_values(history: DataFrame) -> DataFrame:
    """(ville, annee, mois, valeur): mean mid-range temperature of each stored month, NULL for
    months with fewer than ``MIN_DAYS`` known days."""
    t = F.when(F.col("date").isNotNull(), midrange("temp_max", "temp_min"))
    return (history.where("ville is not null")
            .groupBy("ville", F.year("date").alias("annee"), F.month("date").alias("mois"))
            .agg(F.when(F.count(t) >= MIN_DAYS, F.round(F.avg(t), 6)).alias("valeur")))


def _two_sided(scores: pd.Series) -> pd.Series:
    return scores.map(lambda z: math.erfc(abs(z) / math.sqrt(2)), na_action="ignore")


def warming_significance(history: DataFrame) -> DataFrame:
    """Theil-Sen slope over pairs of equal calendar months, with the seasonal Mann-Kendall test.

    Pairs are built inside one row for each city and calendar month, so their number depends on
    the years on record alone.
    """
    value = F.when(F.col("valeur").isNotNull(), F.struct("annee", "valeur"))
    v = F.col("v")
    later = F.transform(v, lambda x, i: F.transform(
        F.slice(v, i + 2, F.size(v)),
        lambda y: (y["valeur"] - x["valeur"]) / (y["annee"] - x["annee"])))
    n = F.size("v").cast("double")

    def equal(x: Column) -> Column:
        return F.size(F.filter(v, lambda y: y["valeur"] == x["valeur"])).cast("double")

    ties = F.aggregate(v, F.lit(0.0), lambda s, x: s + (equal(x) - 1) * (2 * equal(x) + 5))
    seasons = (monthly_values(history).groupBy("ville", "mois")
               .agg(F.sort_array(F.collect_list(value)).alias("v"))
               .select("ville", F.flatten(later).alias("slopes"),
                       ((n * (n - 1) * (2 * n + 5) - ties) / 18).alias("variance")))
    score = F.aggregate("slopes", F.lit(0.0), lambda s, x: s + F.signum(x))
    cities = seasons.withColumn("score", score).groupBy("ville").agg(
        F.sort_array(F.flatten(F.collect_list("slopes"))).alias("slopes"),
        F.sum("score").alias("score"), F.sum("variance").alias("variance"))
    size = F.size("slopes")
    middle = (F.get("slopes", F.floor((size - 1) / 2).cast("int"))
              + F.get("slopes", F.floor(size / 2).cast("int"))) / 2
    z = F.when(F.col("variance") > 0, (F.col("score") - F.signum("score")) / F.sqrt("variance"))
    return cities.select("ville", size.cast("bigint").alias("paires"),
                         F.when(size > 0, middle).alias("pente"), z.alias("z")).withColumn(
        "p", F.pandas_udf(_two_sided, "double")("z"))


def climate_breaks(history: DataFrame) -> DataFrame:
    """The month in which each city's temperature level most likely shifted.

    Monthly anomalies are cut in two at every month; the cut after which the standardised means
    differ most is the break.  NULL with fewer than ``MIN_MONTHS`` months or without variation.
    """
    season = Window.partitionBy("ville", "mois")
    months = (monthly_values(history)
              .withColumn("valeur", F.when(F.count("valeur").over(season) > 1, F.col("valeur")))
              .withColumn("anomalie", F.col("valeur") - F.avg("valeur").over(season))
              .withColumn("compte", F.col("anomalie").isNotNull()))
    city = Window.partitionBy("ville", "compte")
    order = city.orderBy("annee", "mois")
    k, n = F.row_number().over(order), F.count(F.lit(1)).over(city)
    cuts = months.select(
        "ville", "compte", k.alias("k"), n.alias("n"), F.sum("anomalie").over(order).alias("head"),
        F.sum("anomalie").over(city).alias("total"), F.stddev_samp("anomalie").over(city).alias("s"),
        F.lead(F.make_date("annee", "mois", F.lit(1))).over(order).alias("rupture"))
    before, after = F.col("head") / F.col("k"), (F.col("total") - F.col("head")) / (F.col("n") - F.col("k"))
    usable = F.col("compte") & (F.col("n") >= MIN_MONTHS) & (F.col("s") > NOISE) & (F.col("k") < F.col("n"))
    t = (F.col("k") * before ** 2 + (F.col("n") - F.col("k")) * after ** 2) / F.col("s") ** 2
    # Equal cuts may differ by rounding; the earliest of them counts.
    best = F.max(F.when(usable, F.struct(F.round(t, 9).alias("rounded"), (-F.col("k")).alias("k"),
                                         "rupture", t.alias("t"), (after - before).alias("saut"))))
    return (cuts.groupBy("ville").agg(F.count_if("compte").alias("mois"), best.alias("b"))
            .select("ville", "mois", "b.rupture", "b.t", "b.saut"))


def heat_return_levels(history: DataFrame, ecart: int = 3) -> DataFrame:
    """The daily maximum that each city exceeds about once in 10 and once in 50 years.

    Days above the 95 % level form episodes when at most ``ecart`` days apart.  A generalised
    Pareto distribution is fitted to the episodes' peaks by L-moments.
    """
    city = Window.partitionBy("ville")
    rows = F.count(F.lit(1)).over(city)
    up_to = F.count(F.lit(1)).over(city.orderBy("temp_max"))
    days = (history.where("ville is not null and date is not null and temp_max is not null")
            .select("ville", "date", "temp_max", rows.alias("rows"),
                    F.when(20 * up_to >= 19 * rows, F.col("temp_max")).alias("_high"))
            .withColumn("seuil", F.min("_high").over(city)))
    # Every city keeps a row, even if no day is above its level.
    hot = F.col("temp_max") > F.col("seuil")
    order = Window.partitionBy("ville", "_hot").orderBy("date")
    begins = F.coalesce(F.date_diff("date", F.lag("date").over(order)) > ecart, F.lit(True))
    peaks = (days.withColumn("_hot", hot).withColumn("_begins", begins)
             .withColumn("_episode", F.when(F.col("_hot"), F.count_if("_begins").over(order)))
             .groupBy("ville", "_episode").agg(
                 F.max("seuil").alias("seuil"), F.max("rows").alias("rows"),
                 F.when(F.col("_episode").isNotNull(), F.max("temp_max") - F.max("seuil")).alias("x")))
    place = F.row_number().over(city.orderBy(F.col("x").asc_nulls_last())) - 1
    fits = peaks.withColumn("_place", place).groupBy("ville").agg(
        F.max("seuil").alias("seuil"), F.max("rows").alias("rows"), F.count("x").alias("episodes"),
        F.avg("x").alias("l1"), F.sum(F.col("x") * F.col("_place")).alias("weighted"),
        (F.max("x") - F.min("x")).alias("spread"))
    m = F.col("episodes")
    l2 = 2 * F.col("weighted") / (m * (m - 1)) - F.col("l1")
    fits = fits.withColumn("shape", F.when(
        (m >= MIN_EPISODES) & (F.col("spread") > NOISE), F.col("l1") / l2 - 2))
    shape, scale = F.col("shape"), (1 + F.col("shape")) * F.col("l1")

    def level(years: int) -> Column:
        chance = F.col("rows") / (m * 365.25 * years)
        excess = F.when(F.abs(shape) < NOISE, -scale * F.log(chance)).otherwise(
            scale / shape * (1 - chance ** shape))
        return F.when(shape.isNotNull(), F.col("seuil") + excess)

    return fits.select("ville", "seuil", "episodes", level(10).alias("niveau_10"),
                       level(50).alias("niveau_50"))
