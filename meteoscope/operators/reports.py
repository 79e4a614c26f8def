"""Per-city climate reports over the daily fact joined to its dimensions.

Every report starts from the city-day rows (``fact_city_days``) and is a
partial-then-final aggregate keyed by city, so a hot city costs one partial row
per task before the shuffle.  Rankings run over one row per city.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoscope.functions import stability_index, variability_index
from meteoscope.operators.numbering import number_rows, rank_column
from meteoscope.scratch import stored

METRICS = ("temperature", "temp_max", "temp_min", "amplitude", "precipitation")
# Standard deviations that a cube of the first grid of climate profiles spans.
FIRST_GRID_WIDTH = 0.25
DEFAULT_YEARS = (2022, 2023, 2024, 2025, 2026)
PROFILE_METRICS = [("temperature", "temperature_moyenne", "z_temperature"),
                   ("amplitude", "amplitude_moyenne", "z_amplitude"),
                   ("precipitation", "precipitation_moyenne", "z_precipitation")]


def _metric(name: str) -> Column:
    if name not in METRICS:
        raise ValueError(f"unknown metric {name!r}; expected one of {METRICS}")
    return F.col(name)


def rank(df: DataFrame, value: str, *, descending: bool, name: str = "rang") -> DataFrame:
    """Rank rows (one per city) by ``value``, NULLs last, ties by ville; ranks 1..n, no gaps."""
    order = rank_column(F.col(value), F.col("ville"), descending=descending)
    return number_rows(df.select("ville", value), order, name)


def stability_stats(fd: DataFrame) -> DataFrame:
    """Mean and sample deviation of daily temperature, and mean amplitude, per city."""
    return fd.groupBy("ville").agg(*_stability())


def _stability() -> list[Column]:
    return [F.avg("temperature").alias("temperature_moyenne"),
            F.stddev_samp("temperature").alias("temperature_std"),
            F.avg("amplitude").alias("amplitude_moyenne")]


def yearly_mean(fd: DataFrame) -> DataFrame:
    return fd.groupBy("ville", "annee").agg(F.avg("temperature").alias("temperature_moyenne"))


def pivot_city_year(fd: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """City x year matrix of mean temperature; only the given years become columns."""
    years = [int(y) for y in years]
    wide = fd.groupBy("ville").pivot("annee", years).agg(F.avg("temperature"))
    return wide.select("ville", *[F.col(f"`{y}`").alias(str(y)) for y in years])


def pivot_year_city(fd: DataFrame, villes: Sequence[str]) -> DataFrame:
    """Year x city matrix of mean temperature for the chosen cities, one column per city."""
    villes = list(villes)
    chosen = fd.filter(F.col("ville").isin(villes))
    wide = chosen.groupBy("annee").pivot("ville", villes).agg(F.avg("temperature"))
    return wide.select("annee", *[F.col(f"`{v}`").alias(v) for v in villes])


def mean_of_yearly_means(fd: DataFrame) -> DataFrame:
    """Unweighted mean of a city's yearly means: partial years weigh like full ones."""
    return (yearly_mean(fd).groupBy("ville")
            .agg(F.avg("temperature_moyenne").alias("temperature_annuelle_moyenne")))


def warming_trend(fd: DataFrame) -> DataFrame:
    """Least-squares slope of daily temperature on the calendar year, rounded half to even
    to 3 decimals; NULL when the city's rows span fewer than two years."""
    return fd.groupBy("ville").agg(_trend())


def _trend() -> Column:
    slope = F.regr_slope(F.col("temperature"), F.col("annee").cast("double"))
    year = F.when(F.col("temperature").isNotNull(), F.col("annee"))
    return F.when(F.max(year) > F.min(year), F.bround(slope, 3) + F.lit(0.0)).alias("pente")


def climate_profile(fd: DataFrame) -> DataFrame:
    return fd.groupBy("ville").agg(*[F.avg(m).alias(out) for m, out, _ in PROFILE_METRICS])


def zscore_profile(profile: DataFrame) -> DataFrame:
    """Standardise each profile metric across cities with the sample deviation.

    The cross-city moments are one struct computed by a scalar subquery: it is
    evaluated once and read by every row, with no join and no single-task window.
    """
    moments = profile.select(F.struct(*[agg for _, m, _ in PROFILE_METRICS
                                        for agg in (F.avg(m).alias(f"mean_{m}"),
                                                    F.stddev_samp(m).alias(f"sd_{m}"))]))
    with_moments = profile.withColumn("_moments", moments.scalar())
    z = []
    for _, m, out in PROFILE_METRICS:
        sd = F.col(f"_moments.sd_{m}")
        z.append(F.when(sd != 0, F.try_divide(F.col(m) - F.col(f"_moments.mean_{m}"), sd))
                 .alias(out))
    return with_moments.select("ville", *z)


def profile_long(zscores: DataFrame) -> DataFrame:
    """The standardised profile as one row per city and metric."""
    return zscores.unpivot(
        "ville", [out for _, _, out in PROFILE_METRICS], "metric", "z"
    ).select("ville", F.regexp_replace("metric", "^z_", "").alias("metric"), "z")


def monthly_mean(fd: DataFrame) -> DataFrame:
    return fd.groupBy("ville", "annee", "mois").agg(
        F.avg("temperature").alias("temperature_moyenne"), F.count(F.lit(1)).alias("days"))


def seasonal_profile(fd: DataFrame) -> DataFrame:
    return fd.groupBy("ville", "saison").agg(
        F.avg("temperature").alias("temperature_moyenne"),
        F.avg("precipitation").alias("precipitation_moyenne"))


def rainy_days(fd: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Days with precipitation strictly above ``threshold`` (mm), and days with a value."""
    return fd.groupBy("ville").agg(*_rain(threshold))


def _rain(threshold: float = 0.0) -> list[Column]:
    return [F.count_if(F.col("precipitation") > F.lit(float(threshold))).alias("jours_pluie"),
            F.count("precipitation").alias("jours")]


def metric_means(fd: DataFrame, metric: str = "temperature") -> DataFrame:
    """Mean of one metric per city, as ``valeur``."""
    return fd.groupBy("ville").agg(F.avg(_metric(metric)).alias("valeur"))


def city_metric_map(means: DataFrame, cities_dim: DataFrame) -> DataFrame:
    """The :func:`metric_means` with each city's country and coordinates, for a map."""
    return (cities_dim.join(means, "ville")
            .select("ville_id", "ville", "pays", "latitude", "longitude", "valeur"))


def interannual_stability(fd: DataFrame) -> DataFrame:
    """Sample deviation of a city's yearly mean temperatures, and the number of years."""
    return (yearly_mean(fd).groupBy("ville")
            .agg(F.stddev_samp("temperature_moyenne").alias("ecart_interannuel"),
                 F.count("temperature_moyenne").alias("annees")))


def temp_precip_correlation(fd: DataFrame) -> DataFrame:
    """Pearson r of daily temperature and precipitation per city, over the days having both;
    NULL for fewer than two such days or no spread.  The regression aggregates skip
    incomplete pairs themselves, so every city keeps its row."""
    t, p = F.col("temperature"), F.col("precipitation")
    agg = fd.groupBy("ville").agg(
        F.count_if(t.isNotNull() & p.isNotNull()).alias("n"), F.regr_sxy(p, t).alias("_sxy"),
        F.regr_sxx(p, t).alias("_sxx"), F.regr_syy(p, t).alias("_syy"))
    spread = F.col("_sxx") * F.col("_syy")
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_sxy") / F.sqrt(spread)))
    r = F.when((F.col("n") >= 2) & (spread > 0), clamped)
    return agg.select("ville", "n", r.alias("r"))


def slice_fact(fd: DataFrame, villes: Sequence[str] | DataFrame,
               annees: Sequence[int] | None = None, mois: Sequence[int] | None = None,
               climat_ids: Sequence[int] | None = None,
               metric: str = "temperature") -> DataFrame:
    """Daily values of one metric for the chosen cities and optional year, month and
    category filters.  ``villes`` is a list of exact names or a one-column DataFrame."""
    rows = fd
    if isinstance(villes, DataFrame):
        rows = rows.join(villes.select("ville").distinct(), "ville", "left_semi")
    else:
        rows = rows.filter(F.col("ville").isin(list(villes)))
    for col, values in (("annee", annees), ("mois", mois), ("climat_id", climat_ids)):
        if values is not None:
            rows = rows.filter(F.col(col).isin([int(v) for v in values]))
    return rows.select("ville", "date", "climat_id", _metric(metric).alias("valeur"))


def city_figures(fd: DataFrame) -> DataFrame:
    """One row per city: all the figures that the scorecard ranks or shows."""
    return (fd.groupBy("ville").agg(*_stability(), _trend(), *_rain())
            .join(mean_of_yearly_means(fd), "ville"))


def scorecard(per_city: DataFrame, cities_dim: DataFrame, history_stats: DataFrame) -> DataFrame:
    """One row per city combining the four rankings, rainy days and the stability index.

    ``per_city`` holds the :func:`city_figures`; pass them stored, since each ranking reads them.
    """
    ranks = [
        rank(per_city, "temperature_std", descending=False, name="rang_stabilite"),
        rank(per_city, "temperature_annuelle_moyenne", descending=True, name="rang_chaleur"),
        rank(per_city, "pente", descending=True, name="rang_tendance"),
        rank(per_city, "amplitude_moyenne", descending=True, name="rang_amplitude"),
    ]
    index = history_stats.select(
        "ville", stability_index(variability_index("temp_max_std", "temp_min_std"))
        .alias("stabilite_climatique"))
    out = cities_dim.select("ville", "pays").join(per_city.select("ville", "jours_pluie"),
                                                  "ville", "left")
    for r in ranks:
        out = out.join(r.select("ville", *[c for c in r.columns if c.startswith("rang_")]),
                       "ville", "left")
    out = out.join(index, "ville", "left")
    return out.select("ville", "pays", "rang_stabilite", "rang_chaleur", "rang_tendance",
                      "rang_amplitude", "jours_pluie", "stabilite_climatique")


def record_days(fd: DataFrame) -> DataFrame:
    """Per city, its hottest and coldest day by daily maximum and minimum temperature;
    ties go to the earliest date.  Cities without temperatures get NULLs."""
    hot = F.struct(F.col("temp_max"), -F.datediff("date", F.lit("1970-01-01")), F.col("date"))
    cold = F.struct((-F.col("temp_min")).alias("neg_min"),
                    -F.datediff("date", F.lit("1970-01-01")), F.col("date"))
    return (fd.groupBy("ville")
            .agg(F.max(F.when(F.col("temp_max").isNotNull(), hot)).alias("_hot"),
                 F.max(F.when(F.col("temp_min").isNotNull(), cold)).alias("_cold"))
            .select("ville", F.col("_hot.date").alias("jour_record_chaud"),
                    F.col("_hot.temp_max").alias("temp_max_record"),
                    F.col("_cold.date").alias("jour_record_froid"),
                    (-F.col("_cold.neg_min")).alias("temp_min_record")))


def longest_dry_spell(fd: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Per city, the longest run of consecutive calendar days whose precipitation is known
    and at most ``threshold`` mm, with its first and last day.  A missing day or a day
    without a value ends a run.  Runs are found as islands: dry days minus their rank
    within the city give one constant per run.
    """
    dry = fd.filter(F.col("precipitation").isNotNull()
                    & (F.col("precipitation") <= F.lit(float(threshold))))
    rank = F.row_number().over(Window.partitionBy("ville").orderBy("date"))
    islands = dry.select("ville", "date", F.date_sub("date", rank - 1).alias("_run"))
    runs = (islands.groupBy("ville", "_run")
            .agg(F.count(F.lit(1)).alias("jours"), F.min("date").alias("debut"),
                 F.max("date").alias("fin")))
    best = F.max(F.struct(F.col("jours"), -F.datediff("debut", F.lit("1970-01-01")),
                          F.col("debut"), F.col("fin")))
    return (runs.groupBy("ville").agg(best.alias("_b"))
            .select("ville", F.col("_b.jours").alias("jours_secs"),
                    F.col("_b.debut").alias("debut"), F.col("_b.fin").alias("fin")))


def dashboard_cube(fd: DataFrame) -> DataFrame:
    """Counts and means for every combination of city, year, month and climate category.

    A NULL in one of the four means all of its values.  Each task combines its own days
    before the shuffle, so at most one row per combination and task is exchanged.
    """
    means = [("temperature", "temperature_moyenne"), ("temp_max", "temp_max_moyenne"),
             ("temp_min", "temp_min_moyenne"), ("amplitude", "amplitude_moyenne"),
             ("precipitation", "precipitation_moyenne")]
    first, *others = [F.avg(c).alias(name) for c, name in means]
    return fd.cube("ville", "annee", "mois", "climat_id").agg(
        F.count(F.lit(1)).alias("jours"), first,
        F.stddev_samp("temperature").alias("temperature_ecart_type"), *others,
        F.count_if(F.col("precipitation") > 0).alias("jours_pluie"))


def nearest_profiles(profiles: DataFrame) -> DataFrame:
    """(ville, voisin, distance): each city's nearest other city over the three z-scores.

    Cities meet in cubes of a grid and the cubes around them.  A neighbour within one cube's
    width is the nearest there is; cities without one go on to a grid twice as wide, until
    one cube spans all cities.  So only isolated cities are compared with distant ones.
    """
    axes = [z for _, _, z in PROFILE_METRICS]
    reach = profiles.agg(F.max(F.greatest(*[F.abs(z) for z in axes]))).first()[0] or 0.0
    left, found, width = profiles, [], FIRST_GRID_WIDTH
    while True:
        cell = [F.floor(F.col(z) / width) for z in axes]
        around = [F.explode(F.sequence(c - 1, c + 1)) for c in cell]
        asking = left
        for i, cells in enumerate(around):
            asking = asking.withColumn(f"_c{i}", cells)
        others = profiles.select(F.col("ville").alias("voisin"),
                                 *[F.col(z).alias(f"_{z}") for z in axes],
                                 *[c.alias(f"_c{i}") for i, c in enumerate(cell)])
        distance = F.sqrt(sum((F.pow(F.col(z) - F.col(f"_{z}"), 2) for z in axes), F.lit(0.0)))
        near = (asking.join(others, [f"_c{i}" for i in range(len(axes))])
                .where("ville != voisin").groupBy("ville")
                .agg(F.min(F.struct(distance.alias("distance"), "voisin")).alias("near"))
                .select("ville", "near.voisin", "near.distance"))
        last = width >= 2 * reach
        near = stored(near if last else near.where(F.col("distance") <= width))
        found.append(near)
        left = left.join(near, "ville", "left_anti")
        if last or left.isEmpty():
            return reduce(DataFrame.unionByName, found)
        width *= 2


def unique_profiles(zscores: DataFrame) -> DataFrame:
    """Cities from the most singular climate profile to the most ordinary one.

    Gives each city's nearest neighbour and the trait with its greatest z-score.  Cities with
    an unknown z-score are left out; a single city has no neighbour.
    """
    axes = [z for _, _, z in PROFILE_METRICS]
    known = stored(zscores.dropna(subset=["ville", *axes]))
    greatest = F.greatest(*[F.abs(z) for z in axes])
    trait, z = F.lit(None).cast("string"), F.lit(None).cast("double")
    for name, _, axis in reversed(PROFILE_METRICS):
        wins = F.abs(axis) == greatest
        trait = F.when(wins, F.lit(name)).otherwise(trait)
        z = F.when(wins, F.col(axis)).otherwise(z)
    rows = (known.select("ville", trait.alias("caracteristique"), z.alias("z"))
            .join(nearest_profiles(known), "ville", "left")
            .select("ville", "voisin", "distance", "caracteristique", "z"))
    return number_rows(rows, rank_column(F.col("distance"), F.col("ville"), descending=True),
                       "rang")
