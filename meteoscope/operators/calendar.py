"""Stored history against the calendar: unbroken days, yearly indices and days to fetch again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filled_history(history: DataFrame, max_trou: int = 3) -> DataFrame:
    """Every day between a city's first and last one, with short temperature gaps filled.

    A gap of at most ``max_trou`` days with a known value on both sides is filled along the
    straight line between them; longer ones and those at either end stay NULL.  Precipitation is
    never filled.  The windows hold one row per stored city-day.
    """
    city = Window.partitionBy("ville").orderBy("date")
    rows = history.where("ville is not null and date is not null")
    after = F.coalesce(F.lead("date").over(city), F.date_add("date", 1))
    columns = {"_after": after}
    for c in ("temp_max", "temp_min"):
        known = F.when(F.col(c).isNotNull(), F.struct("date", F.col(c).alias("value")))
        columns[f"_{c}_before"] = F.last(known, ignorenulls=True).over(
            city.rowsBetween(Window.unboundedPreceding, 0))
        columns[f"_{c}_next"] = F.first(known, ignorenulls=True).over(
            city.rowsBetween(1, Window.unboundedFollowing))
    # Days missing after a stored one come out of its row.
    days = rows.withColumns(columns).withColumn(
        "_day", F.explode(F.sequence("date", F.date_sub("_after", 1))))
    stored = F.col("_day") == F.col("date")
    out = {"precipitation": F.when(stored, F.col("precipitation"))}
    for c in ("temp_max", "temp_min"):
        a, b = F.col(f"_{c}_before"), F.col(f"_{c}_next")
        known = F.when(stored, F.col(c))
        span = F.date_diff(b["date"], a["date"])
        fill = known.isNull() & F.coalesce(span - 1 <= max_trou, F.lit(False))
        line = a["value"] + (b["value"] - a["value"]) * F.date_diff("_day", a["date"]) / span
        out[c], out[f"{c}_estimee"] = F.when(fill, line).otherwise(known), fill
    return days.select("ville", F.col("_day").alias("date"), *[out[c].alias(c) for c in (
        "temp_max", "temp_min", "precipitation", "temp_max_estimee", "temp_min_estimee")])


def yearly_indices(history: DataFrame) -> DataFrame:
    """Frost, heat, tropical-night and rain indices of each city and calendar year.

    All windows share one exchange by city; a city has at most one row per calendar day.
    """
    rain = F.col("precipitation")
    city = Window.partitionBy("ville").orderBy("date")
    kind = Window.partitionBy("ville", "annee", "_wet")
    five = city.rowsBetween(-4, 0)
    whole = (F.lag("date", 4).over(city) == F.date_sub("date", 4)) & (F.count(rain).over(five) == 5)
    days = (history.where("ville is not null and date is not null").repartition("ville")
            .withColumns({"annee": F.year("date"), "_wet": rain >= 1,
                          "_five": F.when(whole, F.sum(rain).over(five))})
            .withColumn("_run", F.date_sub("date", F.row_number().over(kind.orderBy("date"))))
            .withColumn("_length", F.count(F.lit(1)).over(
                Window.partitionBy("ville", "annee", "_wet", "_run"))))

    def longest(condition) -> F.Column:
        return F.coalesce(F.max(F.when(condition, F.col("_length"))), F.lit(0)).cast("bigint")

    return days.groupBy("ville", "annee").agg(
        F.count(F.lit(1)).alias("jours"),
        F.count_if(F.col("temp_min") < 0).alias("jours_gel"),
        F.count_if(F.col("temp_max") < 0).alias("jours_sans_degel"),
        F.count_if(F.col("temp_max") > 25).alias("jours_ete"),
        F.count_if(F.col("temp_min") > 20).alias("nuits_tropicales"),
        F.count_if(rain >= 10).alias("jours_forte_pluie"),
        F.max("temp_max").alias("temp_max_extreme"), F.min("temp_min").alias("temp_min_extreme"),
        F.max("_five").alias("pluie_max_5j"),
        longest(~F.col("_wet")).alias("sequence_seche"),
        longest(F.col("_wet")).alias("sequence_humide"))


def request_plan(history: DataFrame, cities: DataFrame, as_of: dt.date | str = "2026-12-31",
                 days: int = 1095, provisoire: int = 10, ecart: int = 30) -> DataFrame:
    """The ranges of days to request again for each city with known coordinates.

    A day from ``as_of`` minus ``days`` to ``as_of`` is needed if it is not stored, lacks a
    temperature or precipitation, or was imported less than ``provisoire`` days after it.  Needed
    days with at most ``ecart`` others between them share a request.  The needed days are what
    lies between the good ones, so no calendar is built.
    """
    end = F.lit(as_of).cast("date")
    start = F.date_sub(end, days)
    final = F.date_diff(F.col("date_import").cast("date"), "date") >= provisoire
    good = history.where(F.col("date").between(start, end) & final & F.col("temp_max").isNotNull()
                         & F.col("temp_min").isNotNull() & F.col("precipitation").isNotNull())
    wanted = cities.where("latitude is not null and longitude is not null")
    names = wanted.select("ville").distinct()
    edges = names.select("ville", F.explode(F.array(F.date_sub(start, 1), F.date_add(end, 1))).alias("date"))
    city = Window.partitionBy("ville").orderBy("start_date")
    runs = (good.select("ville", "date").join(names, "ville", "left_semi").unionByName(edges)
            .withColumn("_next", F.lead("date").over(Window.partitionBy("ville").orderBy("date")))
            .where(F.date_diff("_next", "date") > 1)
            .select("ville", F.date_add("date", 1).alias("start_date"),
                    F.date_sub("_next", 1).alias("end_date"))
            .withColumn("_apart", F.date_diff("start_date", F.lag("end_date").over(city)) - 1)
            .withColumn("_request", F.count_if(F.col("_apart") > ecart).over(city)))
    requests = runs.groupBy("ville", "_request").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
        F.sum(F.date_diff("end_date", "start_date") + 1).alias("jours_requis"))
    return wanted.join(requests, "ville").select(
        "city_id", "ville", "latitude", "longitude", "start_date", "end_date", "jours_requis")
