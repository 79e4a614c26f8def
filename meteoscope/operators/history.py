"""Stored daily history: upsert of delivered archive lines and audits over them.

A delivered line belongs to a (ville, day); the day is the calendar date held in
the first ten characters of its ``date`` text.  The line with the greatest
``(batch_id, file_name, line_no)`` wins its key whole, NULL measures included.
The stored table keeps those three ordering columns, so merging any grouping of
deliveries, in any order, and replaying one, all give the same table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoscope.functions import day_of, midrange
from meteoscope.operators.latest import latest_per_key
from meteoscope.operators.shape import align_to
from meteoscope.schemas import ARCHIVE_ROWS, HISTORY_COLUMNS, HISTORY_ORDER

MEASURES = ["temp_max", "temp_min", "precipitation", "pluie", "neige"]
KEY = ["ville", "date"]
STORED_COLUMNS = HISTORY_COLUMNS + HISTORY_ORDER
# Names of the climate ids 1 to 5.
CLIMATE_TYPES = ["Tropical", "Sec", "Tempéré", "Continental", "Polaire"]


def delivered_lines(archive_rows: DataFrame) -> DataFrame:
    """Landed archive lines in stored form: the day parsed, ordering columns kept.

    Lines are first aligned to the landed schema by name, so a delivery without
    an optional measure (snow, say) contributes NULLs for it.
    """
    return align_to(archive_rows, ARCHIVE_ROWS).select(
        "ville", day_of("date").alias("date"), *MEASURES, "date_import", *HISTORY_ORDER)


def upsert_history(lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge delivered lines (stored form) into stored history (stored form).

    Repeated identical lines and replays collapse, since they carry the same
    ordering tuple.  An empty delivery leaves the table unchanged.
    """
    rows = lines if stored is None else stored.select(*STORED_COLUMNS).unionByName(
        lines.select(*STORED_COLUMNS))
    rest = [c for c in STORED_COLUMNS if c not in KEY]
    return latest_per_key(rows, KEY, HISTORY_ORDER, rest, deal_first=True).select(*STORED_COLUMNS)


def history_view(stored: DataFrame) -> DataFrame:
    """The published eight columns of stored history."""
    return stored.select(*HISTORY_COLUMNS)


def up_to_batch(lines: DataFrame, batch_id: int | F.Column) -> DataFrame:
    """Lines of the deliveries up to and including ``batch_id``."""
    return lines.filter(F.col("batch_id") <= batch_id)


def trailing_window(history: DataFrame, as_of: dt.date | str = "2026-12-31",
                    days: int = 1095) -> DataFrame:
    """Rows whose date lies in [as_of - days, as_of], both ends included."""
    end = F.lit(as_of).cast("date")
    return history.filter(F.col("date").between(F.date_sub(end, days), end))


def corrections(lines: DataFrame) -> DataFrame:
    """Every distinct delivered line that changed a measure of its (ville, day).

    Lines of a key are ordered by (batch_id, file_name, line_no); a line is a
    correction when it has a predecessor and differs from it in at least one of
    the five measures (NULL against a value differs, NULL against NULL does not).
    Repeated copies of a line are adjacent in that order and equal to each other,
    so only the first copy can differ from its predecessor: no separate
    deduplication (and no extra shuffle) is needed.
    """
    w = Window.partitionBy(*KEY).orderBy(*HISTORY_ORDER)
    prev = {m: F.lag(m).over(w) for m in MEASURES}
    changed = sum((F.when(F.col(m).eqNullSafe(prev[m]), 0).otherwise(1) for m in MEASURES),
                  F.lit(0))
    return (lines
            .select("file_name", "line_no", *KEY, "batch_id",
                    F.lag("batch_id").over(w).alias("prev_batch_id"),
                    F.lag(F.lit(1)).over(w).alias("_has_prev"),
                    changed.cast("int").alias("changed"))
            .filter(F.col("_has_prev").isNotNull() & (F.col("changed") > 0))
            .drop("_has_prev"))


def coverage(history: DataFrame) -> DataFrame:
    """Per city: span of days, days present, missing days inside the span, days lacking a temperature."""
    return (history.groupBy("ville")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("days"),
                 F.count_if(F.col("temp_max").isNull() | F.col("temp_min").isNull())
                 .alias("null_temp_days"))
            .select("ville", "first_date", "last_date", "days",
                    (F.datediff("last_date", "first_date") + 1 - F.col("days"))
                    .cast("bigint").alias("missing_days"),
                    "null_temp_days"))


def delivery_summary(lines: DataFrame) -> DataFrame:
    """Per delivery: lines, distinct lines, cities, city-days and first-time city-days.

    Lines are dealt out by city and day and sorted by delivery.  Copies of a line, and lines of
    one delivery, are then adjacent, so each line tells by its predecessor what it adds.
    """
    w = Window.partitionBy(*KEY).orderBy(F.col("batch_id").asc_nulls_last(), "file_name", "line_no")
    first = F.row_number().over(w) == 1
    same_batch = ~first & F.col("batch_id").eqNullSafe(F.lag("batch_id").over(w))
    copy = same_batch & reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(w))
                                      for c in ("file_name", "line_no")])
    marked = lines.select("batch_id", "ville", "date_import", first.alias("_first"),
                          (~same_batch).alias("_key"), (~copy).alias("_line"))
    return (marked.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if("_line").alias("distinct_lines"),
                 F.count_distinct("ville").alias("villes"), F.count_if("_key").alias("keys"),
                 F.count_if(F.col("_first") & F.col("batch_id").isNotNull()).alias("new_keys"),
                 F.min("date_import").alias("first_import"),
                 F.max("date_import").alias("last_import")))


def approx_distinct_days(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct days per city with a HyperLogLog++ sketch (relative error ``rsd``)."""
    return (lines.groupBy("ville")
            .agg(F.approx_count_distinct("date", rsd).cast("double").alias("jours_approx")))


def temperature_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily maximum temperature per city."""
    q = F.percentile_approx("temp_max", [0.1, 0.5, 0.9], accuracy)
    return (history.filter(F.col("temp_max").isNotNull())
            .groupBy("ville").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("ville", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def city_history_stats(history: DataFrame) -> DataFrame:
    """Per city: means and sample deviations of the daily extremes, means and totals of
    precipitation, rain and snow.  Totals of a city without values are 0."""
    aggs = [
        F.avg("temp_max").alias("temp_max_moyenne"),
        F.stddev_samp("temp_max").alias("temp_max_std"),
        F.avg("temp_min").alias("temp_min_moyenne"),
        F.stddev_samp("temp_min").alias("temp_min_std"),
    ]
    for m in ("precipitation", "pluie", "neige"):
        aggs += [F.avg(m).alias(f"{m}_moyenne"),
                 F.coalesce(F.sum(m), F.lit(0.0)).alias(f"{m}_totale")]
    return history.groupBy("ville").agg(*aggs)


def gaps(history: DataFrame) -> DataFrame:
    """Per city, each run of calendar days missing inside its stored span: the first and
    last missing day and the run's length.  Each stored day is compared with the next
    stored day of its city; the window holds one row per city-day, so its size per city
    is bounded by the calendar, not by the number of deliveries."""
    nxt = F.lead("date").over(Window.partitionBy("ville").orderBy("date"))
    days = (history.filter(F.col("ville").isNotNull() & F.col("date").isNotNull())
            .select("ville", "date", nxt.alias("_next")))
    return (days.filter(F.datediff("_next", "date") > 1)
            .select("ville", F.date_add("date", 1).alias("first_missing"),
                    F.date_sub("_next", 1).alias("last_missing"),
                    (F.datediff("_next", "date") - 1).cast("bigint").alias("days")))


def heat_waves(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Unbroken runs of at least ``min_days`` hot days per city, taken whole.

    A day is hot when its maximum exceeds the least value that at least 90 % of the known
    maxima of its city and calendar month do not exceed.  A missing day, or one without a
    maximum, ends a run.  The windows hold one row per city-day, so the calendar bounds them.
    """
    month = Window.partitionBy("ville", "mois")
    up_to = F.count(F.lit(1)).over(month.orderBy("temp_max"))
    common = 10 * up_to >= 9 * F.count(F.lit(1)).over(month)
    days = (history.where("ville is not null and date is not null and temp_max is not null")
            .select("ville", "date", "temp_max", F.month("date").alias("mois"))
            .withColumn("_high", F.when(common, F.col("temp_max")))
            .withColumn("_limit", F.min("_high").over(month)))
    place = F.row_number().over(Window.partitionBy("ville").orderBy("date"))
    return (days.where("temp_max > _limit").withColumn("_run", F.date_sub("date", place))
            .groupBy("ville", "_run").agg(
                F.min("date").alias("debut"), F.max("date").alias("fin"),
                F.count(F.lit(1)).alias("jours"), F.max("temp_max").alias("temp_max_pic"),
                F.sum(F.col("temp_max") - F.col("_limit")).alias("exces"))
            .where(F.col("jours") >= min_days).drop("_run"))


def revision_by_age(lines: DataFrame) -> DataFrame:
    """How far superseded lines differ from the final line of their city-day, by the age in
    days that the day had when the line was delivered.

    Copies of a line are adjacent in the window's order, so one pass finds the final line and
    leaves copies out.
    """
    newest = Window.partitionBy(*KEY).orderBy(*[F.col(c).desc() for c in HISTORY_ORDER])
    order = F.struct(*HISTORY_ORDER)
    older = lines.select(
        F.datediff(F.col("date_import").cast("date"), "date").alias("age_jours"), *MEASURES,
        F.first(F.struct(*MEASURES)).over(newest).alias("final"),
        (F.lag(order).over(newest) != order).alias("_superseded")).where("_superseded")
    same = [F.col(m).eqNullSafe(F.col(f"final.{m}")) for m in MEASURES]
    return older.groupBy("age_jours").agg(
        F.count(F.lit(1)).alias("lignes"),
        F.count_if(~reduce(and_, same)).alias("revisees"),
        *[F.avg(F.abs(F.col(m) - F.col(f"final.{m}"))).alias(f"ecart_{m}")
          for m in ("temp_max", "precipitation")])


def climate_types(history: DataFrame) -> DataFrame:
    """Each city's climate type by the Köppen main groups, from its monthly normals.

    Summer is the warmer half of the year (April to September on a tie).  A city is dry when
    its yearly precipitation is below ten times a limit that rises with temperature and with
    summer's share of the rain.  All but the name is NULL if a month lacks a normal.
    """
    dated = F.col("date").isNotNull()
    month = F.month("date")
    length = F.when(month == 2, 28).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    months = history.where("ville is not null").groupBy("ville", month.alias("mois")).agg(
        F.avg(F.when(dated, midrange("temp_max", "temp_min"))).alias("t"),
        (F.avg(F.when(dated, F.col("precipitation"))) * F.first(length)).alias("p"))
    warm = F.col("mois").between(4, 9)
    year = months.groupBy("ville").agg(
        F.count_if(F.col("t").isNotNull() & F.col("p").isNotNull()).alias("months"),
        F.avg("t").alias("t_an"), F.min("t").alias("t_froid"), F.max("t").alias("t_chaud"),
        F.sum("p").alias("p_an"),
        F.avg(F.when(warm, F.col("t"))).alias("t_warm"),
        F.avg(F.when(~warm, F.col("t"))).alias("t_cool"),
        F.sum(F.when(warm, F.col("p"))).alias("p_warm"),
        F.sum(F.when(~warm, F.col("p"))).alias("p_cool"))
    northern = F.col("t_warm") >= F.col("t_cool")
    summer = F.when(northern, F.col("p_warm")).otherwise(F.col("p_cool"))
    winter = F.when(northern, F.col("p_cool")).otherwise(F.col("p_warm"))
    most = 0.7 * F.col("p_an")
    dry = 2 * F.col("t_an") + F.when(summer >= most, 28).when(winter >= most, 0).otherwise(14)
    kind = (F.when(F.col("p_an") < 10 * dry, 2).when(F.col("t_froid") >= 18, 1)
            .when(F.col("t_chaud") <= 10, 5).when(F.col("t_froid") > 0, 3).otherwise(4))
    names = F.array(*[F.lit(name) for name in CLIMATE_TYPES])
    typed = year.withColumn("climat_id", kind.cast("int")).withColumn(
        "type", F.element_at(names, F.col("climat_id")))
    return typed.select("ville", *[F.when(F.col("months") == 12, F.col(c)).alias(c) for c in (
        "climat_id", "type", "t_an", "t_froid", "t_chaud", "p_an")])
