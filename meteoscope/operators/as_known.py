"""Current readings judged by the archive as it was known when they were taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoscope.functions import date_from_text, midrange
from meteoscope.schemas import ARCHIVE_ARRAYS

MONTHS = range(1, 13)


def archive_normals(parsed: DataFrame) -> DataFrame:
    """Each accepted archive response once, with its 12 mean mid-range temperatures by calendar
    month (NULL for a month without any)."""
    names = [out for _, out, _ in ARCHIVE_ARRAYS]
    month, middle = F.month(date_from_text("date")), midrange("temp_max", "temp_min")
    days = parsed.select("payload_id", "ville", "fetched_at", "reason",
                         F.inline_outer(F.arrays_zip(*[F.col(n) for n in names])))
    # The same response landed twice has the same means, so copies need no step of their own.
    return days.groupBy("payload_id").agg(
        F.first("ville").alias("ville"), F.first("fetched_at").alias("fetched_at"),
        F.first("reason").alias("reason"),
        F.array(*[F.avg(F.when(month == m, middle)) for m in MONTHS]).alias("normales"),
    ).where("reason is null").drop("reason")


def latest_before(readings: DataFrame, archives: DataFrame) -> DataFrame:
    """``readings`` (payload_id, ville, fetched_at, ...) with the id and fetch time of the city's
    newest archive fetched no later, then greatest id: an as-of join.

    Both sides are dealt by city and month, so a city with very many readings is spread over its
    months; a month starts with the last archive of the months before it.
    """
    month = F.trunc(F.col("fetched_at").cast("date"), "month").alias("_mois")
    found = F.struct("fetched_at", "payload_id")
    known = archives.select("ville", "fetched_at", month, F.lit(0).alias("_side"), found.alias("_archive"))
    rows = readings.select("ville", "fetched_at", month, F.lit(1).alias("_side"),
                           F.lit(None).cast("struct<fetched_at:timestamp_ntz,payload_id:bigint>")
                           .alias("_archive"), F.struct(*readings.columns).alias("_reading"))
    both = known.withColumn("_reading", F.lit(None).cast(rows.schema["_reading"].dataType)
                            ).unionByName(rows)
    earlier = Window.partitionBy("ville").orderBy("_mois").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("ville", "_mois").agg(F.max("_archive").alias("_last"))
               .select("ville", "_mois", F.max("_last").over(earlier).alias("_before")))
    so_far = (Window.partitionBy("ville", "_mois").orderBy("fetched_at", "_side")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (both.withColumn("_newest", F.max("_archive").over(so_far))
            .where("_side = 1").join(carried, ["ville", "_mois"])
            .withColumn("_newest", F.coalesce("_newest", "_before"))
            .select("_reading.*", F.col("_newest.payload_id").alias("archive_id"),
                    F.col("_newest.fetched_at").alias("archive_fetched_at")))


def anomaly_as_known(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Every accepted reading against the normal of its calendar month in the city's newest
    archive at that time.

    ``current`` and ``archive`` are parsed responses.  Archives fetched later never change a
    row.  What can't be had is NULL; the reading stays.
    """
    readings = (current.select("payload_id", "ville", "fetched_at", "temperature", "reason")
                .dropDuplicates(["payload_id"]).where("reason is null").drop("reason"))
    normals = archive_normals(archive)
    judged = latest_before(readings, normals.select("payload_id", "ville", "fetched_at")).join(
        normals.select(F.col("payload_id").alias("archive_id"), "normales"), "archive_id", "left")
    normal = F.get("normales", F.month("fetched_at") - 1)
    age = F.date_diff(F.col("fetched_at").cast("date"), F.col("archive_fetched_at").cast("date"))
    return judged.select("payload_id", "ville", "fetched_at", "temperature", "archive_id",
                         age.alias("age_jours"), normal.alias("normale"),
                         (F.col("temperature") - normal).alias("anomalie"))
