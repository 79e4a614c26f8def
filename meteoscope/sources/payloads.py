"""Landed weather API responses: validation, quarantine reasons and flattening.

Bodies are parsed once with a declared schema.  A response that is not usable
gets the first reason that applies; accepted and rejected responses partition
the distinct payload ids.  Repeated landings of one payload are identical, so
they collapse in every keyed step.

Nothing filters directly on a parsed column: the optimizer would push such a
filter below the parse and copy the JSON parse into it once per field
referenced.  Acceptance is applied inside rankings, aggregates or generators
instead, and filters come only above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoscope.functions import date_from_text
from meteoscope.operators.latest import latest_per_key, latest_per_key_aggregate
from meteoscope.schemas import (
    ARCHIVE_ARRAYS,
    ARCHIVE_BODY,
    CORRUPT,
    CURRENT_BODY,
    CURRENT_COLUMNS,
)

UNKNOWN_COUNTRY = "Inconnu"
REJECT_COLUMNS = ["payload_id", "ville", "fetched_at", "http_status", "reason"]
ARCHIVE_DAY_COLUMNS = ["ville", "date", "temp_max", "temp_min", "precipitation", "pluie",
                       "neige", "date_import", "payload_id"]

# Fields a current-weather body must hold (an explicit null counts as absent).
CURRENT_REQUIRED = ["dt", "main.temp", "main.temp_min", "main.temp_max", "main.humidity",
                    "main.pressure", "wind.speed", "clouds.all", "weather"]


def _parse(body: Column, schema) -> Column:
    return F.from_json(body, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def _not_an_object(body: Column, parsed: Column) -> Column:
    """Body missing, or anything but one JSON object (truncated text and text after it included)."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    unparsed = parsed.getField(CORRUPT).isNotNull()
    return (body.isNull() | (F.trim(body) == "") | ~F.coalesce(alone, F.lit(False))
            | (unparsed & F.json_object_keys(body).isNull()))


def parse_current(payloads: DataFrame) -> DataFrame:
    """Each landed current-weather response with its reject ``reason`` (NULL when accepted)
    and its flattened snapshot fields."""
    j = F.col("_j")
    parsed = payloads.withColumn("_j", _parse(F.col("body"), CURRENT_BODY))
    missing = F.lit(False)
    for path in CURRENT_REQUIRED:
        field = j
        for part in path.split("."):
            field = field.getField(part)
        missing = missing | field.isNull()
    reason = (F.when(F.col("http_status") != 200, "http_status")
              .when(_not_an_object(F.col("body"), j), "bad_json")
              .when(missing, "missing_field")
              .when(F.size(j.weather) == 0, "empty_weather"))
    return parsed.select(
        "payload_id", "ville", "fetched_at", "http_status", reason.alias("reason"),
        F.coalesce(j.sys.country, F.lit(UNKNOWN_COUNTRY)).alias("pays"),
        F.col("fetched_at").alias("date_extraction"),
        j.dt.try_cast("bigint").alias("timestamp_donnees"),
        j.main.temp.alias("temperature"), j.main.temp_min.alias("temp_min"),
        j.main.temp_max.alias("temp_max"), j.main.humidity.try_cast("int").alias("humidite"),
        j.main.pressure.try_cast("int").alias("pression"), j.wind.speed.alias("vent_vitesse"),
        j.wind.deg.try_cast("int").alias("vent_direction"),
        F.coalesce(j.rain.getField("1h"), F.lit(0.0)).alias("precipitation"),
        j.clouds.getField("all").try_cast("int").alias("couverture_nuageuse"),
        F.try_element_at(j.weather, F.lit(1)).description.alias("conditions"),
        j.timezone.try_cast("int").alias("timezone"),
        F.to_date("fetched_at").alias("date_donnees"),
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Quarantine report: one row per rejected payload id with its reason."""
    return (parsed.select(*REJECT_COLUMNS).dropDuplicates(["payload_id"])
            .filter(F.col("reason").isNotNull()))


def latest_current(parsed: DataFrame) -> DataFrame:
    """Accepted snapshots, one per (ville, run day): the latest fetch, then greatest payload id."""
    rest = ["payload_id"] + [c for c in CURRENT_COLUMNS if c not in ("ville", "date_donnees")]
    return (latest_per_key(parsed, ["ville", "date_donnees"], ["fetched_at", "payload_id"], rest,
                           where=F.col("reason").isNull())
            .select("payload_id", *CURRENT_COLUMNS))


def latest_reading(parsed: DataFrame) -> DataFrame:
    """Each city's most recent accepted observation: greatest dt, then fetch time, then id.

    Written as an aggregate so the same plan also runs as a streaming query.
    """
    return latest_per_key_aggregate(
        parsed, ["ville"], ["timestamp_donnees", "fetched_at", "payload_id"],
        ["payload_id", "timestamp_donnees", "temperature", "conditions", "fetched_at"],
        where=F.col("reason").isNull())


def run_status(parsed: DataFrame) -> DataFrame:
    """Per run day: distinct payloads landed, accepted and rejected, cities served, success."""
    one = (parsed.select("payload_id", "ville", F.to_date("fetched_at").alias("run_date"),
                         F.col("reason").isNull().alias("_ok"))
           .dropDuplicates(["payload_id"]))
    per_day = one.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if("_ok").alias("accepted"),
        F.count_distinct(F.when(F.col("_ok"), F.col("ville"))).alias("villes_ok"))
    return per_day.select(
        "run_date", "payloads", "accepted",
        (F.col("payloads") - F.col("accepted")).alias("rejected"), "villes_ok",
        (F.col("accepted") > 0).alias("ok"))


def parse_archive(payloads: DataFrame) -> DataFrame:
    """Each landed daily-archive response with its reject ``reason`` and its six arrays."""
    j = F.col("_j")
    parsed = payloads.withColumn("_j", _parse(F.col("body"), ARCHIVE_BODY))
    arrays = [j.daily.getField(src) for src, _, _ in ARCHIVE_ARRAYS]
    missing = j.daily.isNull()
    for a in arrays:
        missing = missing | a.isNull()
    sizes = [F.size(a) for a in arrays]
    ragged = F.lit(False)
    for s in sizes[1:]:
        ragged = ragged | (s != sizes[0])
    reason = (F.when(F.col("http_status") != 200, "http_status")
              .when(_not_an_object(F.col("body"), j), "bad_json")
              .when(missing, "missing_array")
              .when(ragged, "ragged"))
    return parsed.select(
        "payload_id", "ville", "fetched_at", "http_status", reason.alias("reason"),
        *[a.alias(out) for a, (_, out, _) in zip(arrays, ARCHIVE_ARRAYS)])


def archive_days(parsed: DataFrame) -> DataFrame:
    """Accepted archive responses expanded to one row per array position; a rejected
    response (non-NULL ``reason``) expands to nothing."""
    names = [out for _, out, _ in ARCHIVE_ARRAYS]
    zipped = F.arrays_zip(*[F.col(n) for n in names])
    if "reason" in parsed.columns:
        zipped = F.when(F.col("reason").isNull(), zipped)
    zipped = parsed.select("ville", "fetched_at", "payload_id", F.inline(zipped))
    return zipped.select(
        "ville", date_from_text(F.col("date")).alias("date"),
        *[F.col(n) for n in names[1:]],
        F.col("fetched_at").alias("date_import"), "payload_id")


def latest_archive(parsed: DataFrame) -> DataFrame:
    """Per city, its latest accepted archive response (latest fetch, then greatest id),
    expanded to one row per day."""
    names = [out for _, out, _ in ARCHIVE_ARRAYS]
    winners = latest_per_key(parsed, ["ville"], ["fetched_at", "payload_id"],
                             ["fetched_at", "payload_id", *names],
                             where=F.col("reason").isNull())
    return archive_days(winners).select(*ARCHIVE_DAY_COLUMNS)


def archive_upsert(days: DataFrame) -> DataFrame:
    """One row per (ville, date) over expanded accepted responses: the element of the latest
    fetch, then greatest payload id, wins whole."""
    rest = ["temp_max", "temp_min", "precipitation", "pluie", "neige", "date_import", "payload_id"]
    return (latest_per_key(days, ["ville", "date"], ["date_import", "payload_id"], rest,
                           deal_first=True)
            .select(*ARCHIVE_DAY_COLUMNS))
