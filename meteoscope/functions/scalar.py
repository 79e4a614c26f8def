"""Scalar column expressions shared by the loading jobs and the reports.

Each function takes and returns a ``Column`` so Catalyst can fold it into
whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that spells a decimal number, and text that spells an integer.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Season names by calendar quarter 1..4, the same in both hemispheres.
SEASONS = ["Hiver", "Printemps", "Été", "Automne"]

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: Column | str) -> Column:
    """NaN is treated as a missing value everywhere."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_double(c: Column | str) -> Column:
    """Number spelled by the text after trimming spaces; other text ('nan', '12,5', '') is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_integer(c: Column | str, kind: str = "int") -> Column:
    """Whole number spelled by the trimmed text (``65`` or ``65.0``), NULL otherwise
    (including out of range)."""
    t = F.regexp_replace(F.trim(_col(c)), r"\.0+$", "")
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(kind))


def parse_timestamp(c: Column | str) -> Column:
    """Zone-less timestamp from 'yyyy-MM-dd HH:mm:ss' text, NULL if not a valid instant."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def date_from_text(c: Column | str) -> Column:
    """Calendar date from 'yyyy-MM-dd' text, NULL when the text is not a valid date."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def day_of(c: Column | str) -> Column:
    """Calendar day held in the first ten characters of a date or date-time text."""
    return date_from_text(F.substring(_col(c), 1, 10))


def epoch_to_utc_date(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds, computed arithmetically so no session zone applies."""
    days = F.floor(_col(c) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def iso_date(c: Column | str) -> Column:
    """Date key text 'yyyyMMdd'."""
    return F.date_format(_col(c), "yyyyMMdd")


def season_of(c: Column | str) -> Column:
    """Season name from the calendar quarter of a date."""
    return F.element_at(F.array(*[F.lit(s) for s in SEASONS]), F.quarter(_col(c)))


def calendar_parts(c: Column | str) -> dict[str, Column]:
    """Date key, day, month, English month name, year, season and English weekday name."""
    d = _col(c)
    return {
        "date_id": iso_date(d),
        "jour": F.dayofmonth(d),
        "mois": F.month(d),
        "mois_nom": F.date_format(d, "MMMM"),
        "annee": F.year(d),
        "saison": season_of(d),
        "jour_semaine": F.date_format(d, "EEEE"),
    }


def climate_category(temperature: Column | str) -> Column:
    """Category of a daily temperature; the first matching rule wins.

    >= 30 -> 1 (Tropical), <= 0 -> 5 (Polaire), > 20 -> 2 (Sec), > 10 -> 3 (Tempéré),
    anything else, missing included -> 4 (Continental).
    """
    t = null_if_nan(temperature)
    return (F.when(t >= 30, 1).when(t <= 0, 5).when(t > 20, 2).when(t > 10, 3)
            .otherwise(4).cast("int"))


def midrange(tmax: Column | str, tmin: Column | str) -> Column:
    """Mean of the daily maximum and minimum; NULL if either is missing."""
    return (_col(tmax) + _col(tmin)) / F.lit(2.0)


def thermal_amplitude(tmax: Column | str, tmin: Column | str) -> Column:
    """Daily maximum minus minimum; NULL if either is missing."""
    return _col(tmax) - _col(tmin)


def variability_index(tmax_std: Column | str, tmin_std: Column | str) -> Column:
    """Sum of the two deviations, a missing term counting 0."""
    return F.coalesce(_col(tmax_std), F.lit(0.0)) + F.coalesce(_col(tmin_std), F.lit(0.0))


def stability_index(variability: Column | str) -> Column:
    """1 / (1 + v) when v is above 0, otherwise 1; always in (0, 1]."""
    v = _col(variability)
    return F.when(v > 0, F.lit(1.0) / (F.lit(1.0) + v)).otherwise(F.lit(1.0))


def city_slug(c: Column | str) -> Column:
    """Lower-cased city name with spaces turned into '_'; accents stay."""
    return F.translate(F.lower(_col(c)), " ", "_")
