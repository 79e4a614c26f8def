"""Column-level rules, all built from JVM-side Spark functions (no Python UDFs)."""

from meteoscope.functions.scalar import (
    calendar_parts,
    city_slug,
    climate_category,
    date_from_text,
    day_of,
    epoch_to_utc_date,
    iso_date,
    midrange,
    null_if_nan,
    parse_double,
    parse_integer,
    parse_timestamp,
    season_of,
    stability_index,
    thermal_amplitude,
    variability_index,
)

__all__ = [
    "calendar_parts", "city_slug", "climate_category", "date_from_text", "day_of",
    "epoch_to_utc_date", "iso_date", "midrange", "null_if_nan", "parse_double",
    "parse_integer", "parse_timestamp", "season_of", "stability_index", "thermal_amplitude",
    "variability_index",
]
