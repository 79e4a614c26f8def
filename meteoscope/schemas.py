"""Declared schemas of the landed tables, the payload bodies and the published tables.

Every read uses one of these instead of schema inference, so a malformed delivery
cannot silently change a column's type.
"""

from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
_NTZ, _DATE = T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Landed tables -------------------------------------------------------------

CITIES = _struct(
    ("city_id", _L), ("ville", _S), ("pays", _S), ("country_code", _S),
    ("latitude", _D), ("longitude", _D), ("utc_offset_s", _I),
)

CURRENT_PAYLOADS = _struct(
    ("payload_id", _L), ("ville", _S), ("fetched_at", _NTZ), ("http_status", _I), ("body", _S),
)

ARCHIVE_PAYLOADS = _struct(
    ("payload_id", _L), ("ville", _S), ("latitude", _D), ("longitude", _D),
    ("fetched_at", _NTZ), ("http_status", _I), ("body", _S),
)

# Raw snapshot CSV lines: every field is still text.
SNAPSHOT_ROWS = _struct(
    ("file_path", _S), ("line_no", _I), ("n_fields", _I),
    ("ville", _S), ("pays", _S), ("date_extraction", _S), ("timestamp_donnees", _S),
    ("temperature", _S), ("temp_min", _S), ("temp_max", _S), ("humidite", _S), ("pression", _S),
    ("vent_vitesse", _S), ("vent_direction", _S), ("precipitation", _S),
    ("couverture_nuageuse", _S), ("conditions", _S), ("timezone", _S),
)

ARCHIVE_ROWS = _struct(
    ("file_name", _S), ("line_no", _I), ("batch_id", _L), ("ville", _S), ("date", _S),
    ("temp_max", _D), ("temp_min", _D), ("precipitation", _D), ("pluie", _D), ("neige", _D),
    ("date_import", _NTZ),
)

LANDED = {
    "cities": CITIES,
    "current_payloads": CURRENT_PAYLOADS,
    "archive_payloads": ARCHIVE_PAYLOADS,
    "snapshot_rows": SNAPSHOT_ROWS,
    "archive_rows": ARCHIVE_ROWS,
}

# Snapshot fields in file order, with their typed form.
SNAPSHOT_FIELDS: list[tuple[str, str]] = [
    ("ville", "string"), ("pays", "string"), ("date_extraction", "timestamp_ntz"),
    ("timestamp_donnees", "bigint"), ("temperature", "double"), ("temp_min", "double"),
    ("temp_max", "double"), ("humidite", "int"), ("pression", "int"), ("vent_vitesse", "double"),
    ("vent_direction", "int"), ("precipitation", "double"), ("couverture_nuageuse", "int"),
    ("conditions", "string"), ("timezone", "int"),
]

# Payload bodies ------------------------------------------------------------

CORRUPT = "_corrupt_record"

# Whole numbers are read as doubles, since services also write them as 50.0.
CURRENT_BODY = T.StructType([
    T.StructField("dt", _D),
    T.StructField("timezone", _D),
    T.StructField("sys", _struct(("country", _S))),
    T.StructField("main", _struct(("temp", _D), ("temp_min", _D), ("temp_max", _D),
                                  ("humidity", _D), ("pressure", _D))),
    T.StructField("wind", _struct(("speed", _D), ("deg", _D))),
    T.StructField("rain", _struct(("1h", _D))),
    T.StructField("clouds", _struct(("all", _D))),
    T.StructField("weather", T.ArrayType(_struct(("description", _S)))),
    T.StructField(CORRUPT, _S),
])

# The six parallel daily arrays of an archive body, in output order.
ARCHIVE_ARRAYS = [
    ("time", "date", _S), ("temperature_2m_max", "temp_max", _D),
    ("temperature_2m_min", "temp_min", _D), ("precipitation_sum", "precipitation", _D),
    ("rain_sum", "pluie", _D), ("snowfall_sum", "neige", _D),
]

ARCHIVE_BODY = T.StructType([
    T.StructField("daily", T.StructType(
        [T.StructField(name, T.ArrayType(t)) for name, _, t in ARCHIVE_ARRAYS])),
    T.StructField(CORRUPT, _S),
])

# Published tables ------------------------------------------------------------

HISTORY_COLUMNS = ["ville", "date", "temp_max", "temp_min", "precipitation", "pluie", "neige",
                   "date_import"]
HISTORY_ORDER = ["batch_id", "file_name", "line_no"]

CURRENT_COLUMNS = [name for name, _ in SNAPSHOT_FIELDS] + ["date_donnees"]

HISTORY_STATS_COLUMNS = [
    "temp_max_moyenne", "temp_max_std", "temp_min_moyenne", "temp_min_std",
    "precipitation_moyenne", "precipitation_totale", "pluie_moyenne", "pluie_totale",
    "neige_moyenne", "neige_totale",
]
ANALYSIS_COLUMNS = CURRENT_COLUMNS + HISTORY_STATS_COLUMNS + [
    "variabilite_climatique", "stabilite_climatique"]

DAILY_COLUMNS = [
    "ville", "date", "temperature", "temp_min", "temp_max", "humidite", "pression",
    "vent_vitesse", "couverture_nuageuse", "description", "precipitation", "pluie", "neige",
    "source_type", "climat_id",
]

FACT_COLUMNS = [
    "ville_id", "date_id", "climat_id", "temperature", "temp_min", "temp_max", "humidite",
    "pression", "vent_vitesse", "precipitation", "pluie", "neige", "couverture_nuageuse",
    "description", "source_type",
]

CURRENT_SNAPSHOT_COLUMNS = ["payload_id"] + CURRENT_COLUMNS
