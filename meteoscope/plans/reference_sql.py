"""Reference SQL, for DuckDB, stating what the queries return.

Each statement reads the landed tables as views under their own names
(``archive_rows``, ``snapshot_rows``, ``cities``, ``current_payloads``,
``archive_payloads``).  They are written independently of the Spark plans, in
plain window-and-group SQL, and the tests compare both engines row by row.
"""

from __future__ import annotations

_DECIMAL = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
_INTEGER = r"[+-]?[0-9]+"
_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _typed(col: str, kind: str) -> str:
    if kind == "string":
        return col
    pattern, target = {
        "double": (_DECIMAL, "DOUBLE"), "int": (_INTEGER, "INTEGER"),
        "bigint": (_INTEGER, "BIGINT"), "timestamp_ntz": (_ISO_TS, "TIMESTAMP"),
    }[kind]
    return (f"CASE WHEN regexp_full_match(trim({col}), '{pattern}') "
            f"THEN TRY_CAST(trim({col}) AS {target}) END")


def _iso_date(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_ISO_DATE}') THEN TRY_CAST({text} AS DATE) END"


_SNAPSHOT_FIELDS = [
    ("ville", "string"), ("pays", "string"), ("date_extraction", "timestamp_ntz"),
    ("timestamp_donnees", "bigint"), ("temperature", "double"), ("temp_min", "double"),
    ("temp_max", "double"), ("humidite", "int"), ("pression", "int"), ("vent_vitesse", "double"),
    ("vent_direction", "int"), ("precipitation", "double"), ("couverture_nuageuse", "int"),
    ("conditions", "string"), ("timezone", "int"),
]
_SNAPSHOT_NAMES = ", ".join(f for f, _ in _SNAPSHOT_FIELDS)
_TYPED_FIELDS = ",\n           ".join(f"{_typed(f, k)} AS {f}" for f, k in _SNAPSHOT_FIELDS)

_CATEGORY = ("CASE WHEN {t} >= 30 THEN 1 WHEN {t} <= 0 THEN 5 WHEN {t} > 20 THEN 2 "
             "WHEN {t} > 10 THEN 3 ELSE 4 END")
_SEASON = ("CASE quarter({d}) WHEN 1 THEN 'Hiver' WHEN 2 THEN 'Printemps' WHEN 3 THEN 'Été' "
           "ELSE 'Automne' END")

# Delivered lines with their day, and the stored history (latest delivery wins whole).
HISTORY_CTES = f"""
lines AS (
    SELECT file_name, line_no, batch_id, ville, {_iso_date("substr(date, 1, 10)")} AS date,
           temp_max, temp_min, precipitation, pluie, neige, date_import
    FROM archive_rows),
history AS (
    SELECT ville, date, temp_max, temp_min, precipitation, pluie, neige, date_import
    FROM lines
    QUALIFY row_number() OVER (PARTITION BY ville, date
                               ORDER BY batch_id DESC, file_name DESC, line_no DESC) = 1)"""

# Readable snapshot files, their typed lines and the last reading per city and run date.
SNAPSHOT_CTES = f"""
snap_files AS (
    SELECT *, regexp_extract(file_path, '[^/]*$', 0) AS file_name FROM snapshot_rows),
readable AS (
    SELECT * FROM snap_files
    WHERE file_name LIKE '%.csv' AND strpos(split_part(file_name, '.', 1), '_') > 0
    QUALIFY bool_and(n_fields = 15) OVER (PARTITION BY file_path)),
typed AS (
    SELECT file_path, line_no,
           {_TYPED_FIELDS},
           {_iso_date("split_part(file_name, '_', 1)")} AS date_donnees
    FROM readable),
current_snap AS (
    SELECT {_SNAPSHOT_NAMES}, date_donnees FROM typed
    QUALIFY row_number() OVER (PARTITION BY ville, date_donnees
                               ORDER BY file_path DESC, line_no DESC) = 1)"""

_BASELINE_CTE = """
stats AS (
    SELECT ville,
           avg(temp_max) AS temp_max_moyenne, stddev_samp(temp_max) AS temp_max_std,
           avg(temp_min) AS temp_min_moyenne, stddev_samp(temp_min) AS temp_min_std,
           avg(precipitation) AS precipitation_moyenne,
           coalesce(sum(precipitation), 0.0) AS precipitation_totale,
           avg(pluie) AS pluie_moyenne, coalesce(sum(pluie), 0.0) AS pluie_totale,
           avg(neige) AS neige_moyenne, coalesce(sum(neige), 0.0) AS neige_totale
    FROM history GROUP BY ville),
baseline AS (
    SELECT *, coalesce(temp_max_std, 0.0) + coalesce(temp_min_std, 0.0) AS variabilite_climatique,
           CASE WHEN coalesce(temp_max_std, 0.0) + coalesce(temp_min_std, 0.0) > 0
                THEN 1.0 / (1.0 + coalesce(temp_max_std, 0.0) + coalesce(temp_min_std, 0.0))
                ELSE 1.0 END AS stabilite_climatique
    FROM stats)"""

# Conformed sources, unified rows (current first), geography and the city dimension.
STAR_CTES = f"""
cur_daily AS (
    SELECT ville, DATE '1970-01-01' + CAST(floor(timestamp_donnees / 86400) AS INTEGER) AS date,
           date_donnees, timestamp_donnees, temperature, temp_min, temp_max,
           CAST(humidite AS DOUBLE) AS humidite, CAST(pression AS DOUBLE) AS pression,
           vent_vitesse, CAST(couverture_nuageuse AS DOUBLE) AS couverture_nuageuse,
           conditions AS description, precipitation AS precipitation_current,
           CAST(NULL AS DOUBLE) AS pluie, CAST(NULL AS DOUBLE) AS neige,
           'current' AS source_type, {_CATEGORY.format(t="temperature")} AS climat_id
    FROM current_snap),
hist_daily AS (
    SELECT ville, date, (temp_max + temp_min) / 2 AS temperature, temp_min, temp_max,
           CAST(NULL AS DOUBLE) AS humidite, CAST(NULL AS DOUBLE) AS pression,
           CAST(NULL AS DOUBLE) AS vent_vitesse, CAST(NULL AS DOUBLE) AS couverture_nuageuse,
           CAST(NULL AS VARCHAR) AS description, precipitation AS precipitation_historical,
           pluie, neige, 'historical' AS source_type,
           {_CATEGORY.format(t="((temp_max + temp_min) / 2)")} AS climat_id
    FROM history),
unified AS (
    SELECT ville, date, temperature, temp_min, temp_max, humidite, pression, vent_vitesse,
           couverture_nuageuse, description, precipitation, pluie, neige, source_type, climat_id
    FROM (
        SELECT ville, date, temperature, temp_min, temp_max, humidite, pression, vent_vitesse,
               couverture_nuageuse, description, precipitation_current AS precipitation, pluie,
               neige, source_type, climat_id, 1 AS rk, date_donnees, timestamp_donnees
        FROM cur_daily
        UNION ALL
        SELECT ville, date, temperature, temp_min, temp_max, humidite, pression, vent_vitesse,
               couverture_nuageuse, description, precipitation_historical, pluie, neige,
               source_type, climat_id, 2, NULL, NULL
        FROM hist_daily) u
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ville, date
                               ORDER BY rk, date_donnees ASC NULLS LAST, timestamp_donnees) = 1),
geo AS (
    SELECT ville, pays, latitude, longitude FROM cities WHERE ville IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ville ORDER BY city_id) = 1),
dim_ville AS (
    SELECT CAST(row_number() OVER (ORDER BY v.ville) AS INTEGER) AS ville_id, v.ville,
           coalesce(g.pays, 'Inconnu') AS pays, g.latitude, g.longitude
    FROM (SELECT DISTINCT ville FROM unified WHERE ville IS NOT NULL) v
    LEFT JOIN geo g ON v.ville = g.ville),
fd AS (
    SELECT u.ville, coalesce(g.pays, 'Inconnu') AS pays, u.date,
           CAST(year(u.date) AS INTEGER) AS annee, CAST(month(u.date) AS INTEGER) AS mois,
           {_SEASON.format(d="u.date")} AS saison, climat_id, temperature, temp_max, temp_min,
           temp_max - temp_min AS amplitude, precipitation, source_type
    FROM unified u LEFT JOIN geo g ON u.ville = g.ville
    WHERE u.ville IS NOT NULL)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(b.strip("\n") for b in blocks) + "\n"


_H = _with(HISTORY_CTES)
_C = _with(SNAPSHOT_CTES)
_CH = _with(HISTORY_CTES, SNAPSHOT_CTES)
_STAR = _with(HISTORY_CTES, SNAPSHOT_CTES, STAR_CTES)

LATEST_HISTORY_SQL = _H + "SELECT * FROM history"

HISTORY_AS_OF_MIDPOINT_BATCH_SQL = _with(f"""
bound AS (SELECT (min(batch_id) + max(batch_id)) // 2 AS b FROM archive_rows),
lines AS (
    SELECT ville, {_iso_date("substr(date, 1, 10)")} AS date, temp_max, temp_min,
           precipitation, pluie, neige, date_import, batch_id, file_name, line_no
    FROM archive_rows WHERE batch_id <= (SELECT b FROM bound))""") + """
SELECT ville, date, temp_max, temp_min, precipitation, pluie, neige, date_import FROM lines
QUALIFY row_number() OVER (PARTITION BY ville, date
                           ORDER BY batch_id DESC, file_name DESC, line_no DESC) = 1"""

TRAILING_WINDOW_HISTORY_SQL = _H + """
SELECT * FROM history
WHERE date BETWEEN DATE '2026-12-31' - INTERVAL 1095 DAY AND DATE '2026-12-31'"""

CITY_HISTORY_STATS_SQL = _with(HISTORY_CTES, _BASELINE_CTE) + """
SELECT ville, temp_max_moyenne, temp_max_std, temp_min_moyenne, temp_min_std,
       precipitation_moyenne, precipitation_totale, pluie_moyenne, pluie_totale,
       neige_moyenne, neige_totale
FROM stats"""

HISTORY_CORRECTIONS_SQL = _H + """
SELECT file_name, line_no, ville, date, batch_id, prev_batch_id, changed FROM (
    SELECT file_name, line_no, ville, date, batch_id,
           lag(batch_id) OVER w AS prev_batch_id, lag(1) OVER w AS has_prev,
           CAST((CASE WHEN temp_max IS NOT DISTINCT FROM lag(temp_max) OVER w THEN 0 ELSE 1 END
               + CASE WHEN temp_min IS NOT DISTINCT FROM lag(temp_min) OVER w THEN 0 ELSE 1 END
               + CASE WHEN precipitation IS NOT DISTINCT FROM lag(precipitation) OVER w
                      THEN 0 ELSE 1 END
               + CASE WHEN pluie IS NOT DISTINCT FROM lag(pluie) OVER w THEN 0 ELSE 1 END
               + CASE WHEN neige IS NOT DISTINCT FROM lag(neige) OVER w THEN 0 ELSE 1 END)
                AS INTEGER) AS changed
    FROM (SELECT DISTINCT * FROM lines) d
    WINDOW w AS (PARTITION BY ville, date ORDER BY batch_id, file_name, line_no))
WHERE has_prev IS NOT NULL AND changed > 0"""

HISTORY_COVERAGE_SQL = _H + """
SELECT ville, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       datediff('day', min(date), max(date)) + 1 - count(*) AS missing_days,
       count(*) FILTER (WHERE temp_max IS NULL OR temp_min IS NULL) AS null_temp_days
FROM history GROUP BY ville"""

DELIVERY_SUMMARY_SQL = _H + """,
first_seen AS (SELECT ville, date, min(batch_id) AS batch_id FROM lines GROUP BY ville, date),
new_keys AS (SELECT batch_id, count(*) AS new_keys FROM first_seen GROUP BY batch_id)
SELECT l.batch_id, count(*) AS lines, count(DISTINCT (l.file_name, l.line_no)) AS distinct_lines,
       count(DISTINCT l.ville) AS villes, count(DISTINCT (l.ville, l.date)) AS keys,
       coalesce(any_value(n.new_keys), 0) AS new_keys,
       min(l.date_import) AS first_import, max(l.date_import) AS last_import
FROM lines l LEFT JOIN new_keys n ON l.batch_id = n.batch_id
GROUP BY l.batch_id"""

HISTORY_BY_CITY_SLUG_SQL = _H + """
SELECT replace(lower(ville), ' ', '_') AS slug, * FROM history"""

TYPED_SNAPSHOT_LINES_SQL = _C + "SELECT * FROM typed"

LATEST_SNAPSHOT_SQL = _C + "SELECT * FROM current_snap"

SNAPSHOT_FILE_REPORT_SQL = _C + f"""
SELECT file_path, file_name, status, lines,
       CASE WHEN status = 'read' THEN {_iso_date("split_part(file_name, '_', 1)")} END
           AS date_donnees
FROM (
    SELECT file_path, any_value(file_name) AS file_name, count(*) AS lines,
           CASE WHEN NOT (any_value(file_name) LIKE '%.csv'
                          AND strpos(split_part(any_value(file_name), '.', 1), '_') > 0)
                THEN 'ignored_name'
                WHEN bool_or(n_fields <> 15) THEN 'malformed'
                ELSE 'read' END AS status
    FROM snap_files GROUP BY file_path)"""

CLIMATE_ANALYSIS_SQL = _with(HISTORY_CTES, SNAPSHOT_CTES, _BASELINE_CTE) + f"""
SELECT c.*, b.temp_max_moyenne, b.temp_max_std, b.temp_min_moyenne, b.temp_min_std,
       b.precipitation_moyenne, b.precipitation_totale, b.pluie_moyenne, b.pluie_totale,
       b.neige_moyenne, b.neige_totale, b.variabilite_climatique, b.stabilite_climatique
FROM current_snap c LEFT JOIN baseline b ON c.ville = b.ville"""

CURRENT_ANOMALY_SQL = _CH + """,
normals AS (
    SELECT ville, month(date) AS mo, avg((temp_max + temp_min) / 2) AS normale,
           stddev_samp((temp_max + temp_min) / 2) AS ecart_type
    FROM history WHERE temp_max IS NOT NULL AND temp_min IS NOT NULL
    GROUP BY ville, month(date))
SELECT c.ville, c.date_donnees, c.temperature, n.normale, n.ecart_type,
       CASE WHEN n.ecart_type <> 0 THEN c.temperature - n.normale END AS anomalie,
       CASE WHEN n.ecart_type <> 0 THEN (c.temperature - n.normale) / n.ecart_type END AS z
FROM current_snap c LEFT JOIN normals n ON c.ville = n.ville AND month(c.date_donnees) = n.mo
WHERE c.ville IS NOT NULL AND c.date_donnees IS NOT NULL"""

# Current-weather payloads: validity, reasons and flattened fields.
_REQUIRED = ["$.dt", "$.main.temp", "$.main.temp_min", "$.main.temp_max", "$.main.humidity",
             "$.main.pressure", "$.wind.speed", "$.clouds.all", "$.weather"]
_PRESENT = " AND ".join(f"coalesce(json_type(j, '{p}'), 'NULL') <> 'NULL'" for p in _REQUIRED)

CURRENT_PAYLOAD_CTES = f"""
cp AS (
    SELECT payload_id, ville, fetched_at, http_status,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END
               AS j
    FROM (SELECT DISTINCT * FROM current_payloads)),
cparsed AS (
    SELECT *,
           CASE WHEN http_status <> 200 THEN 'http_status'
                WHEN j IS NULL THEN 'bad_json'
                WHEN NOT ({_PRESENT}) THEN 'missing_field'
                WHEN json_array_length(j, '$.weather') = 0 THEN 'empty_weather' END AS reason
    FROM cp),
caccepted AS (
    SELECT payload_id, ville, fetched_at,
           coalesce(json_extract_string(j, '$.sys.country'), 'Inconnu') AS pays,
           fetched_at AS date_extraction,
           TRY_CAST(json_extract_string(j, '$.dt') AS BIGINT) AS timestamp_donnees,
           TRY_CAST(json_extract_string(j, '$.main.temp') AS DOUBLE) AS temperature,
           TRY_CAST(json_extract_string(j, '$.main.temp_min') AS DOUBLE) AS temp_min,
           TRY_CAST(json_extract_string(j, '$.main.temp_max') AS DOUBLE) AS temp_max,
           TRY_CAST(json_extract_string(j, '$.main.humidity') AS INTEGER) AS humidite,
           TRY_CAST(json_extract_string(j, '$.main.pressure') AS INTEGER) AS pression,
           TRY_CAST(json_extract_string(j, '$.wind.speed') AS DOUBLE) AS vent_vitesse,
           TRY_CAST(json_extract_string(j, '$.wind.deg') AS INTEGER) AS vent_direction,
           coalesce(TRY_CAST(json_extract_string(j, '$.rain."1h"') AS DOUBLE), 0.0)
               AS precipitation,
           TRY_CAST(json_extract_string(j, '$.clouds.all') AS INTEGER) AS couverture_nuageuse,
           json_extract_string(j, '$.weather[0].description') AS conditions,
           TRY_CAST(json_extract_string(j, '$.timezone') AS INTEGER) AS timezone,
           CAST(fetched_at AS DATE) AS date_donnees
    FROM cparsed WHERE reason IS NULL)"""

LATEST_CURRENT_PAYLOAD_SQL = _with(CURRENT_PAYLOAD_CTES) + f"""
SELECT payload_id, {_SNAPSHOT_NAMES}, date_donnees FROM caccepted
QUALIFY row_number() OVER (PARTITION BY ville, date_donnees
                           ORDER BY fetched_at DESC, payload_id DESC) = 1"""

CURRENT_PAYLOAD_REJECTS_SQL = _with(CURRENT_PAYLOAD_CTES) + """
SELECT payload_id, ville, fetched_at, http_status, reason FROM cparsed WHERE reason IS NOT NULL"""

CURRENT_RUN_STATUS_SQL = _with(CURRENT_PAYLOAD_CTES) + """
SELECT CAST(fetched_at AS DATE) AS run_date, count(*) AS payloads,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(DISTINCT ville) FILTER (WHERE reason IS NULL) AS villes_ok,
       count(*) FILTER (WHERE reason IS NULL) > 0 AS ok
FROM cparsed GROUP BY CAST(fetched_at AS DATE)"""

_ARRAYS = [("time", "date"), ("temperature_2m_max", "temp_max"),
           ("temperature_2m_min", "temp_min"), ("precipitation_sum", "precipitation"),
           ("rain_sum", "pluie"), ("snowfall_sum", "neige")]
_ARRAY_MISSING = " OR ".join(f"coalesce(json_type(j, '$.daily.{a}'), '') <> 'ARRAY'"
                             for a, _ in _ARRAYS)
_ARRAY_RAGGED = " OR ".join(
    f"json_array_length(j, '$.daily.{a}') <> json_array_length(j, '$.daily.time')"
    for a, _ in _ARRAYS[1:])

ARCHIVE_PAYLOAD_CTES = f"""
ap AS (
    SELECT payload_id, ville, fetched_at, http_status,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END
               AS j
    FROM (SELECT DISTINCT * FROM archive_payloads)),
aparsed AS (
    SELECT *,
           CASE WHEN http_status <> 200 THEN 'http_status'
                WHEN j IS NULL THEN 'bad_json'
                WHEN {_ARRAY_MISSING} THEN 'missing_array'
                WHEN {_ARRAY_RAGGED} THEN 'ragged' END AS reason
    FROM ap)"""

LATEST_ARCHIVE_PAYLOAD_DAYS_SQL = _with(ARCHIVE_PAYLOAD_CTES) + f"""
SELECT ville, {_iso_date("t")} AS date, temp_max, temp_min, precipitation, pluie, neige,
       fetched_at AS date_import, payload_id
FROM (
    SELECT ville, fetched_at, payload_id,
           unnest(CAST(json_extract(j, '$.daily.time') AS VARCHAR[])) AS t,
           unnest(CAST(json_extract(j, '$.daily.temperature_2m_max') AS DOUBLE[])) AS temp_max,
           unnest(CAST(json_extract(j, '$.daily.temperature_2m_min') AS DOUBLE[])) AS temp_min,
           unnest(CAST(json_extract(j, '$.daily.precipitation_sum') AS DOUBLE[]))
               AS precipitation,
           unnest(CAST(json_extract(j, '$.daily.rain_sum') AS DOUBLE[])) AS pluie,
           unnest(CAST(json_extract(j, '$.daily.snowfall_sum') AS DOUBLE[])) AS neige
    FROM (SELECT * FROM aparsed WHERE reason IS NULL
          QUALIFY row_number() OVER (PARTITION BY ville
                                     ORDER BY fetched_at DESC, payload_id DESC) = 1))"""

ARCHIVE_PAYLOAD_REJECTS_SQL = _with(ARCHIVE_PAYLOAD_CTES) + """
SELECT payload_id, ville, fetched_at, http_status, reason FROM aparsed WHERE reason IS NOT NULL"""

CONFORMED_CURRENT_SQL = _with(HISTORY_CTES, SNAPSHOT_CTES, STAR_CTES) + """
SELECT ville, date, date_donnees, temperature, temp_min, temp_max, humidite, pression,
       vent_vitesse, couverture_nuageuse, description, precipitation_current, pluie, neige,
       source_type, climat_id
FROM cur_daily"""

CONFORMED_HISTORICAL_SQL = _STAR + "SELECT * FROM hist_daily"

UNIFIED_DAILY_SQL = _STAR + "SELECT * FROM unified"

SOURCE_OVERLAP_SQL = _STAR + """
SELECT ville, count(*) FILTER (WHERE c) AS current_days, count(*) FILTER (WHERE h) AS historical_days,
       count(*) FILTER (WHERE c AND h) AS shared_days
FROM (
    SELECT ville, date, bool_or(src = 'c') AS c, bool_or(src = 'h') AS h
    FROM (SELECT ville, date, 'c' AS src FROM cur_daily
          UNION ALL SELECT ville, date, 'h' FROM history)
    WHERE ville IS NOT NULL AND date IS NOT NULL
    GROUP BY ville, date)
GROUP BY ville"""

CITY_DIMENSION_SQL = _STAR + "SELECT * FROM dim_ville"

DATE_DIMENSION_SQL = _STAR + f"""
SELECT strftime(date, '%Y%m%d') AS date_id, date, CAST(day(date) AS INTEGER) AS jour,
       CAST(month(date) AS INTEGER) AS mois, monthname(date) AS mois_nom,
       CAST(year(date) AS INTEGER) AS annee, {_SEASON.format(d="date")} AS saison,
       dayname(date) AS jour_semaine
FROM (SELECT DISTINCT date FROM unified)"""

CLIMATE_DIMENSION_SQL = """
SELECT * FROM (VALUES
    (1, 'Tropical', '25-35°C', 'Chaud et humide'),
    (2, 'Sec', '20-40°C', 'Chaud et sec'),
    (3, 'Tempéré', '10-25°C', 'Doux'),
    (4, 'Continental', '-10-30°C', 'Variations saisonnières'),
    (5, 'Polaire', '-40-10°C', 'Froid')) AS t(climat_id, type, plage_temp, description)"""

FACT_WEATHER_SQL = _STAR + """
SELECT CAST(coalesce(d.ville_id, -1) AS INTEGER) AS ville_id, strftime(u.date, '%Y%m%d') AS date_id,
       u.climat_id, u.temperature, u.temp_min, u.temp_max, u.humidite, u.pression,
       u.vent_vitesse, u.precipitation, u.pluie, u.neige, u.couverture_nuageuse, u.description,
       u.source_type
FROM unified u LEFT JOIN dim_ville d ON u.ville = d.ville"""

CITY_DAYS_SQL = _STAR + "SELECT * FROM fd"

UNMATCHED_CITIES_SQL = _STAR + """
SELECT ville, count(*) AS days, min(date) AS first_date, max(date) AS last_date
FROM unified
WHERE ville IS NOT NULL AND ville NOT IN (SELECT ville FROM cities WHERE ville IS NOT NULL)
GROUP BY ville"""

CATEGORY_DAY_COUNTS_SQL = _STAR + f""",
dim_climat AS ({CLIMATE_DIMENSION_SQL})
SELECT u.ville, u.climat_id, c.type, count(*) AS days
FROM unified u LEFT JOIN dim_climat c ON u.climat_id = c.climat_id
WHERE u.ville IS NOT NULL
GROUP BY u.ville, u.climat_id, c.type"""

COORDINATE_LOOKUP_SQL = """
SELECT city_id, ville, latitude, longitude,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 'ok'
            ELSE 'missing_coordinates' END AS status
FROM cities"""

_STABILITY = """
stability AS (
    SELECT ville, avg(temperature) AS temperature_moyenne,
           stddev_samp(temperature) AS temperature_std, avg(amplitude) AS amplitude_moyenne
    FROM fd GROUP BY ville)"""
_YEARLY = """
yearly AS (
    SELECT ville, annee, avg(temperature) AS temperature_moyenne FROM fd GROUP BY ville, annee)"""
_HEAT = """
heat AS (
    SELECT ville, avg(temperature_moyenne) AS temperature_annuelle_moyenne
    FROM yearly GROUP BY ville)"""
_TREND = """
trend AS (
    SELECT ville,
           CASE WHEN count(DISTINCT annee) FILTER (WHERE temperature IS NOT NULL) >= 2
                THEN CAST(round_even(regr_slope(temperature, annee), 3) AS DOUBLE) + 0.0
           END AS pente
    FROM fd GROUP BY ville)"""
_PROFILE = """
profile AS (
    SELECT ville, avg(temperature) AS temperature_moyenne, avg(amplitude) AS amplitude_moyenne,
           avg(precipitation) AS precipitation_moyenne
    FROM fd GROUP BY ville)"""
_ZSCORE = """
moments AS (
    SELECT avg(temperature_moyenne) AS mt, stddev_samp(temperature_moyenne) AS st,
           avg(amplitude_moyenne) AS ma, stddev_samp(amplitude_moyenne) AS sa,
           avg(precipitation_moyenne) AS mp, stddev_samp(precipitation_moyenne) AS sp
    FROM profile),
zscores AS (
    SELECT ville,
           CASE WHEN st <> 0 THEN (temperature_moyenne - mt) / st END AS z_temperature,
           CASE WHEN sa <> 0 THEN (amplitude_moyenne - ma) / sa END AS z_amplitude,
           CASE WHEN sp <> 0 THEN (precipitation_moyenne - mp) / sp END AS z_precipitation
    FROM profile, moments)"""


def _rank(table: str, value: str, descending: bool, name: str = "rang") -> str:
    direction = "DESC" if descending else "ASC"
    return (f"SELECT ville, {value}, CAST(row_number() OVER "
            f"(ORDER BY {value} + 0.0 {direction} NULLS LAST, ville) AS INTEGER) AS {name} "
            f"FROM {table}")


_FD = (HISTORY_CTES, SNAPSHOT_CTES, STAR_CTES)

CITY_STABILITY_STATS_SQL = _with(*_FD, _STABILITY) + "SELECT * FROM stability"
RANK_BY_STABILITY_SQL = _with(*_FD, _STABILITY) + _rank("stability", "temperature_std", False)
YEARLY_MEAN_TEMPERATURE_SQL = _with(*_FD, _YEARLY) + "SELECT * FROM yearly"
PIVOT_CITY_YEAR_SQL = _with(*_FD) + "SELECT ville, " + ", ".join(
    f'avg(temperature) FILTER (WHERE annee = {y}) AS "{y}"' for y in range(2022, 2027)
) + " FROM fd GROUP BY ville"
MEAN_OF_YEARLY_MEANS_SQL = _with(*_FD, _YEARLY, _HEAT) + "SELECT * FROM heat"
RANK_BY_HEAT_SQL = _with(*_FD, _YEARLY, _HEAT) + _rank(
    "heat", "temperature_annuelle_moyenne", True)
WARMING_TREND_SQL = _with(*_FD, _TREND) + "SELECT * FROM trend"
RANK_BY_TREND_SQL = _with(*_FD, _TREND) + _rank("trend", "pente", True)
CLIMATE_PROFILE_SQL = _with(*_FD, _PROFILE) + "SELECT * FROM profile"
ZSCORE_PROFILE_SQL = _with(*_FD, _PROFILE, _ZSCORE) + "SELECT * FROM zscores"
PROFILE_LONG_SQL = _with(*_FD, _PROFILE, _ZSCORE) + """
SELECT ville, 'temperature' AS metric, z_temperature AS z FROM zscores
UNION ALL SELECT ville, 'amplitude', z_amplitude FROM zscores
UNION ALL SELECT ville, 'precipitation', z_precipitation FROM zscores"""
MONTHLY_MEAN_TEMPERATURE_SQL = _with(*_FD) + """
SELECT ville, annee, mois, avg(temperature) AS temperature_moyenne, count(*) AS days
FROM fd GROUP BY ville, annee, mois"""
SEASONAL_PROFILE_SQL = _with(*_FD) + """
SELECT ville, saison, avg(temperature) AS temperature_moyenne,
       avg(precipitation) AS precipitation_moyenne
FROM fd GROUP BY ville, saison"""
RAINY_DAYS_SQL = _with(*_FD) + """
SELECT ville, count(*) FILTER (WHERE precipitation > 0) AS jours_pluie,
       count(precipitation) AS jours
FROM fd GROUP BY ville"""
CITY_TEMPERATURE_MAP_SQL = _with(*_FD) + """
SELECT d.ville_id, d.ville, d.pays, d.latitude, d.longitude, m.valeur
FROM dim_ville d JOIN (SELECT ville, avg(temperature) AS valeur FROM fd GROUP BY ville) m
     ON d.ville = m.ville"""
INTERANNUAL_STABILITY_SQL = _with(*_FD, _YEARLY) + """
SELECT ville, stddev_samp(temperature_moyenne) AS ecart_interannuel,
       count(temperature_moyenne) AS annees
FROM yearly GROUP BY ville"""
TEMP_PRECIP_CORRELATION_SQL = _with(*_FD) + """
SELECT ville, n,
       CASE WHEN n >= 2 AND sxx * syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy)))
       END AS r
FROM (
    SELECT ville, count(*) FILTER (WHERE temperature IS NOT NULL AND precipitation IS NOT NULL) AS n,
           regr_sxy(precipitation, temperature) AS sxy,
           regr_sxx(precipitation, temperature) AS sxx,
           regr_syy(precipitation, temperature) AS syy
    FROM fd GROUP BY ville)"""
RANK_BY_AMPLITUDE_SQL = _with(*_FD, _STABILITY) + _rank("stability", "amplitude_moyenne", True)
SLICE_KNOWN_CITIES_SQL = _with(*_FD) + """
SELECT ville, date, climat_id, temperature AS valeur FROM fd
WHERE ville IN (SELECT ville FROM cities)"""
CITY_SCORECARD_SQL = _with(*_FD, _STABILITY, _YEARLY, _HEAT, _TREND, _BASELINE_CTE) + f""",
r_stab AS ({_rank("stability", "temperature_std", False, "rang_stabilite")}),
r_heat AS ({_rank("heat", "temperature_annuelle_moyenne", True, "rang_chaleur")}),
r_trend AS ({_rank("trend", "pente", True, "rang_tendance")}),
r_amp AS ({_rank("stability", "amplitude_moyenne", True, "rang_amplitude")}),
rainy AS (SELECT ville, count(*) FILTER (WHERE precipitation > 0) AS jours_pluie
          FROM fd GROUP BY ville)
SELECT d.ville, d.pays, s.rang_stabilite, h.rang_chaleur, t.rang_tendance, a.rang_amplitude,
       r.jours_pluie, b.stabilite_climatique
FROM dim_ville d
LEFT JOIN r_stab s ON d.ville = s.ville LEFT JOIN r_heat h ON d.ville = h.ville
LEFT JOIN r_trend t ON d.ville = t.ville LEFT JOIN r_amp a ON d.ville = a.ville
LEFT JOIN rainy r ON d.ville = r.ville LEFT JOIN baseline b ON d.ville = b.ville"""

VALIDATION_REPORT_SQL = _with(*_FD) + """,
counts AS (
    SELECT 1 AS pos, 'current_global' AS table_name, count(*) AS row_count FROM current_snap
    UNION ALL SELECT 2, 'historical_global', count(*) FROM history
    UNION ALL SELECT 3, 'climate_analysis', count(*) FROM current_snap
    UNION ALL SELECT 4, 'fact_weather', count(*) FROM unified
    UNION ALL SELECT 5, 'dim_ville', count(*) FROM dim_ville
    UNION ALL SELECT 6, 'dim_temps', count(DISTINCT date) FROM unified
    UNION ALL SELECT 7, 'dim_climat', 5)
SELECT table_name, row_count, row_count > 0 AS ok FROM counts"""

LATEST_CITY_READING_SQL = _with(CURRENT_PAYLOAD_CTES) + """
SELECT ville, payload_id, timestamp_donnees, temperature, conditions, fetched_at
FROM caccepted
QUALIFY row_number() OVER (PARTITION BY ville
                           ORDER BY timestamp_donnees DESC NULLS LAST, fetched_at DESC,
                                    payload_id DESC) = 1"""

ARCHIVE_PAYLOAD_HISTORY_SQL = _with(ARCHIVE_PAYLOAD_CTES) + f"""
SELECT * FROM (
    SELECT ville, {_iso_date("t")} AS date, temp_max, temp_min, precipitation, pluie, neige,
           fetched_at AS date_import, payload_id
    FROM (
        SELECT ville, fetched_at, payload_id,
               unnest(CAST(json_extract(j, '$.daily.time') AS VARCHAR[])) AS t,
               unnest(CAST(json_extract(j, '$.daily.temperature_2m_max') AS DOUBLE[])) AS temp_max,
               unnest(CAST(json_extract(j, '$.daily.temperature_2m_min') AS DOUBLE[])) AS temp_min,
               unnest(CAST(json_extract(j, '$.daily.precipitation_sum') AS DOUBLE[]))
                   AS precipitation,
               unnest(CAST(json_extract(j, '$.daily.rain_sum') AS DOUBLE[])) AS pluie,
               unnest(CAST(json_extract(j, '$.daily.snowfall_sum') AS DOUBLE[])) AS neige
        FROM aparsed WHERE reason IS NULL))
QUALIFY row_number() OVER (PARTITION BY ville, date
                           ORDER BY date_import DESC, payload_id DESC) = 1"""

CITY_BASELINES_SQL = _with(HISTORY_CTES, _BASELINE_CTE) + "SELECT * FROM baseline"

RECORD_DAYS_SQL = _with(*_FD) + """
SELECT v.ville, h.date AS jour_record_chaud, h.temp_max AS temp_max_record,
       c.date AS jour_record_froid, c.temp_min AS temp_min_record
FROM (SELECT DISTINCT ville FROM fd) v
LEFT JOIN (SELECT ville, date, temp_max FROM fd WHERE temp_max IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY ville ORDER BY temp_max DESC, date) = 1) h
       ON v.ville = h.ville
LEFT JOIN (SELECT ville, date, temp_min FROM fd WHERE temp_min IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY ville ORDER BY temp_min ASC, date) = 1) c
       ON v.ville = c.ville"""

LONGEST_DRY_SPELL_SQL = _with(*_FD) + """,
dry AS (SELECT ville, date FROM fd WHERE precipitation IS NOT NULL AND precipitation <= 0),
runs AS (
    SELECT ville, count(*) AS jours, min(date) AS debut, max(date) AS fin
    FROM (SELECT ville, date,
                 date - CAST(row_number() OVER (PARTITION BY ville ORDER BY date) AS INTEGER)
                     AS grp
          FROM dry)
    GROUP BY ville, grp)
SELECT ville, jours AS jours_secs, debut, fin FROM runs
QUALIFY row_number() OVER (PARTITION BY ville ORDER BY jours DESC, debut) = 1"""

HISTORY_GAPS_SQL = _H + """
SELECT ville, date + 1 AS first_missing, next_date - 1 AS last_missing,
       CAST(next_date - date - 1 AS BIGINT) AS days
FROM (SELECT ville, date, lead(date) OVER (PARTITION BY ville ORDER BY date) AS next_date
      FROM history WHERE ville IS NOT NULL AND date IS NOT NULL)
WHERE next_date - date > 1"""

CITY_MONTHLY_NORMALS_SQL = _H + """
SELECT ville, CAST(month(date) AS INTEGER) AS mois, avg((temp_max + temp_min) / 2) AS normale,
       stddev_samp((temp_max + temp_min) / 2) AS ecart_type, count(*) AS jours
FROM history
WHERE temp_max IS NOT NULL AND temp_min IS NOT NULL AND ville IS NOT NULL AND date IS NOT NULL
GROUP BY ville, month(date)"""

HEAT_WAVES_SQL = _H + """,
known AS (
    SELECT ville, date, temp_max, month(date) AS mois FROM history
    WHERE ville IS NOT NULL AND date IS NOT NULL AND temp_max IS NOT NULL),
limits AS (
    SELECT a.ville, a.mois, min(a.temp_max) AS seuil
    FROM (SELECT *, count(*) OVER (PARTITION BY ville, mois ORDER BY temp_max) AS upto,
                 count(*) OVER (PARTITION BY ville, mois) AS n FROM known) a
    WHERE 10 * a.upto >= 9 * a.n GROUP BY a.ville, a.mois),
hot AS (
    SELECT ville, date, temp_max, seuil,
           date - CAST(row_number() OVER (PARTITION BY ville ORDER BY date) AS INTEGER) AS run
    FROM known JOIN limits USING (ville, mois) WHERE temp_max > seuil)
SELECT ville, min(date) AS debut, max(date) AS fin, count(*) AS jours,
       max(temp_max) AS temp_max_pic, sum(temp_max - seuil) AS exces
FROM hot GROUP BY ville, run HAVING count(*) >= 3"""

REVISION_BY_AGE_SQL = _H + """,
single AS (SELECT DISTINCT * FROM lines),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ville, date
                                 ORDER BY batch_id DESC, file_name DESC, line_no DESC) AS place
    FROM single),
compared AS (
    SELECT a.*, z.temp_max AS z_max, z.precipitation AS z_prec,
           (a.temp_max, a.temp_min, a.precipitation, a.pluie, a.neige) IS DISTINCT FROM
           (z.temp_max, z.temp_min, z.precipitation, z.pluie, z.neige) AS revised
    FROM ranked a JOIN ranked z ON a.ville IS NOT DISTINCT FROM z.ville
        AND a.date IS NOT DISTINCT FROM z.date AND z.place = 1
    WHERE a.place > 1)
SELECT CAST(date_diff('day', date, CAST(date_import AS DATE)) AS INTEGER) AS age_jours,
       count(*) AS lignes, count(*) FILTER (revised) AS revisees,
       avg(abs(temp_max - z_max)) AS ecart_temp_max,
       avg(abs(precipitation - z_prec)) AS ecart_precipitation
FROM compared GROUP BY 1"""

CITY_CLIMATE_TYPE_SQL = _H + """,
months AS (
    SELECT ville, month(date) AS mois, avg((temp_max + temp_min) / 2) AS t,
           avg(precipitation) * CASE WHEN month(date) = 2 THEN 28
                                     WHEN month(date) IN (4, 6, 9, 11) THEN 30 ELSE 31 END AS p
    FROM history WHERE date IS NOT NULL GROUP BY ville, month(date)),
years AS (
    SELECT ville, avg(t) AS t_an, min(t) AS t_froid, max(t) AS t_chaud, sum(p) AS p_an,
           avg(t) FILTER (mois BETWEEN 4 AND 9) >= avg(t) FILTER (mois NOT BETWEEN 4 AND 9) AS north,
           sum(p) FILTER (mois BETWEEN 4 AND 9) / nullif(sum(p), 0) AS warm_share
    FROM months GROUP BY ville HAVING count(t) = 12 AND count(p) = 12),
limits AS (
    SELECT *, 2 * t_an + CASE WHEN p_an = 0 THEN 28
                              WHEN (CASE WHEN north THEN warm_share ELSE 1 - warm_share END) >= 0.7 THEN 28
                              WHEN (CASE WHEN north THEN 1 - warm_share ELSE warm_share END) >= 0.7 THEN 0
                              ELSE 14 END AS dry FROM years),
typed AS (
    SELECT *, CASE WHEN p_an < 10 * dry THEN 2 WHEN t_froid >= 18 THEN 1 WHEN t_chaud <= 10 THEN 5
                   WHEN t_froid > 0 THEN 3 ELSE 4 END AS climat_id FROM limits)
SELECT ville, climat_id, ['Tropical', 'Sec', 'Tempéré', 'Continental', 'Polaire'][climat_id] AS type,
       t_an, t_froid, t_chaud, p_an
FROM (SELECT DISTINCT ville FROM history WHERE ville IS NOT NULL) LEFT JOIN typed USING (ville)"""

SOURCE_BIAS_SQL = _STAR + """,
pairs AS (
    SELECT u.ville, u.temperature - h.temperature AS d,
           u.precipitation - h.precipitation_historical AS p
    FROM unified u JOIN hist_daily h ON u.ville = h.ville AND u.date = h.date
    WHERE u.source_type = 'current')
SELECT ville, count(*) AS jours, avg(d) AS biais_temperature, sqrt(avg(d * d)) AS rmse_temperature,
       avg(p) AS biais_precipitation
FROM pairs GROUP BY ville"""

DASHBOARD_CUBE_SQL = _with(*_FD) + """
SELECT ville, annee, mois, climat_id, count(*) AS jours, avg(temperature) AS temperature_moyenne,
       stddev_samp(temperature) AS temperature_ecart_type, avg(temp_max) AS temp_max_moyenne,
       avg(temp_min) AS temp_min_moyenne, avg(amplitude) AS amplitude_moyenne,
       avg(precipitation) AS precipitation_moyenne, count(*) FILTER (precipitation > 0) AS jours_pluie
FROM fd GROUP BY CUBE (ville, annee, mois, climat_id)"""

UNIQUE_PROFILES_SQL = _with(*_FD, _PROFILE, _ZSCORE) + """,
z AS (SELECT ville, z_temperature AS t, z_amplitude AS a, z_precipitation AS p FROM zscores
      WHERE ville IS NOT NULL AND z_temperature + z_amplitude + z_precipitation IS NOT NULL),
near AS (
    SELECT x.ville, y.ville AS voisin,
           sqrt((x.t - y.t) ** 2 + (x.a - y.a) ** 2 + (x.p - y.p) ** 2) AS distance
    FROM z x JOIN z y ON x.ville <> y.ville
    QUALIFY row_number() OVER (PARTITION BY x.ville ORDER BY distance, y.ville) = 1)
SELECT ville, voisin, distance,
       CASE greatest(abs(t), abs(a), abs(p)) WHEN abs(t) THEN 'temperature'
            WHEN abs(a) THEN 'amplitude' ELSE 'precipitation' END AS caracteristique,
       CASE greatest(abs(t), abs(a), abs(p)) WHEN abs(t) THEN t WHEN abs(a) THEN a ELSE p END AS z,
       CAST(row_number() OVER (ORDER BY distance DESC NULLS LAST, ville) AS INTEGER) AS rang
FROM z LEFT JOIN near USING (ville)"""
