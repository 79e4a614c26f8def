import datetime as dt
import json

from meteoscope.schemas import ARCHIVE_PAYLOADS, CURRENT_PAYLOADS
from meteoscope.sources import payloads

T = dt.datetime(2025, 7, 18, 6, 0, 0)

# Made-up API responses for the test.
GOOD = {"dt": 1752823262, "timezone": 7200, "sys": {"country": "FR"},
        "main": {"temp": 22, "temp_min": 20.5, "temp_max": 24.0, "humidity": 50,
                 "pressure": 1012},
        "wind": {"speed": 3.1, "deg": 200}, "rain": {"1h": 0.4}, "clouds": {"all": 10},
        "weather": [{"description": "ciel dégagé"}, {"description": "brume"}]}


def _without(d, *path):
    d = json.loads(json.dumps(d))
    node = d
    for p in path[:-1]:
        node = node[p]
    del node[path[-1]]
    return d


def _current(spark, bodies):
    rows = [(i, "Paris", T + dt.timedelta(minutes=i), status, body)
            for i, (status, body) in enumerate(bodies)]
    return payloads.parse_current(spark.createDataFrame(rows, CURRENT_PAYLOADS))


def test_current_defaults_and_reasons(spark):
    no_rain_sys = _without(_without(GOOD, "rain"), "sys")
    null_temp = json.loads(json.dumps(GOOD))
    null_temp["main"]["temp"] = None
    empty_weather = dict(GOOD, weather=[])
    bodies = [(200, json.dumps(no_rain_sys)), (200, json.dumps(_without(GOOD, "main", "temp"))),
              (200, json.dumps(null_temp)), (200, json.dumps(empty_weather)),
              (200, json.dumps(GOOD)[:40]), (500, None), (429, json.dumps(GOOD)),
              (200, "[1, 2]")]
    parsed = _current(spark, bodies)
    reasons = {r.payload_id: r.reason for r in parsed.select("payload_id", "reason").collect()}
    assert reasons == {0: None, 1: "missing_field", 2: "missing_field", 3: "empty_weather",
                       4: "bad_json", 5: "http_status", 6: "http_status", 7: "bad_json"}
    snap = payloads.latest_current(parsed).collect()
    assert len(snap) == 1
    s = snap[0]
    assert (s.pays, s.precipitation, s.temperature, s.conditions, s.date_donnees) == (
        "Inconnu", 0.0, 22.0, "ciel dégagé", dt.date(2025, 7, 18))
    rejected = payloads.rejects(parsed).count()
    assert rejected == 7


def test_whole_numbers_with_a_point_and_text_after_the_object(spark):
    pointed = json.loads(json.dumps(GOOD))
    pointed["main"] |= {"humidity": 50.0, "pressure": 1012.0}
    whole = json.dumps(pointed)
    parsed = _current(spark, [(200, b) for b in (whole, f" {whole}\n", f"{whole} x", f"{whole} {whole}",
                                                 f"{whole},{whole}", f"{whole},")]).collect()
    assert [r.reason for r in parsed] == [None, None] + ["bad_json"] * 4
    assert (parsed[0].humidite, parsed[0].pression, parsed[0].timestamp_donnees) == (50, 1012, 1752823262)


def _archive_body(n, ragged=False, drop=None):
    daily = {"time": [f"2025-07-{d:02d}" for d in range(1, n + 1)],
             "temperature_2m_max": [20.0] * n, "temperature_2m_min": [10.0] * n,
             "precipitation_sum": [None] * n, "rain_sum": [0.0] * n,
             "snowfall_sum": [0.0] * (n - 1 if ragged else n)}
    if drop:
        del daily[drop]
    return json.dumps({"latitude": 1.0, "daily": daily})


def test_archive_rejects_ragged_and_missing_arrays_but_keeps_null_elements(spark):
    rows = [(1, "Paris", 1.0, 2.0, T, 200, _archive_body(3)),
            (2, "Paris", 1.0, 2.0, T + dt.timedelta(hours=1), 200, _archive_body(4, ragged=True)),
            (3, "Lyon", 1.0, 2.0, T, 200, _archive_body(2, drop="snowfall_sum")),
            (4, "Lyon", 1.0, 2.0, T, 400, json.dumps({"error": True, "reason": "x"})),
            (1, "Paris", 1.0, 2.0, T, 200, _archive_body(3))]
    parsed = payloads.parse_archive(spark.createDataFrame(rows, ARCHIVE_PAYLOADS))
    reasons = {r.payload_id: r.reason for r in payloads.rejects(parsed).collect()}
    assert reasons == {2: "ragged", 3: "missing_array", 4: "http_status"}
    days = payloads.latest_archive(parsed).collect()
    assert sorted((r.ville, r.date.day, r.precipitation, r.payload_id) for r in days) == [
        ("Paris", 1, None, 1), ("Paris", 2, None, 1), ("Paris", 3, None, 1)]
