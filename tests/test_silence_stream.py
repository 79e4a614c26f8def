"""Alerts of silent cities: due in time, corrected by late readings, equal to plain Python."""

import collections
import datetime as dt

from comparison import compare_rows
from pyspark.sql import functions as F

from meteoscope.plans import current
from meteoscope.schemas import CURRENT_PAYLOADS
from meteoscope.sources.landing import read_landed
from meteoscope.streaming import silence_stream

PAUSE = dt.timedelta(hours=48)
# A made-up response with every field that a reading needs.
READING = ('{"dt": 1, "main": {"temp": 1.5, "temp_min": 1.0, "temp_max": 2.0, "humidity": 50, '
           '"pressure": 1000}, "wind": {"speed": 1.0}, "clouds": {"all": 1}, '
           '"weather": [{"description": "clair"}]}')


def plain_alerts(parsed):
    rows = {r["payload_id"]: r for r in parsed}.values()
    newest = max(r["fetched_at"] for r in rows)
    read, refused = collections.defaultdict(set), collections.defaultdict(list)
    for r in rows:
        if r["reason"] is None:
            read[r["ville"]].add(r["fetched_at"])
        else:
            refused[r["ville"]].append(r["fetched_at"])
    out = []
    for ville, times in read.items():
        times = sorted(times)
        for a, b in zip(times, [*times[1:], None]):
            if (b is None and a + PAUSE < newest) or (b is not None and b - a > PAUSE):
                out.append((ville, a, a + PAUSE, b,
                            sum(a < t and (b is None or t < b) for t in refused[ville])))
    return out


def test_alerts_equal_plain_python_in_any_order(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    rows = read_landed(spark, root, "current_payloads")
    run = (spark, f"{scratch_dir}/in", f"{scratch_dir}/store", f"{scratch_dir}/progress", 2)
    for part in (F.col("payload_id") % 3 == 0, F.col("payload_id") % 3 > 0, F.col("payload_id") % 5 == 0):
        rows.where(part).repartition(2).write.mode("append").parquet(run[1])
        got = silence_stream.stream_silent_cities(*run)
    assert compare_rows(got.collect(), plain_alerts(current._current_parsed(spark, root).collect())) is None


def test_an_alert_is_due_without_the_citys_next_reading(spark, scratch_dir):
    at = dt.datetime(2025, 3, 1, 6)
    store = silence_stream.TableStore(spark, scratch_dir)

    def land(*rows):
        bodies = [(i, v, at + dt.timedelta(hours=h), 200 if good else 500, READING if good else None)
                  for i, v, h, good in rows]
        silence_stream.apply_responses(store, spark.createDataFrame(bodies, CURRENT_PAYLOADS))
        return sorted(((r["ville"], r["reprise"], r["refus"]) for r in
                       silence_stream.alerts(store).collect()), key=str)

    assert silence_stream.alerts(store) is None
    assert land((1, "Aa", 0, True), (2, "Bb", 40, True), (3, "Cc", 1, False)) == []
    assert land((4, "Bb", 48, True), (5, "Aa", 20, False)) == []
    assert land((6, "Bb", 49, True)) == [("Aa", None, 1)]
    # A late reading shortens the silence; a later one ends it.
    assert land((7, "Aa", 10, True)) == []
    assert land((8, "Aa", 70, True), (8, "Aa", 70, True)) == [("Aa", at + dt.timedelta(hours=70), 1)]
    assert land((9, "Aa", 30, True)) == []
