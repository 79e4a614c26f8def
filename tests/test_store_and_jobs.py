import datetime as dt
import json
import os

import pytest
from builders import archive_rows
from comparison import diff_frames
from pyspark.sql import functions as F

from meteoscope.operators import history
from meteoscope.plans import current, incremental, inputs, jobs, star
from meteoscope.plans.store import PublishConflict, TableStore
from meteoscope.schemas import CURRENT_PAYLOADS
from meteoscope.sources.landing import read_landed
from meteoscope.streaming import history_stream


def test_partitioned_publish_replaces_only_touched_partitions(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    df = spark.createDataFrame([(1, 2020, "a"), (2, 2021, "b"), (3, None, "c")],
                               "k int, y int, v string")
    store.publish("g", {"t": df}, partitions={"t": ("y", None)})
    first = store.manifest("g")
    update = spark.createDataFrame([(4, 2021, "d")], "k int, y int, v string")
    store.publish("g", {"t": update}, partitions={"t": ("y", [2021])})
    second = store.manifest("g")
    assert second["previous"] == first["version"]
    assert second["tables"]["t"]["paths"]["2020"] == first["tables"]["t"]["paths"]["2020"]
    assert sorted(r.k for r in store.read("g", "t").collect()) == [1, 3, 4]
    assert store.read("g", "missing") is None and store.manifest("other") is None


def test_validation_names_missing_tables(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.publish("current", {"current_global": spark.range(3)})
    with pytest.raises(ValueError, match="historical_global"):
        jobs.validate(spark, store)
    report = {r.table_name: (r.row_count, r.ok)
              for r in jobs.validate(spark, store, raise_on_failure=False).collect()}
    assert report["current_global"] == (3, True) and report["dim_ville"] == (0, False)


def test_daily_tables_rerun_is_a_no_op(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    out = jobs.Outputs(scratch_dir)
    store = jobs.publish_daily_tables(spark, root, out)
    first = store.read("history", "historical_global")
    expected = sorted(tuple(r) for r in first.collect())
    store = jobs.publish_daily_tables(spark, root, out)
    assert sorted(tuple(r) for r in store.read("history", "historical_global").collect()) == expected
    assert diff_frames(store.read("star", "fact_weather"),
                       star.star_schema(spark, root)["fact_weather"]) is None
    exported = spark.read.option("header", "true").csv(out.history_by_city)
    assert exported.count() == len(expected)
    assert "slug=vavaren" in set(os.listdir(out.history_by_city))
    for folder in os.listdir(out.history_by_city):
        if not folder.startswith("slug="):
            continue
        path = os.path.join(out.history_by_city, folder)
        dates = []
        for name in sorted(f for f in os.listdir(path) if f.endswith(".csv")):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                dates += [line.split(",")[1] for line in fh.read().splitlines()[1:]]
        assert dates == sorted(dates), folder


def test_incremental_star_refresh_equals_full_rebuild(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    lines = history.delivered_lines(read_landed(spark, root, "archive_rows"))
    bound = lines.agg(F.expr("percentile_disc(0.8) WITHIN GROUP (ORDER BY batch_id)")).first()[0]
    store = jobs.publish_daily_tables(spark, root, jobs.Outputs(scratch_dir),
                                      archive_lines=lines.filter(F.col("batch_id") <= bound))
    incremental.refresh_star(spark, store, lines.filter(F.col("batch_id") > bound),
                             inputs.cities(spark, root))
    full = star.star_schema(spark, root)
    for name in ("fact_weather", "dim_ville", "dim_temps"):
        assert diff_frames(store.read("star", name), full[name]) is None, name
    assert diff_frames(history_stream.stored_history(store),
                       inputs.history_table(spark, root)) is None


def test_daily_refresh_writes_every_output(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    report = jobs.daily_refresh(spark, root, scratch_dir)
    assert all(r.ok for r in report.collect())
    out = jobs.Outputs(scratch_dir)
    snaps = spark.read.parquet(out.current_snapshots)
    assert snaps.count() == current.ingest_current_payloads(spark, root).count()
    rejects = spark.read.parquet(out.quarantine("current"))
    assert rejects.count() == current.current_payload_rejects(spark, root).count()
    days = spark.read.parquet(out.archive_days)
    assert days.count() == current.ingest_archive_payloads(spark, root).count()
    assert spark.read.parquet(out.snapshot_files).count() > 0


def test_a_run_day_is_one_folder_however_many_cities_it_has(spark, scratch_dir):
    root, out = f"{scratch_dir}/landing", jobs.Outputs(scratch_dir)
    # Made-up API response for the test.
    body = json.dumps({"dt": 1752823262, "main": {"temp": 22, "temp_min": 20, "temp_max": 24,
                       "humidity": 50, "pressure": 1012}, "wind": {"speed": 3.1, "deg": 200},
                       "clouds": {"all": 10}, "weather": [{"description": "brume"}],
                       "sys": {"country": "FR"}, "timezone": 0})
    rows = [(10 * d + c, f"City {c}", dt.datetime(2025, 7, d, 6), 200, body)
            for d in (1, 2) for c in range(5)]
    spark.createDataFrame(rows, CURRENT_PAYLOADS).write.parquet(f"{root}/current_payloads.parquet")
    assert jobs.ingest_current(spark, root, out) == 10
    files = [name for _, _, names in os.walk(out.current_snapshots) for name in names
             if name.endswith(".parquet")]
    assert len(files) == 2
    got = spark.read.parquet(out.current_snapshots).select("ville", "date_donnees").distinct()
    assert got.count() == 10


def test_a_run_rewrites_only_the_days_it_received(spark, data_dir, scratch_dir):
    root, out = f"{scratch_dir}/landing", jobs.Outputs(scratch_dir)
    (read_landed(spark, f"{data_dir}/odd", "current_payloads")
     .filter("fetched_at between '2026-03-01' and '2026-03-04'").coalesce(1)
     .write.parquet(f"{root}/current_payloads.parquet"))

    def files():
        return {os.path.join(folder, name) for folder, _, names in os.walk(out.current_snapshots)
                for name in names if name.endswith(".parquet")}

    jobs.ingest_current(spark, root, out)
    before, rows = files(), spark.read.parquet(out.current_snapshots).count()
    last = spark.read.parquet(out.current_snapshots).agg(F.max("date_donnees")).first()[0]
    jobs.ingest_current(spark, root, out, since=last)
    gone = before - files()
    assert gone and all(f"date_donnees={last}" in path for path in gone)
    assert spark.read.parquet(out.current_snapshots).count() == rows


def test_an_empty_archive_fails_the_run_and_names_its_tables(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    none = history.delivered_lines(read_landed(spark, root, "archive_rows")).limit(0)
    store = jobs.publish_daily_tables(spark, root, jobs.Outputs(scratch_dir), archive_lines=none)
    with pytest.raises(ValueError, match="empty: historical_global$"):
        jobs.validate(spark, store)


def test_overlapping_publishes_lose_nothing(spark, scratch_dir, monkeypatch):
    slow, fast = TableStore(spark, scratch_dir), TableStore(spark, scratch_dir)
    slow.publish("g", {"a": spark.range(1), "b": spark.range(1)})
    write, waiting = slow._write_new, [{"b": spark.range(2)}, {"a": spark.range(3)}]

    def overtaken(target, text):
        if waiting:
            fast.publish("g", waiting.pop(0))
        return write(target, text)

    monkeypatch.setattr(slow, "_write_new", overtaken)
    with pytest.raises(PublishConflict):
        slow.publish("g", {"a": spark.range(4)})
    assert slow.row_count("g", "a") == 3 and slow.row_count("g", "b") == 2
    waiting.append({"b": spark.range(5)})
    slow.publish("g", {"a": spark.range(6)})
    assert slow.row_count("g", "a") == 6 and slow.row_count("g", "b") == 5


def test_a_delivery_landing_between_read_and_publish_is_not_lost(spark, scratch_dir, monkeypatch):
    def lines(ville):
        return history.delivered_lines(archive_rows(
            spark, [(f"{ville}.csv", 1, 1, ville, "2024-05-01", 20.0, 10.0, 0.0, 0.0, None)]))

    slow, fast = TableStore(spark, scratch_dir), TableStore(spark, scratch_dir)
    history_stream.apply_lines(slow, lines("Paris"))
    publish = slow.publish

    def overtaken(*args, **kwargs):
        history_stream.apply_lines(fast, lines("Tokyo"))
        return publish(*args, **kwargs)

    monkeypatch.setattr(slow, "publish", overtaken)
    with pytest.raises(PublishConflict):
        history_stream.apply_lines(slow, lines("Moscow"))
    monkeypatch.undo()
    history_stream.apply_lines(slow, lines("Moscow"))
    assert {r.ville for r in history_stream.stored_history(slow).collect()} == {
        "Paris", "Tokyo", "Moscow"}
