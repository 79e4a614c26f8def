import datetime as dt
import os

from meteoscope.operators import current, history
from meteoscope.sources import csv_files, snapshot_files

HEADER = ("ville,pays,date_extraction,timestamp_donnees,temperature,temp_min,temp_max,humidite,"
          "pression,vent_vitesse,vent_direction,precipitation,couverture_nuageuse,conditions,"
          "timezone")


def _write(folder, rel, text):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_snapshot_folder_aligns_by_header_and_skips_bad_files(spark, scratch_dir):
    line = "New York,US,2025-07-18 06:00:00,1752823809,26.13,25.0,27.5,60,1015,3.2,,0,40,\"brume, légère\",-14400"
    _write(scratch_dir, "r1/2025-07-18_New York.csv", HEADER + "\n" + line + "\n")
    cols = HEADER.split(",")
    vals = next(iter([line.replace('"brume, légère"', "brume")])).split(",")
    order = list(reversed(range(len(cols))))
    _write(scratch_dir, "r1/2025-07-18_Paris.csv",
           ",".join(cols[i] for i in order) + "\n"
           + ",".join(("Paris" if cols[i] == "ville" else vals[i]) for i in order) + "\n")
    _write(scratch_dir, "r1/2025-07-18_Lyon.csv", HEADER + "\nLyon,FR,2025-07-18 06:00:00\n")
    _write(scratch_dir, "r1/notes.csv", HEADER + "\n" + line + "\n")
    _write(scratch_dir, "r1/v1.0_x.csv", HEADER + "\n" + line + "\n")
    lines = csv_files.read_snapshot_folder(spark, scratch_dir)
    report = {r.file_name: r.status for r in snapshot_files.file_report(lines).collect()}
    assert report == {"2025-07-18_New York.csv": "read", "2025-07-18_Paris.csv": "read",
                      "2025-07-18_Lyon.csv": "malformed", "notes.csv": "ignored_name",
                      "v1.0_x.csv": "ignored_name"}
    merged = {r.ville: r for r in current.merge_snapshots(
        snapshot_files.typed_lines(lines)).collect()}
    assert set(merged) == {"New York", "Paris"}
    ny, paris = merged["New York"], merged["Paris"]
    assert ny.conditions == "brume, légère" and ny.vent_direction is None
    assert ny.date_donnees == dt.date(2025, 7, 18) and ny.timezone == -14400
    assert paris.temperature == 26.13 and paris.pays == "US"


def test_empty_folder_gives_typed_empty_table(spark, scratch_dir):
    lines = csv_files.read_snapshot_folder(spark, scratch_dir)
    out = current.merge_snapshots(snapshot_files.typed_lines(lines))
    assert out.count() == 0 and len(out.columns) == 16


def test_archive_folder_skips_unreadable_files_and_round_trips(spark, scratch_dir):
    head = "ville,date,temp_max,temp_min,precipitation,pluie,neige\n"
    _write(scratch_dir, "d1/paris_historical.csv",
           head + "Paris,2024-01-01,10.5,2.0,1.2,1.2,\nParis,2024-01-02,11.0,3.5,0,0,0\n")
    _write(scratch_dir, "d1/lyon_historical.csv", head + "Lyon,2024-01-01,abc,2.0,0,0,0\n")
    _write(scratch_dir, "d1/nice_historical.csv",
           "date,ville,temp_min,temp_max,precipitation,pluie,neige\n"
           "2024-01-01,Nice,5.0,12.0,0,0,0\n")
    lines, bad = csv_files.read_archive_folder(spark, scratch_dir, 7,
                                               dt.datetime(2024, 1, 3, 6, 0, 0))
    assert [r.file_path.rsplit("/", 1)[-1] for r in bad.collect()] == ["lyon_historical.csv"]
    h = {(r.ville, r.date.day): r for r in history.history_view(
        history.upsert_history(history.delivered_lines(lines))).collect()}
    assert sorted(h) == [("Nice", 1), ("Paris", 1), ("Paris", 2)]
    assert h[("Paris", 1)].neige is None and h[("Nice", 1)].temp_max == 12.0
    out = os.path.join(scratch_dir, "export")
    csv_files.write_csv(history.history_view(history.upsert_history(
        history.delivered_lines(lines))), out)
    back = spark.read.option("header", "true").schema(
        "ville string, date date, temp_max double, temp_min double, precipitation double, "
        "pluie double, neige double, date_import timestamp_ntz").csv(out)
    assert back.count() == 3


def test_report_of_skipped_files_splits_each_file_once(spark, scratch_dir):
    _write(scratch_dir, "r1/a_historical.csv", "ville,date\nParis,2024-01-01\nParis\n")
    _write(scratch_dir, "r1/b_historical.csv", "ville,date\nParis,2024-01-01\n")
    skipped = csv_files.skipped_files(csv_files.parsed_files(spark, scratch_dir),
                                      csv_files.history_status())
    assert [tuple(r) for r in skipped.collect()] == [("r1/a_historical.csv", "malformed")]
    plan = skipped._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(value") == 1
