from builders import archive_rows, snapshot_line, snapshot_rows

from meteoscope.operators import current, history, indicators
from meteoscope.sources import snapshot_files


def _current(spark, lines):
    return current.merge_snapshots(snapshot_files.typed_lines(snapshot_rows(spark, lines)))


def test_short_history_gets_best_stability_and_missing_city_gets_nulls(spark):
    hist = history.history_view(history.upsert_history(history.delivered_lines(archive_rows(spark, [
        ("h.csv", 1, 1, "Paris", "2024-01-01", 20.0, 10.0, 1.0, 1.0, None),
        ("h.csv", 2, 1, "Lyon", "2024-01-01", 20.0, 10.0, 1.0, 1.0, 1.0),
        ("h.csv", 3, 1, "Lyon", "2024-01-02", 22.0, 13.0, 3.0, 2.0, 0.0),
    ]))))
    cur = _current(spark, [
        snapshot_line("current/r/2025-07-18_Paris.csv", 1, "Paris", 1752823262, "22.1"),
        snapshot_line("current/r/2025-07-18_Lyon.csv", 1, "Lyon", 1752823262, "23.0"),
        snapshot_line("current/r/2025-07-18_Nice.csv", 1, "Nice", 1752823262, "25.0"),
    ])
    rows = {r.ville: r for r in indicators.climate_analysis(cur, hist).collect()}
    paris, lyon, nice = rows["Paris"], rows["Lyon"], rows["Nice"]
    assert paris.temp_max_std is None and paris.variabilite_climatique == 0.0
    assert paris.stabilite_climatique == 1.0
    assert paris.neige_totale == 0.0 and paris.neige_moyenne is None
    assert 0 < lyon.stabilite_climatique < 1
    assert nice.neige_totale is None and nice.stabilite_climatique is None


def test_last_line_of_latest_file_wins_and_malformed_files_are_skipped(spark):
    lines = [
        snapshot_line("current/r1/2025-07-18_Paris.csv", 1, "Paris", 1, "10.0"),
        snapshot_line("current/r2/2025-07-18_Paris.csv", 1, "Paris", 2, "11.0"),
        snapshot_line("current/r2/2025-07-18_Paris.csv", 2, "Paris", 3, "12.0"),
        snapshot_line("current/r3/2025-07-18_Paris.csv", 1, "Paris", 4, "13.0", n_fields=14),
        snapshot_line("current/r3/notes.csv", 1, "Paris", 5, "14.0"),
        snapshot_line("current/r3/v1.0_paris.csv", 1, "Paris", 6, "15.0"),
        snapshot_line("current/r3/2025-07-19_Paris.csv.bak", 1, "Paris", 7, "16.0"),
    ]
    merged = _current(spark, lines).collect()
    assert [(r.temperature, str(r.date_donnees)) for r in merged] == [(12.0, "2025-07-18")]
    report = {r.file_path.split("/", 1)[1]: r.status
              for r in snapshot_files.file_report(snapshot_rows(spark, lines)).collect()}
    assert report == {"r1/2025-07-18_Paris.csv": "read", "r2/2025-07-18_Paris.csv": "read",
                      "r3/2025-07-18_Paris.csv": "malformed", "r3/notes.csv": "ignored_name",
                      "r3/v1.0_paris.csv": "ignored_name",
                      "r3/2025-07-19_Paris.csv.bak": "ignored_name"}


def test_no_readable_file_gives_empty_typed_table(spark):
    lines = [snapshot_line("current/r/notes.csv", 1, "Paris", 1, "10.0")]
    out = _current(spark, lines)
    assert out.count() == 0 and len(out.columns) == 16
