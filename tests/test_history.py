import datetime as dt

from builders import archive_rows

from meteoscope.operators import history

D = "2024-05-01"


def _stored(spark, rows):
    return history.upsert_history(history.delivered_lines(archive_rows(spark, rows)))


def _rows(df):
    return sorted(tuple(r) for r in df.select(*history.HISTORY_COLUMNS).collect())


def test_new_delivery_wins_whole_including_nulls(spark):
    stored = _stored(spark, [("a.csv", 1, 1, "Paris", D, 20.0, 10.0, 1.0, 1.0, 0.0)])
    new = history.delivered_lines(archive_rows(
        spark, [("b.csv", 1, 2, "Paris", D + " 00:00:00", None, None, None, None, None)]))
    row = history.upsert_history(new, stored).first()
    assert (row.temp_max, row.temp_min, row.precipitation, row.batch_id) == (None, None, None, 2)


def test_empty_delivery_and_replays_change_nothing(spark):
    rows = [("a.csv", 1, 1, "Paris", D, 20.0, 10.0, 1.0, 1.0, 0.0),
            ("a.csv", 2, 1, "Lyon", D, 21.0, 11.0, 0.0, 0.0, None)]
    stored = _stored(spark, rows)
    empty = history.delivered_lines(archive_rows(spark, []))
    assert _rows(history.upsert_history(empty, stored)) == _rows(stored)
    replay = history.delivered_lines(archive_rows(spark, rows + rows))
    assert _rows(history.upsert_history(replay, stored)) == _rows(stored)


def test_grouping_of_deliveries_does_not_matter(spark):
    rows = [("f%d.csv" % b, 1, b, "Paris", D, float(b), 0.0, 0.0, 0.0, 0.0) for b in range(1, 7)]
    rows += [("f%d.csv" % b, 2, b, "São Paulo", "2024-05-0%d" % b, 1.0, 0.0, None, None, None)
             for b in range(1, 7)]
    all_at_once = _stored(spark, rows)
    late_first = _stored(spark, rows[3:6] + rows[9:])
    in_two = history.upsert_history(
        history.delivered_lines(archive_rows(spark, rows[:3] + rows[6:9])), late_first)
    assert _rows(in_two) == _rows(all_at_once)
    assert [r.temp_max for r in all_at_once.filter("ville = 'Paris'").collect()] == [6.0]


def test_ties_on_batch_break_by_file_then_line(spark):
    rows = [("a.csv", 9, 3, "Paris", D, 1.0, 0.0, 0.0, 0.0, 0.0),
            ("b.csv", 1, 3, "Paris", D, 2.0, 0.0, 0.0, 0.0, 0.0),
            ("b.csv", 2, 3, "Paris", D, 3.0, 0.0, 0.0, 0.0, 0.0)]
    assert _stored(spark, rows).first().temp_max == 3.0


def test_corrections_flag_changed_lines_only(spark):
    rows = [("a.csv", 1, 1, "Paris", D, 20.0, 10.0, None, 1.0, 0.0),
            ("b.csv", 1, 2, "Paris", D, 20.0, 10.0, None, 1.0, 0.0),
            ("c.csv", 1, 3, "Paris", D, 21.0, 10.0, 2.0, 1.0, 0.0),
            ("c.csv", 1, 3, "Paris", D, 21.0, 10.0, 2.0, 1.0, 0.0)]
    out = history.corrections(history.delivered_lines(archive_rows(spark, rows))).collect()
    assert [(r.file_name, r.prev_batch_id, r.changed) for r in out] == [("c.csv", 2, 2)]


def test_trailing_window_keeps_both_ends(spark):
    rows = [("a.csv", i, 1, "Paris", d, 1.0, 0.0, 0.0, 0.0, 0.0)
            for i, d in enumerate(["2023-12-31", "2024-01-01", "2026-12-31", "2027-01-01"])]
    h = history.history_view(_stored(spark, rows))
    kept = sorted(r.date for r in history.trailing_window(h, "2026-12-31", 1095).collect())
    assert kept == [dt.date(2024, 1, 1), dt.date(2026, 12, 31)]


def test_delivery_without_an_optional_measure_aligns_by_name(spark):
    full = archive_rows(spark, [("a.csv", 1, 1, "Paris", D, 20.0, 10.0, 1.0, 1.0, 5.0)])
    reordered = ["ville"] + [c for c in full.columns if c not in ("ville", "neige")]
    no_snow = full.drop("neige").select(*reordered)
    row = history.upsert_history(history.delivered_lines(no_snow)).first()
    assert row.neige is None and row.temp_max == 20.0


def test_gaps_add_up_to_missing_days(spark, data_dir):
    from meteoscope.plans import history as plans
    root = f"{data_dir}/odd"
    missing = {r.ville: r.missing_days for r in plans.history_coverage(spark, root).collect()
               if r.ville is not None}
    totals = {}
    for r in plans.history_gaps(spark, root).collect():
        totals[r.ville] = totals.get(r.ville, 0) + r.days
    assert {v: totals.get(v, 0) for v in missing} == missing
