import datetime as dt
import random

from builders import archive_rows, cities, snapshot_line, snapshot_rows
from pyspark.sql import functions as F

from meteoscope.operators import conform, current, history, reports, star
from meteoscope.operators.numbering import number_rows
from meteoscope.sources import snapshot_files


def _hist(spark, rows):
    return history.history_view(history.upsert_history(history.delivered_lines(
        archive_rows(spark, rows))))


def _cur(spark, lines):
    return current.merge_snapshots(snapshot_files.typed_lines(snapshot_rows(spark, lines)))


def test_current_reading_replaces_the_day_whole(spark):
    hist = _hist(spark, [("h.csv", 1, 1, "Paris", "2025-07-18", 25.0, 15.0, 12.0, 12.0, 0.0)])
    cur = _cur(spark, [snapshot_line("current/r/2025-07-18_Paris.csv", 1, "Paris", 1752823262,
                                     "22.13", precipitation="0.0")])
    row = conform.unify_sources(cur, hist).first()
    assert (row.source_type, row.precipitation, row.pluie, row.neige, row.climat_id) == (
        "current", 0.0, None, None, 2)


def test_earliest_run_date_wins_among_current_rows_of_a_day(spark):
    # Two run days observe the same UTC day; the earlier run date wins.
    cur = _cur(spark, [
        snapshot_line("current/a/2025-07-19_Paris.csv", 1, "Paris", 1752823262, "30.0"),
        snapshot_line("current/b/2025-07-18_Paris.csv", 1, "Paris", 1752823300, "5.0"),
    ])
    hist = _hist(spark, [])
    row = conform.unify_sources(cur, hist).first()
    assert row.temperature == 5.0


def test_city_ids_follow_binary_name_order_and_null_city_gets_minus_one(spark):
    names = ["Tokyo", "São Paulo", "Sydney", None]
    hist = _hist(spark, [("h.csv", i, 1, v, "2024-01-01", 10.0, 0.0, 0.0, 0.0, 0.0)
                         for i, v in enumerate(names)])
    daily = conform.unify_sources(_cur(spark, []), hist)
    geo = cities(spark, [(1, "Tokyo", "Japan", 35.6, 139.6)])
    dim = {r.ville: (r.ville_id, r.pays) for r in star.dim_ville(daily, geo).collect()}
    assert dim == {"Sydney": (1, "Inconnu"), "São Paulo": (2, "Inconnu"), "Tokyo": (3, "Japan")}
    fact = star.fact_weather(daily, star.dim_ville(daily, geo))
    assert sorted(r.ville_id for r in fact.collect()) == [-1, 1, 2, 3]


def _fd(spark, temps):
    rows = [("h.csv", i, 1, "Paris", d, t, t, 0.0, 0.0, 0.0) for i, (d, t) in enumerate(temps)]
    hist = _hist(spark, rows)
    return star.fact_city_days(conform.unify_sources(_cur(spark, []), hist),
                               cities(spark, [(1, "Paris", "France", 48.8, 2.3)]))


def test_yearly_means_weigh_partial_years_and_trend(spark):
    fd = _fd(spark, [("2023-01-01", 10.0), ("2023-01-02", 10.0), ("2023-01-03", 10.0),
                     ("2024-01-01", 20.0)])
    assert reports.mean_of_yearly_means(fd).first().temperature_annuelle_moyenne == 15.0
    assert reports.climate_profile(fd).first().temperature_moyenne == 12.5
    assert reports.warming_trend(fd).first().pente == 10.0


def test_degenerate_inputs_give_nulls(spark):
    fd = _fd(spark, [("2023-01-01", 10.0), ("2023-01-02", 12.0)])
    assert reports.warming_trend(fd).first().pente is None
    assert reports.temp_precip_correlation(fd).first().r is None
    z = reports.zscore_profile(reports.climate_profile(fd)).first()
    assert (z.z_temperature, z.z_amplitude, z.z_precipitation) == (None, None, None)


def test_rainy_days_never_rise_with_threshold(spark, data_dir):
    from meteoscope.plans import inputs
    fd = inputs.city_days(spark, f"{data_dir}/sf0.001")
    low = {r.ville: r.jours_pluie for r in reports.rainy_days(fd, 0.0).collect()}
    high = {r.ville: r.jours_pluie for r in reports.rainy_days(fd, 5.0).collect()}
    assert low.keys() == high.keys() and all(high[v] <= low[v] for v in low)


def test_ranks_put_nulls_last_and_break_ties_by_name(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", None), ("d", -0.0), ("e", 0.0)],
                               "ville string, x double")
    got = sorted((r.rang, r.ville) for r in reports.rank(df, "x", descending=True).collect())
    assert got == [(1, "a"), (2, "b"), (3, "d"), (4, "e"), (5, "c")]


def test_numbering_across_many_ranges_equals_a_sorted_count(spark):
    rng = random.Random(5)
    names = list({"".join(rng.choice("abcÉé z") for _ in range(rng.randint(1, 6)))
                  for _ in range(3000)})
    df = spark.createDataFrame([(n,) for n in names], "ville string")
    got = {r.ville: r.n for r in number_rows(df, [F.col("ville")], "n", ranges=7)
           .collect()}
    expected = {v: i + 1 for i, v in enumerate(sorted(names, key=lambda s: s.encode("utf-8")))}
    assert got == expected


def test_date_dimension_has_only_observed_dates(spark):
    hist = _hist(spark, [("h.csv", 1, 1, "Paris", "2024-12-31", 1.0, 0.0, 0.0, 0.0, 0.0),
                         ("h.csv", 2, 1, "Paris", "2025-01-02", 1.0, 0.0, 0.0, 0.0, 0.0)])
    dims = star.dim_temps(conform.unify_sources(_cur(spark, []), hist)).orderBy("date").collect()
    assert [r.date for r in dims] == [dt.date(2024, 12, 31), dt.date(2025, 1, 2)]


def test_dry_spells_break_on_gaps_and_missing_values(spark):
    days = [("2024-01-01", 0.0), ("2024-01-02", 0.0), ("2024-01-04", 0.0), ("2024-01-05", 0.0),
            ("2024-01-06", None), ("2024-01-07", 0.0), ("2024-01-08", 1.5), ("2024-01-09", 0.0)]
    rows = [("h.csv", i, 1, "Paris", d, 10.0, 5.0, p, p, 0.0) for i, (d, p) in enumerate(days)]
    fd = star.fact_city_days(conform.unify_sources(_cur(spark, []), _hist(spark, rows)),
                             cities(spark, [(1, "Paris", "France", 48.8, 2.3)]))
    row = reports.longest_dry_spell(fd).first()
    assert (row.jours_secs, row.debut, row.fin) == (2, dt.date(2024, 1, 1), dt.date(2024, 1, 2))
    rec = reports.record_days(fd).first()
    assert (rec.jour_record_chaud, rec.temp_max_record) == (dt.date(2024, 1, 1), 10.0)
    assert (rec.jour_record_froid, rec.temp_min_record) == (dt.date(2024, 1, 1), 5.0)


def test_known_city_numbering(spark):
    names = ["Tokyo", "Paris", "São Paulo", "Moscow", "New York", "Sydney", "Antananarivo"]
    hist = _hist(spark, [("h.csv", i, 1, v, "2025-07-18", 20.0, 10.0, 0.0, 0.0, 0.0)
                         for i, v in enumerate(names)])
    daily = conform.unify_sources(_cur(spark, []), hist)
    got = [r.ville for r in star.dim_ville(daily, cities(spark, [])).orderBy("ville_id").collect()]
    assert got == ["Antananarivo", "Moscow", "New York", "Paris", "Sydney", "São Paulo", "Tokyo"]


def test_year_by_city_matrix_has_a_column_for_each_chosen_city(spark):
    days = [("Aix", 2023, 10.0), ("Aix", 2023, 13.0), ("Aix", 2024, None), ("São Ém", 2024, -2.5),
            ("Left out", 2022, 30.0)]
    fd = spark.createDataFrame(days, "ville string, annee int, temperature double")
    got = reports.pivot_year_city(fd, ["São Ém", "Aix", "No data"])
    assert got.columns == ["annee", "São Ém", "Aix", "No data"]
    assert sorted(map(tuple, got.collect())) == [(2023, None, 11.5, None), (2024, -2.5, None, None)]
