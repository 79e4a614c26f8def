"""Calendar, trend, delivery and regional reports against plain Python over the landed tables."""

import collections
import datetime as dt
import json
import math
import statistics

import pytest

from builders import archive_rows, cities as city_rows
from comparison import compare_rows
from meteoscope.operators import as_known, calendar, deliveries, regional, trends
from meteoscope.operators import history as history_ops
from meteoscope.plans import current, history, inputs
from meteoscope.sources.fields import field_types
from meteoscope.sources.landing import read_landed

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def by_city(spark, root):
    """Stored history as {ville: {date: row}}."""
    out = collections.defaultdict(dict)
    for r in inputs.history_table(spark, root).collect():
        if r["ville"] is not None:
            out[r["ville"]][r["date"]] = r
    return out


def same(frame, want, rel=1e-9):
    return compare_rows(frame.collect(), want, rel)


def middle(r):
    return None if None in (r["temp_max"], r["temp_min"]) else (r["temp_max"] + r["temp_min"]) / 2


def months_of(days):
    """{(year, month): value} of the months with enough known days."""
    found = collections.defaultdict(list)
    for d, r in days.items():
        if d is not None and middle(r) is not None:
            found[d.year, d.month].append(middle(r))
    return {k: round(math.fsum(v) / len(v), 6) for k, v in found.items() if len(v) >= 20}


def test_filled_history(spark, root, by_city):
    want = []
    for ville, rows in by_city.items():
        days = {d: r for d, r in rows.items() if d is not None}
        calendar_days = [min(days) + i * DAY for i in range((max(days) - min(days)).days + 1)]
        filled = {}
        for c in ("temp_max", "temp_min"):
            known = [d for d in calendar_days if d in days and days[d][c] is not None]
            values = {d: (days[d][c], False) for d in known}
            for a, b in zip(known, known[1:]):
                if 1 < (b - a).days <= 4:
                    for i in range(1, (b - a).days):
                        step = (days[b][c] - days[a][c]) * i / (b - a).days
                        values[a + i * DAY] = days[a][c] + step, True
            filled[c] = values
        for d in calendar_days:
            high, low = (filled[c].get(d, (None, False)) for c in ("temp_max", "temp_min"))
            want.append((ville, d, high[0], low[0], days[d]["precipitation"] if d in days else None,
                         high[1], low[1]))
    assert same(history.filled_history(spark, root), want) is None
    none = history.filled_history(spark, root, max_trou=0)
    assert none.where("temp_max_estimee or temp_min_estimee").isEmpty()


def test_yearly_indices(spark, root, by_city):
    want = []
    for ville, days in by_city.items():
        rain = {d: r["precipitation"] for d, r in days.items() if r["precipitation"] is not None}
        for year in {d.year for d in days if d is not None}:
            rows = [r for d, r in days.items() if d is not None and d.year == year]
            highs = [r["temp_max"] for r in rows if r["temp_max"] is not None]
            lows = [r["temp_min"] for r in rows if r["temp_min"] is not None]
            fives = [sum(rain[d - i * DAY] for i in range(4, -1, -1)) for d in rain
                     if d.year == year and all(d - i * DAY in rain for i in range(5))]
            runs = {True: 0, False: 0}
            length, before = 0, None
            day = dt.date(year, 1, 1)
            while day.year == year:
                wet = rain[day] >= 1 if day in rain else None
                length = length + 1 if wet == before else 1
                before = wet
                if wet is not None:
                    runs[wet] = max(runs[wet], length)
                day += DAY
            want.append((ville, year, len(rows), sum(t < 0 for t in lows), sum(t < 0 for t in highs),
                         sum(t > 25 for t in highs), sum(t > 20 for t in lows),
                         sum((r["precipitation"] or 0) >= 10 for r in rows),
                         max(highs, default=None), min(lows, default=None), max(fives, default=None),
                         runs[False], runs[True]))
    assert same(history.yearly_climate_indices(spark, root), want) is None


def test_archive_request_plan(spark, root, by_city):
    end, want = dt.date(2026, 12, 31), []
    window = [end - i * DAY for i in range(1095, -1, -1)]
    for city in read_landed(spark, root, "cities").collect():
        if None in (city["latitude"], city["longitude"]):
            continue
        days = by_city.get(city["ville"], {})
        needed = [d for d in window if d not in days
                  or None in (days[d]["temp_max"], days[d]["temp_min"], days[d]["precipitation"])
                  or (days[d]["date_import"].date() - d).days < 10]
        requests = []
        for d in needed:
            if requests and (d - requests[-1][-1]).days - 1 <= 30:
                requests[-1].append(d)
            else:
                requests.append([d])
        want += [(city["city_id"], city["ville"], city["latitude"], city["longitude"], r[0], r[-1],
                  len(r)) for r in requests]
    assert same(history.archive_request_plan(spark, root), want) is None


def test_warming_significance(spark, root, by_city):
    want = []
    for ville, days in by_city.items():
        seasons = collections.defaultdict(list)
        for (year, month), v in sorted(months_of(days).items()):
            seasons[month].append((year, v))
        slopes, s, variance = [], 0, 0
        for values in seasons.values():
            pairs = [(a, b) for i, a in enumerate(values) for b in values[i + 1 :]]
            slopes += [(b[1] - a[1]) / (b[0] - a[0]) for a, b in pairs]
            s += sum((b[1] > a[1]) - (b[1] < a[1]) for a, b in pairs)
            n = len(values)
            variance += n * (n - 1) * (2 * n + 5) - sum(
                t * (t - 1) * (2 * t + 5) for t in collections.Counter(v for _, v in values).values())
        z = (s - (s > 0) + (s < 0)) / math.sqrt(variance / 18) if variance else None
        want.append((ville, len(slopes), statistics.median(slopes) if slopes else None, z,
                     None if z is None else 2 * statistics.NormalDist().cdf(-abs(z))))
    assert same(history.warming_significance(spark, root), want, 1e-7) is None


def test_climate_breaks(spark, root, by_city):
    want = []
    for ville, days in by_city.items():
        values = months_of(days)
        years = collections.Counter(m for _, m in values)
        values = {k: v for k, v in sorted(values.items()) if years[k[1]] > 1}
        mean = {m: statistics.fmean(v for k, v in values.items() if k[1] == m) for _, m in values}
        x = [v - mean[k[1]] for k, v in values.items()]
        row = (None, None, None)
        if len(x) >= 24 and max(x) - min(x) > 1e-9:
            dev, best = statistics.stdev(x), None
            for k in range(1, len(x)):
                a, b = statistics.fmean(x[:k]), statistics.fmean(x[k:])
                t = (k * a * a + (len(x) - k) * b * b) / dev ** 2
                if best is None or t > best[1] + 1e-9:
                    best = dt.date(*list(values)[k], 1), t, b - a
            row = best
        want.append((ville, len(x), *row))
    assert same(history.climate_breaks(spark, root), want, 1e-6) is None


def test_a_planted_break_is_found(spark):
    """Made-up city whose level rises by 3 degrees in May 2022."""
    rows, day, n = [], dt.date(2020, 1, 1), 0
    while day < dt.date(2024, 1, 1):
        n += 1
        t = 10.0 + day.month + (day.toordinal() % 7) / 10 + (3.0 if day >= dt.date(2022, 5, 1) else 0)
        rows.append(("a.csv", n, 1, "Aa", str(day), t + 5, t - 5, 0.0, 0.0, None))
        day += DAY
    rows.append(("b.csv", 1, 1, "Bb", "2020-01-01", 1.0, None, None, None, None))
    stored = history_ops.upsert_history(history_ops.delivered_lines(archive_rows(spark, rows)))
    found = {r["ville"]: r for r in trends.climate_breaks(stored).collect()}
    assert found["Aa"]["rupture"] == dt.date(2022, 5, 1) and found["Aa"]["saut"] > 1.4
    assert tuple(found["Bb"]) == ("Bb", 0, None, None, None)
    warming = {r["ville"]: r for r in trends.warming_significance(stored).collect()}
    assert warming["Aa"]["p"] < 0.01 and tuple(warming["Bb"]) == ("Bb", 0, None, None, None)


def test_heat_return_levels(spark, root, by_city):
    want = []
    for ville, days in by_city.items():
        known = sorted((d, r["temp_max"]) for d, r in days.items()
                       if d is not None and r["temp_max"] is not None)
        if not known:
            continue
        values = sorted(t for _, t in known)
        limit = next(v for v in values if 100 * sum(t <= v for t in values) >= 95 * len(values))
        episodes, last = [], None
        for d, t in known:
            if t > limit:
                if last is None or (d - last).days > 3:
                    episodes.append(t)
                episodes[-1], last = max(episodes[-1], t), d
        x = sorted(t - limit for t in episodes)
        levels, n = (None, None), len(x)
        if n >= 10 and x[-1] - x[0] > 1e-9:
            l1 = statistics.fmean(x)
            l2 = 2 * sum(i * v for i, v in enumerate(x)) / n / (n - 1) - l1
            k = l1 / l2 - 2
            rate = n * 365.25 / len(known)
            levels = [limit + (1 + k) * l1 / k * (1 - (1 / (rate * years)) ** k) for years in (10, 50)]
        want.append((ville, limit, n, *levels))
    assert same(history.heat_return_levels(spark, root), want, 1e-7) is None


def month_back(month, n):
    at = month.year * 12 + month.month - 1 - n
    return dt.date(at // 12, at % 12 + 1, 1)


@pytest.mark.parametrize("duree", [1, 12])
def test_delivery_profile(spark, root, duree):
    lines = collections.defaultdict(list)
    for r in read_landed(spark, root, "archive_rows").distinct().collect():
        lines[r["ville"], r["date_import"].date().replace(day=1)].append((r["date"][:10], r["temp_max"]))
    got = {(r["ville"], r["mois"]): r for r in history.rolling_delivery_profile(spark, root, duree).collect()}
    assert set(got) == set(lines)
    for (ville, month), r in got.items():
        span = [x for i in range(duree) for x in lines.get((ville, month_back(month, i)), [])]
        values = sorted(t for _, t in span if t is not None)
        days = len({d for d, _ in span})
        assert r["n"] == len(values) and abs(r["jours_approx"] - days) <= 0.05 * days
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            if not values:
                assert v is None
                continue
            ranks = [i + 1 for i, t in enumerate(values) if t == v]
            near = 0.01 * len(values) + 1
            wanted = math.ceil(q * len(values))
            assert ranks and ranks[0] - near <= wanted <= ranks[-1] + near


def test_summaries_of_new_files_merge_into_stored_ones(spark, root):
    lines = read_landed(spark, root, "archive_rows")
    early = deliveries.delivery_summaries(lines.where("batch_id % 2 = 0"))
    late = deliveries.delivery_summaries(lines.where("batch_id % 2 = 1"))
    columns = ["ville", "mois", "n", "jours_approx"]
    merged = deliveries.delivery_profile(deliveries.add_summaries(early, late)).select(columns)
    whole = deliveries.delivery_profile(deliveries.delivery_summaries(lines)).select(columns)
    assert same(merged, [tuple(r) for r in whole.collect()], 0.02) is None


def test_anomaly_as_known(spark, root):
    def accepted(frame):
        seen = {r["payload_id"]: r for r in frame.collect() if r["reason"] is None}
        return list(seen.values())

    readings = accepted(current._current_parsed(spark, root))
    archives = accepted(current._archive_parsed(spark, root))
    want = []
    for r in readings:
        known = [a for a in archives if a["ville"] == r["ville"] and a["fetched_at"] <= r["fetched_at"]]
        row = (None, None, None, None)
        if known:
            a = max(known, key=lambda a: (a["fetched_at"], a["payload_id"]))
            values = [(x + y) / 2 for d, x, y in zip(a["date"], a["temp_max"], a["temp_min"])
                      if None not in (x, y) and int(d[5:7]) == r["fetched_at"].month]
            normal = statistics.fmean(values) if values else None
            age = (r["fetched_at"].date() - a["fetched_at"].date()).days
            row = (a["payload_id"], age, normal, None if normal is None else r["temperature"] - normal)
        want.append((r["payload_id"], r["ville"], r["fetched_at"], r["temperature"], *row))
    assert any(w[4] is not None for w in want)
    got = current.anomaly_as_known(spark, root)
    assert same(got, want, 1e-6) is None


def test_later_archives_never_change_a_reading(spark, root):
    readings, archives = current._current_parsed(spark, root), current._archive_parsed(spark, root)
    cut = "fetched_at < '2026-01-01'"
    before = as_known.anomaly_as_known(readings.where(cut), archives.where(cut))
    whole = as_known.anomaly_as_known(readings, archives).where(cut)
    assert same(before, [tuple(r) for r in whole.collect()]) is None


def plain_events(waves, places, rayon):
    def near(a, b):
        (la, lo), (lb, lp) = ([math.radians(v) for v in places[w["ville"]]] for w in (a, b))
        h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h))) <= rayon

    waves, events = [w for w in waves if w["ville"] in places], []
    for w in waves:
        met = [e for e in events if any(
            w["debut"] <= x["fin"] and x["debut"] <= w["fin"] and near(w, x) for x in e)]
        events = [e for e in events if e not in met] + [[w, *[x for e in met for x in e]]]
    return [(min((x["debut"], x["ville"]) for x in e)[1], min(x["debut"] for x in e),
             max(x["fin"] for x in e), len({x["ville"] for x in e}), len(e), sum(x["jours"] for x in e),
             max(x["temp_max_pic"] for x in e)) for e in events]


@pytest.mark.parametrize("rayon", [200.0, 1000.0, 6000.0, 30000.0])
def test_regional_events(spark, rayon):
    """Made-up heat waves of cities all over the globe, poles and date line included."""
    places = {f"c{i}": ((i * 37) % 181 - 90.0, (i * 101) % 361 - 180.0) for i in range(40)}
    places |= {f"d{i}": (45.0 + i / 3, 5.0 + i % 7) for i in range(30)}
    start = dt.date(2024, 7, 1)
    waves = [(v, start + (i * 13 % 60) * DAY, start + (i * 13 % 60 + 2 + i % 4) * DAY, 3 + i % 4, 30.0 + i)
             for i, v in enumerate([*places, *places, "nowhere"])]
    names = ["ville", "debut", "fin", "jours", "temp_max_pic"]
    frame = spark.createDataFrame(waves, "ville string, debut date, fin date, jours long, temp_max_pic double")
    cities = city_rows(spark, [(i, v, None, *p) for i, (v, p) in enumerate(places.items())]
                       + [(900, "c1", None, 0.0, 0.0), (901, "nowhere", None, 1.0, None)])
    got = regional.regional_events(frame, cities, rayon)
    assert same(got, plain_events([dict(zip(names, w)) for w in waves], places, rayon)) is None
    assert regional.regional_events(frame.limit(0), cities, rayon).collect() == []


def test_regional_heat_waves_keep_every_wave(spark, root):
    places = {r["ville"] for r in regional.city_positions(read_landed(spark, root, "cities")).collect()}
    waves = sum(r["ville"] in places for r in history.heat_waves(spark, root).collect())
    assert sum(r["vagues"] for r in history.regional_heat_waves(spark, root).collect()) == waves > 0


def test_field_inventory(spark, root):
    def walk(value, path):
        if isinstance(value, dict):
            for k, v in value.items():
                yield from walk_in(v, f"{path}.{k}" if path else k)
        elif isinstance(value, list):
            for v in value:
                yield from walk_in(v, f"{path}[]")

    def walk_in(value, path):
        kind = ("null" if value is None else "boolean" if isinstance(value, bool) else
                "number" if isinstance(value, (int, float)) else "string" if isinstance(value, str)
                else "array" if isinstance(value, list) else "object")
        yield path, kind
        yield from walk(value, path)

    used, found = collections.Counter(), collections.defaultdict(list)
    for source in ("current", "archive"):
        rows = {r["payload_id"]: r for r in read_landed(spark, root, f"{source}_payloads").collect()}
        for r in rows.values():
            try:
                body = json.loads(r["body"] or "")
            except ValueError:
                continue
            if isinstance(body, dict):
                used[source, r["http_status"]] += 1
                for path, kind in set(walk(body, "")):
                    found[source, r["http_status"], path, kind].append(r["fetched_at"])
    want = [(*k, len(v), len(v) / used[k[:2]], min(v), max(v)) for k, v in found.items()]
    assert same(current.response_field_inventory(spark, root), want) is None


def test_field_types_of_odd_bodies():
    assert field_types('{"a": 1} x') == field_types("[1]") == field_types(None) == field_types("NaN") == []
    assert field_types('{"a": NaN}') == []
    assert set(field_types('{"": {"B": [true, [], null]}, "b": {}}')) == {
        (None, "object"), ("", "object"), (".B", "array"), (".B[]", "boolean"), (".B[]", "array"),
        (".B[]", "null"), ("b", "object")}


def test_calendar_reports_of_an_empty_history(spark):
    empty = history_ops.upsert_history(history_ops.delivered_lines(archive_rows(spark, [])))
    for report in (calendar.filled_history, calendar.yearly_indices, trends.warming_significance,
                   trends.climate_breaks, trends.heat_return_levels):
        assert report(empty).collect() == []
    cities = city_rows(spark, [(1, "Aa", None, 1.0, 2.0), (2, "Bb", None, None, 2.0)])
    plan = calendar.request_plan(empty, cities, "2024-01-10", days=9)
    assert [tuple(r) for r in plan.collect()] == [
        (1, "Aa", 1.0, 2.0, dt.date(2024, 1, 1), dt.date(2024, 1, 10), 10)]
