"""Property checks of the history upsert against a brute-force reference."""

import datetime as dt

from builders import archive_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meteoscope.operators import history

VILLES = ["Paris", "São Paulo", None]
DAYS = ["2024-01-01", "2024-01-02", "2024-01-02 00:00:00"]

line = st.tuples(
    st.sampled_from(["a.csv", "b.csv", "c.csv"]), st.integers(1, 3), st.integers(1, 4),
    st.sampled_from(VILLES), st.sampled_from(DAYS),
    st.one_of(st.none(), st.integers(-5, 5).map(float)))


def _brute_force(rows):
    best = {}
    for r in rows:
        key = (r[3], dt.date.fromisoformat(r[4][:10]))
        rank = (r[2], r[0], r[1])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r[5])
    return sorted((k[0] or "", k[1], value) for k, (_, value) in best.items())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, max_size=12), st.integers(0, 12))
def test_upsert_equals_brute_force_in_any_grouping(spark, raw, cut):
    # A line is identified by (file, line number); give every copy the same content.
    content = {}
    rows = []
    for f, n, b, v, d, t in raw:
        f2, n2 = f"{b}-{f}", n
        content.setdefault((f2, n2), (v, d, t))
        v, d, t = content[(f2, n2)]
        rows.append((f2, n2, b, v, d, t, 0.0, 0.0, 0.0, 0.0))
    expected = _brute_force([(r[0], r[1], r[2], r[3], r[4], r[5]) for r in rows])
    whole = history.upsert_history(history.delivered_lines(archive_rows(spark, rows)))
    first = history.upsert_history(history.delivered_lines(archive_rows(spark, rows[cut:])))
    grouped = history.upsert_history(history.delivered_lines(archive_rows(spark, rows[:cut])),
                                     first)
    for df in (whole, grouped):
        got = sorted((r.ville or "", r.date, r.temp_max) for r in df.collect())
        assert got == expected
