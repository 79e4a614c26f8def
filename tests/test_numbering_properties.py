"""Distributed row numbering equals a brute-force sort, for any input and range size."""

from functools import partial

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meteoscope.operators import reports
from meteoscope.operators.numbering import number_rows

rows = st.lists(
    st.tuples(st.text(alphabet="abÉé z", min_size=1, max_size=4),
              st.one_of(st.none(), st.integers(-3, 3).map(float))),
    max_size=60, unique_by=lambda r: r[0])


def _expected(data, descending):
    def key(r):
        v = r[1]
        return (v is None, 0 if v is None else (-v if descending else v), r[0].encode("utf-8"))
    return {name: i + 1 for i, (name, _) in enumerate(sorted(data, key=key))}


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, descending=st.booleans(), ranges=st.integers(1, 25))
def test_rank_matches_sorting(spark, data, descending, ranges, monkeypatch):
    monkeypatch.setattr(reports, "number_rows", partial(number_rows, ranges=ranges))
    df = spark.createDataFrame(data, "ville string, x double")
    ranked = reports.rank(df, "x", descending=descending)
    got = {r.ville: r.rang for r in ranked.collect()}
    assert got == _expected(data, descending)
