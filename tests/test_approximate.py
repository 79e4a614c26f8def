"""The approximate queries stay within their stated bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from meteoscope.plans import history, inputs


def test_distinct_days_within_five_percent(spark, data_dir):
    root = f"{data_dir}/odd"
    exact = {r.ville: r.n for r in inputs.archive_lines(spark, root).groupBy("ville")
             .agg(F.count_distinct("date").alias("n")).collect()}
    approx = {r.ville: r.jours_approx for r in history.approx_distinct_days(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[v] - exact[v]) <= 0.05 * exact[v] for v in exact)


def test_quantiles_are_values_within_rank_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    values = {}
    for r in inputs.history_table(spark, root).filter("temp_max IS NOT NULL").collect():
        values.setdefault(r.ville, []).append(r.temp_max)
    rows = history.approx_temperature_quantiles(spark, root).collect()
    assert {r.ville for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[r.ville])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
