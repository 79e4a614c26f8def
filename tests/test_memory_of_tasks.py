"""No task sorts or groups what a whole piece of a compressed file expands to.

Rows of the large landed tables are first shuffled by key, so between a scan and the next
exchange there is neither a sort nor an aggregate.
"""

import re

import pytest
from builders import archive_rows, cities, snapshot_line, snapshot_rows

from meteoscope.operators import history as operators
from meteoscope.operators import numbering
from meteoscope.operators import reports as report_operators
from meteoscope.plans import current, history, incremental, jobs, reports
from meteoscope.streaming import common

QUERIES = [
    history.delivery_summary,
    history.history_as_of_batch,
    history.merge_history_upsert,
    history.export_history_by_city,
    history.history_coverage,
    history.climate_breaks,
    current.current_anomaly,
    current.city_monthly_normals,
    reports.city_metric_map,
    reports.city_stability_stats,
    reports.rank_by_amplitude,
    reports.rank_by_stability,
    reports.rank_by_trend,
    reports.record_days,
]
LINES = [("a_historical.csv", n, 1 + n % 2, "Paris", f"2024-0{1 + n}-01", 9.0 + n, 1.0, 0.0, 0.0, 0.0)
         for n in range(1, 7)]


def steps_after_scan(df, scan: str) -> list[list[str]]:
    """For each line of the plan that holds ``scan``, the steps up to the next exchange."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(re.match(r"[ :+-]*", line).group()) for line in lines]
    found = []
    for i in [i for i, line in enumerate(lines) if scan in line]:
        steps, at = [], depth[i]
        for j in range(i - 1, -1, -1):
            if depth[j] < at:
                at = depth[j]
                if "Exchange" in lines[j]:
                    break
                steps.append(lines[j])
        found.append(steps)
    return found


def heavy(df, scan: str) -> list[str]:
    found = steps_after_scan(df, scan)
    assert found
    return [step for steps in found for step in steps if re.search(r"Sort|Aggregate|Window", step)]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landed"))
    archive_rows(spark, LINES).write.parquet(f"{root}/archive_rows.parquet")
    cities(spark, [(1, "Paris", "France", 48.8, 2.3)]).write.parquet(f"{root}/cities.parquet")
    snapshot_rows(spark, [snapshot_line("r/2025-07-18_Paris.csv", 1, "Paris", 1752823809, "26.1")]
                  ).write.parquet(f"{root}/snapshot_rows.parquet")
    return root


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_archive_lines_are_dealt_out_before_they_are_sorted(spark, landed, monkeypatch, query):
    for module in (numbering, report_operators, reports):  # Shows the steps of stored tables too.
        monkeypatch.setattr(module, "stored", lambda df: df, raising=False)
    # The midpoint of the deliveries is a plain aggregate of two numbers.
    args = {"batch_id": 1} if query is history.history_as_of_batch else {}
    assert not heavy(query(spark, landed, **args), "archive_rows.parquet")


def test_summaries_deal_out_lines_before_they_drop_copies(spark, landed):
    from meteoscope.operators.deliveries import delivery_summaries
    lines = spark.read.parquet(f"{landed}/archive_rows.parquet")
    assert not heavy(delivery_summaries(lines), "archive_rows.parquet")


def test_streamed_upserts_deal_out_rows_before_they_are_sorted(spark):
    class Store:
        """Keeps what it is told to publish."""

        def manifest(self, group):
            return None

        def read(self, group, name, partitions=None, at=None):
            return None

        def publish(self, group, tables, **_):
            self.heavy = heavy(tables["t"], "InMemoryTableScan")

    store = Store()
    common.upsert_keyed(store, "g", "t", operators.delivered_lines(archive_rows(spark, LINES)),
                        operators.KEY, operators.HISTORY_ORDER, operators.F.year("date"))
    assert not store.heavy


def test_snapshot_lines_are_dealt_out_before_they_are_sorted(spark, landed):
    merged = current.merge_current_snapshots(spark, landed)
    found = steps_after_scan(merged, "snapshot_rows.parquet")
    assert found
    assert not [step for steps in found for step in steps if re.search(r"Sort|Window", step)]


class Tables:
    """Reads the tables given and keeps what it is told to publish."""

    def __init__(self, **tables):
        self.tables, self.sort_by = tables, {}

    def manifest(self, group):
        return None

    def read(self, group, name, partitions=None, at=None):
        return self.tables[name]

    def publish(self, group, tables, partitions=None, sort_by=None, since=None):
        if group == jobs.STAR_GROUP:
            self.tables |= tables
            self.sort_by = sort_by or {}


def test_stored_days_are_dealt_out_before_the_fact_is_sorted(spark, landed, monkeypatch):
    for module in (numbering, jobs, incremental):
        monkeypatch.setattr(module, "stored", lambda df: df, raising=False)
    lines = operators.delivered_lines(archive_rows(spark, LINES))
    operators.upsert_history(lines).write.parquet(f"{landed}/days.parquet")
    days = spark.read.parquet(f"{landed}/days.parquet")
    readings, towns = current.merge_current_snapshots(spark, landed), cities(spark, [])
    store = Tables(historical_global=days, current_global=readings)

    jobs.publish_star(spark, store, readings, operators.history_view(days), towns)
    assert not heavy(store.tables["fact_weather"], "days.parquet")
    assert store.sort_by["fact_weather"]  # Sorted after a shuffle, not by the writer.

    incremental.refresh_star(spark, store, lines, towns)
    assert not heavy(store.tables["fact_weather"], "days.parquet")
    assert store.sort_by["fact_weather"]
