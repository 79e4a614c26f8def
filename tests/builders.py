"""Small hand-built landed tables for edge-case tests."""

from __future__ import annotations

import datetime as dt

from meteoscope.schemas import ARCHIVE_ROWS, CITIES, SNAPSHOT_ROWS

T0 = dt.datetime(2025, 1, 1, 6, 0, 0)


def archive_rows(spark, rows):
    """rows: (file_name, line_no, batch_id, ville, date, temp_max, temp_min, precipitation,
    pluie, neige)."""
    full = [(*r, T0 + dt.timedelta(days=r[2])) for r in rows]
    return spark.createDataFrame(full, ARCHIVE_ROWS)


def snapshot_line(file_path, line_no, ville, ts, temperature, precipitation="0.0",
                  n_fields=15, temp_min=None, temp_max=None):
    return (file_path, line_no, n_fields, ville, "XX", "2025-07-18 06:00:00", str(ts),
            temperature, temp_min or temperature, temp_max or temperature, "50", "1010", "3.5",
            "180", precipitation, "20", "clair", "0")


def snapshot_rows(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_ROWS)


def cities(spark, rows):
    """rows: (city_id, ville, pays, latitude, longitude)."""
    return spark.createDataFrame([(*r[:3], None, *r[3:], 0) for r in rows], CITIES)
