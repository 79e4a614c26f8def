"""Landed snapshot CSV files, one row per data line with every field as text.

A file is read only when its name ends with '.csv' and the part before its first
'.' contains '_' (so 'notes.csv', 'v1.0_x.csv' and '*.csv.bak' are ignored), and
only when every one of its lines has the 15 expected fields.  The run date comes
from the name, before its first '_'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoscope.functions import date_from_text, parse_double, parse_integer, parse_timestamp
from meteoscope.operators.shape import align_to
from meteoscope.schemas import SNAPSHOT_FIELDS, SNAPSHOT_ROWS

EXPECTED_FIELDS = 15


def file_name_of(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def has_snapshot_name(name: Column) -> Column:
    return name.endswith(".csv") & F.substring_index(name, ".", 1).contains("_")


def run_date_of(name: Column) -> Column:
    """Date before the first '_' of a snapshot file name, NULL if not a valid yyyy-MM-dd."""
    return date_from_text(F.substring_index(name, "_", 1))


def malformed_files(lines: DataFrame) -> DataFrame:
    """Distinct paths of files with at least one line not of 15 fields."""
    return lines.filter(F.col("n_fields") != EXPECTED_FIELDS).select("file_path").distinct()


def file_report(lines: DataFrame) -> DataFrame:
    """Per landed file: its name, status ('read', 'ignored_name', 'malformed'), lines and run date."""
    per_file = (lines.groupBy("file_path")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.max((F.col("n_fields") != EXPECTED_FIELDS).cast("int")).alias("_bad")))
    name = file_name_of("file_path")
    status = (F.when(~has_snapshot_name(name), "ignored_name")
              .when(F.col("_bad") == 1, "malformed").otherwise("read"))
    return (per_file.select("file_path", name.alias("file_name"), status.alias("status"), "lines")
            .withColumn("date_donnees", F.when(F.col("status") == "read",
                                               run_date_of(F.col("file_name")))))


def readable_lines(lines: DataFrame) -> DataFrame:
    """Lines of the files that are read, with the file's run date as ``date_donnees``."""
    lines = align_to(lines, SNAPSHOT_ROWS)
    named = lines.filter(has_snapshot_name(file_name_of("file_path")))
    good = named.join(malformed_files(named), "file_path", "left_anti")
    return good.withColumn("date_donnees", run_date_of(file_name_of("file_path")))


def _typed(field: str, kind: str) -> Column:
    c = F.col(field)
    if kind == "string":
        return c
    if kind == "double":
        return parse_double(c)
    if kind in ("int", "bigint"):
        return parse_integer(c, kind)
    if kind == "timestamp_ntz":
        return parse_timestamp(c)
    raise ValueError(kind)


def typed_fields() -> list[Column]:
    """The snapshot fields, each typed from its text."""
    return [_typed(name, kind).alias(name) for name, kind in SNAPSHOT_FIELDS]


def marked_lines(lines: DataFrame) -> DataFrame:
    """Typed lines of every file with a snapshot name, malformed files too.

    ``malformed`` marks the lines without 15 fields, so that a file can still be judged when the
    rest of its lines arrives later (:func:`lines_of_whole_files`).
    """
    name = file_name_of("file_path")
    return align_to(lines, SNAPSHOT_ROWS).filter(has_snapshot_name(name)).select(
        "file_path", "line_no", *typed_fields(), run_date_of(name).alias("date_donnees"),
        F.coalesce(F.col("n_fields") != EXPECTED_FIELDS, F.lit(False)).alias("malformed"))


def lines_of_whole_files(marked: DataFrame) -> DataFrame:
    """The :func:`marked_lines` of files without any malformed line."""
    bad = marked.filter("malformed").select("file_path").distinct()
    return marked.join(bad, "file_path", "left_anti").drop("malformed")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line of the readable files, fields typed, repeated lines kept."""
    return readable_lines(lines).select(
        "file_path", "line_no",
        *typed_fields(),
        "date_donnees")
