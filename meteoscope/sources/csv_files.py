"""Landed CSV files read from a folder into the landed-lines shape.

Each file is read whole (``wholetext``), split into lines, and each data line is
numbered from 1 with ``posexplode``, so line numbers are exact.  Fields are
matched to the header by name, so files whose columns come in another order
align; a field the header lacks is NULL, and ``n_fields`` counts the fields a
line really has, so short lines are detected.  Quotes follow CSV rules and an
empty field is missing.  The results have the shape of ``snapshot_rows`` and
``archive_rows``, so the same typing, validation and merge steps apply.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoscope.functions import day_of, parse_double
from meteoscope.schemas import SNAPSHOT_FIELDS
from meteoscope.sources.snapshot_files import (
    file_name_of,
    has_snapshot_name,
    run_date_of,
    typed_fields,
)

# Splits on commas outside double quotes.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
ARCHIVE_FILE_FIELDS = ["ville", "date", "temp_max", "temp_min", "precipitation", "pluie", "neige"]
ARCHIVE_MEASURES = ARCHIVE_FILE_FIELDS[2:]


def _fields(line: Column) -> Column:
    raw = F.split(line, _FIELD_SPLIT)
    unquoted = F.transform(raw, lambda x: F.regexp_replace(
        F.regexp_replace(x, r'^"|"$', ""), '""', '"'))
    return F.transform(unquoted, lambda x: F.when(x != "", x))


def _whole_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """One row per file under ``folder`` matching ``glob``, holding its whole text."""
    return (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
            .text(folder, wholetext=True))


def _decoded_path() -> Column:
    """The file's path with percent-escapes (a space is '%20') decoded; '+' stays '+'."""
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))


def read_csv_lines(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Data lines of every file under ``folder`` matching ``glob``: file_path, line_no,
    the header's field names and the line's field values."""
    files = (_whole_files(spark, folder, glob)
             .select(_decoded_path().alias("file_path"),
                     F.split(F.regexp_replace("value", "\r", ""), "\n").alias("_lines")))
    with_header = files.select(
        "file_path", _fields(F.col("_lines")[0]).alias("header"),
        F.filter(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0))),
                 lambda x: x != "").alias("_data"))
    lines = with_header.select("file_path", "header",
                               F.posexplode("_data").alias("_pos", "_line"))
    return lines.select("file_path", (F.col("_pos") + 1).cast("int").alias("line_no"), "header",
                        _fields(F.col("_line")).alias("values"))


def _by_name(name: str) -> Column:
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("values"), pos))


def relative_to(path: Column, folder: str) -> Column:
    """``path`` with the folder prefix removed (both as file URIs or plain paths)."""
    base = re.sub(r"^[a-z0-9]+:", "", folder).strip("/")
    return F.regexp_replace(path, rf"^[a-z0-9]+:/*\Q{base}\E/?", "")


def read_snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot CSV files under ``folder`` as landed snapshot lines (every field as text).

    File paths are given relative to ``folder`` so run folders and names stay as
    landed; names that are not snapshot names are kept here and classified later.
    """
    lines = read_csv_lines(spark, folder)
    return lines.select(
        relative_to(F.col("file_path"), folder).alias("file_path"), "line_no",
        F.size("values").cast("int").alias("n_fields"),
        *[_by_name(f).alias(f) for f, _ in SNAPSHOT_FIELDS])


def read_archive_folder(spark: SparkSession, folder: str, batch_id: int,
                        date_import: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """One delivery of archive files (``*_historical.csv``) as landed archive lines, and a
    report of the files skipped as unreadable.

    A file is unreadable when a line has another number of fields than its header,
    the header lacks a required column, or a measure is text that is not a number;
    it is skipped whole and the other files are kept.  ``date_import`` defaults to
    each file's modification time.
    """
    lines = read_csv_lines(spark, folder, "*_historical.csv")
    bad_line = ((F.size("values") != F.size("header"))
                | F.exists(F.array(*[F.lit(c) for c in ARCHIVE_FILE_FIELDS]),
                           lambda c: ~F.array_contains(F.col("header"), c)))
    for m in ARCHIVE_MEASURES:
        bad_line = bad_line | (_by_name(m).isNotNull() & parse_double(_by_name(m)).isNull())
    flagged = lines.withColumn("_bad", F.coalesce(bad_line, F.lit(True)))
    bad_files = flagged.filter("_bad").groupBy("file_path").agg(
        F.count(F.lit(1)).alias("bad_lines"))
    imported = (F.lit(date_import).cast("timestamp_ntz") if date_import is not None
                else F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
    good = flagged.join(bad_files.select("file_path"), "file_path", "left_anti")
    stamps = (_whole_files(spark, folder, "*_historical.csv")
              .select(_decoded_path().alias("file_path"), imported.alias("_imported")))
    out = good.join(stamps, "file_path").select(
        relative_to(F.col("file_path"), folder).alias("file_name"), "line_no",
        F.lit(int(batch_id)).cast("bigint").alias("batch_id"),
        _by_name("ville").alias("ville"), _by_name("date").alias("date"),
        *[parse_double(_by_name(m)).alias(m) for m in ARCHIVE_MEASURES],
        F.col("_imported").alias("date_import"))
    return out, bad_files


def parsed_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file under ``folder``: file_path (relative), landed_at (its modification
    time in UTC), the header's names and ``rows``, the fields of each data line.

    Empty lines do not count, so a file without any other line has a NULL header.
    """
    lines = F.filter(F.split("value", "\r?\n"), lambda line: line != "")
    landed = F.expr("timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), "
                    "timestamp_ntz'1970-01-01 00:00:00')")
    return (_whole_files(spark, folder, "*")
            .select(relative_to(_decoded_path(), folder).alias("file_path"),
                    landed.alias("landed_at"), lines.alias("_lines"))
            .select("file_path", "landed_at", _fields(F.get("_lines", F.lit(0))).alias("header"),
                    F.transform(F.slice("_lines", 2, F.size("_lines")), _fields).alias("rows")))


def _even(n_fields: Column) -> Column:
    return F.forall("rows", lambda fields: F.size(fields) == n_fields)


def snapshot_status() -> Column:
    """'read', 'ignored_name' or 'malformed' for a parsed snapshot file.

    A file is read when its header holds every snapshot field once, in any order, and each
    line has as many fields.
    """
    names = F.array(*[F.lit(name) for name, _ in SNAPSHOT_FIELDS])
    n = F.size(names)
    whole = (F.size("header") == n) & (F.size(F.array_intersect("header", names)) == n) & _even(n)
    return (F.when(~has_snapshot_name(file_name_of("file_path")), "ignored_name")
            .when(whole, "read").otherwise("malformed"))


def history_status() -> Column:
    """'read', 'ignored_name' or 'malformed' for a parsed daily-history file.

    A file is read when its header names ``ville`` and ``date``, repeats no name, and each line
    has as many fields.
    """
    n = F.size("header")
    whole = (F.array_contains("header", "ville") & F.array_contains("header", "date")
             & (F.size(F.array_distinct("header")) == n) & _even(n))
    return (F.when(~F.col("file_path").endswith("_historical.csv"), "ignored_name")
            .when(whole, "read").otherwise("malformed"))


def skipped_files(files: DataFrame, status: Column) -> DataFrame:
    """Path and status of the parsed files that a scan leaves out.

    Files of no bytes are missing here, since Spark's readers don't list them.
    """
    # Judged inside the generator, as in _read_lines.
    left_out = F.when(status != "read", F.array(status))
    return files.select("file_path", F.explode(left_out).alias("status"))


def _read_lines(files: DataFrame, status: Column) -> DataFrame:
    # Judged inside the generator: a filter would be pushed down and parse each file again.
    rows = F.when(status == "read", F.col("rows"))
    return (files.select("file_path", "landed_at", "header", F.posexplode(rows).alias("at", "values"))
            .withColumn("line_no", (F.col("at") + 1).cast("int")))


def scan_snapshots(files: DataFrame) -> DataFrame:
    """Typed lines of the readable snapshot files among ``files``, repeated lines kept."""
    lines = _read_lines(files, snapshot_status()).select(
        "file_path", "line_no", *[_by_name(name).alias(name) for name, _ in SNAPSHOT_FIELDS])
    return lines.select("file_path", "line_no", *typed_fields(),
                        run_date_of(file_name_of("file_path")).alias("date_donnees"))


def scan_history(files: DataFrame) -> DataFrame:
    """Lines of the readable daily-history files among ``files``, repeated lines kept.

    Measures that are no number, or that a file lacks, are NULL; other columns are ignored.
    """
    return _read_lines(files, history_status()).select(
        "file_path", "line_no", _by_name("ville").alias("ville"),
        day_of(_by_name("date")).alias("date"),
        *[parse_double(_by_name(m)).alias(m) for m in ARCHIVE_MEASURES],
        F.col("landed_at").alias("date_import"))


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Replace ``path`` with ``df`` as CSV files with a header (one folder per partition value)."""
    writer = (df.write.mode("overwrite").option("header", "true")
              .option("partitionOverwriteMode", "static"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
