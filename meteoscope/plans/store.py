"""Versioned Parquet tables, published together through commit files.

Plain Parquet has no atomic replace or MERGE.  Each write goes to a fresh
version folder, so no job ever writes over a path it reads.  A group of tables
becomes visible only when a small commit file naming every table's folders is
renamed into ``<group>/_commits/``; readers take the newest commit, so they see
either the old group or the new one, never a mix.  Commits are numbered, and a
number can be taken once: a job that finds its number taken builds on the newer
commit, or fails if that changed a table it writes itself.  A partitioned table lists one
folder per partition value, and an update rewrites only the partitions it
touches while the commit keeps pointing at the untouched ones.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMITS = "_commits"
NULL_PARTITION = "__null__"
_NEWEST = {"newest": True}


class PublishConflict(RuntimeError):
    """Another job changed a table while this one was writing it; run this one again."""


def new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Groups of versioned tables under ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._fs_classes = jvm.org.apache.hadoop.fs
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._io = jvm.org.apache.commons.io.IOUtils

    # -- file system helpers ------------------------------------------------
    def _fs(self, path):
        return path.getFileSystem(self._conf)

    def _write_new(self, target: str, text: str) -> bool:
        """Write a file whole, unless there is one of that name: False then."""
        dst = self._Path(target)
        fs = self._fs(dst)
        tmp = self._Path(dst.getParent(), f".{dst.getName()}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        # Unlike FileSystem.rename, this one never replaces a file.
        files = self._fs_classes.FileContext.getFileContext(fs.getUri(), self._conf)
        options = self.spark.sparkContext._gateway.new_array(
            getattr(self._fs_classes, "Options$Rename"), 0)
        try:
            files.rename(fs.makeQualified(tmp), fs.makeQualified(dst), options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
                raise
            fs.delete(tmp, False)
            return False
        return True

    def _read_text(self, target: str) -> str:
        p = self._Path(target)
        stream = self._fs(p).open(p)
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    # -- commits ------------------------------------------------------------
    def manifest(self, group: str) -> dict | None:
        """The newest committed manifest of ``group``, or None if nothing is published."""
        folder = self._Path(f"{self.root}/{group}/{_COMMITS}")
        fs = self._fs(folder)
        if not fs.exists(folder):
            return None
        names = sorted(s.getPath().getName() for s in fs.listStatus(folder)
                       if s.getPath().getName().endswith(".json")
                       and not s.getPath().getName().startswith("."))
        if not names:
            return None
        return json.loads(self._read_text(f"{self.root}/{group}/{_COMMITS}/{names[-1]}"))

    def read(self, group: str, name: str, partitions: Iterable | None = None,
             at: dict | None = _NEWEST) -> DataFrame | None:
        """The published table ``name`` of ``group``, or None when it was never published.

        ``at`` is the manifest to read from, by default the newest one.

        For a partitioned table, ``partitions`` limits the read to those partition
        values: only their folders are listed and scanned.
        """
        m = self.manifest(group) if at is _NEWEST else at
        if m is None or name not in m["tables"]:
            return None
        entry = m["tables"][name]
        schema = T.StructType.fromJson(json.loads(entry["schema"]))
        if partitions is None:
            paths = list(entry["paths"].values())
        else:
            wanted = {self._key(v) for v in partitions}
            paths = [p for k, p in entry["paths"].items() if k in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def publish(self, group: str, tables: dict[str, DataFrame],
                partitions: dict[str, tuple[str, Iterable | None]] | None = None,
                sort_by: dict[str, list[str]] | None = None,
                since: dict | None = _NEWEST) -> str:
        """Write ``tables`` into a new version of ``group`` and commit them together.

        ``partitions`` maps a table name to ``(column, touched)``: the table is
        written one folder per value of ``column``; when ``touched`` lists values,
        only those partitions are replaced (partitions of ``touched`` absent from
        the new data are dropped) and all others keep their published folders.
        Tables not named in ``tables`` stay as published.  ``sort_by`` names, per
        table, the columns its files are range-partitioned and sorted by, so files
        are balanced even when one key is hot, and readers filtering on those
        columns skip row groups.

        A job that builds ``tables`` on published ones takes the manifest once, reads ``at``
        it and passes it as ``since``.  Raises :class:`PublishConflict` if another job has
        committed one of ``tables`` after ``since`` (by default, after this call began), so that
        no update is lost; other tables it committed are kept.
        """
        partitions = partitions or {}
        sort_by = sort_by or {}
        version = new_version()
        start = self.manifest(group) if since is _NEWEST else since
        before = (start or {"tables": {}})["tables"]
        entries = {}
        for name, df in tables.items():
            base = f"{self.root}/{group}/{version}/{name}"
            if name in sort_by:
                lead = [partitions[name][0]] if name in partitions else []
                order = lead + list(sort_by[name])
                df = df.repartitionByRange(*order).sortWithinPartitions(*order)
            if name in partitions:
                column, touched = partitions[name]
                written = self._write_partitions(df, column, base)
                kept = {}
                if touched is not None and name in before:
                    gone = {self._key(v) for v in touched}
                    kept = {k: p for k, p in before[name]["paths"].items() if k not in gone}
                kept.update(written)
                schema = df.drop(column).schema
                entries[name] = {"schema": schema.json(), "paths": kept, "partition_by": column}
            else:
                df.write.mode("errorifexists").parquet(base)
                entries[name] = {"schema": df.schema.json(), "paths": {"": base}}
        while True:
            newest = self.manifest(group) or {"number": 0, "version": None, "tables": {}}
            changed = [n for n in tables if newest["tables"].get(n) != before.get(n)]
            if changed:
                raise PublishConflict(f"{group}: {', '.join(changed)} changed while being written")
            number = newest["number"] + 1
            manifest = {"number": number, "version": version, "previous": newest["version"],
                        "tables": newest["tables"] | entries}
            if self._write_new(f"{self.root}/{group}/{_COMMITS}/{number:012d}.json",
                               json.dumps(manifest)):
                return version

    @staticmethod
    def _key(value) -> str:
        return NULL_PARTITION if value is None else str(value)

    def _write_partitions(self, df: DataFrame, column: str, base: str) -> dict[str, str]:
        df.write.mode("errorifexists").partitionBy(column).parquet(base)
        # The written partition values are read back from the folder names Spark created.
        folder = self._Path(base)
        out = {}
        for status in self._fs(folder).listStatus(folder):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{column}="):
                raw = name.split("=", 1)[1]
                key = NULL_PARTITION if raw == "__HIVE_DEFAULT_PARTITION__" else raw
                out[key] = f"{base}/{name}"
        return out

    def row_count(self, group: str, name: str) -> int:
        df = self.read(group, name)
        return 0 if df is None else df.count()

