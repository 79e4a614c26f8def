"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from meteoscope.session import shared_dir

ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
ROWS_PER_BATCH = 1000


def stored(df: DataFrame, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back.

    It is computed once, later steps survive lost executors without repeating it, and
    Spark knows its true size when it plans joins.  The folder goes when the
    application ends.  Python workers get ``rows_per_batch`` rows at a time, because rows
    may hold whole texts.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    rows = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, str(min(int(rows), rows_per_batch)))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(ARROW_ROWS, rows)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
