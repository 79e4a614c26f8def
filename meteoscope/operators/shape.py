"""Bring a DataFrame to a declared shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, in its order: present columns (matched by name) cast to
    the declared type, absent ones as typed NULLs; other columns are dropped."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])
