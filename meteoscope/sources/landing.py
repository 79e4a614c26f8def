"""Landed tables, always read with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoscope.schemas import LANDED


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(LANDED[name]).parquet(table_path(root, name))
