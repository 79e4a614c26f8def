"""Row identity by content, and intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoscope.scratch import stored

__all__ = ["digest", "stored"]


def digest(*columns: Column | str) -> Column:
    """A 128-bit hash of the columns as two longs, for grouping and joining by content."""
    return F.struct(F.xxhash64(*columns).alias("a"),
                    F.xxhash64(F.lit(1), *columns).alias("b"))
