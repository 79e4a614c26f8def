"""Consecutive 1-based numbering of rows in a total order, without a single task.

A window with an ORDER BY and no PARTITION BY moves every row into one task.  Here the
rows are sorted over ranges of the order key and stored with their place in their range;
a row's number is that place after the rows of all earlier ranges.  Only one count for
each range is gathered, and every number of rows takes the same path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoscope.scratch import stored

_PLACE_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], name: str, *,
                ranges: int | None = None) -> DataFrame:
    """Add ``name`` (int): the 1-based position of each row in ``order``.

    ``order`` must be a total order (ties broken by a unique column), and each
    item is an ascending key; express descending or NULLS LAST orders through the
    key values (for example ``(x IS NULL, -x)``).  Spark chooses the number of
    ``ranges`` from the size of the data unless one is given.
    """
    key = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(order)])
    by = ["_key"] if ranges is None else [ranges, "_key"]
    placed = stored(df.withColumn("_key", key).repartitionByRange(*by)
                    .sortWithinPartitions("_key").drop("_key")
                    .withColumn("_id", F.monotonically_increasing_id()))
    # The id holds the range's number above bit 33 and the place in the range below.
    placed = (placed.withColumn("_range", F.shiftright("_id", _PLACE_BITS))
              .withColumn("_place", F.col("_id").bitwiseAND((1 << _PLACE_BITS) - 1)))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_place") + 1).cast("int"))
            .drop("_range", "_place", "_id", "_offset"))


def rank_column(value: Column, tie: Column, *, descending: bool) -> list[Column]:
    """Order keys for a ranking: by ``value`` (NULLs last), then ``tie`` ascending.

    Adding 0.0 folds -0.0 into 0.0 so the two count as a tie.
    """
    v = value + F.lit(0.0)
    return [v.isNull(), -v if descending else v, tie]
