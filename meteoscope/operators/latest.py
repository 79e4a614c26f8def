"""Keep one row per key, chosen by an explicit ordering.

Spark has no row order, so "the last row" is always stated as "the row with the
greatest ordering tuple".

The batch form is ``row_number() = 1`` over the key, which Spark plans as a
partial group limit before the shuffle and a final one after it: each task keeps
only its own best row per key, so a key delivered thousands of times crosses the
network once per task, and a hot city spreads over its many keys.  Rows stay
flat, so columns nobody reads downstream are pruned from the scan.

The aggregate form, ``max(struct(order..., columns...))``, is the same choice as
an aggregate; streaming queries use it, since they keep aggregates in the state
store but do not support ranking windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WINNER = "_winner"
_RANK = "_rank_in_key"


def _as_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
    *,
    greatest: bool = True,
    where: Column | None = None,
    deal_first: bool = False,
) -> DataFrame:
    """One row per distinct ``keys`` (NULL forming its own group): the row whose
    ``order`` tuple is greatest (or least with ``greatest=False``), kept whole.
    NULL ordering values rank lowest, as in a struct comparison.

    With ``where``, only rows satisfying it compete, and keys without such a row
    are dropped.  The condition ranks rows inside the window and is filtered
    only above it, so an expensive expression it depends on (a parsed JSON body,
    say) is never copied into a filter pushed below the parse.

    ``deal_first`` shuffles the rows by key before they are sorted.  It suits many small
    rows: compressed files expand to many times their size, and a task that sorts a whole
    piece of them needs memory in proportion, while a task that sorts its share of the keys
    does not.
    Returns ``keys + columns``.
    """
    ordering = [c.desc_nulls_last() if greatest else c.asc_nulls_first()
                for c in _as_columns(order)]
    if where is not None:
        ordering = [F.coalesce(where, F.lit(False)).desc()] + ordering
    if deal_first:
        df = df.repartition(*keys)
    ranked = df.withColumn(_RANK, F.row_number().over(Window.partitionBy(*keys)
                                                      .orderBy(*ordering)))
    out = ranked.filter(F.col(_RANK) == 1)
    if where is not None:
        out = out.filter(F.coalesce(where, F.lit(False)))
    return out.select(*keys, *columns)


def latest_per_key_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
    *,
    greatest: bool = True,
    where: Column | None = None,
) -> DataFrame:
    """The aggregate form of :func:`latest_per_key`, usable in streaming queries."""
    order_cols = _as_columns(order)
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in columns],
    )
    if where is not None:
        packed = F.when(where, packed)
    pick = F.max(packed) if greatest else F.min(packed)
    out = df.groupBy(*keys).agg(pick.alias(_WINNER))
    if where is not None:
        out = out.filter(F.col(_WINNER).isNotNull())
    return out.select(*keys, *[F.col(f"{_WINNER}.{c}").alias(c) for c in columns])
