"""Mixing of document sources to target amounts of words by entropy balancing.

Document rates (copies to take, at most ``cap``) stay as close to 1 as the targets allow, in
the sense of relative entropy.  The convex dual of that problem has one multiplier for each
constraint, and a document's rate is its weight tilted exponentially by multiplier x words.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoscope.llm.tables import stored

CAP = 3
TOLERANCE = 1e-6
MAX_ROUNDS = 30
ROWS_PER_BLOCK = 20_000


def share_by_weight(sizes: Mapping, weights: Mapping, cap: float = CAP) -> dict:
    """Targets that share out the sum of ``sizes`` by weight, none above ``cap`` x its size.

    What a source cannot take is shared again by weight among the others.
    """
    targets, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > cap * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_}
        targets |= {s: float(cap * sizes[s]) for s in full}
        left -= sum(cap * sizes[s] for s in full)
        open_ -= full
    return targets


def _logit(rate: float, cap: float) -> float:
    rate = min(max(rate, cap * 1e-12), cap * (1 - 1e-12))
    return math.log(rate / (cap - rate))


def balance_rates(sizes: DataFrame, targets: Mapping, cap: float = CAP) -> DataFrame:
    """(source, band, multiplier) that solve the dual for ``sizes`` of (source, size).

    A source's target is split over bands of sizes (powers of two) in proportion to their
    words, so that the mix keeps the source's own spread of lengths.  Every Newton round
    sums words and slopes over all documents in Spark and brings one row for each source
    and band to the driver: the caller names the sources, and there are under 64 bands.
    """
    spark = sizes.sparkSession
    band = F.floor(F.log2("size")).cast("int")
    held = stored(sizes.where("size > 0").groupBy("source", "size").count()
                  .withColumn("band", band))
    words = {(r["source"], r["band"]): r["words"] for r in held.groupBy("source", "band").agg(
        F.sum(F.col("size") * F.col("count")).alias("words")).collect()}
    whole: dict = {}
    for (source, _), n in words.items():
        whole[source] = whole.get(source, 0) + n
    want = {k: min(targets[k[0]] / whole[k[0]], cap) * n for k, n in words.items()}
    start = _logit(1.0, cap)
    # Sizes are scaled to 1..2 within their band; 1.5 is the first guess of their mean.
    tilt = {k: (_logit(want[k] / n, cap) - start) / 1.5 for k, n in words.items()}
    schema = "source string, band int, multiplier double"

    def multipliers() -> DataFrame:
        return spark.createDataFrame([(*k, v) for k, v in tilt.items()], schema)

    scaled = F.col("size") / F.pow(F.lit(2.0), F.col("h.band"))
    rate = cap / (1 + F.exp(-(start + F.col("multiplier") * scaled)))
    each = F.col("size") * F.col("count")
    for _ in range(MAX_ROUNDS):
        sums = (held.alias("h").join(
            F.broadcast(multipliers()).alias("m"),
            F.col("h.source").eqNullSafe(F.col("m.source")) & (F.col("h.band") == F.col("m.band")))
            .groupBy("h.source", "h.band").agg(
                F.sum(each * rate).alias("taken"),
                F.sum(each * scaled * rate * (1 - rate / cap)).alias("slope")).collect())
        off = {(r["source"], r["band"]): (r["taken"] - want[r["source"], r["band"]], r["slope"])
               for r in sums}
        wide = {k: v for k, v in off.items() if abs(v[0]) > TOLERANCE * words[k] and v[1] > 0}
        if not wide:
            break
        for k, (error, slope) in wide.items():
            tilt[k] -= max(-4.0, min(4.0, error / slope))
    return multipliers()


def round_rates(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole ``copies`` next to each rate, their words keeping pace with the rates' words.

    Goes from long to short documents and rounds up or down by what is owed so far, so the
    final difference is about the shortest document.  Equal ids are rounded alike.
    """
    rows = (rows.groupby(["id", "source", "size"], dropna=False, as_index=False)
            .agg(rate=("rate", "first"), n=("rate", "size"))
            .sort_values(["size", "id"], ascending=[False, True], kind="stable"))
    owed, copies = 0.0, np.empty(len(rows), np.int64)
    for i, (size, rate, n) in enumerate(zip(rows["size"], rows["rate"], rows["n"])):
        weight = max(size * n, 1)
        low = math.floor(rate)
        copies[i] = low + (rate > low and owed + (rate - low) * weight > 0.5 * weight)
        owed += (rate - copies[i]) * weight
    return rows.assign(copies=copies)[["id", "source", "size", "copies"]]


def mix_sources(docs: DataFrame, targets: Mapping, *, size_col: str, id_col: str = "doc_id",
                source_col: str = "source", cap: int = CAP) -> DataFrame:
    """``docs`` with ``copies``: how often the mix takes each document (0 to ``cap``).

    ``targets`` gives each source's words (None for the null source); ``size_col`` holds a
    document's words, null for none.  Documents without words are not taken.  Repeated rows
    get the same number.  A column named ``copies`` is replaced.  The outcome depends on the
    rows alone, not on their order or partitions.

    Rates are rounded in blocks of a source's documents dealt by hash, so a source of any
    size spreads over many tasks.
    """
    docs = docs.drop("copies")
    sizes = stored(docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size")))
    held = sizes.where("size > 0")
    counts = held.groupBy("source").agg(
        F.ceil(F.count("*") / ROWS_PER_BLOCK).cast("int").alias("blocks"))
    start = _logit(1.0, cap)
    scale = F.pow(F.lit(2.0), F.floor(F.log2("h.size")))
    rate = F.round(cap / (1 + F.exp(-(start + F.col("multiplier") * F.col("h.size") / scale))), 9)
    rated = (held.alias("h")
             .join(F.broadcast(balance_rates(sizes, targets, cap)).alias("m"),
                   F.col("h.source").eqNullSafe(F.col("m.source"))
                   & (F.floor(F.log2("h.size")) == F.col("m.band")))
             .join(F.broadcast(counts).alias("c"),
                   F.col("h.source").eqNullSafe(F.col("c.source")))
             .select("h.*", rate.alias("rate"),
                     F.pmod(F.xxhash64("h.id", "h.size"), F.col("blocks")).alias("block")))
    copies = rated.groupBy("source", "block").applyInPandas(
        lambda rows: round_rates(rows), "id long, source string, size long, copies long")
    d, c = docs.alias("d"), stored(copies).alias("c")
    return d.join(
        c, F.col(f"d.{id_col}").eqNullSafe(F.col("c.id"))
        & F.col(f"d.{source_col}").eqNullSafe(F.col("c.source"))
        & (F.col(f"d.{size_col}") == F.col("c.size")), "left").select(
        "d.*", F.coalesce("c.copies", F.lit(0)).alias("copies"))
