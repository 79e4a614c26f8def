"""Near-duplicate documents by MinHash with tensored bands, confirmed on full shingle sets.

A band key combines one value from each of two small collections of MinHash groups, so
``m`` x ``m`` tables need the hash functions of only 2 x ``m`` groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoscope.llm.shingles import shingle_set
from meteoscope.llm.tables import stored
from meteoscope.operators.components import connected_components

GROUP_HASHES = 2
RECALL = 0.9998
BLOCK_ROWS = 2048
BLOCK_SHINGLES = 1 << 21
NEEDED_CELLS = 1 << 22
_SLAB = 1 << 12
_COLUMNS = 1 << 10


def groups_needed(threshold: float, recall: float = RECALL) -> int:
    """Groups per collection so that a pair at ``threshold`` shares a key with ``recall``."""
    match = threshold ** GROUP_HASHES
    return math.ceil(math.log(1 - math.sqrt(recall)) / math.log(1 - match))


def min_hashes(shingles: np.ndarray, functions: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function (xor, then odd multiplier)."""
    least = np.full(functions.shape[1], np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), _SLAB):
        part = shingles[i : i + _SLAB, None]
        least = np.minimum(least, ((part ^ functions[0]) * functions[1]).min(axis=0))
    return least


def sketch_udf(width: int, groups: int):
    """Text -> size and 128-bit sum of its shingle set, and both collections of groups."""
    n = 2 * groups * GROUP_HASHES
    functions = np.random.default_rng(7).integers(0, 1 << 64, (2, n), np.uint64)
    functions[1] |= np.uint64(1)
    weights = functions[1, :GROUP_HASHES]

    @F.pandas_udf("n long, a long, b long, left array<long>, right array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            s = shingle_set(text, width)
            values = min_hashes(s, functions).reshape(2, groups, GROUP_HASHES)
            keys = (values * weights).sum(axis=2, dtype=np.uint64).view(np.int64)
            twice = (s ^ (s >> np.uint64(31))) * functions[1, 0]
            rows.append((len(s), int(s.sum(dtype=np.uint64).astype(np.int64)),
                         int(twice.sum(dtype=np.uint64).astype(np.int64)), keys[0], keys[1]))
        return pd.DataFrame(rows, columns=["n", "a", "b", "left", "right"])

    return sketch


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sorted sets."""
    if len(left) * len(right) <= 16:
        return np.array([[len(np.intersect1d(x, y, assume_unique=True)) for y in right]
                         for x in left]).reshape(len(left), len(right))
    # One sort of all shingles; each distinct one is a column of a 0/1 matrix built in slabs.
    values = np.concatenate([*left, *right])
    row = np.repeat(np.arange(len(left) + len(right), dtype=np.int32),
                    [len(s) for s in [*left, *right]])
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    column = np.cumsum(first, dtype=np.int32) - 1
    n_columns = int(first.sum())
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, n_columns, _COLUMNS):
        i, j = np.searchsorted(column, (start, start + _COLUMNS))
        holds = np.zeros((len(left) + len(right), min(_COLUMNS, n_columns - start)), np.float32)
        holds[row[i:j], column[i:j] - start] = 1
        out += holds[: len(left)] @ holds[len(left) :].T
    return out


def spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple]:
    """Links (a, b) that connect the same ids as a boolean matrix, fewer than there are ids.

    ``left`` and ``right`` name its rows and columns.
    """
    out, rows, columns = [], linked.any(axis=1), linked.any(axis=0)
    while rows.any():
        edge = np.flatnonzero(rows)[:1]
        rows[edge], group = False, [left[edge]]
        while len(edge):
            met = np.flatnonzero(linked[edge].any(axis=0) & columns)
            columns[met] = False
            edge = np.flatnonzero(linked[:, met].any(axis=1) & rows)
            rows[edge] = False
            group += [right[met], left[edge]]
        first, *others = np.unique(np.concatenate(group))
        out += [(first, other) for other in others]
    return out


def link_members(threshold: float, width: int):
    """Rows of (bucket, x, y, side, id, text), sorted by bucket, x and y -> links (a, b)."""

    def links_of(group: pd.DataFrame) -> list[tuple]:
        sets = [shingle_set(t, width) for t in group["text"]]
        ids, side = group["id"].to_numpy(), group["side"].to_numpy()
        left = np.flatnonzero(side == 0)
        right = left if group["x"].iat[0] == group["y"].iat[0] else np.flatnonzero(side == 1)
        size = np.array([len(s) for s in sets], float)
        common = overlaps([sets[i] for i in left], [sets[i] for i in right])
        union = size[left][:, None] + size[right][None, :] - common
        # Scaled to whole numbers, so that a similarity of exactly the threshold links.
        linked = 10_000 * common.astype(float) >= round(10_000 * threshold) * union
        return spanning_links(linked, ids[left], ids[right])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            rows = rows.drop_duplicates()  # repeated documents would fill the memory
            key = rows[["bucket", "x", "y"]].to_numpy()
            starts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1)]
            out = [link for i, j in zip(starts, starts[1:]) for link in links_of(rows[i:j])]
            rest = rows[starts[-1] :]
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")
        if rest is not None and len(rest):
            yield pd.DataFrame(links_of(rest), columns=["a", "b"], dtype="int64")

    return run


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row for each row of ``docs``: id, version, n_shingles, component_id, kept.

    Documents link when their sets of ``width``-word shingles have a Jaccard similarity of
    ``threshold`` or more; linked documents form components, named by the smallest id, and
    only that document is ``kept``.  A null or empty text has no shingles and links with
    nothing.  A row without an id has no component and is kept.  Rows that share an id are
    one document with several texts.  ``version`` is the text's hash, to tell them apart.

    Equal sets are linked by their hash and go on as one.  The others meet in buckets of
    equal band keys; buckets with the same members count once, and large ones are compared
    block by block, so no task holds more than two blocks.  Every pair in a bucket is
    compared on the full sets.  ``RECALL`` bounds the chance to miss a pair at the
    threshold; pairs above it are missed less.
    """
    groups = groups_needed(threshold)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("version"))
    sketches = stored(texts.withColumn("s", sketch_udf(width, groups)("text"))
                      .select("id", "version", "s.*", F.monotonically_increasing_id().alias("row")))
    same = ["n", "a", "b"]
    # One row stands for each set, however often its document is repeated.
    firsts = stored(sketches.where("n > 0 and id is not null").groupBy(same).agg(
        F.min(F.struct("id", "version", "row")).alias("first")))
    nodes = sketches.join(firsts.select(F.col("first.row").alias("row")), "row", "left_semi")
    keys = nodes.select("row", F.explode(F.flatten(F.transform(
        "left", lambda x, i: F.transform("right", lambda y, j: F.xxhash64(x, y, i, j)))))
        .alias("bucket"))
    # The keys are exchanged once; most belong to a single set and go no further.
    alone = F.count(F.lit(1)).over(Window.partitionBy("bucket")) == 1
    keys = stored(keys.withColumn("alone", alone).where("not alone").select("row", "bucket")
                  .join(nodes.select("row", "id", "version", "n"), "row"))
    # Buckets with the same members, by count, sizes and hashes, are compared once.
    member = F.xxhash64("id", "version")
    buckets = (keys.groupBy("bucket").agg(
        F.count("*").alias("rows"), F.sum("n").alias("shingles"), F.bit_xor(member).alias("x"))
        .groupBy("rows", "shingles", "x").agg(F.min("bucket").alias("bucket")))
    buckets = stored(buckets.select("bucket", F.greatest(
        F.ceil(F.col("rows") / BLOCK_ROWS), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
        .cast("int").alias("g")))
    block = F.pmod(member, F.col("g")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("g") - 1))
    members = (keys.join(buckets, "bucket").withColumn("block", block).withColumn("other", other)
               .select("id", "version", "bucket", F.least("block", "other").alias("x"),
                       F.greatest("block", "other").alias("y"),
                       (F.col("block") > F.col("other")).cast("int").alias("side")))
    members = stored(members)
    # A coarse filter of fixed size: most texts share no bucket and need not be exchanged.
    cell = F.pmod(F.xxhash64("id", "version"), F.lit(NEEDED_CELLS)).cast("int")
    needed = texts.withColumn("cell", cell).join(
        F.broadcast(members.select(cell.alias("cell")).distinct()), "cell", "left_semi")
    links = (members.join(needed.drop("cell"), ["id", "version"])
             .select("bucket", "x", "y", "side", "id", "text")
             .repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y")
             .mapInPandas(link_members(threshold, width), "a long, b long"))
    found = connected_components(links)
    named = stored(firsts.select(*same, F.col("first.id").alias("first")).join(
        found.withColumnRenamed("id", "first"), "first", "left")
        .select(*same, F.coalesce("component", "first").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (sketches.join(named, same, "left")
            .select(F.col("id").alias(id_col), "version", F.col("n").alias("n_shingles"),
                    component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
