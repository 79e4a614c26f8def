"""Shards of near-equal bytes, cut by exact histograms of a sort key."""

from __future__ import annotations

from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoscope.llm.tables import stored

KEY_BITS = 63
ROW_BITS = 23
# How far the parts of a shard, each sorted by one task, may miss equal sizes.
PART_TOLERANCE = 0.5
STEP_BITS = 10
# The counts that one round brings to the driver stay below two to this power.
ROUND_BITS = 20


def group_key(group: Column | str, row: Column | str) -> Column:
    """A 63-bit sort key: the group's hash first, then the row's, so groups lie together."""
    head = F.shiftrightunsigned(F.xxhash64(group), 64 - (KEY_BITS - ROW_BITS))
    tail = F.xxhash64(row).bitwiseAND((1 << ROW_BITS) - 1)
    return F.shiftleft(head, ROW_BITS).bitwiseOR(tail)


def find_splitters(keyed: DataFrame, shards: int, tolerance: float,
                   group_tolerance: float) -> list[int]:
    """Keys where each next shard begins, from a table of (key, size).

    Each round counts the exact bytes between candidate boundaries and narrows every
    target to the interval that holds it, until a boundary lies within ``tolerance`` (as a
    share of a shard) of its target or intervals are single keys.  Candidates come every
    power of two, so groups of equal hashes come whole at first, and one is cut only where
    keeping it whole would miss ``group_tolerance``.  With many shards a round narrows less, so
    that it never brings over a million counts to the driver.
    """
    total = keyed.agg(F.sum("size").alias("n")).first()["n"] or 0
    targets = {i: total * i / shards for i in range(1, shards)}
    # Per target: the interval's prefix at the present number of bits, and the bytes below it.
    inside, found, bits = dict.fromkeys(targets, (0, 0)), {}, 0
    while inside:
        level = KEY_BITS - ROW_BITS if bits < KEY_BITS - ROW_BITS else KEY_BITS
        step = min(STEP_BITS, level - bits,
                   max(1, ROUND_BITS - len(set(inside.values())).bit_length()))
        prefix = F.shiftrightunsigned("key", KEY_BITS - bits)
        cell = F.shiftrightunsigned("key", KEY_BITS - bits - step)
        counted = keyed.where(prefix.isin([p for p, _ in set(inside.values())]))
        sizes: dict[int, dict[int, int]] = {}
        for r in counted.groupBy(prefix.alias("p"), cell.alias("c")).agg(
                F.sum("size").alias("n")).collect():
            sizes.setdefault(r["p"], {})[r["c"]] = r["n"]
        bits += step
        whole_groups = bits == KEY_BITS - ROW_BITS
        allowed = (group_tolerance if whole_groups else tolerance) * total / shards
        for i, (p, below) in list(inside.items()):
            for c, n in sorted(sizes.get(p, {}).items()):
                if below + n >= targets[i]:
                    break
                below += n
            else:
                c, n = (p + 1) << step, 0
            edge, error = min(((c, targets[i] - below), (c + 1, below + n - targets[i])),
                              key=lambda e: e[1])
            if error <= allowed or bits == KEY_BITS:
                found[i] = min(edge << (KEY_BITS - bits), (1 << KEY_BITS) - 1)
                del inside[i]
            else:
                inside[i] = (c, below)
    return [found[i] for i in sorted(found)]


def _at_or_below(splitters: Column) -> Column:
    """How many of ``splitters`` the row's key has reached."""
    return F.size(F.filter(splitters, lambda s: s <= F.col("key")))


def shard_by_bytes(rows: DataFrame, shards: int = 16, *, size_col: str = "size",
                   group_col: str = "text", id_col: str = "doc_id",
                   tolerance: float = 0.01, group_tolerance: float = 0.05) -> DataFrame:
    """``rows`` dealt into ``shards`` of near-equal total ``size_col``.

    Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0 without
    gaps), replacing columns of those names.  Rows of equal ``group_col`` share a shard
    unless that would shift a boundary by over ``group_tolerance`` of a shard.  Null sizes count as 0; null groups and
    ids are ordinary values.  Repeated rows have equal keys and stay together.  An empty
    table gives an empty result.

    The splitters come from a narrow table of keys and sizes, as do those that cut the shards
    into parts for single tasks.  One exchange then sends each row to its part, and the rows'
    places follow from the row counts of the sorted parts.
    """
    size = F.coalesce(F.col(size_col), F.lit(0))
    keyed = rows.select(F.struct("*").alias("row"), size.alias("size"),
                        group_key(group_col, id_col).alias("key"))
    sizes = stored(keyed.select("key", "size"))
    splitters = find_splitters(sizes, shards, tolerance, group_tolerance)
    tasks = max(shards, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = find_splitters(sizes, tasks, PART_TOLERANCE, PART_TOLERANCE)
    # A key's shard first, then its part among the cuts inside that shard.
    edges = [0, *sorted(splitters), 1 << KEY_BITS]
    inner = [sorted({c for c in cuts if low < c < high}) for low, high in pairwise(edges)]
    first_part = list(accumulate((len(c) + 1 for c in inner), initial=0))
    shard_cuts = F.array(*[F.array(*map(F.lit, c)).cast("array<long>") for c in inner])
    placed = stored(
        keyed.withColumn("shard", _at_or_below(F.array(*map(F.lit, splitters)).cast("array<long>")))
        .withColumn("part", F.get(F.array(*map(F.lit, first_part)), F.col("shard"))
                    + _at_or_below(F.get(shard_cuts, F.col("shard"))))
        .repartitionById(first_part[-1], F.col("part").cast("int"))
        .sortWithinPartitions("key").select("row", "key", "shard")
        .withColumn("place", F.monotonically_increasing_id()))
    # The id holds the part's number above bit 33 and the row's place in the part below.
    part, place = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    # One row for each part and shard in it: as many as parts and shards together at most.
    counts = placed.groupBy(part.alias("part"), "shard").agg(F.count("*").alias("n"),
                                                              F.min(place).alias("first"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.select("part", "shard", (F.coalesce(F.sum("n").over(before), F.lit(0))
                                             - F.col("first")).alias("start"))
    return (placed.withColumn("part", part).withColumn("at", place)
            .join(F.broadcast(starts), ["part", "shard"])
            .select("row.*", F.col("shard").alias("_shard"),
                    (F.col("start") + F.col("at")).alias("_slot"))
            .withColumns({"shard": F.col("_shard"), "slot": F.col("_slot")})
            .drop("_shard", "_slot"))
