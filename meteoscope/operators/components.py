"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoscope.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for each id in ``links`` (a, b); a component is its smallest id.

    Each round every node joins the neighbour (or itself) with the smallest hash, under a
    new hash function, and the graph shrinks to the nodes that others joined.  That takes
    a few rounds for any shape of graph, long chains included, as the expected number of
    nodes falls by a constant factor each time.  Null ends and loops are ignored.
    """
    links = stored(links.where(F.col("a") != F.col("b")).select("a", "b").distinct())
    joined, turn = None, 0
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy(F.col("a").alias("id")).agg(
            F.min(F.xxhash64(F.lit(turn), "b")).alias("least"),
            F.min_by("b", F.xxhash64(F.lit(turn), "b")).alias("b"))
        moves = stored(near.select("id", F.when(
            F.col("least") < F.xxhash64(F.lit(turn), "id"), F.col("b")).otherwise(
            F.col("id")).alias("to")))
        if joined is None:
            joined = moves
        else:
            joined = stored(joined.alias("j").join(
                moves.alias("m"), F.col("j.to") == F.col("m.id"), "left").select(
                "j.id", F.coalesce("m.to", "j.to").alias("to")))
        links = stored(
            links.join(moves.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
            .join(moves.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
            .where(F.col("x") != F.col("y"))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        turn += 1
    if joined is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    names = stored(joined.groupBy("to").agg(F.min("id").alias("component")))
    return joined.join(names, "to").select("id", "component")
