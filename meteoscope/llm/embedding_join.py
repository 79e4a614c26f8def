"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within epsilon = sqrt(2 - 2c) of each other.
Sorted by grid cells of that width along the leading principal axes, near vectors lie near in
the sequence, and two intervals whose boxes are further apart than epsilon cannot link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoscope.llm.near_dedup import spanning_links
from meteoscope.llm.tables import digest, stored
from meteoscope.operators.components import connected_components

AXES = 4
AXES_SAMPLE = 5_000
BLOCK = 2_048
# Pairs of blocks handed to Python at a time; each holds a few MB.
PAIRS = 8


def principal_axes(vectors: DataFrame, axes: int) -> dict[int, np.ndarray]:
    """For each length of vector, its leading axes, from ``AXES_SAMPLE`` vectors.

    The sample (least hashes) only steers the sort order; every vector is joined whatever
    the axes are.
    """
    sample = vectors.orderBy(F.xxhash64("vector")).limit(AXES_SAMPLE).select("vector").toPandas()
    out = {}
    for n, same in sample.groupby(sample["vector"].map(len))["vector"]:
        unit = np.stack(same.to_list()).astype(float)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        out[int(n)] = np.linalg.svd(unit - unit.mean(axis=0), full_matrices=False)[2][:axes]
    return out


def grid_cells(axes: dict[int, np.ndarray], epsilon: float):
    """Vector -> its position on the axes (padded with 0) and the cells it lies in."""

    @F.pandas_udf("at array<double>, cell array<int>")
    def cells(vectors: pd.Series) -> pd.DataFrame:
        at = np.zeros((len(vectors), AXES))
        for i, v in enumerate(vectors):
            if (known := axes.get(len(v))) is not None:
                v = np.asarray(v, float)
                at[i, : len(known)] = known @ (v / np.linalg.norm(v))
        return pd.DataFrame({"at": list(at),
                             "cell": list(np.floor(at / epsilon).astype(np.int32))})

    return cells


def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in order -> blocks of up to ``BLOCK`` vectors of one length, with their boxes.

    A block keeps the precision that the vectors have, single or double.
    """

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        at = np.stack(rows["at"].to_list())
        return pd.DataFrame({
            "ids": [rows["id"].to_numpy()],
            "copies": [rows["copies"].to_numpy()],
            "width": [len(rows["vector"].iat[0])],
            "data": [np.stack(rows["vector"].to_list()).tobytes()],
            "low": [at.min(axis=0)], "high": [at.max(axis=0)]})

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        cuts = [0]
        lengths = rows["vector"].map(len).to_numpy()
        for i in [*(np.flatnonzero(lengths[1:] != lengths[:-1]) + 1), len(rows)]:
            cuts += [*range(cuts[-1] + BLOCK, i, BLOCK), i]
        for i, j in zip(cuts, cuts[1:-1]):
            yield block(rows[i:j])
        rest = rows[cuts[-2] :] if len(rows) else None
    if rest is not None and len(rest):
        yield block(rest)


def near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Each pair of blocks, itself included, whose boxes come within ``epsilon``, once.

    Columns end in _x or _y for the side.  Each task reads a part of the stored blocks for
    either side, so no block is shuffled or copied to disk for the pairs it is in.
    """
    x, y = (blocks.select(*[F.col(c).alias(f"{c}_{side}") for c in blocks.columns])
            for side in "xy")
    gap = sum(F.pow(F.greatest(F.lit(0.0), F.col("low_x")[i] - F.col("high_y")[i],
                               F.col("low_y")[i] - F.col("high_x")[i]), 2) for i in range(AXES))
    near = (F.col("number_x") <= F.col("number_y")) & (gap <= epsilon ** 2 + 1e-9)
    return x.join(y.hint("shuffle_replicate_nl"), near).drop("low_x", "high_x", "low_y", "high_y")


def compare_blocks(cosine: float):
    """Pairs of blocks -> links (a, b) that span their near vectors, and links per vector.

    A row without ``b`` says how many vectors of the other block ``a`` links with.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                if r.width_x != r.width_y:
                    continue
                x, y = (np.frombuffer(d, f"f{len(d) // (len(ids) * r.width_x)}")
                        .reshape(len(ids), -1).astype(float)
                        for d, ids in ((r.data_x, r.ids_x), (r.data_y, r.ids_y)))
                x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
                near = x @ y.T >= cosine
                same = r.number_x == r.number_y
                if same:
                    np.fill_diagonal(near, False)
                if not near.any():
                    continue
                sides = [(r.ids_x, near @ r.copies_y)]
                if not same:
                    sides.append((r.ids_y, r.copies_x @ near))
                links = spanning_links(near, r.ids_x, r.ids_y)
                yield pd.DataFrame(links, columns=["a", "b"]).assign(n=0).astype("Int64")
                for ids, n in sides:
                    yield pd.DataFrame({"a": ids[n > 0], "b": None, "n": n[n > 0]}).astype("Int64")

    return run


def near_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = 0.9) -> DataFrame:
    """One row for each row of ``vectors``: id, n_links, component_id, kept.

    Vectors link when their cosine, in double precision, is ``cosine`` or more.  ``n_links``
    counts the other rows linked directly; linked rows form components, named by their
    smallest id, and only that row is ``kept``.  Vectors that are null, empty or zero, or
    hold null or non-finite components, link with nothing, nor do vectors of different
    length.  Ids must not be null; rows that share an id count as one node of the graph.

    Equal vectors are joined as one with a count.  Every pair of blocks that the grid does
    not rule out is compared in full.
    """
    single = dict(vectors.dtypes)[vector_col] == "array<float>"
    vector = F.col(vector_col) if single else F.col(vector_col).cast("array<double>")
    value = vector.cast("array<double>")
    bad = F.exists(value, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    some = F.exists(value, lambda v: v != 0)
    found = vectors.select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), digest(value).alias("key"),
        F.coalesce(~bad & some, F.lit(False)).alias("fit"))
    rows = stored(found.drop("vector"))
    firsts = stored(found.where("fit").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    epsilon = math.sqrt(max(0.0, 2 - 2 * cosine))
    count = firsts.count()
    parts = max(1, math.ceil(count / BLOCK))
    cells = grid_cells(principal_axes(firsts, AXES), epsilon)
    blocks = stored(
        firsts.withColumn("g", cells("vector")).select("id", "copies", "vector", "g.*")
        .repartitionByRange(parts, F.size("vector"), "cell", "id")
        .sortWithinPartitions(F.size("vector"), "cell", "id")
        .mapInPandas(pack, "ids array<long>, copies array<long>, width int, data binary, "
                           "low array<double>, high array<double>")
        .withColumn("number", F.monotonically_increasing_id()))
    met = near_blocks(blocks, epsilon).mapInPandas(compare_blocks(cosine), "a long, b long, n long")
    met = stored(met, PAIRS)
    degree = met.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    groups = connected_components(met.where("b is not null").select("a", "b"))
    named = stored(
        firsts.select("key", "copies", F.col("id").alias("first"))
        .join(degree, "first", "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first").alias("component_id")))
    out = rows.withColumn("key", F.when(F.col("fit"), F.col("key"))).join(named, "key", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      component.alias("component_id"), (F.col("id") == component).alias("kept"))
