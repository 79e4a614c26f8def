"""Whitened embeddings against a dense eigendecomposition with numpy."""

import numpy as np

from meteoscope.llm import queries
from meteoscope.llm.whitening import whitened_components


def dense(vectors):
    """Levels of usable vectors, and eigenpairs of the distinct ones' covariance."""
    x = {i: [int(np.floor(64 * float(c))) + 1_000_000 for c in v] for i, v in vectors
         if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    fit = np.array(sorted({tuple(v) for v in x.values()}), dtype=object)
    sums = fit.sum(axis=0)
    centred = (len(fit) * fit - sums).astype(float) / len(fit)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    return x, len(fit), sums, values[::-1], axes[:, ::-1]


def check(rows, vectors, count):
    x, n, sums, values, axes = dense(vectors)
    got = {(r["vec_id"], r["component"]): r for r in rows}
    assert set(got) == {(i, k + 1) for i in x for k in range(count)}
    for k in range(count):
        turned = None
        for i, v in x.items():
            r = got[i, k + 1]
            far = [n * a - s for a, s in zip(v, sums)]
            want = np.array(far, float) / n @ axes[:, k] / np.sqrt(values[k])
            if turned is None and abs(want) > 1e-3:
                turned = np.sign(want * r["whitened"])
            assert abs(r["whitened"] * (turned or 1) - want) < 1e-7
            assert (r["n"], r["deviation"]) == (n, sum(f * f for f in far))
            assert abs(r["explained"] / (values[k] / values.sum()) - 1) < 1e-9
            assert r["identity_error"] < 1e-9


def test_components_of_the_landed_embeddings(spark, data_dir):
    root = f"{data_dir}/odd"
    vectors = [(r["vec_id"], r["embedding"]) for r in
               queries.read_table(spark, root, "embeddings").collect()]
    check(queries.whitened_embeddings(spark, root).collect(), vectors, 16)


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=3).tolist()) for i in range(30)]
    vectors += [(30, None), (31, [1.0, None, 2.0]), (32, [float("nan"), 0.0, 0.0]),
                (33, [float("inf"), 0.0, 0.0]), (34, vectors[0][1]), (35, [1e30, 0.0, 0.0])]
    kinds = "vec_id long, embedding array<double>, n string, x int"
    table = spark.createDataFrame([(*v, "own", 1) for v in vectors], kinds)
    check(whitened_components(table).collect(), vectors[:-1], 3)
    shorter = spark.createDataFrame([(99, [1.0], None, None), (98, [], None, None)], kinds)
    assert whitened_components(table.unionByName(shorter)).count() == 31 * 3
    assert whitened_components(table.where("vec_id in (0, 34)")).collect() == []
    assert whitened_components(table.limit(0)).collect() == []
    assert whitened_components(table.unionByName(table)).count() == 2 * 31 * 3


def test_few_directions_of_many(spark):
    """Vectors within a plane have two components, whatever their length."""
    rng = np.random.default_rng(2)
    plane = np.round(rng.normal(size=(40, 2)) * 8) @ np.eye(2, 50)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(plane)],
                                  "vec_id long, embedding array<double>")
    rows = whitened_components(table).collect()
    assert {r["component"] for r in rows} == {1, 2}
    assert abs(sum(r["explained"] for r in rows if r["vec_id"] == 0) - 1) < 1e-9
