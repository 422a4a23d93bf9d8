"""Whitening against plain integer sums and the definition of a white table."""

import numpy as np
import pytest

from tillroll.llm.whitening import cross_products, run_whiten_vectors, whiten_vectors

ROWS = "vec_id long, embedding array<double>, n int, whitened string"


@pytest.mark.parametrize("most", [1, 300, 1 << 20, 1 << 52])
def test_cross_products_are_exact(most):
    rng = np.random.default_rng(most)
    for rows in (1, 63, 64, 700):
        x = rng.integers(-most, most, (rows, 5))
        exact = x.astype(object)
        assert (cross_products(x) == exact.T @ exact).all()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) + 3
    rows[:, 5] = 0.25  # no variance
    table = [(i, r.tolist(), 1, "x") for i, r in enumerate(rows)] + [(3, rows[3].tolist(), 1, "x")]
    odd = [(900, None, 1, ""), (901, [1.0, None], 1, ""), (902, [float("nan")], 1, ""), (903, [float("inf")], 1, ""), (904, [1e300], 1, "")]
    short = [(905, [1.0, 2.0], 1, "x"), (906, [], 1, "x"), (None, rows[0].tolist(), 1, "x")]
    df = spark.createDataFrame([*table, *odd, *short], ROWS)
    found = whiten_vectors(df.repartition(5), components=4).collect()
    used = {r[0]: np.pad(np.array(r[1]), (0, 6 - len(r[1]))) for r in [*table, *short]}
    x = np.array([np.floor(64 * used[r["vec_id"]]) for r in found]).astype(np.int64)
    n = len(x)
    assert n == len(table) + len(short) and {r["n"] for r in found} == {n}
    assert [int(r["deviation"]) for r in found] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    white = np.array([r["whitened"] for r in found])
    for k in range(4):
        want = centred @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(white[:, k] - want).max(), np.abs(white[:, k] + want).max()) < 1e-9
        assert found[0]["explained"][k] == pytest.approx(values[-1 - k] / values.sum())
    assert np.abs(white.T @ white / n - np.eye(4)).max() == pytest.approx(found[0]["identity_error"], abs=1e-12)
    assert found[0]["identity_error"] < 1e-9


def test_large_deviations_stay_exact(spark):
    table = [(0, [1e12, 0.0]), (1, [-1e12, 1.0]), (2, [5.0, 2.0])]
    found = {r["vec_id"]: int(r["deviation"]) for r in whiten_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    x = {i: [int(64 * c) for c in v] for i, v in table}
    sums = [sum(v[k] for v in x.values()) for k in range(2)]
    assert found == {i: sum((3 * v[k] - sums[k]) ** 2 for k in range(2)) for i, v in x.items()}


def test_nothing_to_whiten(spark, tmp_path):
    empty = spark.createDataFrame([], ROWS)
    assert whiten_vectors(empty).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], 1, "x") for i in range(3)], ROWS)
    assert [(r["whitened"], r["explained"], r["identity_error"]) for r in whiten_vectors(same).collect()] == [([], [], 0.0)] * 3
    same.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert run_whiten_vectors(spark, str(tmp_path)).count() == 0
