"""Whitened vectors against plain NumPy, on small vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm import queries, whitening

ROW = "vec_id long, embedding array<float>, whitened string, n string"


def check_query(spark, folder, rows):
    spark.createDataFrame([(i, v, "x", "y") for i, v in rows], ROW).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    got = queries.whitened_vectors(spark, str(folder)).collect()
    good = [(i, np.floor(np.float64(np.float32(v)) * 256).astype(np.int64)) for i, v in rows
            if v and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)]
    fit = np.array(sorted({tuple(x) for _, x in good}), dtype=np.int64).reshape(-1, 6)
    n, total = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    kept = [j for j in range(5, 1, -1) if values[j] > 1e-9 * values[-1]]
    by_component = {}
    for r in got:
        by_component.setdefault(r.component, []).append(r)
    assert sorted(by_component) == [i + 1 for i in range(len(kept))]
    for c, j in enumerate(kept, 1):
        rows_of = {}
        for r in by_component[c]:
            rows_of.setdefault(r.vec_id, []).append(r)
        assert sum(map(len, rows_of.values())) == len(good)
        want = {i: (x - total / n) @ vectors[:, j] / math.sqrt(values[j]) for i, x in good}
        sign = np.sign(sum(want[i] * rows_of[i][0].whitened for i in want))
        for i, x in good:
            r = next(r for r in rows_of[i] if abs(r.whitened - sign * want[i]) < 1e-9)
            assert (r.n, r.deviation) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, total)))
            assert r.explained == pytest.approx(values[j] / values.sum()) and r.identity_error < 1e-9


def test_query_matches_numpy(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 6)) * [3, 1, 1, 0.5, 0.2, 0.1]).astype(np.float32).tolist()
    rows = list(enumerate(vectors + vectors[:1] * 500))  # one vector holds most rows
    rows += [(9001, None), (9002, []), (9003, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (9004, [math.nan] * 6), (9005, [math.inf] * 6),
             (9006, [1.0, 2.0])]
    check_query(spark, tmp_path, rows)


def test_fewer_components_for_vectors_on_a_line(spark, tmp_path):
    check_query(spark, tmp_path, [(i, [i / 4, i / 2, 0.0, 0.0, 0.0, float(i)]) for i in range(20)])


def test_nothing_to_whiten(spark, tmp_path):
    for name, rows in {"none": [], "null": [(1, None)], "one": [(1, [1.0, 2.0]), (2, [1.0, 2.0])]}.items():
        spark.createDataFrame([(*r, None, None) for r in rows], ROW).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert queries.whitened_vectors(spark, f"{tmp_path}/{name}").collect() == []


@pytest.mark.parametrize("spread", [0.0, 1e-9, 1e-4, 1.0, 1e5])
def test_components_of_close_and_distant_eigenvalues(spread):
    rng = np.random.default_rng(3)
    turn, _ = np.linalg.qr(rng.standard_normal((30, 30)))
    values = np.sort(1 + spread * rng.random(30))[::-1]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.main_components(matrix, 4)
    assert found == pytest.approx(values[:4], rel=1e-11)
    assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-10
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values[0]


def test_partial_moments_add_up_to_the_whole(spark):
    x = np.random.default_rng(1).integers(-50, 50, (1000, 3)) + 10 ** 6
    rows = spark.createDataFrame([([int(v) for v in r],) for r in x], "v array<long>").repartition(7)
    n, total, scatter = whitening.moments(rows.where(F.size("v") == 3), "v")
    assert n == 1000 and (total == x.sum(0)).all()
    assert scatter / n == pytest.approx(np.cov((x - 10 ** 6).T, bias=True), abs=1e-9)
