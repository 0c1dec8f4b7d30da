"""Whitening against numpy's eigenvalues and exact sums over made-up vectors."""

import numpy as np
import pytest

from claimkit.llm import whitening

VECTORS = "vec_id long, embedding array<float>, x string"


@pytest.mark.parametrize("values", [np.exp(-np.arange(40) / 4), np.ones(9), [3.0] * 4 + [1.0] * 4, [1.0, 1e-9], [2.0, 0, 0, 0], [5.0], [0.0, 0.0]])
def test_components_match_eigenvalues(values):
    values = np.array(values)
    q, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((len(values), len(values))))
    a = q @ np.diag(values) @ q.T
    found, vectors = whitening.principal_components((a + a.T) / 2, 16)
    assert np.allclose(found, np.sort(values)[::-1][:16], atol=1e-14 * max(values.max(), 1))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-13)


def test_whitened_vectors_are_uncorrelated(spark, tmp_path):
    """Repeated vectors count once; NULLs, infinities, odd lengths and huge
    entries are left out."""
    random = np.random.default_rng(3)
    kept = (random.standard_normal((300, 5)) @ random.standard_normal((5, 5))).astype("float32").tolist()
    kept += kept[:1] * 200
    bad = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0] * 4, [1e30] * 5]
    rows = [(i, v, "x") for i, v in enumerate(kept + bad)]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS), str(tmp_path / "run"), components=3).orderBy("vec_id").collect()
    assert [r.vec_id for r in got] == list(range(len(kept)))
    x = np.floor(64 * np.array(kept, dtype="float32").astype(float)).astype(int) + 1_000_000
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(axis=0)
    assert [r.deviation for r in got] == np.square(n * x - sums).sum(axis=1).tolist()
    values, vectors = np.linalg.eigh(np.cov(once.T, bias=True))
    expected = (x - sums / n) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(expected), atol=1e-9)
    assert got[0].n == n and got[0].identity_error < 1e-9
    assert np.allclose(got[0].explained, values[::-1][:3] / values.sum())


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    assert whitening.whiten(spark.createDataFrame(rows, VECTORS), str(tmp_path / "run")).collect() == []
