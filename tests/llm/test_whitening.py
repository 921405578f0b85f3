"""Whitening against a dense eigendecomposition, and on odd vectors."""

import math

import numpy as np
import pytest

from cohortscope.llm.whitening import leading_pairs, whitened_embeddings

KIND = "vec_id long, embedding array<float>, n int, whitened string, x string"


def table(spark, vectors):
    rows = [(k, None if v is None else [None if c is None else float(c) for c in v], 1, "w", "x") for k, v in vectors]
    return spark.createDataFrame(rows, KIND).repartition(3)


def check(found, vectors, components):
    """Compare with the covariance of all vectors that have only finite entries."""
    fit = [(k, v) for k, v in vectors if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    x = np.floor(64 * np.array([np.float32(v) for _, v in fit], float)).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    rows = found.collect()
    assert len(rows) == n * components and {r.n for r in rows} == {n}
    deviation = {k: int(d) for (k, _), d in zip(fit, np.square(n * x - sums).sum(axis=1), strict=True)}
    got = np.zeros((n, components))
    place = {k: i for i, (k, _) in enumerate(fit)}
    for r in rows:
        assert r.deviation == deviation[r.vec_id] and r.identity_error < 1e-10
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
        got[place[r.vec_id], r.component - 1] = r.whitened
    want = centred @ basis[:, ::-1][:, :components] / np.sqrt(values[::-1][:components])
    want *= np.sign((want * got).sum(axis=0))
    assert np.abs(want - got).max() < 1e-8


def test_matches_dense_eigenvectors(spark):
    rng = np.random.default_rng(3)
    vectors = [(k, (rng.standard_normal(24) * np.linspace(3, 1, 24) + 5).tolist()) for k in range(400)]
    vectors += [(1000 + k, vectors[0][1]) for k in range(200)]  # a group of copies
    vectors += [(2000, None), (2001, [None] * 24), (2002, [math.nan] * 24), (2003, [math.inf] + [0.0] * 23), (2004, [])]
    check(whitened_embeddings(table(spark, vectors), 8), vectors[:-1], 8)


def test_few_directions_and_no_vectors(spark):
    flat = [(k, [float(k % 3), 2.0 * (k % 3), 1.0]) for k in range(9)]
    found = whitened_embeddings(table(spark, flat), 3)
    assert found.select("component").distinct().count() == 1 and found.count() == 9
    for none in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])]):
        assert whitened_embeddings(table(spark, none)).collect() == []
    with pytest.raises(Exception, match="different lengths"):
        whitened_embeddings(table(spark, [(1, [1.0]), (2, [1.0, 2.0])])).collect()


def test_filter_separates_eigenvalues_far_apart_and_close():
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.standard_normal((90, 90)))[0]
    spectrum = np.concatenate([[1e6, 1e3], np.linspace(12, 10, 88)])
    matrix = basis * spectrum @ basis.T
    passes = []
    values, vectors = leading_pairs(lambda q: passes.append(1) or matrix @ q, 90, 20)
    assert np.allclose(values, spectrum[:20], atol=1e-8) and len(passes) < 300
    assert np.abs(np.abs((vectors * basis[:, :20]).sum(axis=0)) - 1).max() < 1e-9
