"""Whitening and hard negatives on small made-up vectors, against plain numpy readings of the same rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeflow.llm import hard_negatives, whitening
from changeflow.llm.tables import finite_vectors

ODD = [(None, [1.0, 2.0, 3.0], 1), (900, None, 1), (901, [1.0, None, 3.0], 1), (902, [1.0, float("nan"), 3.0], 1),
       (903, [float("inf"), 1.0, 1.0], 1), (904, [1.0], 1), (905, [0.5, 0.5, 0.5], None)]
SCHEMA = "vec_id long, embedding array<double>, label int, norm int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors in two clusters, some equal or zero, with unusable rows and a column named like one of the operators' own."""
    pick = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.round(pick.normal(0, 1, 3) + (i % 2), 2)], int(pick.integers(3))) for i in range(120)]
    rows += [(200 + i, [0.25, 0.5, -0.25], i % 3) for i in range(8)] + [(300, [0.0, 0.0, 0.0], 1), (0, rows[0][1], rows[0][2])]
    return spark.createDataFrame([(*r, 1) for r in rows + ODD], SCHEMA).repartition(3)


def usable(vectors):
    return [r for r in vectors.collect() if r.embedding and len(r.embedding) == 3 and all(x is not None and np.isfinite(x) for x in r.embedding)]


def test_whitened_vectors_have_unit_covariance(vectors):
    rows = finite_vectors(vectors)
    model = whitening.fit_whitening(rows)
    x = np.array(sorted({tuple(r.embedding) for r in usable(vectors)}))
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert model.count == len(x) and np.allclose(model.explained, values / values.sum()) and model.identity_error < 1e-12
    got = whitening.whiten(rows, model).collect()
    assert len(got) == len(usable(vectors)) and got[0].norm == 1
    white = {tuple(r.embedding): r.whitened for r in got}
    assert np.allclose(np.cov(np.array([white[tuple(v)] for v in x]).T, bias=True), np.eye(3))


def test_clustered_eigenvalues_are_told_apart():
    pick = np.random.default_rng(1)
    turn = np.linalg.qr(pick.normal(size=(40, 40)))[0]
    true = np.sort(np.concatenate([np.full(5, 3.0), 3 + 1e-9 * np.arange(1, 16), np.linspace(1, 2, 20)]))[::-1]
    symmetric = (turn * true) @ turn.T
    symmetric = (symmetric + symmetric.T) / 2
    values, found = whitening.refined_eigenvectors(symmetric)
    assert np.allclose(values, true, atol=1e-14 * 40)
    assert np.abs(found.T @ found - np.eye(40)).max() < 1e-14
    assert np.abs(symmetric @ found - found * values).max() < 1e-14 * 10


def test_whitening_of_few_or_no_vectors(spark, vectors):
    assert whitening.fit_whitening(vectors.limit(0)) is None
    flat = spark.createDataFrame([(1, [1.0, 5.0], 0, 0), (2, [3.0, 5.0], 0, 0)], SCHEMA)
    model = whitening.fit_whitening(flat)
    assert model.components.shape == (2, 1)
    assert sorted(abs(r.whitened[0]) for r in whitening.whiten(flat, model).collect()) == [1.0, 1.0]
    alone = whitening.fit_whitening(flat.limit(1))
    assert [r.whitened for r in whitening.whiten(flat.limit(1), alone).collect()] == [[]]


def every_negative(rows, is_anchor, positives=5, negatives=10):
    rows = sorted({r.vec_id: (r.vec_id, r.label, np.floor(256 * np.array(r.embedding)).astype(int)) for r in rows}.values(), key=lambda r: r[0])
    out = set()
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(v @ vector), i, own) for i, own, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(-s, i) for s, i, own in scored if own != label and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            out |= {(anchor, positive, k + 1, i, -p, s) for k, (s, i) in enumerate(fit)}
    return out


@pytest.mark.parametrize("block", [7, 20_000])
def test_hard_negatives_equal_scoring_everything(vectors, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", 5 * block)
    rows = [r for r in usable(vectors) if r.vec_id is not None and r.label is not None]
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 4 == 0).collect()
    assert {tuple(r) for r in got} == every_negative(rows, lambda i: i % 4 == 0)
    assert len(got) == len({tuple(r) for r in got}) > 100
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_score_bounds_hold():
    pick = np.random.default_rng(2)
    vectors = pick.integers(-99, 99, (300, 6)) * np.repeat([[1], [0], [30]], 100, axis=0)
    directions = hard_negatives.spread_directions(vectors)
    norms, angles = hard_negatives.angles_to(directions, vectors)
    order = np.argsort(angles[:, 0])
    for window in np.split(order, 60):
        low, high = hard_negatives.score_bounds(norms, angles, norms[window], angles[window])
        scores = vectors @ vectors[window].T
        assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()
