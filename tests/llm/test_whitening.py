"""Directions and coordinates against a direct solution in doubles."""

import math

import numpy as np
import pyarrow as pa
import pytest

from dimforge.llm import whitening


@pytest.mark.parametrize("values", [
    np.linspace(1, 2, 24), np.r_[np.full(5, 3.0), 3 + 1e-9, 3 + 2e-9, np.linspace(0, 1, 17)],
    np.r_[1e6, 1e6 * (1 + 1e-7), np.zeros(22)]], ids=["spread", "clustered", "two of rank"])
def test_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(24, 24)))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-14 * values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(24), atol=1e-14)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-14 * values.max())


def test_products_are_exact():
    rows = np.array([[2 ** 30 + 1, -3], [5, 2 ** 20]], np.int64)
    assert whitening.products(rows).tolist() == [[(2 ** 30 + 1) ** 2 + 25, -3 * (2 ** 30 + 1) + 5 * 2 ** 20],
                                                 [-3 * (2 ** 30 + 1) + 5 * 2 ** 20, 9 + 2 ** 40]]


def test_whole_steps():
    vectors = pa.array([[0.5, -0.001], None, [1.0, None], [math.nan, 1.0], [math.inf, 0.0], [], [1e30, 0.0]],
                       pa.list_(pa.float32()))
    got = whitening.whole_steps(vectors).to_pylist()
    assert got == [np.array([128, -1]).tobytes(), None, None, None, None, b"", None]


def test_coordinates(rows):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) * [3, 2.5, 1, .5, .2, .1]).round(3)
    data = [(i, v.tolist(), "own") for i, v in enumerate(vectors)]
    odd = [(900, None, "own"), (901, [1.0] * 5 + [None], "own"), (902, [math.nan] * 6, "own"), (903, [1.0], "own")]
    table = rows(data + data[:40] * 3 + odd, "vec_id int, embedding array<double>, whitening string")
    model = whitening.fit(table)
    x = np.floor(vectors * 256)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert model.count == 300 and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    got = whitening.whiten(table, model).collect()
    assert len(got) == 420
    for r in got:
        assert np.allclose(np.abs(r.whitening.coordinates), np.abs(want[r.vec_id]), atol=1e-9)
        assert r.whitening.deviation == int(((300 * x[r.vec_id] - x.sum(0)) ** 2).sum())


@pytest.mark.parametrize("data, count", [([], 0), ([(1, None)], 0), ([(1, [1.0, 2.0])] * 3, 1)])
def test_few_vectors_have_no_directions(rows, data, count):
    table = rows(data, "vec_id int, embedding array<double>")
    model = whitening.fit(table)
    assert (model.count, len(model.variances)) == (count, 0)
    assert [r.whitening.coordinates for r in whitening.whiten(table, model).collect()] == [[]] * (3 if count else 0)
