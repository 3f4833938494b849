import numpy as np
import pytest

from ledgerlens.llm.whitening import eigen, fit_whitening, identity_error, usable, whiten

RNG = np.random.default_rng(5)


@pytest.mark.parametrize("values", [
    RNG.random(40) * 1e4, np.ones(6), [1, 1, 3, 3, 3, 8.0], 1e5 * 0.7 ** np.arange(50), np.zeros(4), [0, 0, 0, 1, 1.0],
    [5.0], [1e9, 1, 1e-6]])
def test_eigenvectors_of_known_matrices(values):
    values = np.sort(np.asarray(values, float))[::-1]
    turn, _ = np.linalg.qr(RNG.standard_normal((len(values), len(values))))
    matrix = (turn * values) @ turn.T
    found, vectors = eigen((matrix + matrix.T) / 2)
    size = max(1.0, values[0])
    assert np.abs(found - values).max() < 1e-13 * size
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_equals_a_plain_computation_and_skips_unusable_vectors(spark):
    vectors = (RNG.standard_normal((300, 12)) * np.arange(1, 13) / 9).astype(np.float32).tolist()
    odd = [None, [], [None] * 12, [1.0] * 11 + [float("nan")], [1.0] * 11 + [float("inf")], [2.0, 3.0]]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, vectors[0], *odd])]
    df = usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(4), "embedding")
    model = fit_whitening(df)
    found = {r.vec_id: r for r in whiten(df, model).collect()}
    assert set(found) == set(range(301))
    x = np.floor(np.array([*vectors, vectors[0]]) * 1024).astype(np.int64) + 100_000
    centred = x - x.mean(0)
    values, columns = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ columns[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    white = np.array([found[i].whitened for i in range(301)])
    assert np.abs(np.abs(white) - np.abs(expected)).max() < 1e-9
    assert [found[i].deviation for i in range(301)] == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()
    assert identity_error(df, model) < 1e-9
    assert np.allclose(model.variances / model.total_variance, values[::-1][:8] / values.sum())


def test_components_without_variance_are_left_out(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0, -float(i)]) for i in range(9)], "vec_id long, embedding array<double>")
    assert len(fit_whitening(df).variances) == 1
    one = df.limit(1)
    assert whiten(one, fit_whitening(one)).first().whitened == []


def test_empty_table(spark):
    df = usable(spark.createDataFrame([], "vec_id long, embedding array<float>"), "embedding")
    model = fit_whitening(df)
    assert whiten(df, model).collect() == [] and identity_error(df, model) == 0
