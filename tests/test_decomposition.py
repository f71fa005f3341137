"""Singular value decomposition of matrices given as cells, against NumPy's."""

import numpy as np
import pytest

from quarry.operators.decomposition import truncated_svd
from quarry.plans import movies


def cells(spark, matrix):
    rows = [(int(i), f"c{j:03}", float(matrix[i, j])) for i, j in zip(*np.nonzero(matrix))]
    return spark.createDataFrame(rows, "r long, c string, v double")


def sides(found, shape):
    u, v = np.zeros((shape[0], len(found.values))), np.zeros((shape[1], len(found.values)))
    for x in found.rows.collect():
        u[x.id] = x.weights
    for x in found.columns.collect():
        v[int(x.id[1:])] = x.weights
    return u, v


def test_equals_numpy(spark):
    r = np.random.default_rng(3)
    a = r.integers(0, 11, (70, 50)) * (r.random((70, 50)) < 0.2)
    found = truncated_svd(cells(spark, a), "r", "c", "v", k=4, width=5)
    u, v = sides(found, a.shape)
    left, values, right = np.linalg.svd(a)
    assert np.allclose(found.values, values[:4], rtol=1e-4)
    assert np.allclose(u.T @ u, np.eye(4), atol=1e-3) and np.allclose(v.T @ v, np.eye(4), atol=1e-6)
    assert np.linalg.norm(a.T @ u - v * found.values, axis=0).max() < 0.01 * values[3]
    best = left[:, :4] * values[:4] @ right[:4]
    assert found.squared_error(4) == pytest.approx(((a - best) ** 2).sum(), rel=1e-4)
    asked = spark.createDataFrame([(3, "c007"), (3, "none")], "r long, c string")
    rebuilt = {x.c: x.rebuilt for x in found.rebuilt(asked, "r", "c").collect()}
    assert rebuilt["c007"] == pytest.approx((u * found.values @ v.T)[3, 7]) and rebuilt["none"] is None


@pytest.mark.parametrize("matrix,rank", [(np.outer([1, 2, 0, 3], [4, 0, 5]), 1), (np.diag([3, 3, 2]), 3), (np.array([[7]]), 1)])
def test_few_components(spark, matrix, rank):
    found = truncated_svd(cells(spark, matrix), "r", "c", "v", k=4)
    assert np.allclose(found.values, np.linalg.svd(matrix)[1][:rank]) and len(found.values) == rank
    u, v = sides(found, matrix.shape)
    assert np.allclose(u * found.values @ v.T, matrix, atol=1e-6)


def test_empty_cells(spark):
    none = spark.createDataFrame([], "r long, c string, v double")
    assert truncated_svd(none, "r", "c", "v").values == []
    zero = spark.createDataFrame([(1, "a", 0.0), (2, "b", None), (None, "c", 1.0)], "r long, c string, v double")
    found = truncated_svd(zero, "r", "c", "v")
    assert found.values == [] and found.rows.count() == 2
    found = truncated_svd(zero.union(spark.createDataFrame([(1, "b", 2.0)], zero.schema)), "r", "c", "v")
    assert {x.id: x.weights for x in found.rows.collect()}[2] == [0.0] and found.values == [2.0]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rating_features(spark, request, folder):
    root = request.getfixturevalue(folder)
    rated = {(x.user_id, x.movie_id): x.rating for x in movies.pair_ratings(spark, root).collect()}
    users, films = ({i: n for n, i in enumerate(sorted({pair[side] for pair in rated}))} for side in (0, 1))
    a = np.zeros((len(users), len(films)))
    for (u, m), value in rated.items():
        a[users[u], films[m]] = value
    rows = movies.rating_matrix_svd(spark, root).collect()
    assert len(rows) == 4 * (len(users) + len(films))
    values = np.linalg.svd(a)[1]
    for x in rows:
        assert x.singular_value == pytest.approx(values[x.component - 1], rel=1e-3)
        assert x.explained == pytest.approx(values[x.component - 1] ** 2 / (a ** 2).sum(), rel=2e-3)
