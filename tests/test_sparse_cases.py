"""The 6 × 4 sparse matrix with key gaps, an all-zero row and an all-zero column."""

import numpy as np

from tessera.operators import layout as L
from tessera.operators import means as M
from tessera.operators import transpose as TR
from tessera.operators.scores import dot_scores
from tessera.operators.vectorops import subtract_vector

from helpers import SPARSE, to_matrix

ROWS = [(0, 4, [0, 3], [2.0, 4.0]), (2, 4, [], []), (5, 4, [0, 1], [1.0, 6.0])]


def frame(spark):
    return spark.createDataFrame(ROWS, SPARSE)


def test_means_divide_by_records(spark):
    got = M.sparse_column_means(spark, frame(spark), 4).orderBy("j").collect()
    assert np.allclose([r.mean for r in got], [1, 2, 0, 4 / 3])


def test_dense_form_and_subtract(spark):
    d = L.sparse_to_dense(frame(spark), 4)
    got = {r.row_id: r.vec for r in subtract_vector(d, [1, 1, 1, 1]).collect()}
    assert got == {0: [1, -1, -1, 3], 2: [-1, -1, -1, -1], 5: [0, 5, -1, -1]}


def test_scores_keep_zero_rows(spark):
    d = L.sparse_to_dense(frame(spark), 4)
    got = {r.row_id: r.score for r in dot_scores(d, [("w", [1, 1, 1, 0.5])]).collect()}
    assert got == {0: 4, 2: 0, 5: 7}


def test_transpose_rows(spark):
    t = TR.transpose_to_rows(L.sparse_to_entries(frame(spark)), 6)
    rows = {r.row_id: dict(zip(r.idx, r.vals)) for r in t.collect()}
    assert rows == {0: {0: 2, 5: 1}, 1: {5: 6}, 3: {0: 4}}
    assert {r.size for r in t.collect()} == {6}


def test_entries_round_trip(spark):
    e = L.sparse_to_entries(frame(spark))
    packed = L.entries_to_sparse_rows(e, 4).collect()
    assert {r.row_id: (list(r.idx), list(r.vals)) for r in packed} == {0: ([0, 3], [2, 4]), 5: ([0, 1], [1, 6])}
    assert np.array_equal(to_matrix(e, (6, 4))[[0, 5]], [[2, 0, 0, 4], [1, 6, 0, 0]])


def test_dense_entries_drop_zeros_keep_nan(spark):
    df = spark.createDataFrame([(1, [0.0, float("nan"), 2.0])], "row_id long, vec array<double>")
    got = sorted((r.j, r.v) for r in L.dense_to_entries(df).collect())
    assert got[0][0] == 1 and np.isnan(got[0][1]) and got[1] == (2, 2.0)
