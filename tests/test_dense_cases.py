"""Small exact cases on dense rows, non-square so a wrong orientation fails."""

import numpy as np
import pytest

from tessera.operators import means as M
from tessera.operators import transpose as TR
from tessera.operators.scores import dot_scores
from tessera.operators.vectorops import add_vector, narrow_row_key, select_columns, subtract_vector

from helpers import dense, entries_of, to_matrix

A = [[1, 2], [3, 4], [5, 9]]
B = [[1, 0, 2], [0, 1, 0], [1, 1, -1]]
W = [("a", [1.0, 0.0]), ("b_2", [0.5, -1.0])]


def test_column_means(spark):
    rows = M.dense_column_means(dense(spark, A), 2).orderBy("j").collect()
    assert [(r.j, r.mean) for r in rows] == [(0, 3.0), (1, 5.0)]


def test_column_means_empty_gives_no_rows(spark):
    assert M.dense_column_means(dense(spark, A).limit(0), 2).count() == 0


def test_column_means_nan_stays_in_its_column(spark):
    rows = M.dense_column_means(dense(spark, [[1, float("nan")], [3, 4]]), 2).orderBy("j").collect()
    assert rows[0].mean == 2.0 and np.isnan(rows[1].mean)


def test_subtract_and_add_vector(spark):
    out = {r.row_id: r.vec for r in subtract_vector(dense(spark, A), [1, 1]).collect()}
    assert out == {0: [0, 1], 1: [2, 3], 2: [4, 8]}
    back = {r.row_id: r.vec for r in add_vector(subtract_vector(dense(spark, A), [1, 1]), [1, 1]).collect()}
    assert back == {0: [1, 2], 1: [3, 4], 2: [5, 9]}


def test_wide_subtract_uses_array_constant(spark):
    rows = [[float(k + r) for k in range(300)] for r in range(3)]
    out = subtract_vector(dense(spark, rows), [1.0] * 300).orderBy("row_id").collect()
    assert out[2].vec[:3] == [1.0, 2.0, 3.0]


def test_dot_scores(spark):
    got = {(r.row_id, r.name): r.score for r in dot_scores(dense(spark, A), W).collect()}
    assert got == {(0, "a"): 1, (0, "b_2"): -1.5, (1, "a"): 3, (1, "b_2"): -2.5, (2, "a"): 5, (2, "b_2"): -6.5}


def test_dot_scores_empty_weights(spark):
    assert dot_scores(dense(spark, A), []).count() == 0


def test_large_row_key_kept(spark):
    df = spark.createDataFrame([(4294967297, [1.0, 2.0])], "row_id long, vec array<double>")
    assert subtract_vector(df, [1, 1]).collect()[0].row_id == 4294967297
    assert dot_scores(df, W).select("row_id").distinct().collect()[0].row_id == 4294967297


def test_narrow_row_key_fails_on_overflow(spark):
    df = spark.createDataFrame([(4294967297, [1.0])], "row_id long, vec array<double>")
    with pytest.raises(Exception):
        narrow_row_key(df).collect()
    ok = spark.createDataFrame([(7, [1.0])], "row_id long, vec array<double>")
    assert narrow_row_key(ok).schema["row_id"].dataType.simpleString() == "int"


def test_select_columns(spark):
    out = select_columns(dense(spark, [[0, 1, 2, 3]]), 1, 2, 4).collect()[0].vec
    assert out == [1.0, 2.0]
    with pytest.raises(ValueError):
        select_columns(dense(spark, [[0, 1, 2, 3]]), 3, 2, 4)


def test_transpose(spark):
    t = TR.transpose_entries(entries_of(spark, A))
    assert np.array_equal(to_matrix(t, (2, 3)), np.array(A).T)


def test_projection_of_centred_rows(spark):
    centred = subtract_vector(dense(spark, A), [3, 5])
    got = {(r.row_id, r.name): r.score for r in dot_scores(centred, W).collect()}
    assert [got[(k, "a")] for k in range(3)] == [-2, 0, 2]
    assert [got[(k, "b_2")] for k in range(3)] == [2, 1, -3]


@pytest.mark.parametrize("width", [2, 300])
def test_rows_of_another_width_fail(spark, width):
    rows = dense(spark, [[1.0] * width, [1.0] * (width + 1)])
    vector = [0.5] * width
    for result in (subtract_vector(rows, vector), dot_scores(rows, [("a", vector)]), M.dense_sums(rows, width)):
        with pytest.raises(Exception, match=f"expected {width} elements, found {width + 1}"):
            result.collect()
