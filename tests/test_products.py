"""Products against NumPy, with and without hot-key salting, and plan shapes."""

import math
import re

import numpy as np
import pytest
from tessera.operators.scores import dot_scores, entry_scores, row_scores
from tessera.operators.vectorops import subtract_vector

from helpers import ENTRIES, dense, entries_of


def skewed(seed, n=30, d=12):
    rng = np.random.default_rng(seed)
    m = (rng.random((n, d)) < 0.2) * rng.integers(1, 6, (n, d))
    m[min(7, n - 1)] = rng.integers(1, 6, d)
    return m.astype(float)


def test_entry_scores_restore_zeros(spark):
    a = skewed(5, n=6, d=4)
    w = np.array([[1.0, 0, 0, 2], [0, 0, 0, 0]])
    weights = spark.createDataFrame(
        [(g, j, float(w[g, j])) for g in range(2) for j in range(4) if w[g, j] != 0], "name long, j long, w double"
    )
    rows = spark.createDataFrame([(i,) for i in range(6)], "row_id long")
    got = {(r.row_id, r.name): r.score for r in entry_scores(entries_of(spark, a), weights, rows, [0, 1], "bigint").collect()}
    expect = a @ w.T
    assert got == {(i, g): expect[i, g] for i in range(6) for g in range(2)}


def test_scores_match_matrix_product(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((20, 6))
    w = rng.standard_normal((3, 6))
    got = dot_scores(dense(spark, x), [(str(k), list(w[k])) for k in range(3)]).collect()
    expect = x @ w.T
    assert all(abs(r.score - expect[r.row_id, int(r.name)]) < 1e-12 for r in got)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_operators_do_not_shuffle(spark):
    x = dense(spark, [[1, 2], [3, 4]])
    assert "Exchange" not in _plan(subtract_vector(x, [1, 1]))
    assert "Exchange" not in _plan(dot_scores(x, [("a", [1.0, 0.0])]))
    assert "NestedLoopJoin" not in _plan(dot_scores(x, [("a", [1.0, 0.0])]))


def test_scan_prunes_and_pushes(spark, data_root):
    from tessera.plans.inputs import MatrixData

    data = MatrixData(spark, f"{data_root}/sf0.001")
    plan = data.cells().select("i", "j")._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "IsNotNull(v)" in pushed and "LessThan(j,10000)" in pushed
    plan2 = data.valid_features().select("row_id")._jdf.queryExecution().executedPlan().toString()
    assert "loaded_at" not in plan2.split("ReadSchema")[1]


@pytest.mark.parametrize("block_elements", [1 << 23, 4000])
def test_large_weight_sets_give_the_same_scores(spark, block_elements):
    rng = np.random.default_rng(8)
    x, w = rng.normal(size=(40, 32)), rng.normal(size=(2100, 32))  # more than is inlined
    x[3, 5], x[4, 0], w[7, 1] = np.nan, np.inf, 0
    rows = dense(spark, x).union(dense(spark, x[:2])).union(spark.createDataFrame([(99, None)], "row_id long, vec array<double>"))
    weights = spark.createDataFrame([(f"w_{k}", v.tolist()) for k, v in enumerate(w)], "name string, vec array<double>")
    found = row_scores(rows, weights, 32, block_elements=block_elements).toPandas()
    assert len(found) == 42 * 2100 and found["row_id"].max() == 39
    with np.errstate(all="ignore"):
        expected = x @ w.T
    places = found["name"].str[2:].astype(int)
    assert np.allclose(found["score"], expected[found["row_id"], places], equal_nan=True)
    with pytest.raises(Exception, match="expected 32 elements"):
        row_scores(dense(spark, np.ones((1, 31))), weights, 32).collect()
