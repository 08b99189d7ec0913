"""Tables stored by key join without a shuffle; correlations from them match NumPy."""

import numpy as np
import pytest

from tessera.plans.correlations import feature_term_correlations, run_feature_term_correlations
from tessera.sources.keyed import read_keyed, write_keyed


def test_tables_divided_alike_join_without_exchange(spark, scratch):
    left = spark.range(500).selectExpr("id % 300 as row_id", "id as `a b`").repartition(7)
    right = spark.range(200).selectExpr("id * 2 as row_id", "array(id) as c")
    expected = left.join(right, "row_id").count()
    stored = [write_keyed(df, f"{scratch}/it's {k}", "row_id", 4) for k, df in enumerate((left, right))]
    reread = [read_keyed(spark, f"{scratch}/it's {k}") for k in (0, 1)]
    for a, b in (stored, reread):
        joined = a.hint("merge").join(b, "row_id")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == expected
    with pytest.raises(FileExistsError):
        write_keyed(left, f"{scratch}/it's 0", "row_id", 4)


def test_correlations_match_numpy(spark, scratch):
    rng = np.random.default_rng(5)
    x, t = rng.normal(1000, 1, (50, 4)), rng.integers(0, 3, (50, 9)).astype(float)
    x[:, 2] = 7
    t[:, 3], t[:, 4], t[:, 5] = 0, 2, x[:, 0]
    rows = [(u, x[u].tolist()) for u in range(50)] + [(77, [0.0] * 4)]
    held = [(u, [k for k in range(8, -1, -1) if t[u, k] or k == 1], [float(t[u, k]) for k in range(8, -1, -1) if t[u, k] or k == 1]) for u in range(50)]
    features = spark.createDataFrame(rows, "row_id long, vec array<double>").repartition(3)
    terms = spark.createDataFrame(held + [(78, [3], [5.0])], "row_id long, idx array<int>, vals array<double>")
    found = {(r.feature, r.term): (r.n_users, r.r) for r in feature_term_correlations(features, terms, 4, 9).collect()}
    assert found.keys() == {(k, j) for k in (0, 1, 3) for j in (0, 1, 2, 5, 6, 7, 8)}
    for (k, j), (n, r) in found.items():
        assert n == np.count_nonzero(t[:, j]) and r == pytest.approx(np.corrcoef(x[:, k], t[:, j])[0, 1], abs=1e-8)
    assert feature_term_correlations(features.limit(0), terms, 4, 9).count() == 0


def test_job_stores_both_matrices(spark, data_root, scratch):
    done = run_feature_term_correlations(spark, f"{data_root}/sf0.001", f"{scratch}/out", 4)
    assert done.output.filter("abs(r) > 1.000001 or r is null").count() == 0 < done.output.count()
    assert read_keyed(spark, f"{scratch}/out/terms").count() > 0
