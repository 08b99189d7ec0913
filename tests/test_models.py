"""Item similarity, sparse scoring and trained group weights against small exact cases."""

import math

import numpy as np
import pytest

from helpers import ENTRIES, SPARSE
from tessera.operators.scores import sparse_scores
from tessera.sources.weights import resolve_sparse_weights

WEIGHTS = "file string, pos int, name string, size int, idx array<int>, vals array<double>"


@pytest.mark.parametrize("shipped", [1000, 0])
def test_sparse_scores_use_stored_positions_only(spark, shipped):
    rows = spark.createDataFrame(
        [(1, 6, [4, 0], [2.0, 3.0]), (1, 6, [4, 0], [2.0, 3.0]), (2, 6, [1], [math.nan]), (3, 6, [], [])], SPARSE
    )
    weights = spark.createDataFrame([("a", [0, 4], [1.0, 10.0]), ("b", [2], [math.inf]), ("none", [], [])], "name string, idx array<int>, vals array<double>")
    found = sorted(map(tuple, sparse_scores(rows, weights, 6, shipped).collect()))
    per_row = {1: {"a": 23.0}, 2: {}, 3: {}}
    assert found == sorted((r, n, per_row[r].get(n, 0.0)) for r in (1, 1, 2, 3) for n in ("a", "b", "none"))


def test_invalid_last_sparse_weight_removes_its_name(spark):
    records = spark.createDataFrame(
        [
            ("part-0", 0, "a", 6, [1], [1.0]),
            ("part-1", 0, "a", 6, [9], [1.0]),
            ("part-0", 1, "b", 6, [1], [1.0]),
            ("part-0", 2, "b", 6, [2], [5.0]),
            ("side", 0, "c", 6, [2], [5.0]),
        ],
        WEIGHTS,
    )
    usable = resolve_sparse_weights(records, 6).filter("valid").collect()
    assert [(r.name, r.idx, r.n_records) for r in usable] == [("b", [2], 2)]
