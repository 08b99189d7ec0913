"""The check of planned products against literal counts."""

from helpers import ENTRIES, FEATURES, SPARSE
from tessera.plans.inputs import MatrixData
from tessera.plans.shapes import check_products

DIMS = "dir string, file string, line_no int, line string"


def write(spark, folder):
    tables = {
        "user_cells": ([(0, 0, 1.0), (2, 3, None), (2, 3, None), (3, 0, 1.0), (-1, 0, 1.0), (0, 4, 1.0), (0, 5, 1.0)], ENTRIES),
        "user_terms": ([(0, 3, [0, 2], [1.0, 1.0]), (1, 3, [3], [1.0]), (1, 3, None, None), (2, 4, [0], [1.0]), (3, 3, [], []), (2, 3, [None], [1.0])], SPARSE),
        "user_features": ([(0, [1.0, 2.0], None), (1, None, None), (1, [1.0], None), (9, None, None), (9, [], None)], FEATURES),
        "item_groups": ([(0, 0, 1.0), (3, 1, 1.0), (4, 0, 1.0), (0, 2, 1.0)], ENTRIES),
        "dim_files": (
            [
                ("dims", "a", 1, '{"users": 3, "items": 4, "terms": 3}'),
                ("dims", "a", 2, '{"users": 8}'),
                ("dims", "b", 1, ' {"features": "2", "groups": 2} '),
                ("dims", "_SUCCESS", None, None),
                ("dims_override", "a", 1, '{"items": 5}'),
            ],
            DIMS,
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def found(df):
    return {(r.product, r.operand): tuple(r)[2:] for r in df.collect()}


def test_every_operand_is_held_against_its_own_shape(spark, scratch):
    write(spark, scratch)
    expected = {
        ("items_terms", "left"): (3, 4, 4, True),
        ("items_terms", "right"): (3, 3, 3, True),
        ("features_items", "left"): (3, 2, 3, True),
        ("features_items", "right"): (3, 4, 4, True),
        ("users_groups", "left"): (3, 5, 3, False),
        ("users_groups", "right"): (4, 2, 2, False),
    }
    assert found(check_products(MatrixData(spark, scratch))) == expected
    literal = {("users_groups", "left"): (None, 4), ("items_terms", "right"): (4, None)}
    expected |= {
        ("users_groups", "left"): (3, 4, 4, True),
        ("users_groups", "right"): (4, 2, 2, True),
        ("items_terms", "left"): (3, 4, 4, False),
        ("items_terms", "right"): (4, 3, 2, False),
    }
    assert found(check_products(MatrixData(spark, scratch), literal)) == expected
