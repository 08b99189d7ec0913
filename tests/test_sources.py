"""Weight sets, single-vector files and validation reasons."""

import pytest

from tessera.functions.validation import cell_reason, dense_reason, sparse_reason
from tessera.sources.vectors import last_vectors, offset_vector
from tessera.sources.weights import load_weights, read_weight_files, weight_report

WEIGHTS = "file string, pos int, name string, vec array<double>"


def test_weights_keep_part_files_and_last_record(spark):
    rec = spark.createDataFrame(
        [
            ("part-00000", 0, "a", [1.0, 0.0]),
            ("part-00001", 0, "a", [2.0, 0.0]),
            ("part-00001", 1, "a", [3.0, 0.0]),
            ("part-00001", 2, "short", [1.0]),
            ("part-00000", 1, "b ", [0.0, 1.0]),
            (".part-00003.crc", 0, "a", [9.0, 9.0]),
            ("weights-old", 0, "old", [9.0, 9.0]),
        ],
        WEIGHTS,
    )
    got = {r.name: r.vec for r in load_weights(rec, 2).collect()}
    assert got == {"a": [3.0, 0.0], "b ": [0.0, 1.0]}
    rep = weight_report(rec, 2)
    assert rep.overridden == ["a"] and rep.rejected == ["short"]
    assert rep.ignored_files == [".part-00003.crc", "weights-old"]


def test_weight_files_on_disk(spark, scratch):
    good = spark.createDataFrame([("x", [1.0, 2.0]), ("y", [3.0, 4.0])], "name string, vec array<double>")
    good.coalesce(1).write.parquet(f"{scratch}/w")
    rec = read_weight_files(spark, f"{scratch}/w")
    assert sorted((r.name, r.pos) for r in rec.collect()) == [("x", 0), ("y", 1)]


def test_offset_vector_last_record_wins(spark):
    rec = spark.createDataFrame(
        [("f", 0, 1, [1.0, 1.0]), ("f", 1, 1, [2.0, 2.0]), ("bad", 0, 1, [1.0])],
        "file string, pos int, row_key int, vec array<double>",
    )
    assert offset_vector(rec, "f", 2) == [2.0, 2.0]
    with pytest.raises(ValueError, match="non-null"):
        offset_vector(rec, "bad", 2)
    with pytest.raises(ValueError, match="not found"):
        offset_vector(rec, "missing", 2)
    flags = {r.file: (r.pos, r.n_records, r.valid) for r in last_vectors(rec, 2).collect()}
    assert flags == {"f": (1, 2, True), "bad": (0, 1, False)}


def test_dense_reasons_in_order(spark):
    df = spark.createDataFrame(
        [(1, None), (2, [1.0]), (3, [1.0, None]), (4, [None]), (5, [float("nan"), 1.0])], "row_id long, vec array<double>"
    )
    got = {r.row_id: r.reason for r in df.select("row_id", dense_reason("vec", 2).alias("reason")).collect()}
    assert got == {1: "null_vec", 2: "wrong_length", 3: "null_element", 4: "wrong_length", 5: None}


def test_sparse_reasons_in_order(spark):
    df = spark.createDataFrame(
        [
            (1, 5, None, [1.0]),
            (2, 5, [0, 1], [1.0]),
            (3, 5, [0, None], [1.0, 2.0]),
            (4, 4, [0], [1.0]),
            (5, 5, [5], [1.0]),
            (6, 5, [1, 1], [1.0, 2.0]),
            (7, 5, [3, 0], [0.0, 2.0]),
            (8, 5, [], []),
        ],
        "row_id long, size int, idx array<int>, vals array<double>",
    )
    got = {r.row_id: r.reason for r in df.select("row_id", sparse_reason(5).alias("reason")).collect()}
    assert got == {
        1: "null_arrays", 2: "length_mismatch", 3: "null_value", 4: "bad_size",
        5: "index_out_of_range", 6: "repeated_index", 7: None, 8: None,
    }


def test_cell_reasons(spark):
    df = spark.createDataFrame([(1, 1, None), (1, -1, 1.0), (1, 10, 2.0), (1, 3, float("nan"))], "i long, j long, v double")
    got = [r.reason for r in df.select(cell_reason(10).alias("reason")).collect()]
    assert got == ["null_v", "bad_item", "bad_item", None]
