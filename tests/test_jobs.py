"""Jobs: committed folders, file counts and order, replacement, idempotent merges."""

import json
import os
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import FEATURES
from tessera import queries as Q
from tessera.operators.layout import sparse_to_entries
from tessera.plans import jobs as J
from tessera.sources import files


def small(data_root):
    return f"{data_root}/sf0.001"


def parquet_files(path):
    return sorted(f for f in os.listdir(path) if f.endswith(".parquet"))


def test_subtract_writes_sorted_files_and_refuses_existing(spark, data_root, scratch):
    out = f"{scratch}/sub"
    res = J.run_subtract_vector(spark, small(data_root), out, n_files=3)
    assert len(parquet_files(out)) == 3
    for f in parquet_files(out):
        ids = [r.row_id for r in spark.read.parquet(f"{out}/{f}").collect()]
        assert ids == sorted(ids)
    assert not [n for n in os.listdir(scratch) if n.startswith("_staging")]
    with pytest.raises(FileExistsError):
        J.run_subtract_vector(spark, small(data_root), out)
    assert res.report["invalid"] > 0


def test_bad_offset_file_fails_clearly(spark, data_root, scratch):
    with pytest.raises(ValueError, match="32 non-null"):
        J.run_subtract_vector(spark, small(data_root), f"{scratch}/x", file="bad/part-00000")


def test_column_means_replace_earlier_output(spark, data_root, scratch):
    out = f"{scratch}/means"
    a = J.run_column_means(spark, small(data_root), out).output.collect()
    b = J.run_column_means(spark, small(data_root), out).output.collect()
    assert len(a) == len(b) == 1 and a[0].row_id == 1 and len(a[0].vec) == 32


def test_center_sums_to_zero(spark, data_root, scratch):
    rows = np.array([r.vec for r in J.run_center(spark, small(data_root), f"{scratch}/c").output.collect()])
    finite = np.all(np.isfinite(rows), axis=0)
    assert np.allclose(rows[:, finite].sum(axis=0), 0, atol=1e-7)


def test_roundtrip_exact_files(spark, data_root, scratch):
    res = J.run_matrix_roundtrip(spark, small(data_root), f"{scratch}/m", n_files=8)
    assert res.report["files"] == 8


def test_score_key_split_keeps_names(spark):
    df = spark.createDataFrame([("12_b_2", 1.0), ("3_Ünter wegs ", 2.0)], "score_key string, score double")
    got = [(r.row_id, r.name) for r in J.split_score_key(df).collect()]
    assert got == [(12, "b_2"), (3, "Ünter wegs ")]


def test_dot_scores_report(spark, data_root, scratch):
    res = J.run_dot_scores(spark, small(data_root), f"{scratch}/s")
    assert "short_vec" in res.report["rejected"] and "churn" in res.report["overridden"]
    assert res.output.select("name").distinct().count() == 9


def test_upsert_rerun_leaves_snapshot_unchanged(spark, data_root, scratch):
    table = f"{scratch}/snap"
    a = J.run_feature_snapshot_upsert(spark, small(data_root), table)
    b = J.run_feature_snapshot_upsert(spark, small(data_root), table)
    assert a.report["applied"] and not b.report["applied"]
    assert a.output.count() == b.output.count()


def test_cells_merge_rerun_not_counted_twice(spark, data_root, scratch):
    table = f"{scratch}/cells"
    a = J.run_cells_merge(spark, small(data_root), table).output.agg(F.sum("n_records")).collect()[0][0]
    b = J.run_cells_merge(spark, small(data_root), table).output.agg(F.sum("n_records")).collect()[0][0]
    assert a == b


def test_transpose_quarantines_out_of_shape(spark, data_root, scratch):
    res = J.run_transpose(spark, small(data_root), f"{scratch}/t", n_files=2)
    assert res.report["shape"] == (170, 10240) and res.report["quarantined"] > 0
    assert len(files.data_files(spark, f"{scratch}/t/rows")) == 2


def test_covariance_needs_two_rows(spark, scratch, data_root):
    one = spark.read.parquet(f"{small(data_root)}/user_features.parquet").filter(F.size("vec") == 32).limit(1)
    folder = f"{scratch}/data"
    one.write.parquet(f"{folder}/user_features.parquet")
    with pytest.raises(ValueError, match="at least two"):
        J.run_covariance(spark, folder, f"{scratch}/cov")


def test_side_results_are_written(spark, data_root, scratch):
    loaded = J.run_load_weights(spark, small(data_root), f"{scratch}/report.json")
    names = {r["name"] for r in loaded.output.collect()}
    with open(f"{scratch}/report.json") as f:
        written = json.load(f)
    assert written == loaded.report and written["overridden"] and not names & set(written["rejected"])

    centred = Q.center_snapshot(spark, small(data_root), f"{scratch}/mean")
    (mean,) = spark.read.parquet(f"{scratch}/mean").collect()
    assert mean.row_id == 1 and len(mean.vec) == 32 and centred.count() > 0


def test_conflicting_latest_versions_are_listed(spark, scratch):
    day = datetime(2024, 1, 1)
    rows = [(1, [1.0] * 32, day), (1, [2.0] * 32, day), (2, [1.0] * 32, day), (2, [1.0] * 32, day)]
    spark.createDataFrame(rows, FEATURES).write.parquet(f"{scratch}/user_features.parquet")
    merged = J.run_feature_snapshot_upsert(spark, scratch)
    assert [r.row_id for r in merged.output.collect()] == [2]
    assert [r.row_id for r in spark.read.parquet(merged.report["conflicts_path"]).collect()] == [1]


def test_products_refuse_shapes_that_do_not_fit(spark, data_root, scratch):
    with pytest.raises(ValueError, match="row counts differ: 170 and 171"):
        J.run_transpose_multiply(spark, small(data_root), f"{scratch}/a", terms_shape=(171, None))
    with pytest.raises(ValueError, match="inner dimensions differ: 9999 and 10000"):
        J.run_multiply(spark, small(data_root), f"{scratch}/b", cells_shape=(None, 9999))
    with pytest.raises(Exception, match="column outside 0 to 99"):
        J.run_transpose_multiply(spark, small(data_root), f"{scratch}/c", terms_shape=(None, 100))
    assert not os.listdir(scratch)


def test_input_tag_follows_the_files_and_not_the_folder_time(spark, scratch):
    table = f"{scratch}/table"
    spark.range(3).write.parquet(table)
    tag = J.input_tag(spark, table)
    os.utime(table, (1, 1))
    assert J.input_tag(spark, table) == tag
    spark.range(3).write.mode("append").parquet(table)
    assert J.input_tag(spark, table) != tag


def test_long_rows_are_written_in_chunks_of_separate_files(spark, data_root, scratch):
    whole = J.run_transpose(spark, small(data_root), f"{scratch}/rows", 4)
    parts = J.run_transpose(spark, small(data_root), f"{scratch}/chunks", 4, chunk_positions=50)
    assert parts.output.agg(F.max(F.size("idx"))).first()[0] <= 50
    assert parts.output.filter("exists(idx, x -> floor(x / 50) != chunk)").count() == 0
    a, b = (sparse_to_entries(r.output) for r in (whole, parts))
    assert a.count() == b.count() > 0 and a.exceptAll(b).count() == 0
    ranges = whole.output.groupBy(F.input_file_name()).agg(F.min("row_id").alias("a"), F.max("row_id").alias("b")).sort("a").collect()
    assert len(ranges) == 4 and all(x.b < y.a for x, y in zip(ranges, ranges[1:]))
