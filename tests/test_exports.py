"""Exported SequenceFiles: order, ranges and round trip."""

import math

from tessera.plans import exports
from tessera.sources import files


def test_files_hold_ranges_in_byte_order(spark, scratch):
    keys = [f"{k}_{n}" for k in (1, 10, 2, 100, -5) for n in ("a", "é ", "a_b", "日", "")]
    rows = [(key, v) for key in keys for v in (2.5, -1.0, math.nan, 0.0)] + [("10_a", 2.5)] * 3
    exports.write_sequence_files(spark.createDataFrame(rows, "score_key string, score double").repartition(6), f"{scratch}/out", 4)
    assert len(files.data_files(spark, f"{scratch}/out")) == 4
    found = sorted(exports.read_sequence_files(spark, f"{scratch}/out").collect(), key=lambda r: r.position)
    assert [r.position for r in found] == list(range(len(rows)))
    expected = sorted(rows, key=lambda r: (r[0].encode(), math.isnan(r[1]), r[1]))
    assert [(r.score_key, repr(r.score)) for r in found] == [(k, repr(v)) for k, v in expected]
    file_of = {}
    assert all(file_of.setdefault(r.score_key, r.file_no) == r.file_no for r in found)
    assert [r.file_no for r in found] == sorted(r.file_no for r in found)


def test_job_exports_every_score(spark, data_root):
    done = exports.run_export_scores(spark, f"{data_root}/sf0.001", n_files=3)
    assert done.report["overridden"] and done.report["rejected"]
    assert done.output.select("file_no").distinct().count() == 3
    assert done.output.count() == done.output.select("position").distinct().count() > 0
