"""Streams equal their batch results whatever the portioning, and restart exactly."""

import datetime as dt

from tessera.plans import jobs as J
from tessera.sources import tables as TB
from tessera.streaming import jobs as SJ

from helpers import FEATURES


def feature_files(spark, scratch, portions=3):
    t = dt.datetime(2026, 3, 1)
    rows = [(i % 7, [float(i), 1.0], t + dt.timedelta(hours=i % 5)) for i in range(40)]
    rows += [(99, None, t), (98, [1.0], t), (97, [None, 1.0], t)]
    path = f"{scratch}/arrivals"
    spark.createDataFrame(rows, FEATURES).repartition(portions).write.parquet(path)
    return path


def paths(scratch, name):
    return SJ.StreamPaths(f"{scratch}/{name}/out", f"{scratch}/{name}/ck")


def test_scores_restart_exactly(spark, scratch):
    src = feature_files(spark, scratch)
    w = [("a", [1.0, 0.0]), ("b", [0.5, 2.0])]
    once = paths(scratch, "once")
    SJ.dot_scores_stream(spark, SJ.read_stream(spark, src, TB.USER_FEATURES), w, once, width=2)
    twice = paths(scratch, "twice")
    SJ.dot_scores_stream(spark, SJ.read_stream(spark, src, TB.USER_FEATURES), w, twice, width=2, stop_after=1)
    SJ.dot_scores_stream(spark, SJ.read_stream(spark, src, TB.USER_FEATURES), w, twice, width=2)
    a = sorted(map(tuple, SJ.read_sink(spark, once.output, TB.SCORES).collect()))
    b = sorted(map(tuple, SJ.read_sink(spark, twice.output, TB.SCORES).collect()))
    assert a == b and len(a) == 80


def test_running_means_equal_batch(spark, scratch):
    src = feature_files(spark, scratch, portions=4)
    out = paths(scratch, "means")
    SJ.column_means_stream(spark, SJ.read_stream(spark, src, TB.USER_FEATURES), out, width=2)
    got = {r.j: (r.n, r.mean) for r in SJ.read_latest_epoch(spark, out.output, SJ.MEANS_SCHEMA).collect()}
    assert got == {0: (40, 19.5), 1: (40, 1.0)}


def test_upsert_stream_equals_batch_snapshot(spark, scratch):
    src = feature_files(spark, scratch, portions=4)
    table = f"{scratch}/snap"
    SJ.feature_upsert_stream(spark, SJ.read_stream(spark, src, TB.USER_FEATURES), table, f"{scratch}/q", f"{scratch}/ck", width=2)
    from tessera.operators.snapshot import latest_snapshot
    from tessera.functions.validation import dense_valid

    batch = latest_snapshot(spark.read.parquet(src).filter(dense_valid("vec", 2)))
    assert sorted(map(tuple, J.read_snapshot(spark, table).collect())) == sorted(map(tuple, batch.collect()))


def test_validation_stream_routes_both_ways(spark, scratch):
    src = feature_files(spark, scratch)
    clean, quarantine = paths(scratch, "clean"), paths(scratch, "quar")
    SJ.validate_features_stream(spark, SJ.read_stream(spark, src, TB.USER_FEATURES), clean, quarantine, width=2)
    reasons = sorted(r.reason for r in spark.read.parquet(quarantine.output).collect())
    assert reasons == ["null_element", "null_vec", "wrong_length"]
    assert spark.read.parquet(clean.output).count() == 40


def test_second_stream_adds_to_the_same_tables(spark, scratch):
    table, quarantine = f"{scratch}/cells", f"{scratch}/q"
    for k, rows in enumerate([[(1, 2, 3.0), (5, 99999, 1.0)], [(1, 2, 4.0), (2, 3, 1.0), (6, -1, 1.0)]]):
        src = f"{scratch}/arrivals-{k}"
        spark.createDataFrame(rows, "i long, j long, v double").coalesce(1).write.parquet(src)
        for _ in range(2):
            SJ.cells_merge_stream(spark, SJ.read_stream(spark, src, TB.USER_CELLS), table, quarantine, f"{scratch}/ck-{k}")
    assert sorted((r.i, r.j, r.v) for r in J.read_cells_table(spark, table).collect()) == [(1, 2, 7.0), (2, 3, 1.0)]
    assert sorted(r.i for r in spark.read.parquet(f"{quarantine}/*").collect()) == [5, 6]


def test_second_stream_publishes_its_means(spark, scratch):
    src, out = feature_files(spark, scratch), f"{scratch}/means"
    for k in range(2):
        SJ.column_means_stream(spark, SJ.read_stream(spark, src, TB.USER_FEATURES), SJ.StreamPaths(out, f"{scratch}/ck-{k}"), width=2)
        assert {r.n for r in SJ.read_latest_epoch(spark, out, SJ.MEANS_SCHEMA).collect()} == {40}
    assert len({n.rsplit("-", 1)[0][18:] for n in SJ.files.list_names(spark, out) if n.startswith("version-")}) == 2
