"""Latest-version snapshots: tie conflicts, null times, copies, arrival order."""

import datetime as dt

from tessera.operators import snapshot as S

from helpers import FEATURES

T1 = dt.datetime(2026, 1, 1)
T2 = dt.datetime(2026, 2, 1)


def versions(spark, rows):
    return spark.createDataFrame(rows, FEATURES)


def snap(df):
    return {r.row_id: (r.vec, r.loaded_at) for r in S.latest_snapshot(df).collect()}


def test_latest_wins_and_null_time_is_oldest(spark):
    df = versions(spark, [(1, [1.0], T1), (1, [2.0], T2), (1, [3.0], None), (2, [5.0], None)])
    assert snap(df) == {1: ([2.0], T2), 2: ([5.0], None)}


def test_conflicting_tie_is_left_out_identical_tie_counts_once(spark):
    df = versions(spark, [(1, [1.0], T2), (1, [2.0], T2), (1, [0.0], T1), (2, [4.0], T2), (2, [4.0], T2)])
    assert snap(df) == {2: ([4.0], T2)}
    assert [r.row_id for r in S.conflicts_from_state(S.merge_state(df)).collect()] == [1]


def test_nan_vectors_are_identical(spark):
    nan = float("nan")
    df = versions(spark, [(1, [nan], T1), (1, [nan], T1)])
    assert list(snap(df)) == [1]


def test_merge_in_portions_equals_merge_at_once_and_is_idempotent(spark):
    rows = [(1, [1.0], T2), (1, [9.0], T1), (2, [1.0], T1), (2, [3.0], T1), (3, [7.0], None)]
    whole = snap(versions(spark, rows))
    state = None
    for part in ([rows[1], rows[2]], [rows[0]], [rows[3], rows[4]], [rows[0]]):
        state = S.merge_state(versions(spark, part), state)
    assert {r.row_id: (r.vec, r.loaded_at) for r in S.snapshot_from_state(state).collect()} == whole
    assert whole == {1: ([1.0], T2), 3: ([7.0], None)}
