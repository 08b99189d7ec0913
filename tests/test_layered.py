"""Tables that grow by layers: every portion counts once, and large old layers stay untouched."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.plans import jobs as J
from tessera.sources.layered import LayeredTable

RECORDS = "i long, j long, v double"


def totals(spark, path):
    return {(r.i, r.j): (r.v, r.n_records) for r in J.read_cells_table(spark, path).collect()}


def test_many_portions_equal_their_sum(spark, scratch):
    table, rng, want = f"{scratch}/cells", random.Random(1), Counter()
    for k in range(9):
        rows = [(rng.randrange(4), rng.randrange(4), float(rng.randrange(9))) for _ in range(rng.choice([1, 30]))]
        for _ in range(2):
            applied = J.merge_cells(spark, spark.createDataFrame(rows, RECORDS), table, f"portion {k}")["applied"]
        assert not applied
        for i, j, v in rows:
            want[i, j, "v"] += v
            want[i, j, "n"] += 1
    assert totals(spark, table) == {(i, j): (want[i, j, "v"], n) for (i, j, what), n in want.items() if what == "n"}
    layered = J.cell_totals_table(spark, table)
    assert len(layered.layers()) < 9 and layered.replaced()
    assert all(layered.has(f"portion {k}") for k in range(9)) and not layered.has("portion 9")


def test_small_portion_leaves_the_large_layer_alone(spark, scratch):
    table = f"{scratch}/cells"
    large = spark.range(20_000).select("id", (F.col("id") % 100).alias("j"), F.rand(1).alias("v")).toDF("i", "j", "v")
    J.merge_cells(spark, large, table, "large")
    first = J.cell_totals_table(spark, table).layers()
    for k in range(3):
        J.merge_cells(spark, spark.createDataFrame([(0, 0, 1.0)], RECORDS), table, f"small {k}")
    after = J.cell_totals_table(spark, table)
    assert after.layers()[0] == first[0] and len(after.layers()) == 2
    assert not set(first) & set(after.replaced())
    assert totals(spark, table)[0, 0][1] == 4 and len(totals(spark, table)) == 20_000


def test_failed_merge_leaves_nothing_and_can_run_again(spark, scratch):
    table = LayeredTable(spark, f"{scratch}/t", "i long", lambda rows: rows.distinct())
    assert table.read().count() == 0 and not table.has("a")
    with pytest.raises(Exception, match="made to fail"):
        table.merge(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("i")), "a")
    assert not table.layers() and not [n for n in os.listdir(scratch) if n != "t"]
    assert table.merge(spark.range(3).toDF("i"), "a") and not table.merge(spark.range(5).toDF("i"), "a")
    assert table.read().count() == 3


def test_empty_portion_counts_as_applied(spark, scratch):
    table = f"{scratch}/cells"
    nothing = spark.createDataFrame([], RECORDS)
    assert J.merge_cells(spark, nothing, table, "none")["applied"] and not J.merge_cells(spark, nothing, table, "none")["applied"]
    assert totals(spark, table) == {}
