"""Cell aggregation: raw ``i, j, v`` records to one value per cell.

Records repeat per cell (corrections, bulk loads, exact copies); a cell's
value is the sum over its records.  Few records share a cell, so sums built
where the records are read would be as many as the records.  These are dealt
by ``(i, j)`` first, over as many tasks as their number asks for: no task's
table of sums grows with the matrix, and a user holding a large share of the
records is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.validation import cell_valid, finite

# Records that one task sums up, in about 200 MB.
RECORDS_PER_TASK = 1_000_000


def valid_records(records: DataFrame, n_items: int, n_users: int | None = None, finite_only: bool = False) -> DataFrame:
    """Records with a non-null value inside the declared range (finite if asked)."""
    ok = cell_valid(n_items, n_users)
    if finite_only:
        ok = ok & finite("v")
    return records.filter(ok)


def by_cell(records: DataFrame, n_records: int | None = None) -> DataFrame:
    """Records with those of one cell in one partition of bounded size; they are counted unless ``n_records`` says roughly how many there are."""
    n = records.count() if n_records is None else n_records
    return records.repartition(max(records.sparkSession.sparkContext.defaultParallelism, -(-n // RECORDS_PER_TASK)), "i", "j")


def aggregate_cells(records: DataFrame, with_counts: bool = False, n_records: int | None = None) -> DataFrame:
    """``i, j, v`` (and ``n_records``) summed per cell; NaN propagates."""
    aggs = [F.sum("v").alias("v")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("n_records"))
    return by_cell(records, n_records).groupBy("i", "j").agg(*aggs)


def matrix_cells(
    records: DataFrame, n_items: int, finite_only: bool = False, n_users: int | None = None, n_records: int | None = None
) -> DataFrame:
    """The user-item matrix as entries: valid records summed per cell."""
    return aggregate_cells(valid_records(records, n_items, n_users, finite_only), n_records=n_records)
