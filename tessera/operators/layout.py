"""Conversions between the three matrix layouts.

Entries cannot hold an all-zero row, so going from rows to entries drops
such rows; callers that need every row keep the row ids beside the entries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows densified per NumPy block inside a task (bounds task memory).
DENSE_BLOCK_ROWS = 256


def dense_to_entries(rows: DataFrame, vec: str = "vec", key: str = "row_id") -> DataFrame:
    """``i, j, v`` for every element of every dense row that is not exactly 0.

    NaN and infinity are kept as entries.
    """
    return (
        rows.select(F.col(key).alias("i"), F.posexplode(vec).alias("j", "v"))
        .filter(F.col("v") != 0)
        .select(F.col("i").cast("long"), F.col("j").cast("long"), "v")
    )


def sparse_to_entries(rows: DataFrame, key: str = "row_id") -> DataFrame:
    """``i, j, v`` for every stored value of every sparse row that is not exactly 0."""
    return (
        rows.select(
            F.col(key).alias("i"),
            F.inline(F.arrays_zip(F.col("idx").alias("j"), F.col("vals").alias("v"))),
        )
        .filter(F.col("v") != 0)
        .select(F.col("i").cast("long"), F.col("j").cast("long"), "v")
    )


def entries_to_sparse_rows(
    entries: DataFrame,
    size: int,
    size_type: str = "int",
    index_type: str = "long",
    block: int | None = None,
) -> DataFrame:
    """One sparse row per row index ``i``, positions ascending.

    Returns ``row_id, size, idx, vals``.  A row holds at most ``size`` values.
    With ``block`` set, each row is first gathered and sorted in pieces of
    ``block`` consecutive positions in parallel, then the sorted pieces are
    joined in order, which spreads the sorting of very long rows.
    """
    if block:
        pieces = entries.groupBy("i", F.floor(F.col("j") / block).alias("b")).agg(
            F.array_sort(F.collect_list(F.struct("j", "v"))).alias("p")
        )
        packed = pieces.groupBy("i").agg(
            F.flatten(
                F.transform(F.array_sort(F.collect_list(F.struct("b", "p"))), lambda x: x["p"])
            ).alias("p")
        )
    else:
        packed = entries.groupBy("i").agg(F.array_sort(F.collect_list(F.struct("j", "v"))).alias("p"))
    return packed.select(
        F.col("i").alias("row_id"),
        F.lit(size).cast(size_type).alias("size"),
        F.transform("p", lambda x: x["j"]).cast(f"array<{index_type}>").alias("idx"),
        F.transform("p", lambda x: x["v"]).alias("vals"),
    )


def entries_to_chunks(entries: DataFrame, size: int, positions: int) -> DataFrame:
    """Sparse rows in numbered chunks, for rows that are too long for one task.

    Returns ``row_id, chunk, size, idx, vals``.  A chunk covers ``positions``
    positions of its row, the first one those from 0 on, and chunks without
    values are left out.  A chunk is a sparse row by itself, so
    :func:`sparse_to_entries` reads them as well.
    """
    chunk = F.floor(F.col("j") / positions).alias("chunk")
    packed = entries.groupBy(F.col("i").alias("row_id"), chunk).agg(F.array_sort(F.collect_list(F.struct("j", "v"))).alias("p"))
    return packed.select("row_id", "chunk", F.lit(size).cast("long").alias("size"), F.col("p.j").alias("idx"), F.col("p.v").alias("vals"))


def sparse_to_dense(rows: DataFrame, size: int, key: str = "row_id") -> DataFrame:
    """Dense ``row_id, vec`` of ``size`` doubles for each valid sparse row.

    The scatter runs on Arrow batches with NumPy, a block of rows at a time.
    """

    def scatter(batches):
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            keys = rb.column(0)
            idx, vals = rb.column(1), rb.column(2)
            for lo in range(0, n, DENSE_BLOCK_ROWS):
                hi = min(n, lo + DENSE_BLOCK_ROWS)
                bi, bv = idx.slice(lo, hi - lo), vals.slice(lo, hi - lo)
                lengths = bi.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                flat_i = bi.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                flat_v = bv.flatten().to_numpy(zero_copy_only=False)
                m = hi - lo
                dense = np.zeros((m, size))
                dense[np.repeat(np.arange(m), lengths), flat_i] = flat_v
                offsets = pa.array(np.arange(0, m * size + 1, size, dtype=np.int32))
                vec = pa.ListArray.from_arrays(offsets, pa.array(dense.ravel()))
                yield pa.RecordBatch.from_arrays([keys.slice(lo, m), vec], names=[key, "vec"])

    return rows.select(key, "idx", "vals").mapInArrow(scatter, f"{key} long, vec array<double>")
