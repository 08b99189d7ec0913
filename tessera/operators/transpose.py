"""Transpose: swap the row and column positions of a matrix.

Kept as entries, a transpose is a projection with no shuffle.  Packing the
result into rows gathers one row per former column; such a row can be as
long as the former row count, so it is gathered in sorted pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.layout import entries_to_chunks, entries_to_sparse_rows

# Positions gathered and sorted together when packing long transposed rows.
PACK_BLOCK = 1 << 16


def transpose_entries(entries: DataFrame) -> DataFrame:
    """``i, j, v`` with ``i`` and ``j`` swapped."""
    return entries.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def transpose_to_rows(entries: DataFrame, n_rows: int, size_type: str = "long") -> DataFrame:
    """Transposed matrix as sparse rows ``row_id, size, idx, vals``; ``size`` = ``n_rows``.

    A former column with no non-zero value gives no row.
    """
    nonzero = transpose_entries(entries).filter(F.col("v") != 0)
    return entries_to_sparse_rows(nonzero, n_rows, size_type=size_type, block=PACK_BLOCK)


def transpose_to_chunks(entries: DataFrame, n_rows: int, positions: int = PACK_BLOCK) -> DataFrame:
    """As :func:`transpose_to_rows`, but with every row in numbered chunks of bounded length."""
    return entries_to_chunks(transpose_entries(entries).filter(F.col("v") != 0), n_rows, positions)
