"""Single-vector files: the vector a subtraction or projection uses.

Each file holds records keyed 1; the record read last (greatest position)
is the file's vector.  The key itself is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.validation import dense_valid


def last_vectors(records: DataFrame, width: int = 32) -> DataFrame:
    """One row per file: ``file, pos, vec, n_records, valid`` for its last record."""
    return (
        records.groupBy("file")
        .agg(F.max(F.struct("pos", "vec")).alias("last"), F.count(F.lit(1)).alias("n_records"))
        .select(
            "file",
            F.col("last.pos").alias("pos"),
            F.col("last.vec").alias("vec"),
            "n_records",
            dense_valid("last.vec", width).alias("valid"),
        )
    )


def offset_vector(records: DataFrame, file: str, width: int = 32) -> list[float]:
    """The vector of ``file`` as a Python list; raises unless it is valid.

    Only the one winning row reaches the driver, and its width is checked.
    """
    rows = last_vectors(records.filter(F.col("file") == file), width).collect()
    if not rows:
        raise ValueError(f"offset vector file not found: {file!r}")
    row = rows[0]
    if not row.valid:
        n = None if row.vec is None else len(row.vec)
        raise ValueError(
            f"offset vector in {file!r} must have {width} non-null elements, found {n}"
        )
    return [float(x) for x in row.vec]
