"""Row-wise vector operations on dense rows: subtract or add one vector,
cut a block of positions, narrow the row key.

The vector is a driver-side list of known width (a mean or an offset,
bounded by the row width).  Narrow rows get it inlined as constants in an
unrolled expression, which keeps the whole projection inside generated
code; wider rows use ``zip_with`` against one array constant.  Either way no
join or shuffle touches the matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import vectors as V
from tessera.functions.validation import if_width

# Widths up to this are unrolled into per-element expressions.
UNROLL_LIMIT = 256

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def combine_with_vector(vec: Column, values: Sequence[float], op: str) -> Column:
    """``vec (op) values`` element-wise, ``op`` being ``"-"`` or ``"+"``; fails on another width."""
    if op not in "+-":
        raise ValueError(op)
    if len(values) <= UNROLL_LIMIT:
        elems = [
            (vec[k] - F.lit(float(x))) if op == "-" else (vec[k] + F.lit(float(x)))
            for k, x in enumerate(values)
        ]
        combined = F.array(*elems) if elems else F.array().cast("array<double>")
    else:
        lit = V.vector_literal(values)
        combined = V.subtract(vec, lit) if op == "-" else V.add(vec, lit)
    return if_width(vec, len(values), combined, "array<double>")


def subtract_vector(rows: DataFrame, values: Sequence[float], vec: str = "vec") -> DataFrame:
    """Every row's vector minus ``values``; other columns pass through.

    A row that does not have ``len(values)`` elements is an error.
    """
    return rows.withColumn(vec, combine_with_vector(F.col(vec), values, "-"))


def add_vector(rows: DataFrame, values: Sequence[float], vec: str = "vec") -> DataFrame:
    """Every row's vector plus ``values``, the inverse of :func:`subtract_vector`."""
    return rows.withColumn(vec, combine_with_vector(F.col(vec), values, "+"))


def select_columns(rows: DataFrame, offset: int, length: int, width: int, vec: str = "vec") -> DataFrame:
    """Positions ``offset .. offset + length - 1`` of every row."""
    if offset < 0 or length < 0 or offset + length > width:
        raise ValueError(f"block {offset}+{length} does not fit in width {width}")
    return rows.withColumn(vec, V.slice0(vec, offset, length))


def narrow_row_key(rows: DataFrame, key: str = "row_id") -> DataFrame:
    """Cast the row key to a 32-bit integer, failing on any key out of range."""
    k = F.col(key)
    narrowed = F.when(k.between(INT_MIN, INT_MAX) | k.isNull(), k.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("row key does not fit in 32 bits: "), k.cast("string")))
    )
    return rows.withColumn(key, narrowed.cast("int"))
