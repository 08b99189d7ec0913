"""Vector arithmetic as Spark column expressions.

Every function takes and returns :class:`pyspark.sql.Column` objects, so the
work stays in Spark's generated code.  Sizes are never checked here:
``zip_with`` pads a shorter array with nulls, so callers validate widths
first (see :mod:`tessera.functions.validation`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vectors above this many elements are not inlined into a plan as literals.
MAX_INLINE_ELEMENTS = 1 << 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_literal(values: Sequence[float]) -> Column:
    """A constant ``ARRAY<DOUBLE>`` column; NaN and infinity are kept."""
    if len(values) > MAX_INLINE_ELEMENTS:
        raise ValueError(f"vector of {len(values)} elements is too large to inline")
    return F.array(*[F.lit(float(x)) for x in values]).cast("array<double>") if values else F.array().cast("array<double>")


def add(x: Column | str, y: Column | str) -> Column:
    """Element-wise ``x + y``."""
    return F.zip_with(_col(x), _col(y), lambda a, b: a + b)


def subtract(x: Column | str, y: Column | str) -> Column:
    """Element-wise ``x - y``."""
    return F.zip_with(_col(x), _col(y), lambda a, b: a - b)


def slice0(x: Column | str, offset: int, length: int) -> Column:
    """Elements ``offset .. offset + length - 1`` (zero-based)."""
    return F.slice(_col(x), offset + 1, length)
