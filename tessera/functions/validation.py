"""Validity rules for the three matrix layouts, as column expressions.

Each rule comes in two forms: a boolean predicate for filtering and a
``reason`` expression naming the first rule a record breaks (null when the
record is valid), so that quarantine tables say why a record was set aside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dense_reason(vec: str = "vec", width: int = 32) -> Column:
    """First failing rule of a dense row: ``null_vec``, ``wrong_length``, ``null_element``."""
    v = F.col(vec)
    return (
        F.when(v.isNull(), F.lit("null_vec"))
        .when(F.size(v) != width, F.lit("wrong_length"))
        .when(F.exists(v, lambda x: x.isNull()), F.lit("null_element"))
    )


def dense_valid(vec: str = "vec", width: int = 32) -> Column:
    """True when ``vec`` is non-null with exactly ``width`` non-null elements."""
    v = F.col(vec)
    return v.isNotNull() & (F.size(v) == width) & ~F.exists(v, lambda x: x.isNull())


def if_width(vec: Column, width: int, result: Column, result_type: str) -> Column:
    """``result`` where ``vec`` is null or has ``width`` elements; any other row fails the query."""
    message = F.concat(F.lit(f"expected {width} elements, found "), F.size(vec).cast("string"))
    return F.when(vec.isNull() | (F.size(vec) == width), result).otherwise(F.raise_error(message).cast(result_type))


def dense_finite(vec: str = "vec") -> Column:
    """True when every element is finite (no NaN, no infinity)."""
    return F.forall(
        F.col(vec), lambda x: ~F.isnan(x) & (x != float("inf")) & (x != float("-inf"))
    )


def sparse_reason(size: int = 5000) -> Column:
    """First failing rule of a sparse row over ``row_id, size, idx, vals``.

    Order: ``null_arrays``, ``length_mismatch``, ``null_value``, ``bad_size``,
    ``index_out_of_range``, ``repeated_index``.  Empty arrays, explicit zeros
    and unsorted indices are valid.
    """
    idx, vals = F.col("idx"), F.col("vals")
    return (
        F.when(idx.isNull() | vals.isNull(), F.lit("null_arrays"))
        .when(F.size(idx) != F.size(vals), F.lit("length_mismatch"))
        .when(
            F.exists(idx, lambda x: x.isNull()) | F.exists(vals, lambda x: x.isNull()),
            F.lit("null_value"),
        )
        .when(F.col("size").isNull() | (F.col("size") != size), F.lit("bad_size"))
        .when(F.exists(idx, lambda x: (x < 0) | (x >= F.col("size"))), F.lit("index_out_of_range"))
        .when(F.size(F.array_distinct(idx)) != F.size(idx), F.lit("repeated_index"))
    )


def sparse_valid(size: int = 5000) -> Column:
    """True when a sparse row passes every rule of :func:`sparse_reason`."""
    return sparse_reason(size).isNull()


def cell_reason(n_items: int, n_users: int | None = None) -> Column:
    """First failing rule of an entry: ``null_v``, then ``bad_item``, then ``bad_user``."""
    r = F.when(F.col("v").isNull(), F.lit("null_v")).when(
        (F.col("j") < 0) | (F.col("j") >= n_items), F.lit("bad_item")
    )
    if n_users is not None:
        r = r.when((F.col("i") < 0) | (F.col("i") >= n_users), F.lit("bad_user"))
    return r


def cell_valid(n_items: int, n_users: int | None = None) -> Column:
    """True for an entry with a non-null value inside the declared range."""
    ok = F.col("v").isNotNull() & (F.col("j") >= 0) & (F.col("j") < n_items)
    if n_users is not None:
        ok = ok & (F.col("i") >= 0) & (F.col("i") < n_users)
    return ok


def finite(c: str = "v") -> Column:
    """True for a non-null, finite double."""
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x) & (x != float("inf")) & (x != float("-inf"))
