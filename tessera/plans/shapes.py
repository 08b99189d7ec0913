"""A check of planned matrix products: do the operands fit each other, and does the data fit their shapes?

Every operand has a declared shape of its own, from literal counts or from
dimension files, as the same matrix may be declared differently for two
products.  Each table is read once, however many operands it serves.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.inputs import MatrixData
from tessera.sources import dimensions as D

Shape = tuple[int, int]


@dataclass(frozen=True)
class Operand:
    """One side of a product: its table, the names of its counts and the folders to look them up, the last one first."""

    product: str
    side: str
    table: str
    counts: tuple[str, str]
    inner: int  # which of the counts must agree with the other operand
    dirs: tuple[str, ...] = ("dims",)


OPERANDS = (
    Operand("items_terms", "left", "user_cells", ("users", "items"), 0),
    Operand("items_terms", "right", "user_terms", ("users", "terms"), 0),
    Operand("features_items", "left", "user_features", ("users", "features"), 0),
    Operand("features_items", "right", "user_cells", ("users", "items"), 0),
    Operand("users_groups", "left", "user_cells", ("users", "items"), 1, ("dims", "dims_override")),
    Operand("users_groups", "right", "item_groups", ("items", "groups"), 0),
)


def _beyond(position: Column, n: int) -> Column:
    return (position < 0) | (position >= n)


def entry_outside(shape: Shape) -> Column:
    """Whether an entry ``i, j`` lies outside a shape."""
    return _beyond(F.col("i"), shape[0]) | _beyond(F.col("j"), shape[1])


def dense_outside(shape: Shape) -> Column:
    """Whether a dense row lies below the last row or has another length."""
    return _beyond(F.col("row_id"), shape[0]) | (F.col("vec").isNotNull() & (F.size("vec") != shape[1]))


def sparse_outside(shape: Shape) -> Column:
    """Whether a sparse row lies below the last row, declares another length or stores a position beyond it."""
    stored = F.exists(F.coalesce("idx", F.array().cast("array<int>")), lambda x: F.coalesce(_beyond(x, shape[1]), F.lit(False)))
    return _beyond(F.col("row_id"), shape[0]) | (F.col("size") != shape[1]) | stored


OUTSIDE = {"user_cells": entry_outside, "item_groups": entry_outside, "user_features": dense_outside, "user_terms": sparse_outside}


def operand_shapes(data: MatrixData, literal: Mapping[tuple[str, str], tuple[int | None, int | None]]) -> dict[Operand, Shape]:
    """The declared shape of every operand; a literal count wins over the dimension files."""
    dims = {name: data.dims(name) for name in {d for o in OPERANDS for d in o.dirs}}
    return {o: D.resolve(o.counts, [dims[d] for d in o.dirs], literal.get((o.product, o.side), (None, None))) for o in OPERANDS}


def check_products(data: MatrixData, literal: Mapping[tuple[str, str], tuple[int | None, int | None]] | None = None) -> DataFrame:
    """One row per product and operand: its shape, its records outside that shape, and whether the inner counts agree.

    ``literal`` holds counts by ``(product, side)``, such as
    ``{("users_groups", "left"): (None, 10_000)}``.
    """
    shapes = operand_shapes(data, literal or {})
    inner = {(o.product, o.side): shape[o.inner] for o, shape in shapes.items()}

    def counted(table: str) -> DataFrame:
        operands = [o for o in OPERANDS if o.table == table]
        counts = data.table(table).agg(*(F.count_if(OUTSIDE[table](shapes[o])).alias(f"n{k}") for k, o in enumerate(operands)))
        rows = [
            F.struct(
                F.lit(o.product).alias("product"),
                F.lit(o.side).alias("operand"),
                *(F.lit(n).cast("long").alias(c) for c, n in zip(("n_rows", "n_cols"), shapes[o])),
                F.col(f"n{k}").alias("n_outside"),
                F.lit(inner[o.product, "left"] == inner[o.product, "right"]).alias("inner_match"),
            )
            for k, o in enumerate(operands)
        ]
        return counts.select(F.inline(F.array(*rows)))

    return reduce(DataFrame.unionByName, map(counted, OUTSIDE))


def check_product_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operands of the products between users, items, terms, features and groups."""
    return check_products(MatrixData(spark, data_dir))
