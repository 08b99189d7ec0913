"""Dot products of every row with every named weight vector.

:func:`row_scores` takes a weight set of any size.  A small one is inlined
into the projection after a size check: each row yields one score per name
through a generator, so the matrix is neither shuffled nor joined.  A larger
one is stored in blocks that tasks multiply with the passing rows in NumPy.
:func:`entry_scores` scores entries through a shuffle join, for weights that
are as long as a large matrix is wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.validation import if_width
from tessera.operators.blocks import BLOCK_ELEMENTS, meet_blocks
from tessera.operators.vectorops import UNROLL_LIMIT
from tessera.session import work_dir

# Largest weight set (vectors x width) that is inlined into a plan.
INLINE_WEIGHT_ELEMENTS = 1 << 16
# Largest number of stored elements in a sparse weight set that travels with the tasks.
SHIPPED_WEIGHT_ELEMENTS = 1 << 20
# Scores that a task hands over at once.
SCORES_PER_BATCH = 1 << 18


def _dense_dot(vec: Column, w: list[float]) -> Column:
    if len(w) <= UNROLL_LIMIT:
        expr = F.lit(0.0)
        for k, x in enumerate(w):
            expr = expr + vec[k] * F.lit(float(x))
        return expr
    lit = F.array(*[F.lit(float(x)) for x in w])
    return F.aggregate(F.zip_with(vec, lit, lambda a, b: a * b), F.lit(0.0), lambda acc, p: acc + p)


def collect_weights(weights: DataFrame, width: int) -> list[tuple[str, list[float]]]:
    """Bring a weight set to the driver after checking its size."""
    n = weights.count()
    if n * width > INLINE_WEIGHT_ELEMENTS:
        raise ValueError(
            f"weight set of {n} vectors x {width} is too large to inline; use row_scores"
        )
    return [(r.name, [float(x) for x in r.vec]) for r in weights.select("name", "vec").collect()]


def dot_scores(
    rows: DataFrame,
    weights: list[tuple[str, list[float]]],
    vec: str = "vec",
    key: str = "row_id",
    keep: list[str] | None = None,
) -> DataFrame:
    """``row_id, name, score`` for every row and weight, zero scores included.

    ``weights`` comes from :func:`collect_weights`; an empty set gives no rows.
    A row of another width than the weights is an error.
    """
    keep = keep or []
    if not weights:
        return rows.select(
            F.col(key), *[F.col(c) for c in keep], F.lit(None).cast("string").alias("name"),
            F.lit(None).cast("double").alias("score"),
        ).limit(0)
    v = F.col(vec)
    pairs = F.array(
        *[F.struct(F.lit(name).alias("name"), _dense_dot(v, w).alias("score")) for name, w in weights]
    )
    checked = if_width(v, len(weights[0][1]), pairs, "array<struct<name:string,score:double>>")
    return rows.select(F.col(key), *[F.col(c) for c in keep], F.inline(checked))


def row_scores(
    rows: DataFrame,
    weights: DataFrame,
    width: int,
    inline_elements: int = INLINE_WEIGHT_ELEMENTS,
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """``row_id, name, score`` of dense rows against the named vectors of ``weights``, however many there are.

    ``rows`` needs ``row_id, vec`` and ``weights`` unique ``name, vec`` of
    ``width`` non-null elements.  Repeated rows are scored each on its own, rows
    without a vector not at all, and a row of another width is an error.
    """
    elements = weights.count() * width
    if elements <= inline_elements:
        return dot_scores(rows, collect_weights(weights, width))
    n_blocks = -(-elements // block_elements)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[str] = []
        parts: list[np.ndarray] = []
        block = None
        for batch in batches:
            is_row = batch.column("is_row").to_numpy(zero_copy_only=False)
            cut = len(is_row) - int(is_row.sum())
            found = batch.column("vec").flatten().to_numpy().reshape(-1, width)
            names += batch.column("name")[:cut].to_pylist()
            parts.append(found[:cut])
            if cut == len(is_row):
                continue
            if block is None:
                block, every = np.concatenate(parts).T, pa.array(names, pa.string())
            if not names:
                return
            step = max(1, SCORES_PER_BATCH // len(names))
            for at in range(cut, len(is_row), step):
                some = found[at : at + step]
                with np.errstate(all="ignore"):
                    scores = some @ block
                ids = batch.column("row_id").take(pa.array(np.repeat(np.arange(at, at + len(some)), len(names))))
                labels = every.take(pa.array(np.tile(np.arange(len(names)), len(some))))
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(scores.ravel())], names=["row_id", "name", "score"])

    whole = if_width(F.col("vec"), width, F.col("vec"), "array<double>").alias("vec")
    x = rows.filter(F.col("vec").isNotNull()).select(F.col("row_id").cast("long"), F.lit(None).cast("string").alias("name"), whole)
    w = weights.select(F.lit(None).cast("long").alias("row_id"), "name", "vec")
    own_block = F.array(F.pmod(F.xxhash64("name"), F.lit(n_blocks)).cast("int"))
    return meet_blocks(x, w, n_blocks, own_block, task, "row_id long, name string, score double")


def entry_scores(
    entries: DataFrame,
    weight_entries: DataFrame,
    row_ids: DataFrame,
    names: list,
    name_type: str = "string",
) -> DataFrame:
    """Scores through a join when the weight set does not fit in memory.

    ``entries``: ``i, j, v`` of the rows; ``weight_entries``: ``name, j, w``;
    ``row_ids``: ``row_id`` of every row to score; ``names``: every weight
    name (one per weight vector, small beside the rows).  Returns
    ``row_id, name, score`` with zero scores included.  The product terms
    are summed per (row, name) map-side before the shuffle, and each row's
    scores are gathered once (at most one per name) to restore the zeros.
    """
    products = (
        entries.join(weight_entries, "j")
        .groupBy(F.col("i").alias("row_id"), "name")
        .agg(F.sum(F.col("v") * F.col("w")).alias("score"))
    )
    marker = row_ids.select(
        "row_id", F.lit(None).cast(name_type).alias("name"), F.lit(None).cast("double").alias("score")
    )
    gathered = (
        products.select("row_id", F.col("name").cast(name_type).alias("name"), "score")
        .unionByName(marker)
        .groupBy("row_id")
        .agg(
            F.map_from_entries(
                F.filter(F.collect_list(F.struct("name", "score")), lambda x: x["name"].isNotNull())
            ).alias("m")
        )
    )
    grid = F.array(*[F.lit(n).cast(name_type) for n in names]) if names else F.array().cast(f"array<{name_type}>")
    return gathered.select("row_id", "m", F.explode(grid).alias("name")).select(
        "row_id", "name", F.coalesce(F.try_element_at("m", F.col("name")), F.lit(0.0)).alias("score")
    )


def sparse_scores(
    rows: DataFrame, weights: DataFrame, size: int, shipped_elements: int = SHIPPED_WEIGHT_ELEMENTS
) -> DataFrame:
    """``row_id, name, score`` of sparse rows against sparse weights, as both are stored.

    ``rows`` needs valid ``row_id, idx, vals`` below ``size``, ``weights``
    valid ``name, idx, vals``.  Only positions stored in both are multiplied,
    so NaN never meets an absent element.  Zero scores are included, and
    repeated rows are scored each on its own.  A weight set of more than
    ``shipped_elements`` stored elements (a name counts as one) is joined instead of shipped.
    """
    if (weights.agg(F.sum(F.size("idx") + 1)).first()[0] or 0) > shipped_elements:
        return _joined_sparse_scores(rows, weights)
    shipped = [
        (r.name, np.array(r.idx, np.int64), np.array(r.vals, np.float64)) for r in weights.select("name", "idx", "vals").collect()
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(size, -1)
        for batch in batches:
            n, idx = batch.num_rows, batch.column(1)
            row = np.repeat(np.arange(n), idx.value_lengths().to_numpy(zero_copy_only=False))
            at, vals = (c.flatten().to_numpy(zero_copy_only=False) for c in (idx, batch.column(2)))
            for name, positions, w in shipped:
                place[positions] = np.arange(len(positions))
                k = place[at]
                place[positions] = -1
                both = k >= 0
                with np.errstate(all="ignore"):
                    score = np.bincount(row[both], vals[both] * w[k[both]], n).astype(np.float64)
                names = pa.array([name] * n, pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), names, pa.array(score)], names=["row_id", "name", "score"])

    return rows.select("row_id", "idx", "vals").mapInArrow(run, "row_id long, name string, score double")


def _joined_sparse_scores(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Scores through :func:`entry_scores`, with a written key per row that keeps copies apart."""
    spark = rows.sparkSession
    path = work_dir(spark, "keyed-rows")
    rows.select(F.monotonically_increasing_id().alias("key"), "row_id", "idx", "vals").write.parquet(path)
    keyed = spark.read.parquet(path)
    names = [r.name for r in weights.select("name").collect()]
    stored = F.inline(F.arrays_zip("idx", "vals"))  # zeros too: against infinity they count
    entries = keyed.select("key", stored).toDF("i", "j", "v")
    weight_entries = weights.select("name", stored).toDF("name", "j", "w")
    keys = keyed.select(F.col("key").alias("row_id"))
    scores = entry_scores(entries, weight_entries, keys, names).withColumnRenamed("row_id", "key")
    return scores.join(keyed.select("key", "row_id"), "key").select("row_id", "name", "score")
