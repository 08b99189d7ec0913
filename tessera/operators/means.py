"""Column means (the first step of PCA centring).

A column mean divides each column's sum by the number of matrix rows, not
by the number of stored values: all-zero rows and repeated records count.
Dense rows of modest width aggregate as one row of per-column sums, which
Spark combines map-side, so the shuffle carries one partial row per task.
Wide or sparse rows aggregate per column position instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.validation import if_width

# Widths up to this use one aggregate expression per column.
WIDE_AGG_LIMIT = 512


def dense_sums(rows: DataFrame, width: int, vec: str = "vec") -> DataFrame:
    """One row ``n, sums`` over dense rows; a row of another width is an error."""
    if width <= WIDE_AGG_LIMIT:
        aggs = [F.sum(F.col(vec)[k]).alias(f"s{k}") for k in range(width)]
        return rows.agg(F.count(if_width(F.col(vec), width, F.lit(1), "int")).alias("n"), *aggs).select(
            "n", F.array(*[F.col(f"s{k}") for k in range(width)]).alias("sums")
        )
    per_col = (
        rows.select(F.posexplode(if_width(F.col(vec), width, F.col(vec), "array<double>")).alias("j", "x"))
        .groupBy("j")
        .agg(F.sum("x").alias("s"), F.count(F.lit(1)).alias("c"))
    )
    return per_col.agg(
        F.coalesce(F.max("c"), F.lit(0)).alias("n"),
        F.sort_array(F.collect_list(F.struct("j", "s"))).alias("p"),
    ).select("n", F.transform("p", lambda x: x["s"]).alias("sums"))


def dense_column_means(rows: DataFrame, width: int, vec: str = "vec") -> DataFrame:
    """``j INT, mean DOUBLE`` per position; zero rows when ``rows`` is empty."""
    sums = dense_sums(rows, width, vec).filter(F.col("n") > 0)
    return sums.select(F.posexplode("sums").alias("j", "s"), "n").select(
        F.col("j").cast("int").alias("j"), (F.col("s") / F.col("n")).alias("mean")
    )


def dense_mean_vector(rows: DataFrame, width: int, vec: str = "vec") -> tuple[int, list[float] | None]:
    """``(n, mean)`` on the driver; the mean has ``width`` elements, None when n = 0."""
    row = dense_sums(rows, width, vec).collect()[0]
    n = int(row.n)
    if n == 0:
        return 0, None
    return n, [float(s) / n for s in row.sums]


def sparse_column_sums(rows: DataFrame) -> DataFrame:
    """``j, s``: the sum of the values stored at each position, over sparse rows."""
    return (
        rows.select(F.inline(F.arrays_zip(F.col("idx").alias("j"), F.col("vals").alias("x"))))
        .groupBy("j")
        .agg(F.sum("x").alias("s"))
    )


def entry_column_sums(entries: DataFrame) -> DataFrame:
    """``j, s``: column sums of an entries matrix."""
    return entries.groupBy("j").agg(F.sum("v").alias("s"))


def fill_columns(spark: SparkSession, sums: DataFrame, n_cols: int, n_rows: int) -> DataFrame:
    """``j, mean`` for every position ``0 .. n_cols - 1``; absent positions get 0.0.

    The position list is ``n_cols`` long, so the join sides are bounded by
    the declared width.
    """
    if n_rows <= 0:
        return spark.range(0).select(F.col("id").alias("j"), F.lit(0.0).alias("mean"))
    positions = spark.range(n_cols).withColumnRenamed("id", "j")
    return positions.join(sums.withColumn("j", F.col("j").cast("long")), "j", "left").select(
        "j", (F.coalesce(F.col("s"), F.lit(0.0)) / F.lit(float(n_rows))).alias("mean")
    )


def sparse_column_means(spark: SparkSession, rows: DataFrame, size: int) -> DataFrame:
    """``j INT, mean DOUBLE`` of valid sparse rows, dividing by the row count."""
    n = rows.count()
    out = fill_columns(spark, sparse_column_sums(rows), size, n)
    return out.select(F.col("j").cast("int").alias("j"), "mean")


def vector_from_sums(sums: DataFrame, n_cols: int, divisor: float) -> list[float]:
    """Collect ``j, s`` (at most ``n_cols`` rows) into a dense mean vector."""
    out = [0.0] * n_cols
    for r in sums.collect():
        out[int(r.j)] = float(r.s) / divisor
    return out
