"""Correlations between two matrices of the same users, read from tables that are divided alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.validation import dense_finite
from tessera.plans.inputs import MatrixData
from tessera.plans.jobs import JobResult
from tessera.session import work_dir
from tessera.sources.keyed import write_keyed

CORRELATIONS = "feature int, term int, n_users long, r double"
TERM_SUMS = "term int, stored long, nonzero long, total double, squares double, least double, most double, along array<double>"


def _term_sums(n_terms: int, mean: list[float]):
    """The task that sums, per term, what its correlation with every feature needs."""
    centre = np.array(mean)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored, nonzero = np.zeros((2, n_terms), np.int64)
        total, squares = np.zeros((2, n_terms))
        least, most = np.full(n_terms, np.inf), np.full(n_terms, -np.inf)
        along = np.zeros((n_terms, len(centre)))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, len(centre)) - centre
            row = np.repeat(np.arange(len(x)), batch.column(1).value_lengths().to_numpy())
            term, v = batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy()
            if not len(term):
                continue
            order = np.argsort(term, kind="stable")
            row, term, v = row[order], term[order], v[order]
            starts = np.flatnonzero(np.diff(term, prepend=-1))
            at = term[starts]
            stored[at] += np.diff(starts, append=len(term))
            nonzero[at] += np.add.reduceat((v != 0).astype(np.int64), starts)
            total[at] += np.add.reduceat(v, starts)
            squares[at] += np.add.reduceat(v * v, starts)
            least[at] = np.minimum(least[at], np.minimum.reduceat(v, starts))
            most[at] = np.maximum(most[at], np.maximum.reduceat(v, starts))
            along[at] += np.add.reduceat(x[row] * v[:, None], starts)
        at = np.flatnonzero(stored)
        columns = [at.astype(np.int32), *(c[at] for c in (stored, nonzero, total, squares, least, most))]
        sums = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * len(centre), pa.int32()), pa.array(along[at].ravel()))
        names = ["term", "stored", "nonzero", "total", "squares", "least", "most", "along"]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), sums], names=names)

    return task


def feature_term_correlations(features: DataFrame, terms: DataFrame, width: int, n_terms: int) -> DataFrame:
    """``feature, term, n_users, r``: Pearson correlations over the users in both tables.

    ``features`` holds ``row_id, vec`` and ``terms`` ``row_id, idx, vals``, one
    row per user, with finite values.  Terms that a user does not store are 0.
    Features and terms with one value for all users have no correlation and are
    left out.  Features are centred before they are multiplied, which keeps the
    result accurate when their means are large.
    """
    spark = features.sparkSession
    both = features.join(terms, "row_id").select("vec", "idx", "vals")
    x = [F.col("vec")[k] for k in range(width)]
    kinds = (("mean", F.avg), ("low", F.min), ("high", F.max), ("var", F.var_pop))
    stats = both.agg(F.count("*").alias("n"), *(f(c).alias(f"{kind}{k}") for k, c in enumerate(x) for kind, f in kinds)).first()
    varied = [k for k in range(width) if stats.n and stats[f"low{k}"] < stats[f"high{k}"]]
    if not varied:
        return spark.createDataFrame([], CORRELATIONS)
    n = F.lit(stats.n)
    sums = both.mapInArrow(_term_sums(n_terms, [stats[f"mean{k}"] for k in range(width)]), TERM_SUMS)
    totals = sums.groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("stored", "nonzero", "total", "squares")),
        F.min("least").alias("least"),
        F.max("most").alias("most"),
        F.array(*(F.sum(F.col("along")[k]) for k in range(width))).alias("along"),
    )
    absent = F.col("stored") < n
    low = F.when(absent, F.least("least", F.lit(0.0))).otherwise(F.col("least"))
    high = F.when(absent, F.greatest("most", F.lit(0.0))).otherwise(F.col("most"))
    spread = F.sqrt(F.col("squares") - F.col("total") * F.col("total") / n)
    pairs = [F.struct(F.lit(k).alias("feature"), (F.col("along")[k] / (spread * float(np.sqrt(stats[f"var{k}"] * stats.n)))).alias("r")) for k in varied]
    found = totals.filter(low < high).select("term", F.col("nonzero").alias("n_users"), F.inline(F.array(*pairs)))
    return found.select("feature", "term", "n_users", "r")


def run_feature_term_correlations(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_buckets: int | None = None) -> JobResult:
    """Store both matrices by user, alike, and correlate every feature with every term."""
    data = MatrixData(spark, data_dir)
    path = out_dir or work_dir(spark, "user-matrices")
    buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    features = write_keyed(data.finite_snapshot().select("row_id", "vec"), f"{path}/features", "row_id", buckets)
    usable = data.valid_terms(dedup=True).filter(dense_finite("vals"))
    terms = write_keyed(usable.select("row_id", "idx", "vals"), f"{path}/terms", "row_id", buckets)
    return JobResult(path, feature_term_correlations(features, terms, data.width, data.terms))


def feature_term_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each user feature correlates with each term, from two tables stored by user."""
    return run_feature_term_correlations(spark, data_dir).output
