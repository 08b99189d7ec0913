"""Batch jobs: the operators wired to folders, with validation and reports.

A job reads its tables, skips or quarantines invalid records, writes its
result through a committed write (the folder appears only when complete,
and an existing folder is an error unless the job replaces output by
design), and returns the written result read back with its declared schema
plus a report of counts.  Counts are observed during the write itself, so
they cost no extra pass over the input.

When no output folder is given, a fresh one is taken under the session's
checkpoint folder.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.validation import cell_reason, dense_finite, dense_reason, sparse_reason
from tessera.operators import layout as L
from tessera.operators import means as M
from tessera.operators import product as P
from tessera.operators import snapshot as S
from tessera.operators import transpose as TR
from tessera.operators.cells import aggregate_cells, by_cell
from tessera.operators.scores import row_scores
from tessera.operators.tiles import tile_gram, tile_product
from tessera.operators.vectorops import subtract_vector
from tessera.plans.inputs import (
    CELLS_SQL,
    SNAPSHOT_ELEMENTS_SQL,
    SNAPSHOT_SQL,
    TERM_ENTRIES_SQL,
    USERS_SQL,
    VALID_FEATURES_SQL,
    VALID_TERMS_SQL,
    WEIGHTS_SQL,
    MatrixData,
)
from tessera.session import work_dir
from tessera.sources import dimensions as D
from tessera.sources import files
from tessera.sources import tables as TB
from tessera.sources.layered import LayeredTable
from tessera.sources.weights import weight_report

DEFAULT_OFFSET_FILE = "baseline/part-00000"


@dataclass
class JobResult:
    path: str
    output: DataFrame
    report: dict = field(default_factory=dict)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or work_dir(spark, name)


def _observed(df: DataFrame, name: str, **exprs) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, *[e.alias(k) for k, e in exprs.items()]), obs


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0))


def write_rows(df: DataFrame, path: str, n_files: int | None = None, sort_keys: tuple[str, ...] = ("row_id",)) -> None:
    """Write rows as sorted Parquet files; with ``n_files``, as so many files whose key ranges do not overlap.

    Rows of one key share a file, so fewer keys than files give fewer files.
    """
    if n_files:
        df = df.repartitionByRange(n_files, *sort_keys)
    df.sortWithinPartitions(*sort_keys).write.parquet(path)


def _features_with_reason(data: MatrixData) -> DataFrame:
    return data.table("user_features").withColumn("reason", dense_reason("vec", data.width))


# Column means ------------------------------------------------------------------

def write_mean_vector(spark: SparkSession, mean: list[float] | None, path: str, replace: bool = True) -> None:
    """Write the mean as one dense record keyed 1 (no record for an empty matrix)."""
    rows = [] if mean is None else [(1, [float(x) for x in mean])]
    df = spark.createDataFrame(rows, TB.DENSE_ROWS).coalesce(1)
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)


def run_column_means(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Mean of every column of the valid feature records, written as one record keyed 1.

    Earlier output in ``out_dir`` is replaced; a rerun after a stop leaves only
    the new output.
    """
    data = MatrixData(spark, data_dir)
    path = _out(spark, out_dir, "column-means")
    rows, obs = _observed(_features_with_reason(data), "column_means", invalid=_count_if(F.col("reason").isNotNull()))
    n, mean = M.dense_mean_vector(rows.filter(F.col("reason").isNull()), data.width)
    write_mean_vector(spark, mean, path)
    report = {"valid": n, "invalid": int(obs.get["invalid"] or 0)}
    return JobResult(path, spark.read.schema(TB.DENSE_ROWS).parquet(path), report)


def column_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column means of the feature rows as one vector record keyed 1."""
    return run_column_means(spark, data_dir).output


# Subtract a stored vector ---------------------------------------------------------

def run_subtract_vector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, file: str = DEFAULT_OFFSET_FILE, n_files: int | None = None
) -> JobResult:
    """Subtract a stored offset vector from every valid feature record."""
    data = MatrixData(spark, data_dir)
    offset = data.offset(file)
    path = _out(spark, out_dir, "subtract-vector")
    rows, obs = _observed(_features_with_reason(data), "subtract", invalid=_count_if(F.col("reason").isNotNull()))
    result = subtract_vector(rows.filter(F.col("reason").isNull()), offset).select("row_id", "vec")
    files.committed_write(spark, path, lambda p: write_rows(result, p, n_files))
    return JobResult(path, spark.read.schema(TB.DENSE_ROWS).parquet(path), {"invalid": int(obs.get["invalid"] or 0)})


def subtract_vector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows minus the stored baseline offset vector, written as a new folder."""
    return run_subtract_vector(spark, data_dir).output


# Weights ------------------------------------------------------------------------

def run_load_weights(spark: SparkSession, data_dir: str, report_path: str | None = None) -> JobResult:
    """The usable named weights, with a JSON report of overridden and rejected names."""
    data = MatrixData(spark, data_dir)
    report = asdict(weight_report(data.table("class_weights"), data.width))
    path = report_path or f"{work_dir(spark, 'weights')}/report.json"
    files.write_json(spark, path, report)
    return JobResult(path, data.weights_df().select("name", "file", "pos", "vec"), report)


def load_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The named weight set: part files only, later record wins, wrong widths rejected."""
    return run_load_weights(spark, data_dir).output


# Dot scores ---------------------------------------------------------------------

SCORE_KEYED = T.StructType(TB.SCORES.fields + [T.StructField("score_key", T.StringType())])


def run_dot_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Score every valid feature record against every weight from the part files."""
    data = MatrixData(spark, data_dir)
    wr = weight_report(data.table("class_weights"), data.width)
    path = _out(spark, out_dir, "dot-scores")
    rows, obs = _observed(_features_with_reason(data), "scores", invalid=_count_if(F.col("reason").isNotNull()))
    scores = row_scores(rows.filter(F.col("reason").isNull()), data.weights_df(), data.width).withColumn(
        "score_key", F.concat_ws("_", F.col("row_id").cast("string"), F.col("name"))
    )
    files.committed_write(spark, path, lambda p: write_rows(scores, p))
    report = {
        "invalid": int(obs.get.get("invalid") or 0),
        "overridden": wr.overridden,
        "rejected": wr.rejected,
        "ignored_files": wr.ignored_files,
    }
    return JobResult(path, spark.read.schema(SCORE_KEYED).parquet(path), report)


def dot_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every feature row against every named weight vector, written as a folder."""
    return run_dot_scores(spark, data_dir).output


# Transpose ----------------------------------------------------------------------

def resolve_dims(data: MatrixData, dirs: tuple[str, ...], names: tuple[str, str], literal=(None, None)) -> tuple[int, int]:
    layers = [data.dims(d) for d in dirs]
    return D.resolve(names, layers, literal)


def run_transpose(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_files: int = 8,
    literal: tuple[int | None, int | None] = (None, None),
    chunk_positions: int | None = None,
) -> JobResult:
    """Transpose the user-item matrix into item rows within its resolved shape.

    With ``chunk_positions`` each item row is written in numbered chunks of at
    most so many users, for matrices whose columns do not fit into one task.
    """
    data = MatrixData(spark, data_dir)
    n_rows, n_cols = resolve_dims(data, ("dims", "dims_override"), ("users", "items"), literal)
    path = _out(spark, out_dir, "transpose")
    records = data.table("user_cells").withColumn("reason", cell_reason(n_cols, n_rows))
    quarantine = records.filter(F.col("reason").isNotNull())
    cells = aggregate_cells(records.filter(F.col("reason").isNull()), n_records=data.n_records)
    if chunk_positions:
        rows, keys, schema = TR.transpose_to_chunks(cells, n_rows, chunk_positions), ("row_id", "chunk"), TB.SPARSE_CHUNKS
    else:
        rows, keys, schema = TR.transpose_to_rows(cells, n_rows), ("row_id",), TB.SPARSE_ROWS_LONG

    def write(p: str) -> None:
        write_rows(rows, f"{p}/rows", n_files, keys)
        quarantine.write.parquet(f"{p}/quarantine")

    files.committed_write(spark, path, write)
    out = spark.read.schema(schema).parquet(f"{path}/rows")
    q = spark.read.parquet(f"{path}/quarantine")
    report = {"shape": (n_rows, n_cols), "quarantined": q.count()}
    return JobResult(path, out, report)


def transpose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows of the transposed user-item matrix, shape from the dimension files."""
    return run_transpose(spark, data_dir).output


# Products -----------------------------------------------------------------------

def _write_entries(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    files.committed_write(spark, path, lambda p: df.write.parquet(p))
    return spark.read.schema(TB.ENTRIES).parquet(path)


def run_transpose_multiply(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cells_shape: tuple[int | None, int | None] = (None, None),
    terms_shape: tuple[int | None, int | None] = (None, None),
) -> JobResult:
    """``UᵀT``: item × term totals over users, after checking both row counts agree.

    Either operand's shape may be given; what is left out comes from the
    dimension files.  Data outside its declared columns is an error; records
    beyond the declared row count take part and are reported.
    """
    data = MatrixData(spark, data_dir)
    rows_a, cols_a = resolve_dims(data, ("dims",), ("users", "items"), cells_shape)
    rows_b, cols_b = resolve_dims(data, ("dims",), ("users", "terms"), terms_shape)
    if rows_a != rows_b:
        raise ValueError(f"row counts differ: {rows_a} and {rows_b}")
    path = _out(spark, out_dir, "transpose-multiply")
    records, obs_a = _observed(
        data.table("user_cells").withColumn("reason", cell_reason(data.items)),
        "cells",
        invalid=_count_if(F.col("reason").isNotNull()),
        outside=_count_if(~F.col("i").between(0, rows_a - 1)),
    )
    a = aggregate_cells(records.filter(F.col("reason").isNull()), n_records=data.n_records)
    terms, obs_b = _observed(
        data.table("user_terms").withColumn("reason", sparse_reason(data.terms)),
        "terms",
        invalid=_count_if(F.col("reason").isNotNull()),
        outside=_count_if(~F.col("row_id").between(0, rows_b - 1)),
    )
    b_rows = terms.filter(F.col("reason").isNull()).dropDuplicates(["row_id"])
    b = b_rows.select(
        F.col("row_id").alias("i"), F.inline(F.arrays_zip(F.col("idx").alias("j"), F.col("vals").alias("v")))
    ).select("i", F.col("j").cast("long"), "v")
    n_entries = data.n_records + (data.table("user_terms").agg(F.sum(F.size("idx"))).first()[0] or 0)
    out = _write_entries(spark, tile_product(a, b, cols_a, cols_b, n_entries=n_entries), path)
    report = {
        "shape": (cols_a, cols_b),
        "invalid_cells": int(obs_a.get.get("invalid") or 0),
        "invalid_term_rows": int(obs_b.get.get("invalid") or 0),
        "beyond_row_count": int(obs_a.get.get("outside") or 0) + int(obs_b.get.get("outside") or 0),
    }
    return JobResult(path, out, report)


def transpose_multiply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item × term totals ``UᵀT`` written as entries."""
    return run_transpose_multiply(spark, data_dir).output


def run_multiply(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cells_shape: tuple[int | None, int | None] = (None, None),
    groups_shape: tuple[int | None, int | None] = (None, None),
) -> JobResult:
    """``U·G``: each user's total per item group, after checking the inner dimensions.

    Either operand's shape may be given; what is left out comes from the
    dimension files.
    """
    data = MatrixData(spark, data_dir)
    rows_a, cols_a = resolve_dims(data, ("dims",), ("users", "items"), cells_shape)
    rows_b, cols_b = resolve_dims(data, ("dims",), ("items", "groups"), groups_shape)
    if cols_a != rows_b:
        raise ValueError(f"inner dimensions differ: {cols_a} and {rows_b}")
    path = _out(spark, out_dir, "multiply")
    out = _write_entries(spark, P.multiply(spark, data.cells(), data.groups()), path)
    return JobResult(path, out, {"shape": (rows_a, cols_b)})


def multiply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """User × group totals ``U·G`` written as entries."""
    return run_multiply(spark, data_dir).output


def run_gram(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Item × item Gram matrix ``UᵀU`` written as entries."""
    data = MatrixData(spark, data_dir)
    path = _out(spark, out_dir, "gram")
    return JobResult(path, _write_entries(spark, tile_gram(data.cells(), data.items, n_entries=data.n_records), path))


def gram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item × item Gram matrix of the user-item matrix, as entries."""
    return run_gram(spark, data_dir).output


# Centring and projection -------------------------------------------------------

def run_center(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_files: int | None = None) -> JobResult:
    """Column means of the valid feature records, then the records minus them."""
    data = MatrixData(spark, data_dir)
    path = _out(spark, out_dir, "center")
    rows, obs = _observed(_features_with_reason(data), "center", invalid=_count_if(F.col("reason").isNotNull()))
    valid = rows.filter(F.col("reason").isNull()).select("row_id", "vec")
    n, mean = M.dense_mean_vector(valid, data.width)
    invalid = int(obs.get.get("invalid") or 0)

    def write(p: str) -> None:
        write_mean_vector(spark, mean, f"{p}/mean")
        centred = valid.limit(0) if mean is None else subtract_vector(valid, mean)
        write_rows(centred, f"{p}/centred", n_files)

    files.committed_write(spark, path, write)
    out = spark.read.schema(TB.DENSE_ROWS).parquet(f"{path}/centred")
    return JobResult(path, out, {"valid": n, "invalid": invalid, "mean": mean})


def center_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows centred on their column means, written with the mean vector."""
    return run_center(spark, data_dir).output


def run_project(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Centred feature rows projected on every named weight vector."""
    data = MatrixData(spark, data_dir)
    path = _out(spark, out_dir, "project")
    valid = data.valid_features().select("row_id", "vec")
    n, mean = M.dense_mean_vector(valid, data.width)

    def write(p: str) -> None:
        write_mean_vector(spark, mean, f"{p}/mean")
        centred = valid if mean is None else subtract_vector(valid, mean)
        write_rows(row_scores(centred, data.weights_df(), data.width), f"{p}/scores")

    files.committed_write(spark, path, write)
    return JobResult(path, spark.read.schema(TB.SCORES).parquet(f"{path}/scores"), {"valid": n})


def project_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the centred feature rows on every named weight vector."""
    return run_project(spark, data_dir).output


# Covariance ---------------------------------------------------------------------

COVARIANCE = T.StructType(
    [T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()), T.StructField("v", T.DoubleType())]
)


def snapshot_covariance(data: MatrixData) -> tuple[int, list[float], np.ndarray, int]:
    """``(n, mean, C, left_out)`` over the finite snapshot rows; C is ``width × width``.

    Rows are centred before their products are summed, which keeps the
    result accurate when the means are large.
    """
    snap = data.snapshot().select("row_id", "vec", dense_finite("vec").alias("finite"))
    snap, obs = _observed(snap, "snapshot", left_out=_count_if(~F.col("finite")))
    rows = snap.filter(F.col("finite")).persist()
    n, mean = M.dense_mean_vector(rows, data.width)
    left_out = int(obs.get.get("left_out") or 0)
    if n < 2:
        rows.unpersist()
        raise ValueError(f"covariance needs at least two finite snapshot rows, found {n}")
    g = P.dense_gram_matrix(rows, data.width, center=mean)
    rows.unpersist()
    return n, mean, g / (n - 1), left_out


def covariance_frame(spark: SparkSession, c: np.ndarray) -> DataFrame:
    d = c.shape[0]
    return spark.createDataFrame([(i, j, float(c[i, j])) for i in range(d) for j in range(d)], COVARIANCE)


def run_covariance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Sample covariance of the finite snapshot rows, with the mean as a side output."""
    data = MatrixData(spark, data_dir)
    path = _out(spark, out_dir, "covariance")
    n, mean, c, left_out = snapshot_covariance(data)

    def write(p: str) -> None:
        write_mean_vector(spark, mean, f"{p}/mean")
        covariance_frame(spark, c).coalesce(1).write.parquet(f"{p}/covariance")

    files.committed_write(spark, path, write)
    out = spark.read.schema(COVARIANCE).parquet(f"{path}/covariance")
    return JobResult(path, out, {"n": n, "non_finite_left_out": left_out})


def covariance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """32 × 32 sample covariance of the finite feature snapshot."""
    return run_covariance(spark, data_dir).output


# Round trips --------------------------------------------------------------------

def run_matrix_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_files: int = 8) -> JobResult:
    """Write the centred feature matrix as ``n_files`` sorted files and read it back."""
    path = _out(spark, out_dir, "matrix")
    centred = run_center(spark, data_dir, work_dir(spark, "center")).output
    files.committed_write(spark, path, lambda p: write_rows(centred, p, n_files))
    back = spark.read.schema(TB.DENSE_ROWS).parquet(path)
    return JobResult(path, back, {"files": len(files.data_files(spark, path))})


def matrix_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The centred feature matrix after a write and read in eight sorted files."""
    return run_matrix_roundtrip(spark, data_dir).output


KEYED_SCORES = T.StructType([T.StructField("score_key", T.StringType()), T.StructField("score", T.DoubleType())])


def split_score_key(df: DataFrame) -> DataFrame:
    """``row_id, name, score`` from ``row_name`` text keys, split at the first underscore."""
    cut = F.instr(F.col("score_key"), "_")
    return df.select(
        F.substring(F.col("score_key"), F.lit(1), cut - 1).cast("long").alias("row_id"),
        F.expr("substring(score_key, instr(score_key, '_') + 1)").alias("name"),
        "score",
    )


def run_scores_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Write dot scores keyed by text ``row_name``, read them back and split the keys."""
    scores = run_dot_scores(spark, data_dir).output
    path = _out(spark, out_dir, "keyed-scores")
    keyed = scores.select("score_key", "score")
    files.committed_write(spark, path, lambda p: keyed.write.parquet(p))
    back = spark.read.schema(KEYED_SCORES).parquet(path)
    return JobResult(path, split_score_key(back))


def scores_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dot scores after a round trip through text ``row_name`` keys."""
    return run_scores_roundtrip(spark, data_dir).output


def run_write_dimensions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Infer every dimension from the data, write a dimension folder, read it back."""
    data = MatrixData(spark, data_dir)
    cells = data.table("user_cells").filter(F.col("v").isNotNull() & (F.col("j") >= 0))
    terms = data.valid_terms()
    groups = data.groups()
    users = cells.select(F.col("i").alias("u")).unionByName(terms.select(F.col("row_id").alias("u"))).agg(F.max("u")).collect()[0][0]
    items = cells.select(F.col("j").alias("t")).unionByName(groups.select(F.col("i").alias("t"))).agg(F.max("t")).collect()[0][0]
    n_groups = groups.agg(F.max("j")).collect()[0][0]
    dims = {"users": int(users) + 1, "items": int(items) + 1, "terms": data.terms, "groups": int(n_groups) + 1}
    path = _out(spark, out_dir, "dims")
    D.write_dimension_dir(spark, path, dims)
    back = D.merge_dimensions(D.read_dimension_dir(spark, path)).select("name", "value")
    return JobResult(path, back, {"dims": dims})


def write_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred dimensions written as a dimension folder and read back."""
    return run_write_dimensions(spark, data_dir).output


# Validation with clean and quarantine tables ------------------------------------

def _run_validation(spark: SparkSession, df: DataFrame, quarantine_cols: list, path: str) -> JobResult:
    obs = Observation("reasons")
    tagged = df.observe(obs, F.count(F.lit(1)).alias("records"))
    counts = tagged.groupBy("reason").count()

    def write(p: str) -> None:
        df.filter(F.col("reason").isNull()).drop("reason").write.parquet(f"{p}/clean")
        df.filter(F.col("reason").isNotNull()).select(*quarantine_cols).write.parquet(f"{p}/quarantine")

    files.committed_write(spark, path, write)
    per_reason = {r["reason"]: int(r["count"]) for r in counts.collect()}
    q = spark.read.parquet(f"{path}/quarantine")
    return JobResult(path, q, {"per_reason": per_reason})


def run_validate_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Split feature records into a clean table and a quarantine table with reasons."""
    data = MatrixData(spark, data_dir)
    df = _features_with_reason(data)
    n_el = F.when(F.col("vec").isNull(), None).otherwise(F.size("vec")).cast("int").alias("n_elements")
    return _run_validation(spark, df, ["row_id", "loaded_at", n_el, "reason"], _out(spark, out_dir, "validate-features"))


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature records that break the dense-row rules, with the first reason."""
    return run_validate_features(spark, data_dir).output


def run_validate_terms(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Split term rows into a clean table (indices ascending) and a quarantine table."""
    data = MatrixData(spark, data_dir)
    t = data.table("user_terms").withColumn("reason", sparse_reason(data.terms))
    pairs = F.array_sort(F.arrays_zip(F.col("idx").alias("i"), F.col("vals").alias("x")))
    t = t.withColumn(
        "sorted", F.when(F.col("reason").isNull(), pairs)
    ).withColumn(
        "idx", F.when(F.col("reason").isNull(), F.transform("sorted", lambda p: p["i"])).otherwise(F.col("idx"))
    ).withColumn(
        "vals", F.when(F.col("reason").isNull(), F.transform("sorted", lambda p: p["x"])).otherwise(F.col("vals"))
    ).drop("sorted")
    n_idx = F.when(F.col("idx").isNull(), None).otherwise(F.size("idx")).cast("int").alias("n_idx")
    return _run_validation(spark, t, ["row_id", "size", n_idx, "reason"], _out(spark, out_dir, "validate-terms"))


def validate_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term rows that break the sparse-row rules, with the first reason."""
    return run_validate_terms(spark, data_dir).output


def run_validate_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Split user-item records into clean and quarantined ones (null value, impossible item)."""
    data = MatrixData(spark, data_dir)
    items = data.dims("dims").get("items", data.items)
    c = data.table("user_cells").withColumn("reason", cell_reason(items))
    return _run_validation(spark, c, ["i", "j", "v", "reason"], _out(spark, out_dir, "validate-cells"))


def validate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-item records with a null value or an impossible item, with the reason."""
    return run_validate_cells(spark, data_dir).output


# Merges into keyed tables --------------------------------------------------------

SNAPSHOT_STATE = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("vec_hi", T.ArrayType(T.DoubleType())),
        T.StructField("vec_lo", T.ArrayType(T.DoubleType())),
    ]
)
CELL_TABLE = T.StructType(TB.ENTRIES.fields + [T.StructField("n_records", T.LongType())])


def input_tag(spark: SparkSession, path: str) -> str:
    """A tag naming an input by its path and the names, sizes and times of its files."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    found = listed.agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("size"), files_hash.alias("hash")).first()
    return f"{path}@{found.n}:{found.size}:{found.hash}"


def snapshot_table(spark: SparkSession, path: str) -> LayeredTable:
    """The snapshot table at ``path``, one state per row_id."""
    return LayeredTable(spark, path, SNAPSHOT_STATE, lambda states: S.merge_state(S.state_to_versions(states)))


def upsert_snapshot(spark: SparkSession, versions: DataFrame, table_path: str, tag: str, width: int = 32) -> dict:
    """Merge feature versions into the snapshot table at ``table_path``.

    Invalid versions are not merged; conflicting ties are reported.  A tag
    already applied leaves the table unchanged.
    """
    valid = versions.filter(dense_reason("vec", width).isNull())
    return {"applied": snapshot_table(spark, table_path).merge(S.merge_state(valid), tag)}


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    return S.snapshot_from_state(snapshot_table(spark, table_path).read())


def run_feature_snapshot_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> JobResult:
    """Merge the loaded feature versions into a snapshot table keyed by row_id.

    Rows whose latest versions disagree are left out of the snapshot; their
    ids are written to the folder that the report names as ``conflicts_path``.
    """
    data = MatrixData(spark, data_dir)
    table_path = _out(spark, table_path, "snapshot-table")
    versions = _features_with_reason(data)
    quarantine = work_dir(spark, "snapshot-quarantine")
    files.committed_write(
        spark, quarantine, lambda p: versions.filter(F.col("reason").isNotNull()).write.parquet(p)
    )
    src = f"{data_dir.rstrip('/')}/user_features.parquet"
    report = upsert_snapshot(spark, data.table("user_features"), table_path, input_tag(spark, src), data.width)
    state = snapshot_table(spark, table_path).read()
    conflicts = work_dir(spark, "snapshot-conflicts")
    files.committed_write(spark, conflicts, S.conflicts_from_state(state).write.parquet)
    report |= {"conflicts": spark.read.parquet(conflicts).count(), "conflicts_path": conflicts}
    return JobResult(table_path, read_snapshot(spark, table_path), report)


def feature_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot table of each user's latest valid feature vector after an upsert."""
    return run_feature_snapshot_upsert(spark, data_dir).output


def cell_totals_table(spark: SparkSession, path: str) -> LayeredTable:
    """The cell table at ``path``, one total and record count per cell."""
    totals = [F.sum("v").alias("v"), F.sum("n_records").alias("n_records")]
    return LayeredTable(spark, path, CELL_TABLE, lambda cells: by_cell(cells).groupBy("i", "j").agg(*totals))


def merge_cells(spark: SparkSession, records: DataFrame, table_path: str, tag: str, n_items: int = 10000) -> dict:
    """Add per-cell totals and record counts of valid ``records`` into the cell table."""
    valid = records.filter(cell_reason(n_items).isNull())
    return {"applied": cell_totals_table(spark, table_path).merge(aggregate_cells(valid, with_counts=True), tag)}


def read_cells_table(spark: SparkSession, table_path: str) -> DataFrame:
    return cell_totals_table(spark, table_path).read()


def run_cells_merge(spark: SparkSession, data_dir: str, table_path: str | None = None) -> JobResult:
    """Aggregate raw user-item records into the cell table, quarantining invalid ones."""
    data = MatrixData(spark, data_dir)
    table_path = _out(spark, table_path, "cell-table")
    records = data.table("user_cells")
    quarantine = work_dir(spark, "cells-quarantine")
    files.committed_write(
        spark, quarantine,
        lambda p: records.withColumn("reason", cell_reason(data.items)).filter(F.col("reason").isNotNull()).write.parquet(p),
    )
    src = f"{data_dir.rstrip('/')}/user_cells.parquet"
    report = merge_cells(spark, records, table_path, input_tag(spark, src), data.items)
    return JobResult(table_path, read_cells_table(spark, table_path), report)


def cells_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell table of per-cell totals and record counts after merging the raw records."""
    return run_cells_merge(spark, data_dir).output


# Check SQL (DuckDB dialect) for the jobs above ------------------------------------

FEATURE_MEANS_SQL = f"""
SELECT k, avg(x) AS m FROM (SELECT unnest(range(32)) AS k, unnest(vec) AS x FROM ({VALID_FEATURES_SQL})) GROUP BY k
"""

MEAN_RECORD_SQL = f"""
SELECT 1::BIGINT AS row_id, list(m ORDER BY k) AS vec FROM ({FEATURE_MEANS_SQL}) HAVING count(*) > 0
"""

MINUS_OFFSET_SQL = f"""
SELECT f.row_id, list_transform(range(1, 33), lambda k: f.vec[k] - o.o[k]) AS vec
FROM ({VALID_FEATURES_SQL}) f,
     (SELECT arg_max(vec, pos) AS o FROM offset_vectors WHERE file = 'baseline/part-00000') o
"""

KEYED_SCORES_SQL = f"""
SELECT f.row_id, w.name, list_sum(list_transform(range(1, 33), lambda k: f.vec[k] * w.vec[k])) AS score, f.row_id::VARCHAR || '_' || w.name AS score_key
FROM ({VALID_FEATURES_SQL}) f, ({WEIGHTS_SQL}) w
"""

SCORES_SQL = f"""
SELECT f.row_id, w.name, list_sum(list_transform(range(1, 33), lambda k: f.vec[k] * w.vec[k])) AS score
FROM ({VALID_FEATURES_SQL}) f, ({WEIGHTS_SQL}) w
"""

ITEM_ROWS_SQL = """
WITH d AS (SELECT dir, file, trim(line) AS t FROM dim_files
           WHERE dir IN ('dims', 'dims_override') AND line_no = 1 AND trim(line) <> ''),
kv AS (SELECT dir, file, unnest(json_keys(t)) AS name, t FROM d),
vals AS (SELECT dir, file, name, json_extract(t, '$."' || name || '"') AS x FROM kv),
dims AS (SELECT dir, name, arg_max(x::VARCHAR, file) AS value FROM vals GROUP BY dir, name),
shape AS (SELECT
    coalesce(max(value) FILTER (WHERE dir = 'dims_override' AND name = 'users'),
             max(value) FILTER (WHERE dir = 'dims' AND name = 'users'))::BIGINT AS n_rows,
    coalesce(max(value) FILTER (WHERE dir = 'dims_override' AND name = 'items'),
             max(value) FILTER (WHERE dir = 'dims' AND name = 'items'))::BIGINT AS n_cols FROM dims),
c AS (SELECT u.i, u.j, sum(u.v) AS v FROM user_cells u, shape s
      WHERE u.v IS NOT NULL AND u.i >= 0 AND u.i < s.n_rows AND u.j >= 0 AND u.j < s.n_cols GROUP BY u.i, u.j)
SELECT c.j AS row_id, any_value(s.n_rows) AS size, list(c.i ORDER BY c.i) AS idx, list(c.v ORDER BY c.i) AS vals
FROM c, shape s WHERE c.v <> 0 GROUP BY c.j
"""

ITEM_TERM_PRODUCT_SQL = f"""
WITH a AS ({CELLS_SQL}), b AS ({TERM_ENTRIES_SQL})
SELECT a.j AS i, b.j AS j, sum(a.v * b.v) AS v
FROM a JOIN b ON a.i = b.i GROUP BY a.j, b.j HAVING sum(a.v * b.v) <> 0
"""

CENTRED_FEATURES_SQL = f"""
WITH e AS (SELECT rid, row_id, unnest(range(32)) AS k, unnest(vec) AS x FROM ({VALID_FEATURES_SQL}))
SELECT any_value(e.row_id) AS row_id, list(e.x - m.m ORDER BY e.k) AS vec
FROM e JOIN ({FEATURE_MEANS_SQL}) m USING (k) GROUP BY e.rid
"""

CENTRED_FEATURE_SCORES_SQL = f"""
WITH e AS (SELECT rid, row_id, unnest(range(32)) AS k, unnest(vec) AS x FROM ({VALID_FEATURES_SQL}))
SELECT any_value(e.row_id) AS row_id, w.name, sum((e.x - m.m) * w.vec[e.k + 1]) AS score
FROM e JOIN ({FEATURE_MEANS_SQL}) m USING (k), ({WEIGHTS_SQL}) w
GROUP BY e.rid, w.name
"""

USER_GROUP_PRODUCT_SQL = f"""
SELECT c.i, g.j, sum(c.v * g.v) AS v FROM ({CELLS_SQL}) c JOIN item_groups g ON c.j = g.i
GROUP BY c.i, g.j HAVING sum(c.v * g.v) <> 0
"""

ITEM_GRAM_SQL = f"""
WITH c AS ({CELLS_SQL})
SELECT a.j AS i, b.j AS j, sum(a.v * b.v) AS v
FROM c a JOIN c b ON a.i = b.i GROUP BY a.j, b.j HAVING sum(a.v * b.v) <> 0
"""

SNAPSHOT_COVARIANCE_SQL = f"""
WITH f AS (SELECT row_id FROM ({SNAPSHOT_SQL}) WHERE len(list_filter(vec, lambda x: NOT isfinite(x))) = 0),
e AS (SELECT e.* FROM ({SNAPSHOT_ELEMENTS_SQL}) e JOIN f USING (row_id))
SELECT a.k::INT AS i, b.k::INT AS j, covar_samp(a.x, b.x) AS v
FROM e a JOIN e b USING (row_id) GROUP BY a.k, b.k
"""

SPLIT_SCORES_SQL = SCORES_SQL

INFERRED_DIMENSIONS_SQL = f"""
WITH c AS (SELECT i, j FROM user_cells WHERE v IS NOT NULL AND j >= 0),
t AS ({VALID_TERMS_SQL})
SELECT 'users' AS name, greatest((SELECT max(i) FROM c), (SELECT max(row_id) FROM t)) + 1 AS value
UNION ALL SELECT 'items', greatest((SELECT max(j) FROM c), (SELECT max(i) FROM item_groups)) + 1
UNION ALL SELECT 'terms', 5000
UNION ALL SELECT 'groups', (SELECT max(j) FROM item_groups) + 1
"""

SNAPSHOT_TABLE_SQL = SNAPSHOT_SQL

CELL_TOTALS_SQL = """
SELECT i, j, sum(v) AS v, count(*) AS n_records FROM user_cells
WHERE v IS NOT NULL AND j >= 0 AND j < 10000 GROUP BY i, j
"""
