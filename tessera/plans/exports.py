"""Scores exported as SequenceFiles, the format of consumers outside Spark SQL.

Keys are text and values are doubles.  The files follow the order of the keys:
each holds one range of them, in order, so a consumer finds a key by looking
into one file.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.scores import row_scores
from tessera.plans.inputs import MatrixData
from tessera.plans.jobs import JobResult
from tessera.session import work_dir
from tessera.sources import files
from tessera.sources.weights import weight_report

EXPORTED = "file_no int, position long, score_key string, score double"


def write_sequence_files(scores: DataFrame, path: str, n_files: int) -> None:
    """Write ``score_key, score`` to ``n_files`` files by ranges of the key.

    Keys follow their UTF-8 bytes and equal ones their score, NaN last.  All
    scores of a key are in one file, so fewer keys than files give fewer files.
    """
    ordered = scores.select("score_key", "score").repartitionByRange(n_files, "score_key").sortWithinPartitions("score_key", "score")
    # DataFrames cannot write this format.
    ordered.rdd.map(tuple).saveAsSequenceFile(path)


def read_sequence_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_no, position, score_key, score`` of all records, counted through the files in name order."""
    names = files.data_files(spark, path)
    parts = [spark.sparkContext.sequenceFile(f"{path}/{name}").map(lambda kv, k=k: (k, *kv)) for k, name in enumerate(names)]
    rows = spark.sparkContext.union(parts).zipWithIndex().map(lambda r: (r[0][0], r[1], r[0][1], r[0][2]))
    return spark.createDataFrame(rows, EXPORTED)


def run_export_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_files: int = 8) -> JobResult:
    """Score every valid feature record against every named weight and export the scores."""
    data = MatrixData(spark, data_dir)
    scores = row_scores(data.valid_features(), data.weights_df(), data.width)
    keyed = scores.select(F.concat(F.col("row_id").cast("string"), F.lit("_"), "name").alias("score_key"), "score")
    path = out_dir or work_dir(spark, "exported-scores")
    files.committed_write(spark, path, lambda p: write_sequence_files(keyed, p, n_files))
    report = asdict(weight_report(data.table("class_weights"), data.width))
    return JobResult(path, read_sequence_files(spark, path), report)


def export_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dot scores in key order, written as eight SequenceFiles and read back."""
    return run_export_scores(spark, data_dir).output
