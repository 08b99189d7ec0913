"""Named weight vectors read from a weights directory.

A weights directory holds ``part-*`` files of ``(name, vector)`` records;
other files there (checksums, old copies) are side files.  A name repeated
across or within files resolves to the record with the greatest file name,
then the greatest record position, i.e. the one read last.  A winning vector
of the wrong width is rejected, so its name is absent from the set.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.validation import dense_valid, sparse_valid


@dataclass
class WeightReport:
    overridden: list[str] = field(default_factory=list)
    rejected: list[str] = field(default_factory=list)
    ignored_files: list[str] = field(default_factory=list)


def read_weight_files(spark: SparkSession, path: str) -> DataFrame:
    """Weight records of the ``part-*`` Parquet files under ``path`` as
    ``file, pos, name, vec``, ``pos`` being the record's position in its file."""
    df = spark.read.option("pathGlobFilter", "part-*").parquet(path)
    return df.select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").cast("int").alias("pos"),
        F.col("name").cast("string").alias("name"),
        F.col("vec").cast("array<double>").alias("vec"),
    )


def resolve_weights(records: DataFrame, width: int = 32, prefix: str = "part-") -> DataFrame:
    """Winning record per name among weight files, with validity.

    Returns ``name, file, pos, vec, n_records, valid``; lazy.
    """
    parts = records.filter(F.col("file").startswith(prefix))
    return (
        parts.groupBy("name")
        .agg(F.max(F.struct("file", "pos", "vec")).alias("w"), F.count(F.lit(1)).alias("n_records"))
        .select("name", "w.file", "w.pos", "w.vec", "n_records")
        .withColumn("valid", dense_valid("vec", width))
    )


def load_weights(records: DataFrame, width: int = 32, prefix: str = "part-") -> DataFrame:
    """The usable weight set: ``name, file, pos, vec``, one row per name."""
    return (
        resolve_weights(records, width, prefix)
        .filter(F.col("valid"))
        .select("name", "file", "pos", "vec")
    )


def resolve_sparse_weights(records: DataFrame, size: int = 5000, prefix: str = "part-") -> DataFrame:
    """As :func:`resolve_weights` for sparse vectors: ``name, size, idx, vals, n_records, valid``."""
    parts = records.filter(F.col("file").startswith(prefix))
    last = F.max(F.struct("file", "pos", "size", "idx", "vals")).alias("w")
    return (
        parts.groupBy("name")
        .agg(last, F.count(F.lit(1)).alias("n_records"))
        .select("name", "w.size", "w.idx", "w.vals", "n_records")
        .withColumn("valid", sparse_valid(size))
    )


def weight_report(records: DataFrame, width: int = 32, prefix: str = "part-") -> WeightReport:
    """Names overridden by a later record, names rejected for width, side files ignored."""
    return report_names(records, resolve_weights(records, width, prefix), prefix)


def report_names(records: DataFrame, resolved: DataFrame, prefix: str = "part-") -> WeightReport:
    """The report on weight records and the winners that were resolved from them."""
    resolved = resolved.select("name", "n_records", "valid").collect()
    ignored = [
        r.file
        for r in records.filter(~F.col("file").startswith(prefix)).select("file").distinct().collect()
    ]
    return WeightReport(
        overridden=sorted(r.name for r in resolved if r.n_records > 1),
        rejected=sorted(r.name for r in resolved if not r.valid),
        ignored_files=sorted(ignored),
    )
