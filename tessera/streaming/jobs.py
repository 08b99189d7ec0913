"""Streaming jobs over arriving user feature and user-item records."""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.validation import cell_reason, dense_reason
from tessera.operators.scores import dot_scores
from tessera.operators.vectorops import subtract_vector
from tessera.plans import jobs as J
from tessera.sources import files
from tessera.session import ship_library
from tessera.sources import tables as TB


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str


def read_stream(spark: SparkSession, path: str, schema, max_files: int = 1, file_glob: str | None = None) -> DataFrame:
    """A file stream over the Parquet files of folder ``path``, ``max_files`` per portion."""
    ship_library(spark)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int = 1) -> DataFrame:
    """Table ``name`` of a data folder read as a stream."""
    return read_stream(spark, data_dir, TB.SCHEMAS[name], max_files, file_glob=f"{name}.parquet")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _file_sink(df: DataFrame, paths: StreamPaths, stop_after: int | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint)
    if stop_after is None:
        return run_to_end(writer.trigger(availableNow=True).start(paths.output))
    q = writer.trigger(processingTime="0 seconds").start(paths.output)
    return stop_after_commits(q, stop_after)


def stop_after_commits(query: StreamingQuery, n: int, timeout: float = 300.0) -> StreamingQuery:
    """Stop a running query once ``n`` portions have been committed; an error if that takes over ``timeout`` seconds."""
    deadline, done = time.time() + timeout, []
    while time.time() < deadline:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= n:
            break
        if query.exception() is not None:
            raise query.exception()
        time.sleep(0.2)
    query.stop()
    if len(done) < n:
        raise TimeoutError(f"only {len(done)} of {n} portions were committed within {timeout:g} s")
    return query


def portion_tag(spark: SparkSession, checkpoint: str, epoch: int) -> str:
    """A name for a portion that no other stream's portion has.

    Epochs start at 0 with every new checkpoint, so the checkpoint's own id is
    part of the name.  A portion that is replayed keeps its name.
    """
    return f"{json.loads(files.read_text(spark, f'{checkpoint}/metadata'))['id']}-{epoch:09d}"


# Stateless streams --------------------------------------------------------------

def validate_features_stream(
    spark: SparkSession, source: DataFrame, clean: StreamPaths, quarantine: StreamPaths, width: int = 32
) -> None:
    """Route valid feature records to ``clean`` and invalid ones, with a reason, to ``quarantine``."""
    tagged = source.withColumn("reason", dense_reason("vec", width))
    n_el = F.when(F.col("vec").isNull(), None).otherwise(F.size("vec")).cast("int").alias("n_elements")
    _file_sink(tagged.filter(F.col("reason").isNull()).drop("reason"), clean)
    _file_sink(tagged.filter(F.col("reason").isNotNull()).select("row_id", "loaded_at", n_el, "reason"), quarantine)


def subtract_vector_stream(spark: SparkSession, source: DataFrame, offset: list[float], out: StreamPaths, width: int = 32) -> None:
    """Valid feature records minus a fixed offset vector, appended to ``out``."""
    valid = source.filter(dense_reason("vec", width).isNull())
    _file_sink(subtract_vector(valid, offset).select("row_id", "vec"), out)


def dot_scores_stream(
    spark: SparkSession,
    source: DataFrame,
    weights: list[tuple[str, list[float]]],
    out: StreamPaths,
    width: int = 32,
    stop_after: int | None = None,
) -> None:
    """Scores of arriving valid feature records against fixed weights, appended to ``out``.

    With ``stop_after`` the query is stopped once that many portions are
    committed; running it again with the same paths resumes from the checkpoint.
    """
    valid = source.filter(dense_reason("vec", width).isNull())
    _file_sink(dot_scores(valid, weights), out, stop_after)


def transpose_cells_stream(spark: SparkSession, source: DataFrame, out: StreamPaths, n_items: int = 10000) -> None:
    """Arriving valid user-item records with row and column swapped, record by record."""
    valid = source.filter(cell_reason(n_items).isNull())
    _file_sink(valid.select(F.col("j").alias("i"), F.col("i").alias("j"), "v"), out)


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Committed rows of a file sink (the sink's log hides unfinished files)."""
    return spark.read.schema(schema).parquet(path)


# Stateful streams ---------------------------------------------------------------

MEANS_SCHEMA = "j int, n bigint, mean double"


def column_means_stream(spark: SparkSession, source: DataFrame, out: StreamPaths, width: int = 32) -> None:
    """Running column means of arriving valid feature records.

    Sums and the count live in the streaming state store (checkpointed), and
    after each portion the current 32 means are written as a new version of
    the output table.
    """
    valid = source.filter(dense_reason("vec", width).isNull())
    agg = valid.agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col("vec")[k]).alias(f"s{k}") for k in range(width)])

    def publish(batch: DataFrame, epoch: int) -> None:
        tag = portion_tag(spark, out.checkpoint, epoch)
        versions = [n for n in files.list_names(spark, out.output) if n.startswith("version-")]
        if any(n.endswith(tag) for n in versions):
            return
        latest = max((int(n.split("-")[1]) for n in versions), default=-1)
        target = f"{out.output}/version-{latest + 1:09d}-{tag}"
        means = batch.filter(F.col("n") > 0).select(
            "n", F.posexplode(F.array(*[F.col(f"s{k}") for k in range(width)])).alias("j", "s")
        ).select(F.col("j").cast("int"), "n", (F.col("s") / F.col("n")).alias("mean"))
        files.committed_write(spark, target, lambda p: means.write.parquet(p))

    q = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", out.checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def read_latest_epoch(spark: SparkSession, path: str, schema) -> DataFrame:
    names = [n for n in files.list_names(spark, path) if n.startswith("version-")]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{max(names)}")


def feature_upsert_stream(
    spark: SparkSession, source: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, width: int = 32
) -> None:
    """Merge each arriving portion of feature versions into the snapshot table."""

    def merge(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        tag = portion_tag(spark, checkpoint, epoch)
        target = f"{quarantine_path}/portion-{tag}"
        if not files.exists(spark, target):
            bad = batch.withColumn("reason", dense_reason("vec", width)).filter(F.col("reason").isNotNull())
            files.committed_write(spark, target, lambda p: bad.write.parquet(p))
        J.upsert_snapshot(spark, batch, table_path, tag, width)
        batch.unpersist()

    q = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge).trigger(availableNow=True).start()
    run_to_end(q)


def cells_merge_stream(
    spark: SparkSession, source: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, n_items: int = 10000
) -> None:
    """Merge each arriving portion of user-item records into the running cell table."""

    def merge(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        tag = portion_tag(spark, checkpoint, epoch)
        target = f"{quarantine_path}/portion-{tag}"
        if not files.exists(spark, target):
            bad = batch.withColumn("reason", cell_reason(n_items)).filter(F.col("reason").isNotNull())
            files.committed_write(spark, target, lambda p: bad.write.parquet(p))
        J.merge_cells(spark, batch, table_path, tag, n_items)
        batch.unpersist()

    q = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge).trigger(availableNow=True).start()
    run_to_end(q)
