"""File-system helpers over Hadoop's FileSystem API, plus committed writes.

A committed write first fills a hidden staging folder next to the target and
renames it into place only after Spark's job has succeeded, so a reader sees
either no output or all of it, and a rerun after a stop starts clean.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in an output folder (hidden and marker files skipped)."""
    return [n for n in list_names(spark, path) if not n.startswith(("_", "."))]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, replacing nothing: the path must be new."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, obj) -> None:
    write_text(spark, path, json.dumps(obj, sort_keys=True))


def _parent_and_name(path: str) -> tuple[str, str]:
    path = path.rstrip("/")
    cut = path.rfind("/")
    return (path[:cut], path[cut + 1 :]) if cut >= 0 else (".", path)


def committed_write(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Run ``write(staging)`` and rename the staging folder to ``path``.

    Fails before any work if ``path`` exists.  The staging folder is made by
    this call and removed by it if the write fails.
    """
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    parent, name = _parent_and_name(path)
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex[:12]}"
    fs, sp = _fs(spark, staging)
    try:
        write(staging)
        if exists(spark, path):
            raise FileExistsError(f"output folder appeared while writing: {path}")
        _, tp = _fs(spark, path)
        fs.mkdirs(tp.getParent())
        if not fs.rename(sp, tp):
            raise OSError(f"could not move {staging} to {path}")
    except BaseException:
        if fs.exists(sp):
            fs.delete(sp, True)
        raise
    return path
