"""Dimension files: matrix shapes stored as one-line JSON objects.

A dimension directory holds files whose first line is a JSON object from
dimension names to counts, e.g. ``{"users": 1700, "items": 10000}``.  The
line is trimmed; empty files and blank lines (``_SUCCESS`` markers) are
ignored; anything else that is not one JSON object, and nothing after it,
fails the read.  A value counts when it is a whole number or a string of digits.  Files merge in
name order and a later file wins a repeated name.

Shapes then resolve per dimension: a literal wins, then each directory in
the order given (later wins), then inference from the data.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import files

DIGITS = re.compile("[0-9]+")
LARGEST = (1 << 63) - 1


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def counts_of(text: str | None) -> dict[str, int] | None:
    """The counts in a JSON object; None for any other text."""
    try:
        found = json.loads(text or "", parse_constant=_not_json)
    except ValueError:
        return None
    if not isinstance(found, dict):
        return None
    whole = {k: int(v) for k, v in found.items() if type(v) is int or isinstance(v, str) and DIGITS.fullmatch(v)}
    return {k: v for k, v in whole.items() if -LARGEST - 1 <= v <= LARGEST}


def read_dimension_dir(spark: SparkSession, path: str, dir_name: str | None = None) -> DataFrame:
    """Lines of the files in a dimension directory as ``dir, file, line_no, line``.

    Only each file's first line matters, so only that line is returned.
    """
    name = dir_name or path.rstrip("/").rsplit("/", 1)[-1]
    raw = spark.read.text(path, wholetext=True)
    return raw.select(
        F.lit(name).alias("dir"),
        F.col("_metadata.file_name").alias("file"),
        F.lit(1).alias("line_no"),
        F.split(F.col("value"), "\n", 2).getItem(0).alias("line"),
    )


def merge_dimensions(lines: DataFrame, dirs: Iterable[str] | None = None) -> DataFrame:
    """Merged dimensions per directory: ``dir, name, value``.

    Raises (when evaluated) on a first line that is not a JSON object.
    """
    keep = (F.col("line_no") == 1) & F.col("text").isNotNull() & (F.col("text") != "")
    if dirs is not None:
        keep = keep & F.col("dir").isin(list(dirs))
    texts = lines.withColumn("text", F.regexp_replace("line", r"^\s+|\s+$", ""))
    parsed = texts.filter(keep).withColumn("m", F.udf(lambda text: counts_of(text), "map<string,long>")("text"))  # one line per file
    # The guard repeats the row conditions so that it holds wherever the
    # optimizer chooses to evaluate it.
    checked = parsed.withColumn(
        "m",
        F.when(
            keep & F.col("m").isNull(),
            F.raise_error(
                F.concat(
                    F.lit("dimension file "),
                    F.coalesce(F.col("dir"), F.lit("?")),
                    F.lit("/"),
                    F.coalesce(F.col("file"), F.lit("?")),
                    F.lit(" does not start with a JSON object: "),
                    F.coalesce(F.col("text"), F.lit("")),
                )
            ),
        ).otherwise(F.col("m")),
    )
    values = checked.select("dir", "file", F.explode("m").alias("name", "value"))
    return values.groupBy("dir", "name").agg(F.max_by("value", "file").alias("value"))


def dimensions_dict(lines: DataFrame, dir_name: str) -> dict[str, int]:
    """Merged dimensions of one directory as a dict (small: one value per name)."""
    rows = merge_dimensions(lines, [dir_name]).collect()
    return {r.name: int(r.value) for r in rows}


def resolve(
    names: tuple[str, str],
    layers: list[Mapping[str, int]],
    literal: tuple[int | None, int | None] = (None, None),
    inferred: tuple[int, int] | None = None,
) -> tuple[int, int]:
    """Resolve ``(rows, cols)`` for dimension names ``names``.

    Each dimension resolves alone: the literal, then ``layers`` from last to
    first, then ``inferred``.  Raises when nothing gives a value.
    """
    out = []
    for k, name in enumerate(names):
        value = literal[k]
        if value is None:
            for layer in reversed(layers):
                if name in layer:
                    value = layer[name]
                    break
        if value is None and inferred is not None:
            value = inferred[k]
        if value is None:
            raise ValueError(f"no value for dimension {name!r}")
        out.append(int(value))
    return out[0], out[1]


def write_dimension_dir(spark: SparkSession, path: str, dims: Mapping[str, int]) -> str:
    """Write one JSON-line file per dimension into a new folder ``path``."""

    def write(staging: str) -> None:
        for k, name in enumerate(sorted(dims)):
            files.write_text(spark, f"{staging}/part-{k:05d}", json.dumps({name: int(dims[name])}) + "\n")

    return files.committed_write(spark, path, write)
