"""Tables stored in buckets of their row key, so that later joins on the key need no shuffle.

Two folders with the same key and number of buckets are divided alike: rows
that belong together lie in files of the same number.  Spark reads such
folders through its catalog, which may forget them when a session ends, so a
folder also describes its own layout and can be opened anywhere.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.sources import files

LAYOUT = "_layout.json"


def _new_name() -> str:
    return f"keyed_{uuid.uuid4().hex}"


def write_keyed(df: DataFrame, path: str, key: str, n_buckets: int) -> DataFrame:
    """Write rows to the new folder ``path``, divided and ordered by ``key``, and open it.

    Every bucket is one file.  Choose their number so that a bucket suits one
    task, and the same for all tables that are to be joined.
    """
    spark = df.sparkSession

    def write(staging: str) -> None:
        name = _new_name()
        writer = df.repartition(n_buckets, key).write.format("parquet").bucketBy(n_buckets, key).sortBy(key)
        writer.option("path", staging).saveAsTable(name)
        spark.sql(f"DROP TABLE {name}")  # of the catalog only: the files were given a place of their own
        files.write_json(spark, f"{staging}/{LAYOUT}", {"key": key, "buckets": n_buckets})

    files.committed_write(spark, path, write)
    return read_keyed(spark, path)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """Open a folder that :func:`write_keyed` has written, with its layout known to Spark."""
    layout = json.loads(files.read_text(spark, f"{path}/{LAYOUT}"))
    name, key = _new_name(), layout["key"]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    buckets = f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {int(layout['buckets'])} BUCKETS"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {buckets} LOCATION '{location}'")
    return spark.table(name)
