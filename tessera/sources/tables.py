"""Declared schemas of the matrix tables and readers that apply them.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reading with the declared schema keeps column types stable whatever the
writer chose, and lets Spark prune columns and push filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_CELLS = T.StructType(
    [
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("v", T.DoubleType()),
    ]
)
USER_FEATURES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("vec", T.ArrayType(T.DoubleType())),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
USER_TERMS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("idx", T.ArrayType(T.IntegerType())),
        T.StructField("vals", T.ArrayType(T.DoubleType())),
    ]
)
CLASS_WEIGHTS = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("vec", T.ArrayType(T.DoubleType())),
    ]
)
TERM_WEIGHTS = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("idx", T.ArrayType(T.IntegerType())),
        T.StructField("vals", T.ArrayType(T.DoubleType())),
    ]
)
ITEM_GROUPS = USER_CELLS
DIM_FILES = T.StructType(
    [
        T.StructField("dir", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
OFFSET_VECTORS = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("row_key", T.IntegerType()),
        T.StructField("vec", T.ArrayType(T.DoubleType())),
    ]
)

# Output layouts.
DENSE_ROWS = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("vec", T.ArrayType(T.DoubleType()))]
)
SPARSE_ROWS_LONG = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("idx", T.ArrayType(T.LongType())),
        T.StructField("vals", T.ArrayType(T.DoubleType())),
    ]
)
# Long rows in numbered chunks.
SPARSE_CHUNKS = T.StructType([SPARSE_ROWS_LONG[0], T.StructField("chunk", T.LongType()), *SPARSE_ROWS_LONG.fields[1:]])
ENTRIES = USER_CELLS
SCORES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)

SCHEMAS = {
    "user_cells": USER_CELLS,
    "user_features": USER_FEATURES,
    "user_terms": USER_TERMS,
    "class_weights": CLASS_WEIGHTS,
    "term_weights": TERM_WEIGHTS,
    "item_groups": ITEM_GROUPS,
    "dim_files": DIM_FILES,
    "offset_vectors": OFFSET_VECTORS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
