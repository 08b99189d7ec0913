import numpy as np
from pyspark.sql import types as T

DENSE = "row_id long, vec array<double>"
ENTRIES = "i long, j long, v double"
SPARSE = "row_id long, size int, idx array<int>, vals array<double>"
FEATURES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("vec", T.ArrayType(T.DoubleType())),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def dense(spark, rows):
    return spark.createDataFrame([(k, [float(x) for x in r]) for k, r in enumerate(rows)], DENSE)


def entries_of(spark, matrix):
    m = np.asarray(matrix, dtype=float)
    cells = [(int(i), int(j), float(m[i, j])) for i in range(m.shape[0]) for j in range(m.shape[1]) if m[i, j] != 0]
    return spark.createDataFrame(cells, ENTRIES)


def to_matrix(df, shape):
    out = np.zeros(shape)
    for r in df.collect():
        out[r.i, r.j] += r.v
    return out
