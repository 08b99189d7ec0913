"""Word splitting shared by the text operators.

Texts reach the Python workers as UTF-8 bytes.  ``bytes.split`` without
arguments splits on exactly space, tab, line feed, vertical tab, form feed
and carriage return, so words are runs of anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SPACES = b" \t\n\v\f\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def lower_words(data: bytes | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased; none for a null text."""
    return (data or b"").translate(ASCII_LOWER).split()


def text_bytes(name: str = "text") -> Column:
    """The text column as bytes, which Arrow hands over without decoding."""
    return F.col(name).cast("binary")


def bound_batches(spark: SparkSession, size: str = "8m") -> None:
    """Hand texts to Python workers in batches of at most ``size`` from now on, unless the session has its own limit.

    A batch is held several times over, by the JVM outside its heap and by the
    worker, and long texts would fill Spark's default size in every task.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if key not in spark.conf.getAll:
        spark.conf.set(key, size)


def fold(column: str, parts: int) -> Column:
    """A stable share 0 .. parts-1 of each row, from the CRC-32 of its id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of the table has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
