"""What each filter of a chain removes, in every order in which the chain can run.

A filter's worth depends on what ran before it.  The audit therefore judges
every document by every filter once, counts the documents by the set of
filters that they fail, and derives all orders from these few counts.

The filters, by letter:

* A: too few words
* B: too small a share of distinct words
* C: too large a share of capital letters
* D: a symbol that belongs to code or tables
* E: a copy of an earlier document

Null texts count as empty, and a null language as the empty one.  Of equal
texts, one row with the smallest doc_id is the original and all others are
copies, rows that repeat its doc_id included; rows without a doc_id come last.
A document is labelled good or toxic if any of its labels says so.  An empty
table has no parts and gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.text import read, text_bytes
from tessera.llm.word_table import count_texts, transitions

FILTERS = "ABCDE"
BITS = {letter: 1 << k for k, letter in enumerate(FILTERS)}
SYMBOLS = b"#$%&*|"
COUNTED = ("n_words", "n_distinct", "n_chars", "n_capitals", "n_symbols")


def text_counts(docs: DataFrame, symbols: bytes = SYMBOLS) -> DataFrame:
    """doc_id, lang and digest of every row, with the counts that its text gives."""
    table = transitions(symbols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            found = [np.array([c.words, c.distinct, c.characters, c.capitals, c.symbols]) for c in count_texts(texts, table)]
            counts = np.hstack(found) if found else np.zeros((len(COUNTED), 0), np.int64)
            digests = pa.array([hashlib.sha256(t or b"").digest() for t in texts], pa.binary())
            columns = [batch.column(0), batch.column(1), digests, *(pa.array(c, pa.int64()) for c in counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang", "digest", *COUNTED])

    schema = "doc_id long, lang string, digest binary, " + ", ".join(f"{c} long" for c in COUNTED)
    return docs.select("doc_id", "lang", text_bytes().alias("text")).mapInArrow(run, schema)


def failed_filters(least_words: int = 100, distinct_percent: int = 80, capital_percent: int = 10) -> F.Column:
    """The filters that a text fails by itself, as a sum of their bits."""
    fails = {
        "A": F.col("n_words") < least_words,
        "B": 100 * F.col("n_distinct") < distinct_percent * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > capital_percent * F.col("n_chars"),
        "D": F.col("n_symbols") > 0,
    }
    return sum(F.when(condition, BITS[letter]).otherwise(0) for letter, condition in fails.items())


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents (n) by part, failed filters and labels.

    All rows are counted as copies; the original of each text is then moved
    to the rows that are none.  So no text's copies are ever gathered.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failed = text_counts(docs).select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "digest", failed_filters().alias("failed"))
    kind = ["part", "failed", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))]
    rows = stored(failed.join(marks, "doc_id", "left").select("doc_id", "digest", *kind), "failed-filters")
    kind = ["part", "failed", "good", "toxic"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", *kind)).alias("first")
    originals = rows.groupBy("digest").agg(first).select(*(f"first.{c}" for c in kind))
    copy = (F.col("failed") + BITS["E"]).alias("failed")
    moved = originals.withColumn("n", F.lit(1)).union(originals.select("part", copy, "good", "toxic", F.lit(-1)))
    every = rows.select("part", copy, "good", "toxic", F.lit(1).alias("n"))
    return every.union(moved).groupBy(*kind).agg(F.sum("n").alias("n"))


def order_steps() -> list[tuple[str, int, int, int]]:
    """(order, step, bit of the step's filter, bits of the filters before it) for all orders."""
    return [
        ("".join(order), k + 1, BITS[letter], sum(BITS[x] for x in order[:k]))
        for order in permutations(FILTERS)
        for k, letter in enumerate(order)
    ]


def audit(counts: DataFrame) -> DataFrame:
    """One row per part, order and step, from documents counted by the filters that they fail.

    A document that fails k filters is removed by each of them in an equal
    share of all orders, which gives the Shapley value as a whole number.
    """
    steps = F.array(*(F.struct(*(F.lit(x).alias(c) for c, x in zip(("filter_order", "step", "bit", "before"), s))) for s in order_steps()))
    rows = counts.select("*", F.inline(steps))
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    reached = F.col("failed").bitwiseAND(F.col("before")) == 0
    removed = fails & reached

    def total(condition: F.Column, weight: F.Column = F.lit(1)) -> F.Column:
        return F.sum(F.when(condition, F.col("n") * weight).otherwise(0)).cast("long")

    share = F.floor(F.lit(factorial(len(FILTERS))) / F.bit_count("failed"))
    return rows.groupBy("part", "filter_order", "step").agg(
        total(reached & ~fails).alias("kept"),
        total(removed).alias("removed"),
        total(fails & ~reached).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of five text filters over all documents, per language."""
    return audit(failure_counts(read(spark, folder, "documents"), read(spark, folder, "labels")))
