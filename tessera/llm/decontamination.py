"""Benchmark items found inside documents, however long these are.

An item leaks into a document that holds at least 80 % of its distinct
five-word shingles.  Both are lower-cased; a text of fewer than five words is
one shingle, so very short items only match texts that are just as short.

Items are partitioned by size.  Each partition fixes how many of an item's
smallest shingle hashes (its MinHash sketch) are searched for: one more than a
match may miss.  A document that holds 80 % of an item therefore always holds
a hash of its sketch, and none is lost.  Documents with a hit are then compared
shingle by shingle.

Null and empty texts have no shingles and match nothing.  Texts are told apart
by a digest, so documents that share an id, or have none, are judged each on
its own.  Repeated rows of a document count once, and so do repeated items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.text import free_name, read, text_bytes

WIDTH = 5
CONTAINED = 0.8
BROADCAST_ROWS = 1_000_000


def words() -> Column:
    return F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[ \t\n\x0B\f\r]+"), lambda w: w != "").alias("words")


def shingles(name: str, of: str) -> Column:
    """The distinct shingles of the column ``words``: their hashes, or the words themselves joined."""
    places = F.sequence(F.lit(1), F.greatest(F.size("words") - (WIDTH - 1), F.lit(1)))
    make = F.xxhash64 if of == "hashes" else lambda s: F.array_join(s, " ")
    return F.array_distinct(F.transform(places, lambda i: make(F.slice("words", i, WIDTH)))).alias(name)


def sketches(items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """(hash) of every item's sketch, from items with their words."""
    sized = items.select(shingles("hashes", "hashes")).withColumn("partition", F.floor(F.log2(F.size("hashes"))))
    largest = F.pow(F.lit(2), F.col("partition") + 1) - 1
    length = (F.floor(largest * (1 - contained) + 1e-9) + 1).cast("int")
    return sized.select(F.explode(F.slice(F.array_sort("hashes"), F.lit(1), length)).alias("hash")).distinct()


def digest() -> Column:
    """A name for each text; null for a null text, which cannot leak."""
    return F.md5(text_bytes())


def leaking_texts(docs: DataFrame, benchmark: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """As :func:`leaks`, with the digest of the text."""
    items = stored(benchmark.select("item_id", words()).distinct().filter(F.size("words") > 0), "benchmark-items")
    sketch = stored(sketches(items, contained), "item-sketches")
    if sketch.count() <= BROADCAST_ROWS:
        sketch = F.broadcast(sketch)
    split = docs.select(digest().alias("digest"), words()).filter(F.size("words") > 0)
    hit = split.select("digest", F.explode(shingles("hashes", "hashes")).alias("hash")).join(sketch, "hash", "left_semi")
    suspects = stored(hit.select("digest").distinct(), "suspect-texts")
    ours = docs.select("doc_id", digest().alias("digest"), "text").join(suspects, "digest", "left_semi").select("doc_id", "digest", words())
    held = ours.select("doc_id", "digest", F.explode(shingles("texts", "texts")).alias("shingle"))
    wanted = items.select("item_id", F.xxhash64("words").alias("version"), shingles("texts", "texts")).select(
        "item_id", "version", F.size("texts").alias("n_shingles"), F.explode("texts").alias("shingle")
    )
    shared = held.join(wanted, "shingle").groupBy("doc_id", "digest", "item_id", "version", "n_shingles").agg(F.count_distinct("shingle").alias("n_shared"))
    share = F.col("n_shared") / F.col("n_shingles")
    found = shared.filter(share >= contained).withColumn("containment", share)
    return found.select("doc_id", "digest", "item_id", "n_shingles", "n_shared", "containment")


def leaks(docs: DataFrame, benchmark: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_shared, containment) for every item that leaked.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text.
    """
    return leaking_texts(docs, benchmark, contained).drop("digest")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns as they were."""
    found = stored(leaking_texts(docs, benchmark).select("digest").distinct(), "leaking-texts")
    name = free_name(docs, "digest")
    marked = docs.withColumn(name, digest())
    return marked.join(found, marked[name] == found["digest"], "left_anti").drop(name)
