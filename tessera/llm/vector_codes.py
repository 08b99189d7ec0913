"""Vector compression: every vector becomes four one-byte indexes into trained codebooks.

Vectors are turned into integers and cut into equal parts.  Each part has a
codebook of up to 256 entries, which starts as the parts of the first vectors
and is moved to the mean of its members in every round.  All arithmetic is on
whole numbers, so the result does not depend on how the rows are dealt out.

Finding the nearest entry is most of the work.  Each task therefore sorts its
vectors along a Hilbert curve, part by part, and cuts them into flat blocks of
similar ones, which are written once with their smallest and largest
components and their sums.  In every round the distances from a block's box to
the entries rule most entries out for the whole block at once.  If one is
left, the block's sums are added without looking at its vectors; else a small
matrix product gives the exact distances to those left.

Only sums leave a task, and the codebooks that travel are of fixed size.

Rows whose vector is null or holds null or non-finite components are left
out, as are vectors of another width than the first one's.  Parts are equal,
so a width that does not divide by their number is an error, and so is a
component beyond 65,536 in size.  Vectors without an id are coded as well but
come last in the choice of first vectors.  Without any vector the result is
empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.text import read

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = SCALE << 16
BLOCK = 128
# Vector components that one task holds and sorts at once.
SORTED_COMPONENTS = 1 << 22
# The Hilbert curve runs through the components that vary most, with four bits each.
CURVE_AXES, CURVE_BITS = 16, 4
SORTED = "ids array<long>, labels array<int>, parts array<struct<places:array<int>,vectors:array<long>>>"
CODES = "vec_id long, label int, code string, error long"


def whole_vectors(vectors: DataFrame, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """vec_id, label and the vector as whole numbers, for the rows that can be coded."""

    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def whole(x: Column) -> Column:
        too_large = F.raise_error(F.lit(f"component beyond {LARGEST // scale}")).cast("long")
        return F.when(F.abs(x) * scale > LARGEST, too_large).otherwise(F.floor(x.cast("double") * scale))

    rows = vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", usable))
    return rows.select("vec_id", "label", F.transform("embedding", whole).alias("vector"))


def hilbert_order(vectors: np.ndarray) -> np.ndarray:
    """The order of vectors along a Hilbert curve through the components that vary most."""
    low, high = vectors.min(0), vectors.max(0)
    axes = np.sort(np.argsort(low - high, kind="stable")[:CURVE_AXES])
    cells = (vectors[:, axes] - low[axes]) * ((1 << CURVE_BITS) - 1) // np.maximum(high - low, 1)[axes]
    x = np.ascontiguousarray(cells.T)
    for bit in [1 << k for k in range(CURVE_BITS - 1, 0, -1)]:  # undo the curve's turns, from coarse to fine
        for k in range(len(x)):
            turned = (x[k] & bit) != 0
            swapped = np.where(turned, 0, (x[0] ^ x[k]) & (bit - 1))
            x[0] ^= np.where(turned, bit - 1, swapped)
            x[k] ^= swapped
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flips = np.zeros_like(x[0])
    for bit in [1 << k for k in range(CURVE_BITS - 1, 0, -1)]:
        flips ^= np.where((x[-1] & bit) != 0, bit - 1, 0)
    x ^= flips
    key = np.zeros(x.shape[1], np.uint64)
    for bit in range(CURVE_BITS - 1, -1, -1):
        for axis in x:
            key = key << np.uint64(1) | (axis >> bit & 1).astype(np.uint64)
    return np.argsort(key, kind="stable")


def sorted_vectors(whole: DataFrame, width: int, parts: int) -> DataFrame:
    """Rows of many vectors each, sorted part by part; ``places`` tells where each vector stood."""
    most = max(BLOCK, SORTED_COMPONENTS // width)

    def packed(ids: pa.Array, labels: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
        sides = []
        for part in np.split(vectors, parts, axis=1):
            places = hilbert_order(part)
            sides.append({"places": places.astype(np.int32), "vectors": part[places].ravel()})
        schema = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int32())), ("parts", pa.list_(pa.struct([("places", pa.list_(pa.int32())), ("vectors", pa.list_(pa.int64()))])))])
        return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((ids.to_pylist(), labels.to_pylist(), sides), schema.types)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def taken() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, labels, vectors = (table.column(k).combine_chunks() for k in range(3))
            held.clear()
            return packed(ids, labels, vectors.flatten().to_numpy().reshape(-1, width))

        n = 0
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                some = batch.slice(at, most)
                if held and n + some.num_rows > most:
                    yield taken()
                    n = 0
                held.append(some)
                n += some.num_rows
        if n:
            yield taken()

    return whole.mapInArrow(run, SORTED)


@dataclass
class Blocks:
    """Flat blocks of sorted vectors with their boxes and sums."""

    vectors: np.ndarray
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Blocks:
        starts = np.arange(0, len(vectors), BLOCK)
        low, high, sums = (f.reduceat(vectors, starts) for f in (np.minimum, np.maximum, np.add))
        return cls(vectors, starts, low, high, sums)

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """For every block and entry, whether the entry can be nearest to any vector of the block.

        An entry is ruled out when even the block's nearest corner is farther
        from it than the farthest corner is from some other entry.
        """
        kept = np.empty((len(self.starts), len(entries)), bool)
        for at in range(0, len(kept), 64):
            below = self.low[at : at + 64, None] - entries
            above = entries - self.high[at : at + 64, None]
            least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(-1)
            most = (np.maximum(-below, -above) ** 2).sum(-1)
            kept[at : at + 64] = least <= most.min(1, keepdims=True)
        return kept


def distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all entries.

    Floating-point products are exact while every sum stays below 2**53.
    """
    size = int(max(np.abs(vectors).max(), np.abs(entries).max()))
    exact = np.float64 if 4 * size * size * vectors.shape[1] < 1 << 53 else np.int64
    vectors, entries = vectors.astype(exact), entries.astype(exact)
    return (vectors * vectors).sum(1)[:, None] - 2 * (vectors @ entries.T) + (entries * entries).sum(1)


def nearest(blocks: Blocks, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every vector, ties to the lower index, and its squared distance."""
    found, error = np.empty(len(blocks.vectors), np.int64), np.empty(len(blocks.vectors), np.int64)
    for start, kept in zip(blocks.starts, blocks.shortlists(entries)):
        listed = np.flatnonzero(kept)
        to = distances(blocks.vectors[start : start + BLOCK], entries[listed])
        best = to.argmin(1)
        found[start : start + BLOCK] = listed[best]
        error[start : start + BLOCK] = to[np.arange(len(best)), best]
    return found, error


def member_sums(blocks: Blocks, entries: np.ndarray) -> np.ndarray:
    """Per entry its number of vectors and their sum, in one row."""
    sums = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
    for k, (start, kept) in enumerate(zip(blocks.starts, blocks.shortlists(entries))):
        listed = np.flatnonzero(kept)
        some = blocks.vectors[start : start + BLOCK]
        if len(listed) == 1:
            sums[listed[0], 0] += len(some)
            sums[listed[0], 1:] += blocks.sums[k]
            continue
        best = listed[distances(some, entries[listed]).argmin(1)]
        order = np.argsort(best, kind="stable")
        firsts = np.flatnonzero(np.diff(best[order], prepend=-1))
        sums[best[order][firsts], 0] += np.diff(firsts, append=len(some))
        sums[best[order][firsts], 1:] += np.add.reduceat(some[order], firsts)
    return sums


def part_blocks(row: pa.Scalar, width: int) -> Iterator[tuple[np.ndarray, Blocks]]:
    """(places, blocks) of each part of a row of sorted vectors."""
    for part in row:
        places, vectors = (part[c].values.to_numpy() for c in ("places", "vectors"))
        yield places, Blocks.of(vectors.reshape(len(places), width))


def moved(rows: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round; entries without members stay."""
    width = codebooks[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array([np.zeros((len(c), width + 1), np.int64) for c in codebooks])
        for batch in batches:
            for row in batch.column(0):
                for part, (_, blocks) in enumerate(part_blocks(row, width)):
                    sums[part] += member_sums(blocks, codebooks[part])
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], names=["place", "total"])

    totals = rows.select("parts").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros((len(codebooks), len(codebooks[0]), width + 1), np.int64)
    for place, total in totals.collect():  # one number per component of the codebooks
        sums.flat[place] = total
    return [np.where(s[:, :1] > 0, s[:, 1:] // np.maximum(s[:, :1], 1), c) for s, c in zip(sums, codebooks)]


def coded(rows: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """vec_id, label, code and error of every vector."""
    width = codebooks[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, row in zip(*batch.columns):
                codes, errors = np.empty((len(ids), len(codebooks)), np.uint8), np.zeros(len(ids), np.int64)
                for part, (places, blocks) in enumerate(part_blocks(row, width)):
                    found, error = nearest(blocks, codebooks[part])
                    codes[places, part] = found
                    errors[places] += error
                columns = [ids.values, labels.values, pa.array([bytes(c).hex() for c in codes], pa.string()), pa.array(errors)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    return rows.mapInArrow(run, CODES)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """The code and error of every vector (vec_id, label, embedding), and the codebooks."""
    whole = whole_vectors(vectors, parts)
    by_id = [F.col("vec_id").isNull(), "vec_id", "vector"]
    head = whole.orderBy(*by_id).first()
    if head is None:
        return vectors.sparkSession.createDataFrame([], CODES), []
    width = len(head.vector)
    if width % parts:
        raise ValueError(f"vectors of {width} components have no {parts} equal parts")
    whole = whole.filter(F.size("vector") == width)
    first = np.array([r.vector for r in whole.orderBy(*by_id).limit(entries).collect()], np.int64)
    codebooks = np.split(first, parts, axis=1)
    rows = stored(sorted_vectors(whole, width, parts), "sorted-vectors")
    for _ in range(rounds):
        codebooks = moved(rows, codebooks)
    return coded(rows, codebooks), codebooks


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 over all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings with their error, and the error per label."""
    codes, codebooks = compress(read(spark, folder, "embeddings"))
    codes = stored(codes, "vector-codes")
    errors = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    same = codes["label"].eqNullSafe(errors["label"])
    digest = F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    return codes.join(errors, same).select("vec_id", "code", "error", "label_error", digest)
