"""Packing documents into training sequences of several permitted lengths.

Every document becomes pieces of at most the longest permitted length.
Pieces are packed longest first, each into the open sequence with the least
room that still holds it.  When none does, a new sequence is opened at the
length that costs least for each token it would hold: every permitted length
is filled in thought with the pieces still to be packed.  So the choice follows
from all lengths and pieces together.  The same batch is also packed with one
least length for all new sequences, and the cheapest plan is kept.  At last
each sequence shrinks to the shortest permitted length that holds its pieces.

A length counts words plus one end marker per document.  Null and empty texts
are one end marker.  Repeated rows are packed each on its own.  Each task
packs its own rows in batches of bounded size, so nothing is shuffled and a
lost task is simply run again with the same result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.text import read, text_bytes

LENGTHS = (512, 1024, 2048, 4096)
BATCH_PIECES = 50_000
WORD = re.compile(rb"[^\x20\x09-\x0d]+")
PIECES = (
    "sequence_id string, capacity int, position int, doc_id long, piece int, n_tokens int, byte_start long, byte_end long"
)


def attention_cost(length: int) -> float:
    """Relative cost of training on a sequence: linear layers plus quadratic attention."""
    return length * (1 + length / 16_384)


def pieces_of(data: bytes | None, longest: int) -> list[tuple[int, int, int]]:
    """(tokens, first byte, end byte) of each piece; the end marker closes the last."""
    data = data or b""
    n = len(data.split()) + 1
    if n <= longest:
        return [(n, 0, len(data))]
    starts = [m.start() for k, m in enumerate(WORD.finditer(data)) if k % longest == 0]
    starts[0] = 0
    if n % longest == 1:  # the end marker alone is left over
        starts.append(len(data))
    ends = [*starts[1:], len(data)]
    return [(min(longest, n - k * longest), a, b) for k, (a, b) in enumerate(zip(starts, ends, strict=True))]


def fill(room: int, counts: list[int], present: int) -> int:
    """Tokens that come into ``room`` when the largest piece that still fits is always taken.

    ``counts`` has the number of pieces of each size, ``present`` a bit for each size that occurs.
    """
    used = 0
    while present := present & ((2 << room) - 1):
        size = present.bit_length() - 1
        taken = size * min(counts[size], room // size)
        used, room, present = used + taken, room - taken, present ^ (1 << size)
    return used


def pack(sizes: list[int], lengths: tuple[int, ...], cost: Callable[[int], float], least: int | None = None) -> tuple[float, list]:
    """Best-fit decreasing; returns the cost and, per sequence, its final length and the pieces in it.

    New sequences take the length that promises the least cost per token, or,
    with ``least``, the cheapest one of at least that many tokens.  ``rooms``
    has bit r set while some open sequence has room r, which finds the tightest
    fit with a shift.
    """
    opened: list[list[int]] = []
    with_room: dict[int, list[int]] = {}
    rooms = 0
    counts = [0] * (lengths[-1] + 1)
    for size in sizes:
        counts[size] += 1
    present = sum(1 << size for size, n in enumerate(counts) if n)

    def price(length: int, size: int) -> float:
        used = size + fill(length - size, counts, present)
        return cost(min(c for c in lengths if c >= used)) / used

    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        counts[size] -= 1
        if not counts[size]:
            present ^= 1 << size
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            k = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            if least is None:
                room = min((c for c in lengths if c >= size), key=lambda c: price(c, size))
            else:
                room = min((c for c in lengths if c >= max(size, least)), key=cost)
            k = len(opened)
            opened.append([])
        opened[k].append(i)
        if left := room - size:
            with_room.setdefault(left, []).append(k)
            rooms |= 1 << left
    used = [sum(sizes[i] for i in members) for members in opened]
    final = [min(c for c in lengths if c >= u) for u in used]
    return sum(map(cost, final)), list(zip(final, opened, strict=True))


def pack_jointly(sizes: list[int], lengths: tuple[int, ...], cost: Callable[[int], float]) -> list:
    return min((pack(sizes, lengths, cost, least) for least in (None, *lengths)), key=lambda plan: plan[0])[1]


def pack_documents(
    docs: DataFrame,
    lengths: tuple[int, ...] = LENGTHS,
    cost: Callable[[int], float] = attention_cost,
    batch_pieces: int = BATCH_PIECES,
) -> DataFrame:
    """One row per piece: its sequence, the sequence's length and the piece's bytes in the text.

    ``docs`` needs doc_id and text.  Pieces of a sequence are numbered by ``position``.
    """
    lengths = tuple(sorted(lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, part, held = TaskContext.get().partitionId(), 0, []

        def packed() -> pa.RecordBatch:
            rows = [
                (f"{task}-{part}-{s}", capacity, position, *held[i])
                for s, (capacity, members) in enumerate(pack_jointly([h[2] for h in held], lengths, cost))
                for position, i in enumerate(members)
            ]
            types = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            names = [c.split()[0] for c in PIECES.split(", ")]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for k, (n, start, end) in enumerate(pieces_of(data, lengths[-1])):
                    held.append((doc_id, k, n, start, end))
                    if len(held) == batch_pieces:
                        yield packed()
                        part, held = part + 1, []
        if held:
            yield packed()

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, PIECES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 512 to 4,096 tokens."""
    return pack_documents(read(spark, folder, "documents"))
