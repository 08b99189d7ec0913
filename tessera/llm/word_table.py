"""Word counts of many texts in one pass of a byte transducer, with a verified hash table.

The transducer has two states, between words and inside one.  A table gives,
for every state and byte, what the byte emits: the start or end of a word, a
capital letter, a watched symbol, the continuation of a UTF-8 code point.  As
any byte alone settles the next state, a whole slice is looked up at once.

Word spans go into an open-addressing table.  A span whose slot is taken is
compared with the holder byte by byte, so equal hashes never merge two words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash

from tessera.llm.text import SPACES
from tessera.llm.wordhash import BUFFER, buffers, mixed

START, END, CAPITAL, SYMBOL, CONTINUED = 1, 2, 4, 8, 16
# Longer words are hashed and compared one by one.
LONG_WORD = 64
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def transitions(symbols: bytes) -> np.ndarray:
    """What each byte emits between words (first 256 entries) and inside a word (last 256)."""
    gap = np.isin(np.arange(256), list(SPACES))
    emitted = np.zeros(256, np.uint8)
    emitted[ord("A") : ord("Z") + 1] |= CAPITAL
    emitted[list(symbols)] |= SYMBOL
    emitted[0x80:0xC0] |= CONTINUED
    return np.concatenate([np.where(gap, 0, emitted | START), np.where(gap, END, emitted)]).astype(np.uint8)


def states(codes: np.ndarray, inside: bool) -> np.ndarray:
    """256 for every byte that is met inside a word, else 0."""
    before = np.empty(len(codes), np.uint16)
    before[0] = 256 * inside
    before[1:] = np.where(np.isin(codes[:-1], list(SPACES)), 0, 256)
    return before


@dataclass
class Counts:
    """Per text: its words, distinct words, code points, capital letters and watched symbols."""

    words: np.ndarray
    distinct: np.ndarray
    characters: np.ndarray
    capitals: np.ndarray
    symbols: np.ndarray


class Spans:
    """Word spans of a buffer, compared eight bytes at a time."""

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray, owners: np.ndarray):
        self.data, self.starts, self.lengths, self.owners = data, starts, ends - starts, owners
        padded = np.frombuffer(data + bytes(8), np.uint8)
        self.eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        self.hashes = self._hashes()

    def _chunk(self, spans: np.ndarray, at: int) -> np.ndarray:
        return self.eight[self.starts[spans] + at] & LOW_BYTES[np.minimum(self.lengths[spans] - at, 8)]

    def _bytes(self, span: int) -> bytes:
        return self.data[self.starts[span] : self.starts[span] + self.lengths[span]]

    def _hashes(self) -> np.ndarray:
        hashes = mixed(self.owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + self.lengths.astype(np.uint64))
        left = np.flatnonzero(self.lengths <= LONG_WORD)
        for at in range(0, LONG_WORD, 8):
            left = left[self.lengths[left] > at]
            hashes[left] = mixed(hashes[left] ^ self._chunk(left, at))
        for span in np.flatnonzero(self.lengths > LONG_WORD):
            hashes[span] ^= np.uint64(xxhash.xxh3_64_intdigest(self._bytes(span)))
        return hashes

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the spans a and b are the same word of the same text."""
        same = (self.hashes[a] == self.hashes[b]) & (self.lengths[a] == self.lengths[b]) & (self.owners[a] == self.owners[b])
        left = np.flatnonzero(same)
        long = left[self.lengths[a[left]] > LONG_WORD]
        left = left[self.lengths[a[left]] <= LONG_WORD]
        for at in range(0, LONG_WORD, 8):
            left = left[self.lengths[a[left]] > at]
            differ = self._chunk(a[left], at) != self._chunk(b[left], at)
            same[left[differ]] = False
            left = left[~differ]
        for k in long:
            same[k] = self._bytes(a[k]) == self._bytes(b[k])
        return same


def first_spans(spans: Spans) -> np.ndarray:
    """The spans that hold a slot once all are inserted: one per distinct word of each text."""
    n = len(spans.starts)
    slots = np.full(1 << (2 * n + 1).bit_length(), -1)
    last = np.uint64(len(slots) - 1)
    place = (spans.hashes & last).astype(np.int64)
    held, pending = [], np.arange(n)
    while len(pending):
        at = place[pending]
        free = slots[at] < 0
        slots[at[free]] = pending[free]
        holder = slots[at]
        won = holder == pending
        held.append(pending[won])
        left = ~won
        left[left] = ~spans.equal(pending[left], holder[left])
        pending = pending[left]
        place[pending] = (place[pending] + 1) & int(last)
    return np.concatenate(held) if held else pending


def count_buffer(texts: list[bytes], table: np.ndarray) -> Counts:
    """The counts of texts that are read as one buffer, slice by slice."""
    data = b"\n".join(texts) + b"\n"
    edges = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    seen = {CAPITAL: 0, SYMBOL: 0, CONTINUED: 0}
    starts, ends, inside = [], [], False
    for at in range(0, len(data), BUFFER):
        codes = np.frombuffer(data, np.uint8, min(BUFFER, len(data) - at), at)
        emitted = table[states(codes, inside) + codes]
        inside = codes[-1] not in SPACES
        starts.append(np.flatnonzero(emitted & START) + at)
        ends.append(np.flatnonzero(emitted & END) + at)
        for kind in seen:
            seen[kind] = seen[kind] + np.diff(np.searchsorted(np.flatnonzero(emitted & kind) + at, edges))
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    owners = np.searchsorted(edges, starts, side="right") - 1
    first = first_spans(Spans(data, starts, ends, owners))
    return Counts(
        words=np.bincount(owners, minlength=len(texts)),
        distinct=np.bincount(owners[first], minlength=len(texts)),
        characters=np.diff(edges) - 1 - seen[CONTINUED],
        capitals=seen[CAPITAL],
        symbols=seen[SYMBOL],
    )


def count_texts(texts: list[bytes | None], table: np.ndarray) -> Iterator[Counts]:
    """Counts of all texts in order, a buffer of them at a time; a null text counts as empty."""
    for held in buffers([t or b"" for t in texts]):
        yield count_buffer(held, table)
