"""Word shingles as 64-bit hashes, for many texts at once in NumPy.

A word's hash is the sum of a random value per byte times a power of an odd
base, taken from running sums over the whole buffer, so no word is handled by
itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tessera.llm.text import ASCII_LOWER, SPACES

WIDTH = 5
BUFFER = 1 << 20
BASE = 0x9E3779B97F4A7C13
VALUES = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
FACTORS = np.random.default_rng(6).integers(0, 1 << 63, WIDTH, np.uint64) * np.uint64(2) + np.uint64(1)
GAP = np.isin(np.arange(256), list(SPACES))


class Powers:
    """Powers of a number modulo 2**64, as many as were ever asked for."""

    def __init__(self, base: int):
        self.base, self.known = np.uint64(base), np.ones(1, np.uint64)

    def first(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            factors = np.full(max(n, BUFFER + 1), self.base, np.uint64)
            factors[0] = 1
            self.known = np.cumprod(factors)
        return self.known[:n]


POWERS, INVERSES = Powers(BASE), Powers(pow(BASE, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a buffer, A-Z lower-cased, and where each begins."""
    codes = np.frombuffer(data.translate(ASCII_LOWER), np.uint8)
    gaps = np.ones(len(codes) + 2, np.int8)
    gaps[1:-1] = GAP[codes]
    edges = np.flatnonzero(np.diff(gaps))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(VALUES[codes] * POWERS.first(len(codes)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * INVERSES.first(len(codes) + 1)[starts]), starts


def shingled(words: np.ndarray) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles, from its words' hashes."""
    width = min(WIDTH, len(words))
    if not width:
        return words
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total += words[k : k + n] * FACTORS[k]
    total = mixed(total)
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]


def buffers(texts: list[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > BUFFER:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield held


def long_text(data: bytes) -> np.ndarray:
    """Word hashes of a text that fills more than a buffer, in slices cut at white space."""
    found, at = [], 0
    while at < len(data):
        end = min(at + BUFFER, len(data))
        while end < len(data) and data[end] not in SPACES:
            end += 1
        found.append(word_hashes(data[at:end])[0])
        at = end
    return np.concatenate(found)


def shingle_sets(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The set of each text; empty for null and blank ones."""
    for held in buffers([t or b"" for t in texts]):
        if len(held) == 1 and len(held[0]) > BUFFER:
            yield shingled(long_text(held[0]))
            continue
        hashes, starts = word_hashes(b"\n".join(held))
        ends = np.cumsum([len(t) + 1 for t in held])
        yield from map(shingled, np.split(hashes, np.searchsorted(starts, ends[:-1])))
