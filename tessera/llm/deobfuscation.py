"""Words restored from disguised spellings, by a noisy-channel model.

A disguised word is a lattice: a symbol may stand for a letter, a repeated
letter for one or two, and a separator for nothing.  The Viterbi path through
the lattice under a character trigram model is the likeliest original.
"""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np

#: Letters that a symbol is used for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "il"}
SEPARATORS = ".-_*' "
#: A repeated letter, or any symbol or separator.
DISGUISED = re.compile(r"([^\W\d_])\1|[0134578@$!|.\-_*' ]")
LETTERS = 28  # boundary, a to z, any other letter
#: Byte to letter code; bytes outside ASCII are parts of other letters.
CODES = bytes(b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 if b > 127 else 0 for b in range(256))


def trigram_counts(data: bytes) -> np.ndarray:
    """How often each three letter codes follow each other."""
    codes = np.frombuffer(data.translate(CODES), np.uint8).astype(np.int32)
    return np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=LETTERS**3)


class Channel:
    def __init__(self, counts: np.ndarray):
        grid = counts.reshape(LETTERS, LETTERS, LETTERS) + 0.1
        self.logs = np.log(grid / grid.sum(2, keepdims=True)).tolist()

    def options(self, symbol: str, times: int) -> list[tuple[str, float]]:
        """What a run of one symbol may have been, with log-penalties."""
        if symbol in SEPARATORS:
            return [("", -0.5), (" ", -2.0)]
        letters = [(c, -1.0) for c in STANDS_FOR[symbol]] + [(" ", -4.0)] if symbol in STANDS_FOR else [(symbol, 0.0)]
        if times == 1:
            return letters
        return [x for c, p in letters for x in ((c, p - 1.0), (c + c, p - (times > 2)))]

    def restore(self, word: str) -> str:
        """The likeliest original of a word; plain words have one path only."""
        word = word.strip(SEPARATORS)
        if not DISGUISED.search(word):
            return word
        paths = {(0, 0): (0.0, "")}
        for symbol, run in groupby(word):
            options, longer = self.options(symbol, len(list(run))), {}
            for (a, b), (log, text) in paths.items():
                for letters, penalty in options:
                    x, y, total = a, b, log + penalty
                    for c in letters:
                        code = ord(c) - 96 if "a" <= c <= "z" else 27 if c.isalpha() else 0
                        total += self.logs[x][y][code]
                        x, y = y, code
                    if total > longer.get((x, y), (-1e300, ""))[0]:
                        longer[x, y] = (total, text + letters)
            paths = longer
        return max((log + self.logs[a][b][0], text) for (a, b), (log, text) in paths.items())[1]

    def restored_words(self, text: str) -> set[str]:
        """The distinct words of a text after restoring, with letters that stand alone in a row joined."""
        words = text.lower().split()
        found = set(words)
        alone = [k for k, w in enumerate(words) if len(w) == 1]
        for _, row in groupby(enumerate(alone), lambda x: x[1] - x[0]):
            places = [k for _, k in row]
            if len(places) > 2:
                found.add(" ".join(words[places[0] : places[-1] + 1]))
        return found
