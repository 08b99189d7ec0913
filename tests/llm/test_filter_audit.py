"""The filter audit against a brute-force count.  All texts are made up for the tests."""

import random
import re
from itertools import permutations

import numpy as np

from tessera.llm.filter_audit import SYMBOLS, audit, failure_counts, text_counts
from tessera.llm.word_table import BUFFER, Spans, count_texts, first_spans, transitions

DOCS = "doc_id long, text string, lang string, failed int, good string"
LABELS = "doc_id long, quality int, toxic int, part string"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    return len(words), len(set(words)), len(text), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text))


def odd_texts():
    r = random.Random(1)
    words = ["a", "A", "à", "ß%", "naïve", "x" * 8, "x" * 9, "日本語", "🙂", "\x00", "\x1c", "\xa0", "#tag", "word"]
    texts = ["", " ", "\n\t", "one", " one ", "x" * 64, "x" * 65, " ".join(["y" * 70, "y" * 69 + "z", "y" * 70])]
    return texts + [r.choice(["", " "]) + r.choice([" ", "\n", "\t "]).join(r.choices(words, k=r.randrange(1, 200))) for _ in range(60)]


def test_counts_match_plain_python(spark):
    texts = odd_texts()
    slices = "Word wörd " * (BUFFER // 11) + "w" * 100 + " " + "é" * BUFFER + " wörd"
    texts = [*texts, slices, "last"]
    found = list(count_texts([None, *(t.encode() for t in texts)], transitions(SYMBOLS)))
    rows = np.hstack([np.array([c.words, c.distinct, c.characters, c.capitals, c.symbols]) for c in found]).T.tolist()
    assert list(map(tuple, rows)) == [plain_counts(t) for t in ["", *texts]]
    docs = spark.createDataFrame([(k, t, None, 1, "x") for k, t in enumerate(texts[:20])], DOCS)
    got = {r.doc_id: (r.n_words, r.n_distinct, r.n_chars, r.n_capitals, r.n_symbols) for r in text_counts(docs).collect()}
    assert got == {k: plain_counts(t) for k, t in enumerate(texts[:20])}


def test_equal_hashes_do_not_merge_words():
    data = b"one two one two six one"
    starts = np.array([0, 4, 8, 12, 16, 20])
    spans = Spans(data, starts, starts + 3, np.zeros(6, np.int64))
    spans.hashes[:] = 7
    assert sorted(spans._bytes(k) for k in first_spans(spans)) == [b"one", b"six", b"two"]


def brute_audit(rows, labels):
    """rows of (doc_id, text, lang) with unique ids, labels as {doc_id: (quality, toxic)}"""
    out = {}
    fails = {}
    for i, text, _ in rows:
        t = text or ""
        n, distinct, chars, capitals, symbols = plain_counts(t)
        copy = any((u or "") == t and j < i for j, u, _ in rows)
        bad = {"A": n < 100, "B": 100 * distinct < 80 * n, "C": 100 * capitals > 10 * chars, "D": symbols > 0, "E": copy}
        fails[i] = {letter for letter, b in bad.items() if b}
    for part in {lang or "" for _, _, lang in rows}:
        ids = [i for i, _, lang in rows if (lang or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = list(ids)
            for k, letter in enumerate(order):
                removed = [i for i in left if letter in fails[i]]
                gone = [i for i in ids if i not in left]
                left = [i for i in left if letter not in fails[i]]
                shapley[letter] += len(removed)
                out[part, "".join(order), k + 1] = [
                    len(left), len(removed), sum(letter in fails[i] for i in gone), sum(fails[i] == {letter} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed), letter,
                ]
        for key in out:
            if key[0] == part:
                out[key][6] = shapley[out[key][6]]
    return {k: tuple(v) for k, v in out.items()}


def test_audit_matches_running_every_order(spark):
    r = random.Random(2)
    good = [" ".join(f"w{r.randrange(10_000)}" for _ in range(120)) for _ in range(6)]
    texts = [None, "", good[0], good[0], good[1], good[1].upper(), good[2] + " #", good[3], good[3] + " " + good[3] * 3, "A B", "short", "short", *good]
    rows = [(3 * k, t, [None, "", "en", "fr"][k % 4]) for k, t in enumerate(texts)]
    labels = {i: (r.choice([0, 1, None]), r.choice([0, 1, None])) for i, _, _ in rows[::2]}
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], DOCS)
    marks = spark.createDataFrame([(i, *v, "x") for i, v in labels.items()] + [(None, 1, 1, "x")], LABELS)
    got = {(x.part, x.filter_order, x.step): tuple(x)[3:] for x in audit(failure_counts(docs, marks)).collect()}
    assert got == brute_audit(rows, labels)


def test_repeated_and_missing_ids(spark):
    rows = [(None, "same", "en"), (None, "same", "en"), (4, "same", "en"), (4, "same", "en"), (5, None, "en")]
    marks = spark.createDataFrame([(4, 1, 0, "x"), (4, 0, 1, "x")], LABELS)
    counts = failure_counts(spark.createDataFrame([(*row, 1, "x") for row in rows], DOCS), marks)
    found = {(r.failed, r.good, r.toxic): r.n for r in counts.filter("n != 0").collect()}
    assert found == {(1, True, True): 1, (17, True, True): 1, (17, False, False): 2, (1, False, False): 1}
    empty = audit(failure_counts(spark.createDataFrame([], DOCS), marks))
    assert empty.count() == 0
