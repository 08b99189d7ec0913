"""Vector codes against a plain computation.  All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from tessera.llm import vector_codes
from tessera.llm.vector_codes import Blocks, compress, distances, embedding_codes, hilbert_order, nearest

VECTORS = "vec_id long, embedding array<float>, label int, code string, error int"


def plain_codes(vectors, parts, entries, rounds):
    """vectors in ascending id order"""
    x = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(int)
    codes, errors, books = [], np.zeros(len(x), int), []
    for part in np.split(x, parts, axis=1):
        book = part[:entries].copy()
        for k in range(rounds + 1):
            to = ((part[:, None] - book) ** 2).sum(-1)
            near = to.argmin(1)
            if k < rounds:
                for e in set(near.tolist()):
                    members = part[near == e]
                    book[e] = members.sum(0) // len(members)
        codes.append(near)
        errors += to.min(1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in row) for row in np.array(codes).T], errors.tolist(), books


def test_codes_match_plain_rounds(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(c, 0.05, (150, 12)) for c in (-1, 0, 0.5, 2)]).astype(np.float32)
    vectors[100:130] = vectors[7]  # copies
    vectors[130:200] = np.round(vectors[130:200], 1)  # ties
    vectors = vectors[rng.permutation(len(vectors))]
    rows = [(3 * k - 40, v.tolist(), k % 3 or None, "x", 1) for k, v in enumerate(vectors)]
    odd = [(-99, None, 1, "x", 1), (-98, [1.0] * 11 + [None], 1, "x", 1), (-97, [math.nan] * 12, 1, "x", 1), (-96, [math.inf] * 12, 1, "x", 1), (-95, [], 1, "x", 1)]
    table = spark.createDataFrame(odd + rows[::-1], VECTORS).repartition(3)
    expected, errors, books = plain_codes(vectors, 4, 20, 4)
    for components in (1, 12 * 150, 1 << 22):
        monkeypatch.setattr(vector_codes, "SORTED_COMPONENTS", components)
        codes, codebooks = compress(table, entries=20)
        found = {r.vec_id: (r.code, r.error, r.label) for r in codes.collect()}
        assert all((a == b).all() for a, b in zip(codebooks, books, strict=True))
        assert found == {r[0]: (c, e, r[2]) for r, c, e in zip(rows, expected, errors, strict=True)}


def test_blocks_rule_out_only_entries_that_are_never_nearest():
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.integers(-9, 9, (400, 5)) + 300 * c for c in range(4)])
    vectors = vectors[hilbert_order(vectors)]
    entries = vectors[rng.integers(0, len(vectors), 64)]
    blocks = Blocks.of(vectors)
    to = ((vectors[:, None] - entries) ** 2).sum(-1)
    found, error = nearest(blocks, entries)
    assert (found == to.argmin(1)).all() and (error == to.min(1)).all()
    assert blocks.shortlists(entries).mean() < 0.5
    large = vectors << 18
    assert (distances(large, entries << 18) == to << 36).all()


def test_the_curve_moves_one_cell_at_a_time():
    grid = np.array([(x, y) for x in range(16) for y in range(16)])
    steps = np.abs(np.diff(grid[hilbert_order(grid)], axis=0)).sum(1)
    assert (steps == 1).all()


def test_few_odd_or_no_vectors(spark, scratch):
    rows = [(None, [1.0] * 4, None, "x", 1), (5, [0.5] * 4, None, "x", 1), (5, [0.5] * 4, 2, "x", 1), (6, [1.0] * 8, 2, "x", 1)]
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{scratch}/a/embeddings.parquet")
    found = embedding_codes(spark, f"{scratch}/a").collect()
    assert sorted((r.vec_id or 0, r.code, r.error, r.label_error) for r in found) == [(0, "02020202", 0, 0), (5, "00000000", 0, 0), (5, "00000000", 0, 0)]
    spark.createDataFrame(rows[:0], VECTORS).write.parquet(f"{scratch}/b/embeddings.parquet")
    assert embedding_codes(spark, f"{scratch}/b").count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress(spark.createDataFrame([(1, [1.0] * 6, 1, "x", 1)], VECTORS))
