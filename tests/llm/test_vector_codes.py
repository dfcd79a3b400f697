"""Vector codes against plain integer arithmetic, one vector at a time."""

import math
import random

import numpy as np
import pytest

from millrace.llm import vector_codes as codes


def nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))


def plainly(vectors, parts=8, entries=16, rounds=6):
    """Codebooks, codes and errors of ``{id: integer vector}`` with Python integers."""
    rows = [vectors[k] for k in sorted(vectors)]
    width = len(rows[0]) // parts
    cut = [[row[p * width:(p + 1) * width] for row in rows] for p in range(parts)]
    books = [column[:entries] for column in cut]
    for _ in range(rounds):
        for p, column in enumerate(cut):
            members = {}
            for part in column:
                members.setdefault(nearest(part, books[p])[1], []).append(part)
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else entry
                        for k, entry in enumerate(books[p])]
    found = {}
    for k, row in zip(sorted(vectors), zip(*cut)):
        chosen = [nearest(part, book) for part, book in zip(row, books)]
        found[k] = bytes(index for _, index in chosen), sum(distance for distance, _ in chosen)
    return books, found


@pytest.mark.parametrize("width", [1, 3, 8, 12])
def test_nearest_entries(width):
    draw = np.random.default_rng(width)
    parts, entries = draw.integers(-5, 5, (300, width)), draw.integers(-5, 5, (16, width))
    index, distance = codes.nearest_entries(parts, entries)
    assert list(zip(distance, index)) == [nearest(part, entries) for part in parts]


def test_codes_equal_plain_arithmetic(spark):
    choose = random.Random(3)
    rows = [(k, [choose.gauss(0, 0.2) for _ in range(24)], k % 3 or None, "x") for k in range(200)]
    rows += [(200 + k, rows[5][1], 1, "x") for k in range(40)]
    odd = [(-1, None, 1, "x"), (-2, [math.nan] * 24, 1, "x"), (-3, [None] + [0.1] * 23, 1, "x"),
           (-4, [math.inf] * 24, 1, "x"), (-5, [-math.inf] * 24, 1, "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int, whole string")
    found, books = codes.compress_vectors(vectors, carried=("label",))
    want_books, want = plainly({row[0]: [math.floor(4096 * x) for x in row[1]] for row in rows})
    assert books.tolist() == want_books
    assert {row.vec_id: (bytes(row.code), row.error) for row in found.collect()} == want


def test_short_huge_and_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    vectors = spark.createDataFrame([(1, [0.5, 0.25]), (1, [0.5]), (2, []), (None, [1e30] * 9)], schema)
    found, books = codes.compress_vectors(vectors)
    assert books.shape == (8, 4, 2)
    assert sorted(row.error for row in found.collect()) == [0, 0, 0, 0]
    found, books = codes.compress_vectors(spark.createDataFrame([], schema))
    assert found.count() == 0 and books.size == 0
