"""Vector codes against a comparison with every codebook entry in plain integers."""

import math

import numpy as np
import pytest

from kargo.llm import vector_codes


@pytest.mark.parametrize("size, spread", [(1, 5), (7, 2), (64, 3), (300, 1000), (64, 1 << 27)])
def test_nearest_entry_matches_all_entries(size, spread):
    rng = np.random.default_rng(size)
    entries, points = (rng.integers(-spread, spread + 1, (n, 4)) for n in (size, 2000))
    points[:50] = entries[rng.integers(0, size, 50)]
    away = ((points[:, None] - entries[None]) ** 2).sum(2)
    number, square = vector_codes.Gnat.build(entries).nearest(points)
    assert (number == away.argmin(1)).all() and (square == away.min(1)).all()


def plain_codes(rows, parts, entries, rounds):
    """{key: (codes, error)} and codebooks, one vector and entry at a time."""
    whole = {k: [math.floor(256 * x) for x in v] for k, v in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {k: [v[p * width : (p + 1) * width] for p in range(parts)] for k, v in whole.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]
    nearest = lambda book, part: min((sum((a - b) ** 2 for a, b in zip(e, part)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for v in cut.values():
                own[nearest(book, v[p])[1]].append(v[p])
            books[p] = [[sum(c) // len(members) for c in zip(*members)] if members else e for e, members in zip(book, own)]
    found = {k: [nearest(book, part) for book, part in zip(books, v)] for k, v in cut.items()}
    return {k: ([i for _, i in f], sum(d for d, _ in f)) for k, f in found.items()}, books


def test_codes_match_plain_rounds(spark):
    rng = np.random.default_rng(2)
    points = rng.choice([-0.5, -0.01, 0.0, 0.004, 0.3], (400, 8)).astype(np.float32)
    points[20:60] = points[20]
    rows = [(int(i), p.tolist()) for i, p in zip(rng.permutation(1000), points)]
    odd = [None, [], [1.0] * 7, [1.0] * 4, [float("nan")] * 8, [None] * 8, [float("-inf")] * 8]
    df = spark.createDataFrame([(*r, "x") for r in rows + [(-i, v) for i, v in enumerate(odd)]], "vec_id long, v array<float>, vector string")
    coded, books = vector_codes.encode_vectors(df.repartition(3), "vec_id", "v", parts=4, entries=10)
    want, want_books = plain_codes(rows, 4, 10, 2)
    assert {r.row.vec_id: (r.codes, r.error) for r in coded.collect()} == want and books.tolist() == want_books


def test_few_equal_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 1e30])], "vec_id long, v array<double>")
    coded, books = vector_codes.encode_vectors(df, "vec_id", "v", parts=2)
    assert sorted((r.codes, r.error) for r in coded.collect()) == [([0, 0], 0), ([0, 0], 0), ([2, 2], 0)]
    assert books.tolist() == [[[256], [256], [768]], [[512], [512], [1 << 27]]]
    coded, books = vector_codes.encode_vectors(df.limit(0), "vec_id", "v")
    assert coded.collect() == [] and books.size == 0
