"""Vector codes against plain k-means in whole numbers."""

import math
import random

import numpy as np
import pytest

from gruppetto.llm import vector_codes


def coded(rows):
    """(id, code, error) of every kept vector, every distance measured; and the codebooks."""
    kept = sorted((i, v) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    whole = [[math.floor(256 * x) for x in v] for _, v in kept]
    width = len(whole[0]) // 16
    parts = [[v[p * width:(p + 1) * width] for v in whole] for p in range(16)]
    books = [part[:64] for part in parts]

    def nearest(part, book):
        return [min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book)) for x in part]

    for _ in range(2):
        for p in range(16):
            of = [k for _, k in nearest(parts[p], books[p])]
            for k in set(of):
                mine = [x for x, j in zip(parts[p], of) if j == k]
                books[p][k] = [sum(c) // len(mine) for c in zip(*mine)]
    found = [nearest(part, book) for part, book in zip(parts, books)]
    return sorted((i, bytes(f[n][1] for f in found), sum(f[n][0] for f in found))
                  for n, (i, _) in enumerate(kept)), books


def made(n, width, spread, seed):
    rng = random.Random(seed)
    middles = [[rng.gauss(0, spread) for _ in range(16 * width)] for _ in range(9)]
    rows = [(5 * i + 3, [round(x + rng.gauss(0, spread / 3), 3) for x in rng.choice(middles)],
             rng.choice([None, 1, 2])) for i in range(n)]
    return rows + [(i, rows[0][1], 7) for i in range(60_000, 60_040)] + [  # one very common vector
        (-1, None, 1), (-2, [None] * 16 * width, 1), (-3, [math.nan] * 16 * width, None), (-4, [-math.inf] * 16 * width, 1), (-5, [], 2)]


@pytest.mark.parametrize(("n", "width", "spread"), [(700, 2, 0.3), (40, 1, 0.3), (300, 3, 200.0), (500, 2, 0.004)])
def test_matches_plain_k_means(spark, n, width, spread):
    rows = made(n, width, spread, n)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    found, books = vector_codes.vector_codes(df.selectExpr("*", "1 as id", "2 as code"))
    found = found.collect()
    expected, expected_books = coded(rows)
    assert books.tolist() == expected_books
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in found) == expected
    labels = {i: x for i, _, x in rows}
    for r in found:
        assert r.label_error == sum(e for i, _, e in expected if labels[i] == r.label)


def test_bounds_leave_few_entries_to_measure():
    rng = np.random.default_rng(1)
    entries = rng.integers(-200, 200, (64, 4))
    points = entries[rng.integers(0, 64, 3000)] + rng.integers(-9, 9, (3000, 4))
    closest, bounds, _ = vector_codes.all_measured(points, entries, 6)
    moved = entries + rng.integers(-3, 3, entries.shape)
    moves = np.sqrt(((moved - entries) ** 2).sum(1)) * vector_codes.UP
    *found, looked_at = vector_codes.uncertain_measured(points, moved, moves, closest, bounds)
    expected = vector_codes.all_measured(points, moved, 6)
    assert (found[0][:, 0] == expected[0][:, 0]).all() and (found[2] == expected[2]).all()
    assert looked_at.mean() < 2


def test_no_vectors(spark):
    found, _ = vector_codes.vector_codes(spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int"))
    assert found.count() == 0
