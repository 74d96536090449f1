"""Vector codes and whitening against plain numpy, on rows made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from sluice.llm.compression import _slices, compress_vectors, nearest_entries
from sluice.llm.whitening import principal_axes, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, label string, error string, vector int, component string"


def rows(count: int, size: int):
    """Ties, repeated and null ids and labels, and vectors that can't be used."""
    random = np.random.default_rng(4)
    found = [(k, np.round(random.standard_normal(size), 1).tolist(), "ab"[k % 2]) for k in range(count)]
    found += [found[3], (3, found[5][1], None), (None, found[6][1], None), (count, found[7][1], "a")]
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [1e9] * size, [1.0]]
    found += [(500 + k, vector, "a") for k, vector in enumerate(odd)]
    return [(*r, "e", 7, "c") for r in found], [r for r in found if r[0] is None or r[0] < 500]


def expected_codes(kept, size, scale, parts, entries, rounds):
    width = -(-size // parts)
    x = np.zeros((len(kept), parts * width), np.int64)
    x[:, :size] = np.floor(np.array([r[1] for r in kept], np.float32).astype(np.float64) * scale)
    first = sorted((r[0], x[k].tolist()) for k, r in enumerate(kept) if r[0] is not None)[:entries]
    books = np.array([v for _, v in first]).reshape(len(first), parts, width)
    x = x.reshape(len(kept), parts, width)
    for turn in range(rounds + 1):
        apart = ((x[:, None] - books[None]) ** 2).sum(axis=3)
        entry = apart.argmin(axis=1)
        if turn < rounds:
            for part in range(parts):
                for k in range(len(books)):
                    own = x[entry[:, part] == k, part]
                    if len(own):
                        books[k, part] = own.sum(axis=0) // len(own)
    errors = apart.min(axis=1).sum(axis=1).tolist()
    sums = defaultdict(int)
    for r, e in zip(kept, errors):
        sums[r[2]] += e
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel())).encode()).hexdigest()
    codes = ["".join(f"{k:02x}" for k in e) for e in entry]
    return sorted((str(r[0]), c, e, str(r[2]), sums[r[2]], digest) for r, c, e in zip(kept, codes, errors))


@pytest.mark.parametrize("size,parts,entries", [(12, 4, 9), (7, 3, 64)])
def test_codes_match_exhaustive_search(spark, size, parts, entries):
    given, kept = rows(150, size)
    table = spark.createDataFrame(given, SCHEMA)
    found = compress_vectors(table, scale=10, parts=parts, entries=entries, rounds=3).collect()
    found = sorted((str(r.vec_id), r.code, r.error, str(r.label), r.label_error, r.codebooks_sha256) for r in found)
    assert found == expected_codes(kept, size, 10, parts, entries, 3)


def test_codes_of_no_vectors(spark):
    table = spark.createDataFrame(rows(0 + 8, 4)[0], SCHEMA)
    assert compress_vectors(table.limit(0)).count() == 0
    assert compress_vectors(table.where("vec_id is null")).count() == 1
    with pytest.raises(ValueError):
        compress_vectors(table, entries=65)


def test_masks_find_the_first_of_equally_near_entries():
    random = np.random.default_rng(5)
    book = random.integers(-4, 5, (64, 3))
    points = random.integers(-9, 10, (2000, 3))
    apart = ((points[:, None] - book) ** 2).sum(axis=2)
    entry, distance = nearest_entries(points, book, _slices(book))
    assert (entry == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_principal_axes_of_close_equal_and_missing_eigenvalues():
    random = np.random.default_rng(6)
    turn, _ = np.linalg.qr(random.standard_normal((7, 7)))
    values = np.array([5, 5, 3, 2.999999, 1e-6, 0, 0])
    found, axes = principal_axes(turn * values @ turn.T)
    assert len(found) == 5 and np.allclose(found, values[:5], rtol=1e-8)
    assert np.allclose(axes.T @ axes, np.eye(5), atol=1e-9)
    assert np.allclose(axes * found @ axes.T, turn * values @ turn.T, atol=1e-12)


def test_whitening_matches_plain_numpy(spark):
    given, kept = rows(120, 6)
    found = whiten_vectors(spark.createDataFrame(given, SCHEMA), scale=10, components=4).collect()
    x = np.floor(np.array([r[1] for r in kept], np.float32).astype(np.float64) * 10).astype(np.int64)
    unique = np.unique(x, axis=0)
    n = len(unique)
    variance = np.cov(unique.T, bias=True)
    values, axes = np.linalg.eigh(variance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    white = (x - unique.mean(axis=0)) @ axes / np.sqrt(values)
    deviation = ((n * x - unique.sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == 4 * len(kept) and {r.n for r in found} == {n}
    for component in range(4):
        own = [r for r in found if r.component == component + 1]
        share = values[component] / np.trace(variance)
        assert all(abs(r.explained - share) < 1e-9 and r.identity_error < 1e-9 for r in own)
        signs = []
        for sign in (1, -1):
            wanted = sorted((str(r[0]), int(d), round(sign * w, 6) + 0.0) for r, d, w in zip(kept, deviation, white[:, component]))
            signs.append(wanted == sorted((str(r.vec_id), int(r.deviation), round(r.whitened, 6) + 0.0) for r in own))
        assert any(signs)


def test_whitening_of_equal_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten_vectors(table).count() == 0
    assert whiten_vectors(table.limit(0)).count() == 0
