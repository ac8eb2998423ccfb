"""Vector codes against plain k-means in whole numbers."""

import math
import random

import numpy as np

from segscope.llm.vector_codes import compress, nearest, spread_out

DDL = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts, entries, rounds):
    """Codes and errors with every distance worked out."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = max(len(v) for _, v in kept) // parts
    cut = lambda v, p: v[p * size : (p + 1) * size]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    start = [v for _, v in sorted(kept)[:entries]]
    books, out = [[cut(v, p) for v in start] for p in range(parts)], {}
    for turn in range(rounds + 1):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for i, v in kept:
                error, code = min((away(cut(v, p), e), k) for k, e in enumerate(book))
                members[code].append(cut(v, p))
                if turn == rounds:
                    codes, errors = out.get(i, ("", 0))
                    out[i] = codes + f"{code:02x}", errors + error
            if turn < rounds:
                books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for e, m in zip(book, members)]
    return out, books


def test_codes_as_with_every_distance(spark):
    rng = random.Random(4)
    # Few different values, so that distances tie.
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.random()]) for _ in range(8)], i % 3, "x") for i in range(3, 300)]
    rows += [(0, None, 1, "x"), (1, [0.0] * 7 + [float("nan")], 1, "x"), (2, [0.0] * 7 + [None], 1, "x"), (900, [float("inf")] * 8, 1, "x"), (901, [0.0] * 8, None, "x"), (902, [0.0] * 8, None, "x")]
    for parts, entries in ((4, 5), (2, 16)):
        coded, books = compress(spark.createDataFrame(rows, DDL), parts=parts, entries=entries, rounds=3)
        want, want_books = plain(rows, parts, entries, 3)
        assert {r.vec_id: (r.code, r.error) for r in coded.repartition(3).collect()} == want
        assert books.entries.tolist() == want_books


def test_codes_of_odd_vectors(spark):
    rows = [(None, [1.0, 2.0], 1, "x"), (7, [1.0, 2.0, 3.0], 1, "x"), (7, [1.0, 2.0, 3.0], 1, "x"), (7, [9e37, -1.0, 0.0], 1, "x"), (8, [], 1, "x")]
    coded, books = compress(spark.createDataFrame(rows, DDL), ["vec_id", "label"], parts=2, entries=3, rounds=2)
    got = coded.collect()
    assert len(got) == 5 and coded.columns == ["vec_id", "label", "code", "error"] and len({r.code for r in got if r.vec_id == 7}) == 2
    assert books.entries.shape == (2, 3, 2)
    none, books = compress(spark.createDataFrame(rows, DDL).limit(0))
    assert none.collect() == [] and books is None


def test_pivots_save_exact_distances():
    rng = np.random.default_rng(3)
    groups = rng.integers(-4000, 4000, (16, 8))
    points = groups[rng.integers(0, 16, 5000)] + rng.integers(-200, 200, (5000, 8))
    pivots = spread_out(groups, 4)
    far = lambda a, b: np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2).astype(float))
    code, error, tried = nearest(points, far(points, pivots), groups, far(pivots, groups))
    exact = ((points[:, None] - groups[None]) ** 2).sum(axis=2)
    assert (code == exact.argmin(axis=1)).all() and (error == exact.min(axis=1)).all()
    assert tried < 2 * len(points)
