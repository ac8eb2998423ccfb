"""Top-k search against comparing every pair."""

import math
import random

from pyspark.sql import functions as F

from segscope.llm import top_k


def plain(rows, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in usable if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:k]
        out |= {(q, n + 1, i, min(-s, 2**63 - 1)) for n, (s, i) in enumerate(scores)}
    return out


def test_same_as_all_pairs(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(50)]
    rows += [(500, None), (505, [1.0, None]), (510, [float("nan")]), (515, [float("inf"), 1.0]), (520, []), (525, [0.5]), (530, [1e9] * 6), (535, [1e9] * 5)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, block int")
    for block_rows in (2048, 7):
        monkeypatch.setattr(top_k, "BLOCK_ROWS", block_rows)
        got = top_k.top_k(frame, F.col("vec_id") % 5 == 0, 5)
        assert {tuple(r) for r in got.collect()} == plain(rows, 5)
    few = frame.where("vec_id < 3")
    assert {tuple(r) for r in top_k.top_k(few, F.col("vec_id") % 5 == 0).collect()} == plain(rows[:3], 5)
    assert top_k.top_k(frame.limit(0), F.lit(True)).collect() == []


def test_null_and_repeated_ids(spark):
    rows = [(0, [1.0]), (0, [1.0]), (0, [2.0]), (None, [9.0]), (1, [5.0]), (1, [5.0]), (1, [4.0]), (2, [3.0]), (3, [2.0]), (4, [1.0])]
    got = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0, 3)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 1, 5 * 2**16), (0, 2, 2, 3 * 2**16), (0, 3, 3, 2 * 2**16)]
