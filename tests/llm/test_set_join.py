"""Similar shingle sets against comparing every document with every other."""

import random

import numpy as np
from pyspark.sql import functions as F

from segscope.llm.set_join import shingle_set, signatures, similar_sets


def plain_sets(texts, size=5):
    out = []
    for t in texts:
        words = [w for w in (t or "").lower().split(" ") if w]
        out.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    return out


def components(ids, sets):
    parent = list(range(len(ids)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = 0
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                links += a != sets[j]
                parent[root(i)] = root(j)
    least = {}
    for i, doc in enumerate(ids):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return [least[root(i)] for i in range(len(ids))], links


def near_copies(rng, count, changes):
    """Made-up texts with copies that differ in a few words, at the ends, and by what is left out."""
    texts = []
    while len(texts) < count:
        words = [f"W{rng.randrange(5000)}" for _ in range(rng.choice([3, 6, 12, 40, 90, 200, 600]))]
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 1, 2, 6])):
            own = words[: rng.choice([None, None, -1, -2, -len(words) // 10])]
            for _ in range(rng.randrange(1 + max(1, len(own) // changes))):
                own[rng.randrange(len(own))] = "other"
            texts.append(" ".join(own).lower() if rng.random() < 0.5 else " ".join(own))
    return texts


def test_components_as_by_comparing_all(spark):
    rng = random.Random(3)
    texts = near_copies(rng, 700, 30) + [None, "", "  ", "a", "A", "a b c d e", "a b c d", "x " * 400]
    shared = " ".join(f"s{k}" for k in range(60))
    texts += [f"{shared} " + " ".join(f"w{rng.randrange(9999)}" for _ in range(rng.choice([12, 14, 16, 40]))) for _ in range(60)]
    ids = rng.sample(range(10_000), len(texts))
    want, links = components(ids, plain_sets(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, key string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets(docs.repartition(5)).collect()}
    assert got == {i: (len(s), c) for i, s, c in zip(ids, plain_sets(texts), want)} and links > 300


def test_odd_documents(spark):
    text = "one two three four five six seven eight"
    rows = [(None, text), (5, text), (5, text), (5, "quite another text"), (None, "alone"), (7, None), (2, "quite ANOTHER text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in similar_sets(docs).collect()), key=str)
    assert got == sorted([(None, 4, 5), (5, 4, 5), (5, 4, 5), (5, 1, 2), (None, 1, None), (7, 0, 7), (2, 1, 2)], key=str)
    assert similar_sets(docs.where(F.lit(False))).collect() == []


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(5)
    pairs = 0
    for size in [4, 5, 7, 9, 10, 14, 20, 33, 60, 61, 125, 400, 1500] * 12:
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        lost = rng.integers(0, size // 5 + 1)
        new = rng.integers(0, size // 5 + 1)
        b = np.unique(np.r_[a[lost:], rng.integers(0, 2**63, new).astype(np.uint64)])
        both = size - lost
        if 100 * both >= 80 * (size + new) and lost + new:
            pairs += 1
            prints, owner = signatures([a, b])
            assert len(np.intersect1d(prints[owner == 0], prints[owner == 1]))
    assert pairs > 40


def test_shingles_of_short_texts_stay_apart():
    assert shingle_set("a b c d")[0] not in shingle_set("a b c d e") and len(shingle_set(" a  B\tc\nd e f ")) == 2
