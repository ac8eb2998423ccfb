"""Near-duplicate documents against a brute-force comparison."""

import random

import numpy as np
import xxhash

from segscope.llm import simhash
from segscope.llm.bit_slices import linked_groups


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(values, radius):
    """Smallest linked index of each value, by comparing all pairs."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if bin(a ^ b).count("1") <= radius and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_bit_slices_find_every_link_within_groups():
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(12)]
    values = [rng.choice(base) ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (2**64 - 1) for _ in range(300)]
    for radius in (0, 1, 3, 4):
        got = linked_groups(np.zeros(300, int), np.array(values, np.uint64), radius)
        assert got.tolist() == groups_of(values, radius)
    split = np.repeat([0, 1, 2], 100)
    got = linked_groups(split, np.array(values, np.uint64), 3)
    assert got.tolist() == [g + 100 * k for k in range(3) for g in groups_of(values[100 * k : 100 * k + 100], 3)]


def test_documents_group_as_by_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=150)) for _ in range(25)]
    for k in range(60):
        words = texts[rng.randrange(25 + k)].split(" ")
        words[rng.randrange(len(words))] = "CHANGED"
        texts.append("\n".join(words) if k % 7 == 0 else " ".join(words))
    texts += [None, "", " \t", "one", "One", "two words", "Ünï wörds ßtay", texts[0], texts[0], "x y z " * 20_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    want_prints = [plain_fingerprint(t) for t in texts]
    want = groups_of(want_prints, 3)
    for rows in (16_384, 3):
        monkeypatch.setattr(simhash, "BUCKET_ROWS", rows)
        got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
        assert got == {i: (p, g) for i, (p, g) in enumerate(zip(want_prints, want))}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
