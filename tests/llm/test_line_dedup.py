"""Line removal against a plain loop, and undoing it."""

import random
from collections import defaultdict

import numpy as np

from segscope.llm.cuckoo import CuckooFilter, found, marks
from segscope.llm.line_dedup import LineIndex, drop_shared_lines

SPACE = " \t\n\r\x0b\x0c"


def plain_key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def plain_dedup(docs):
    holders = defaultdict(set)
    for doc, text in docs.items():
        for line in (text or "").split("\n"):
            holders[plain_key(line)].add(doc)
    out = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(plain_key(x)) < 10 or min(holders[plain_key(x)]) == doc]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def frame(spark, docs):
    return spark.createDataFrame([(d, t, "clash") for d, t in docs.items()], "doc_id long, text string, key string")


def result(docs, index):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(docs, index).collect()}


def test_filter_forgets_only_what_is_removed():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    kept = CuckooFilter()
    for m in marks(keys).tolist():
        kept.add(m)
    assert len(kept) == 5000 and found(kept.to_bytes(), keys).all()
    for m in marks(keys[:2500]).tolist():
        kept.remove(m)
    kept = CuckooFilter(kept.to_bytes())
    assert len(kept) == 2500 and found(kept.to_bytes(), keys[2500:]).all()
    assert not found(kept.to_bytes(), keys[:2500]).any()


def test_lines_go_and_come_back(spark):
    rng = random.Random(2)
    pool = [f"Shared line number {i}" for i in range(30)] + ["short", "", "  ", "Ünïcode lines keep their umlauts", "ÄÖÜäöüßéè", "tencharssé"]
    docs = {}
    for d in range(1, 60):
        lines = [rng.choice(pool) if rng.random() < 0.5 else f"own line {d} {rng.random()}" for _ in range(rng.randrange(1, 12))]
        docs[d] = "\n".join(rng.choice(["", " ", "\t"]) + (x.upper() if x.isascii() and rng.random() < 0.3 else x) + rng.choice(["", "\r"]) for x in lines)
    docs |= {100: None, 101: "", 102: "long text " * 50_000 + "\nshared line number 3", 103: "Repeated in one place\nrepeated in one place"}
    index = LineIndex(spark, shards=3)
    index.add(frame(spark, docs))
    assert result(frame(spark, docs), index) == plain_dedup(docs)

    rest = {d: t for d, t in docs.items() if d % 3}
    index.remove(frame(spark, {d: t for d, t in docs.items() if d % 3 == 0}))
    assert result(frame(spark, rest), index) == plain_dedup(rest)

    index.add(frame(spark, docs))
    assert result(frame(spark, docs), index) == plain_dedup(docs)


def test_no_documents(spark):
    index = LineIndex(spark)
    index.add(frame(spark, {1: "x"}).limit(0))
    assert result(frame(spark, {1: "x"}).limit(0), index) == {}
