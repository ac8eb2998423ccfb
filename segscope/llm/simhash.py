"""Near-duplicate documents by SimHash fingerprints within a few differing bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.bit_slices import linked_groups
from segscope.llm.components import connected_components
from segscope.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Distinct fingerprints of one bucket that a task compares at a time; larger buckets are split into pairs of parts.
BUCKET_ROWS = 16_384
#: Rows that a comparing task gathers before it works on them.
BATCH_ROWS = 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit ``b`` is set if over half of its shingles' XXH64 have it.

    Words are separated by ASCII white space and A-Z count as a-z.  A text of
    fewer words than a shingle is one shingle; one without words has
    fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest, joined = xxhash.xxh64_intdigest, b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1 :]
    first = np.r_[0, ends[: len(last) - 1] + 1]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(last), 1 << 16):
        spans = zip(first[at : at + (1 << 16)].tolist(), last[at : at + (1 << 16)].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, print)`` of every document, ``print`` as a signed 64-bit number."""

    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, print long")


def _buckets(max_bits: int) -> list:
    """Keys that two fingerprints within ``max_bits`` share at least one of.

    The 64 bits form ``max_bits + 2`` blocks.  Differing bits touch at most
    ``max_bits`` of them, so some two blocks are equal: one key for each two.
    """
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    masks = [sum(1 << b for b in range(x, y)) for x, y in zip(edges, edges[1:])]
    keys = []
    for k, (a, b) in enumerate(combinations(masks, 2)):
        mask = a | b
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(signed))))
    return keys


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``max_bits`` of each other, through chains.

    Fingerprints meet in buckets of equal bit blocks.  A bucket with more than
    ``BUCKET_ROWS`` is dealt out in parts, and each two parts meet in a task.
    """
    keyed = prints.select("print", F.explode(F.array(*_buckets(max_bits))).alias("bucket"))
    parts = keyed.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("parts"), F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("print", F.lit(1)), F.col("parts")).cast("int")
    dealt = (
        keyed.join(parts.where("n > 1"), "bucket")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "print")
    )

    def compare(cells, values):
        values = values.view(np.uint64)
        root = linked_groups(cells, values, max_bits)
        moved = np.flatnonzero(root != np.arange(len(root)))
        pairs = np.unique(np.stack([values[moved], values[root[moved]]]), axis=1).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    def run(batches):
        cells, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            cells = np.r_[cells, batch.column(0).to_numpy()]
            values = np.r_[values, batch.column(1).to_numpy()]
            if len(cells) >= BATCH_ROWS:
                whole = np.searchsorted(cells, cells[-1])
                if whole:
                    yield compare(cells[:whole], values[:whole])
                    cells, values = cells[whole:], values[whole:]
        if len(cells):
            yield compare(cells, values)

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: groups of documents linked by near-equal fingerprints.

    ``component_id`` is the smallest ``doc_id`` that a document reaches over
    links of at most ``max_bits`` differing bits, itself included, and
    ``fingerprint`` is 16 hexadecimal digits.  A null text counts as empty;
    texts without words share fingerprint zero and so one group.  Repeated
    rows give repeated rows; a null ``doc_id`` is kept and never names a
    group that has other documents.  Other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    first = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("doc")))
    groups = connected_components(near_links(first.select("print"), max_bits))
    member = first.join(groups.withColumnRenamed("node", "print"), "print", "left")
    member = member.select("print", "doc", F.coalesce("component", "print").alias("component"))
    least = member.groupBy("component").agg(F.min("doc").alias("component_id"))
    named = member.join(least, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
