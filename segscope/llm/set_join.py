"""Documents whose sets of word shingles are nearly equal, found by partition-and-enumerate signatures.

Sets are compared within bands of similar size.  In a band, two sets that are
similar enough differ in few shingles.  All possible shingles are dealt out to
groups of ``PIECES`` pieces by a hash.  The few differences cannot reach every
group more than ``SPARED`` times, so in some group at most ``SPARED`` pieces
differ.  A set therefore gets a signature for each choice of the other pieces
of each group: what the set holds in them.  Similar sets share a signature.

Sets that share a signature are then compared, first by bit sketches whose
distance is never above the number of differing shingles, then exactly.  Each
set starts with one partner, which joins most near copies; after that, only
sets that are still apart are compared with all others.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.components import connected_components
from segscope.session import cut_lineage

SHINGLE_WORDS = 5
MIN_PERCENT = 80
PIECES = 4
SPARED = 1
KEPT_PIECES = list(combinations(range(PIECES), PIECES - SPARED))
#: Signatures that a task compares at a time, and documents whose signatures are made at a time.
BUCKET_SIGNATURES = 4_000_000
BATCH_DOCS = 1024
#: 64-bit words of a sketch, sets of one company that meet in a task, and pairs of sketches in memory at a time.
SKETCH_WORDS = 16
COMPANY_SETS = 8192
SKETCH_PAIRS = 1 << 19
#: Documents up to which every task gets the list of them (16 bytes each) instead of shuffling the texts.
BROADCAST_DOCS = 1_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Words are separated by ASCII white space and A-Z count as a-z.  A text of
    fewer words than a shingle is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        joined = joined * ODD + hashes[k : k + len(joined)]
    return np.unique(_mix(joined))


def set_key(shingles: np.ndarray) -> int | None:
    """One number for equal sets; None for an empty one."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64)) if len(shingles) else None


def size_bands(largest: int, min_percent: int = MIN_PERCENT) -> np.ndarray:
    """Smallest set size of each band.  Similar sets lie in one band or in neighbouring ones."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(edges[-1] * 100 // min_percent + 1)
    return np.array(edges)


def signatures(sets: list[np.ndarray], min_percent: int = MIN_PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """64-bit signatures of some sets, and the number of the set that each belongs to, ascending."""
    sizes = np.array([len(s) for s in sets], np.int64)
    edges = size_bands(int(sizes.max(initial=0)), min_percent)
    band = np.searchsorted(edges, sizes, "right") - 1
    elements, owner = np.concatenate([*sets, np.empty(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)
    low, high = (elements & np.uint64(0xFFFFFFFF)).astype(np.int64), (elements >> np.uint64(32)).astype(np.int64)
    found = []
    for step in (0, 1):
        # Tag t joins band t - 1 with itself and with band t.
        tag = band + step
        largest = (edges[np.maximum(tag, 1)] - 1) * (tag > 0)
        differences = largest * (100 - min_percent) // min_percent
        hit = differences // (SPARED + 1)
        groups = np.where((differences > 0) & (sizes > 0), hit + 1 + hit // 6, 0)
        first = np.cumsum(groups) - groups
        used = groups[owner] > 0
        own = owner[used]
        cell = (first[own] + high[used] % groups[own]) * PIECES + low[used] % PIECES
        n = int(groups.sum()) * PIECES
        count = np.bincount(cell, minlength=n).reshape(-1, PIECES)
        # Exact sums modulo 2**64, from two halves that a double holds.
        halves = [np.bincount(cell, weights=x[used], minlength=n).astype(np.uint64) for x in (low, high)]
        held = (halves[0] + (halves[1] << np.uint64(32))).reshape(-1, PIECES)
        group_owner = np.repeat(np.arange(len(sets)), groups)
        name = (np.arange(len(held)) - first[group_owner]) * len(KEPT_PIECES) + (tag[group_owner] << 40)
        sums = np.stack([held[:, list(kept)].sum(axis=1, dtype=np.uint64) for kept in KEPT_PIECES], axis=1)
        empty = np.stack([count[:, list(kept)].sum(axis=1) == 0 for kept in KEPT_PIECES], axis=1)
        names = name[:, None] + np.arange(len(KEPT_PIECES))
        # So many groups are sure to agree.  If fewer have an empty signature, empty ones are not needed.
        sure = groups - hit
        with_empty = np.bincount(group_owner, weights=empty.any(axis=1), minlength=len(sets))
        wanted = ~empty | (with_empty >= sure)[group_owner][:, None]
        found.append((_mix(_mix(sums) + names.astype(np.uint64) * ODD)[wanted], np.broadcast_to(group_owner[:, None], wanted.shape)[wanted]))
    prints, owner = map(np.concatenate, zip(*found))
    order = np.argsort(owner.astype(np.min_scalar_type(len(sets))), kind="stable")
    return prints[order], owner[order]


def shingle_counts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, key)``; documents with equal sets have one ``key``, those with empty ones null."""

    def run(batches):
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(map(set_key, sets), pa.int64())], ["doc_id", "n_shingles", "key"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, key long")


def _packed_signatures(docs: DataFrame, buckets: int, shingle_words: int, min_percent: int) -> DataFrame:
    """Signatures by bucket: the sets' keys and sizes, how many signatures each has there, and 32 bits of each signature."""
    names = ["bucket", "keys", "sizes", "counts", "prints"]

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), BATCH_DOCS):
                sets = {set_key(s): s for s in (shingle_set(t, shingle_words) for t in batch.column(0)[at : at + BATCH_DOCS].to_pylist()) if len(s)}
                prints, owner = signatures(list(sets.values()), min_percent)
                bucket = (prints >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
                prints, owner, bucket = prints[order].astype("<u4"), owner[order], bucket[order]
                keys, sizes = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()], np.int64)
                cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(bucket) else []
                rows = []
                for a, b in zip(cuts, cuts[1:]):
                    own, counts = np.unique(owner[a:b], return_counts=True)
                    rows.append((int(bucket[a]), keys[own].tobytes(), sizes[own].tobytes(), counts.astype("<i8").tobytes(), prints[a:b].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, [pa.int64()] + [pa.binary()] * 4)], names)

    return docs.select("text").mapInArrow(run, "bucket long, keys binary, sizes binary, counts binary, prints binary")


def _shared(keys: np.ndarray, sizes: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    """The sets that share a signature, once for each different company of sets."""

    def repeated(x):
        change = np.r_[True, x[1:] != x[:-1], True]
        return ~(change[1:] & change[:-1])

    order = np.argsort(prints)
    order = order[repeated(prints[order])]
    order = order[np.lexsort((keys[order], prints[order]))]
    keys, sizes, prints = keys[order], sizes[order], prints[order]
    fresh = np.r_[True, (keys[1:] != keys[:-1]) | (prints[1:] != prints[:-1])][: len(keys)]
    keys, sizes, prints = keys[fresh], sizes[fresh], prints[fresh]
    stay = repeated(prints) if len(prints) else np.empty(0, bool)
    keys, sizes, prints = keys[stay], sizes[stay], prints[stay]
    if len(keys):
        first = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]])
        counts = np.diff(np.r_[first, len(keys)])
        company = np.add.reduceat(_mix(keys.view(np.uint64)), first)
        once = np.zeros(len(first), bool)
        once[np.unique(company, return_index=True)[1]] = True
        stay = np.repeat(once, counts)
        keys, sizes, company = keys[stay], sizes[stay], np.repeat(company, counts)[stay]
    else:
        company = np.empty(0, np.uint64)
    return pa.RecordBatch.from_arrays([pa.array(company.view(np.int64)), pa.array(keys), pa.array(sizes)], ["company", "key", "size"])


def companies(docs: DataFrame, buckets: int, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``(company, key, size)``: sets that share a signature, under a number for each different group of them."""

    def run(batches):
        bucket, held = None, []
        for batch in batches:
            for own, *columns in zip(*(c.to_pylist() for c in batch.columns)):
                if own != bucket and held:
                    yield _shared(*map(np.concatenate, zip(*held)))
                    held = []
                bucket = own
                keys, sizes, counts = (np.frombuffer(c, "<i8") for c in columns[:3])
                held.append((np.repeat(keys, counts), np.repeat(sizes, counts), np.frombuffer(columns[3], "<u4")))
        if held:
            yield _shared(*map(np.concatenate, zip(*held)))

    packed = _packed_signatures(docs, buckets, shingle_words, min_percent)
    shared = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "company long, key long, size long")
    return shared.distinct()


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit for each slice of all shingles: whether the set holds an odd number of it."""
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view("<u8")


def _partners(keys: np.ndarray, sizes: np.ndarray, parts: np.ndarray, sketches: np.ndarray, min_percent: int, one_each: bool) -> tuple[np.ndarray, np.ndarray]:
    """Sets of different parts that may be similar by their sketches; with ``one_each`` only one partner for each set."""
    first, second, step = [], [], max(1, SKETCH_PAIRS // len(sizes))
    order = np.argsort(_mix(keys.view(np.uint64)))
    sizes, parts, sketches = sizes[order], parts[order], sketches[order]
    for at in range(0, len(sizes), step):
        own = slice(at, at + step)
        away = np.zeros((len(sizes[own]), len(sizes)), np.int64)
        for word in range(SKETCH_WORDS):
            away += np.bitwise_count(sketches[own, None, word] ^ sketches[None, :, word])
        least, most = np.minimum(sizes[own, None], sizes), np.maximum(sizes[own, None], sizes)
        near = (parts[own, None] != parts) & (100 * least >= min_percent * most) & (away * (100 + min_percent) <= (least + most) * (100 - min_percent))
        if one_each:
            a = np.flatnonzero(near.any(axis=1))
            b = near[a].argmax(axis=1)
        else:
            a, b = np.nonzero(near)
        first.append(order[a + at])
        second.append(order[b])
    return np.concatenate(first), np.concatenate(second)


def _candidates(apart: DataFrame, texts: DataFrame, min_percent: int, one_each: bool) -> DataFrame:
    """Pairs ``(a, b)`` of keys from one company but different parts that sketches do not rule out.

    A company of more than ``COMPANY_SETS`` sets is dealt out, and each two of its pieces meet in a task.
    """

    def run(batches):
        cell, held = None, []

        def compared():
            *numbers, sketches = zip(*held)
            keys, sizes, parts = map(np.array, numbers)
            a, b = _partners(keys, sizes, parts, np.frombuffer(b"".join(sketches), "<u8").reshape(len(keys), -1), min_percent, one_each)
            return pa.RecordBatch.from_arrays([pa.array(keys[a]), pa.array(keys[b])], ["a", "b"])

        for batch in batches:
            for own, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if own != cell and held:
                    yield compared()
                    held = []
                cell = own
                held.append(row)
        if held:
            yield compared()

    pieces = apart.groupBy("company").agg(F.ceil(2 * F.count("*") / COMPANY_SETS).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("key", F.lit(1)), F.col("pieces")).cast("int")
    dealt = apart.join(pieces, "company").withColumn("piece", piece).withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("pieces") - 1))))
    # With two pieces or more each set meets its own piece in any of its cells.
    dealt = dealt.where("pieces = 1 OR piece <> other").select(F.xxhash64("company", F.least("piece", "other"), F.greatest("piece", "other")).alias("cell"), "key", "size", "part")
    rows = dealt.join(texts.select("key", "sketch"), "key").select("cell", "key", "size", "part", "sketch")
    pairs = rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _similar(pairs: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of keys whose sets are similar enough, compared exactly."""

    def run(batches):
        for batch in batches:
            keys, sets = [c.to_pylist() for c in batch.columns[:2]], {}
            texts_ = batch.columns[2:]
            kept = []
            for row, pair in enumerate(zip(*keys)):
                for key, column in zip(pair, texts_):
                    if key not in sets:
                        sets[key] = shingle_set(column[row].as_py(), shingle_words)
                a, b = (sets[key] for key in pair)
                both = len(a) + len(b) - len(np.union1d(a, b))
                kept.append(100 * both >= min_percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    first, second = (texts.select(F.col("key").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    rows = pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b")
    return rows.mapInArrow(run, "a long, b long")


def _texts_of(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``(key, text, sketch)`` of each wanted ``(first_doc, wanted)``: its first document's text."""

    def run(batches):
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in batch.column(1).to_pylist()]
            sketches = pa.array([sketch(s).tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(map(set_key, sets), pa.int64()), *batch.columns, sketches], ["key", "wanted", "text", "sketch"])

    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_DOCS else wanted
    rows = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("first_doc"))).select("wanted", "text")
    # Another text may have the same id.
    return rows.mapInArrow(run, "key long, wanted long, text string, sketch binary").where("key = wanted").select("key", "text", "sketch").dropDuplicates(["key"])


def _with_parts(shared: DataFrame, joined: DataFrame | None) -> DataFrame:
    """``shared`` with the component that each set has been joined to so far, in companies of several components."""
    parts = shared.withColumn("part", F.col("key"))
    if joined is not None:
        parts = shared.join(joined, "key", "left").select("company", "key", "size", F.coalesce("component", "key").alias("part"))
    open_ = parts.groupBy("company").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return cut_lineage(parts.join(open_.select("company"), "company", "left_semi"))


def _links(docs: DataFrame, sets: DataFrame, shared: DataFrame, shingle_words: int, min_percent: int) -> DataFrame | None:
    """``(key, component)`` of all sets that are linked with another one; None if there are none."""
    wanted = sets.join(shared.select(F.col("key").alias("wanted")).distinct(), F.col("key") == F.col("wanted")).select("first_doc", "wanted")
    texts = cut_lineage(_texts_of(docs, wanted, shingle_words))
    joined, links = None, None
    for one_each in (True, False):
        pairs = cut_lineage(_candidates(_with_parts(shared, joined), texts, min_percent, one_each))
        found = cut_lineage(_similar(pairs, texts, shingle_words, min_percent))
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            joined = cut_lineage(connected_components(links).withColumnRenamed("node", "key"))
    return joined


def similar_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: documents joined by links between nearly equal shingle sets.

    Two documents are linked if their sets' Jaccard index is at least
    ``min_percent`` percent.  ``component_id`` is the smallest ``doc_id`` that
    a document reaches over links, itself included.  A null text counts as
    empty, and a text without words is linked with nothing.  Repeated rows
    give repeated rows; a null ``doc_id`` is kept and never names a component
    that has other documents.  Other columns are ignored.
    """
    counts = cut_lineage(shingle_counts(docs, shingle_words))
    total = counts.agg(F.sum("n_shingles")).first()[0] or 0
    shared = cut_lineage(companies(docs, 1 + 2 * total // BUCKET_SIGNATURES, shingle_words, min_percent))
    sets = cut_lineage(counts.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("first_doc")))
    joined = _links(docs, sets, shared, shingle_words, min_percent)
    part = F.col("key")
    if joined is not None:
        sets, part = sets.join(joined, "key", "left"), F.coalesce("component", "key")
    sets = sets.select("key", "first_doc", part.alias("part"))
    least = sets.groupBy("part").agg(F.min("first_doc").alias("component_id"))
    # Written first, so that Spark can split the join where very many documents are copies.
    named = cut_lineage(sets.join(least, "part").select("key", "component_id"))
    own = F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return counts.join(named, "key", "left").select("doc_id", "n_shingles", own.alias("component_id"))
