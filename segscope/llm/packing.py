"""Packing documents into token sequences of a fixed length with as few sequences as possible.

Only the lengths decide how pieces are combined, and there are at most
``capacity`` different lengths.  So the plan is made from a histogram, which
stays small however many documents there are, and says for the n-th piece of
each length which sequence it goes to.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segscope.llm.tokens import load
from segscope.session import cut_lineage

CAPACITY = 1024
END_ID = 2


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each document's token ids and an end mark, cut to ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit numbers.  Only the first piece
    of a document can be shorter than ``capacity``.
    """

    def run(batches):
        tokenizer, end = load(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for doc, text in zip(*(c.to_pylist() for c in batch[at : at + 256].columns)):
                    ids = tokenizer.encode(text or "") + end
                    cuts = [0, *range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)]
                    rows += [(doc, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Runs ``(length, first, sequence, offset)``, sorted: piece number ``first + i`` of a length
    goes to ``offset`` in ``sequence + i``, up to the next run.

    Pieces above a third of the capacity fit at most twice.  The longest left
    is matched with the longest that still fits beside it.  Shorter pieces
    then go, by falling length, to the smallest gap that takes them.
    """
    left, done, runs, opened = dict(counts), dict.fromkeys(counts, 0), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append((length, done[length], sequence, offset))
        done[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n > 0:
            gaps.setdefault(gap, []).append((sequence, n))

    large = sorted(x for x in left if 3 * x > capacity)
    while large:
        a = large[-1]
        fits = bisect_left(large, capacity - a + 1)
        b = large[fits - 1] if fits else None
        if b == a and left[a] == 1:
            b = large[fits - 2] if fits > 1 else None
        n = left[a] if b is None else left[a] // 2 if a == b else min(left[a], left[b])
        put(a, n, opened, 0)
        if b is not None:
            put(b, n, opened, a)
        leave(capacity - a - (b or 0), opened, n)
        opened += n
        large = [x for x in large if left[x]]

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                n = -(-left[length] // (capacity // length))
                gap, sequence = capacity, opened
                opened += n
            else:
                sequence, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
            each = gap // length
            full = min(n, left[length] // each)
            for k in range(each if full else 0):
                put(length, full, sequence, capacity - gap + k * length)
            leave(gap - each * length, sequence, full)
            rest = left[length] if full < n else 0
            for k in range(rest):
                put(length, 1, sequence + full, capacity - gap + k * length)
            leave(gap - rest * length, sequence + full, 1 if full < n else 0)
            leave(gap, sequence + full + 1, n - full - 1)
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def _numbered(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, in many tasks even if one length is very common."""
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    own = Window.partitionBy("length", "part")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    starts = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).select("length", "part", before.alias("before"))
    numbered = pieces.withColumn("rank", F.row_number().over(own.orderBy("doc_id", "piece")) - 1)
    return numbered.join(starts, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: gapless places in sequences of ``capacity`` tokens.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` from 1 to
    ``capacity``; its other columns pass through.  It is read more than once,
    so cut its lineage first if it is dear to compute.  An empty table gives
    an empty result.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = plan_sequences(counts, capacity)

    def run(batches):
        keys = (runs[:, 0] << 48) + runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            at = runs[np.searchsorted(keys, (length << 48) + rank, "right") - 1].reshape(-1, 4)
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(at[:, 2] + rank - at[:, 1]), pa.array(at[:, 3])],
                [*kept, "sequence_id", "offset"],
            )

    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "rank", "part", "before")]
    numbered = _numbered(pieces.select(*columns).withColumn("length", F.col("length").cast("long")))
    numbered = numbered.select(*columns, F.col("rank").cast("long").alias("rank"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != "rank")
    return numbered.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document goes: ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``.

    ``ids_crc32`` is the checksum of the piece's ids, for whoever writes the
    sequences from the texts.  A null or empty text is a piece with the end
    mark alone.  Repeated rows are packed as often as they occur; other
    columns are ignored.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id)
    return pack(cut_lineage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")), capacity)
