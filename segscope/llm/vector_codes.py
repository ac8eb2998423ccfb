"""Compressing vectors to short codes, with distances to fixed pivots to avoid most exact comparisons.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in its place's codebook.  The codebooks are fitted in rounds
of assigning and averaging, all in whole numbers, so that every run gives the
same codes.

Each part's distances to a few pivots are worked out once and kept.  In a
round, the pivots' distances to the entries then bound how near a part can be
to each entry (|d(part, pivot) - d(pivot, entry)|).  Entries are tried in the
order of these bounds, and those that cannot be nearest are never compared.
"""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.session import cut_lineage

SCALE = 4096
PARTS = 8
#: At most 256, so that a code has two hexadecimal digits for each part.
ENTRIES = 16
ROUNDS = 6
PIVOTS = 4


class Codebooks(NamedTuple):
    """``entries[part, entry]`` and ``pivots[part, pivot]`` as whole numbers, and the largest component allowed."""

    entries: np.ndarray
    pivots: np.ndarray
    limit: int

    def text(self) -> str:
        """All components of the entries in decimal, by part, entry and place."""
        return ",".join(map(str, self.entries.ravel().tolist()))

    def to_pivots(self) -> np.ndarray:
        """Distance of each pivot to each entry of its part."""
        return _distances(self.pivots, self.entries)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances ``[part, a, b]``."""
    return np.sqrt(((a[:, :, None, :] - b[:, None, :, :]) ** 2).sum(axis=3).astype(float))


def whole_numbers(vectors: pa.Array, width: int, limit: int, parts: int = PARTS) -> np.ndarray:
    """``floor(SCALE * x)`` of an Arrow list array as ``[part, row, place]``, short vectors filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    values = np.zeros((len(vectors), width))
    values[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    values = np.clip(np.floor(SCALE * values), -limit, limit).astype(np.int64)
    return np.ascontiguousarray(values.reshape(len(vectors), parts, -1).transpose(1, 0, 2))


def spread_out(entries: np.ndarray, n: int) -> np.ndarray:
    """``n`` entries, each the farthest from those taken before it."""
    picked, away = [0], np.full(len(entries), np.inf)
    while len(picked) < min(n, len(entries)):
        away = np.minimum(away, ((entries - entries[picked[-1]]) ** 2).sum(axis=1))
        picked.append(int(away.argmax()))
    return entries[picked]


def nearest(points: np.ndarray, from_pivots: np.ndarray, entries: np.ndarray, to_entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each point's nearest entry (the first on ties), the squared distance, and how many exact distances it took.

    ``from_pivots[point, pivot]`` and ``to_entries[pivot, entry]`` are distances.
    """
    bounds = np.zeros((len(points), len(entries)))
    for far, entry in zip(from_pivots.T, to_entries):
        np.maximum(bounds, np.abs(far[:, None] - entry), out=bounds)
    # A little lower, so that rounding never rules out the nearest entry.
    slack = 1e-12 * (from_pivots.max(initial=0) + to_entries.max(initial=0))
    bounds = np.maximum(bounds - slack, 0) ** 2 * (1 - 1e-12)
    order = np.argsort(bounds, axis=1, kind="stable")
    code, best = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
    open_, tried = np.arange(len(points)), 0
    for place in range(len(entries)):
        entry = order[open_, place]
        possible = bounds[open_, entry] <= best[open_]
        open_, entry = open_[possible], entry[possible]
        if not len(open_):
            break
        tried += len(open_)
        away = ((points[open_] - entries[entry]) ** 2).sum(axis=1)
        better = (away < best[open_]) | ((away == best[open_]) & (entry < code[open_]))
        code[open_[better]], best[open_[better]] = entry[better], away[better]
    return code, best, tried


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))).withColumn("embedding", F.col("embedding").cast("array<double>"))


def _first_codebooks(usable: DataFrame, parts: int, entries: int) -> Codebooks | None:
    """Codebooks made of the vectors with the smallest ids."""
    longest = usable.agg(F.max(F.size("embedding"))).first()[0]
    if longest is None:
        return None
    width = max(1, -(-longest // parts)) * parts
    limit = min(1 << 26, isqrt((1 << 60) // width))
    ids = [r.vec_id for r in usable.select("vec_id").distinct().orderBy(F.asc_nulls_last("vec_id")).limit(entries).collect()]
    chosen = usable.where(F.col("vec_id").isin([i for i in ids if i is not None]) | (F.lit(None in ids) & F.col("vec_id").isNull()))
    first = chosen.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy(F.asc_nulls_last("vec_id")).toArrow()
    start = whole_numbers(first.column("embedding").combine_chunks(), width, limit, parts)
    return Codebooks(start, np.stack([spread_out(part, PIVOTS) for part in start]), limit)


def _prepared(usable: DataFrame, books: Codebooks, keep: list[str]) -> DataFrame:
    """``keep`` with each vector's whole numbers and its parts' distances to the pivots."""
    parts, _, size = books.entries.shape

    def run(batches):
        for batch in batches:
            points = whole_numbers(batch.column(batch.num_columns - 1), parts * size, books.limit, parts)
            rows = points.transpose(1, 0, 2).astype("<i4").reshape(len(batch), parts * size)
            far = _distances(points, books.pivots).transpose(1, 0, 2).reshape(len(batch), -1)
            arrays = [pa.array([r.tobytes() for r in x], pa.binary()) for x in (rows, far)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], [*keep, "numbers", "from_pivots"])

    rows = usable.select(*keep, "embedding")
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(run, f"{schema}, numbers binary, from_pivots binary")


def _assigned(batch: pa.RecordBatch, books: Codebooks) -> tuple[np.ndarray, list]:
    """The points of a batch as ``[part, row, place]`` and the nearest entries of each part."""
    parts, _, size = books.entries.shape
    numbers, far = (np.frombuffer(b"".join(batch.column(c).to_pylist()), t) for c, t in (("numbers", "<i4"), ("from_pivots", float)))
    points = numbers.astype(np.int64).reshape(-1, parts, size).transpose(1, 0, 2)
    far = far.reshape(len(batch), parts, -1).transpose(1, 0, 2)
    return points, [nearest(*part) for part in zip(points, far, books.entries, books.to_pivots())]


def _next_entries(prepared: DataFrame, books: Codebooks) -> Codebooks:
    """Replace each entry by the mean of the parts nearest to it, rounded down; an unused one stays."""
    parts, entries, size = books.entries.shape

    def run(batches):
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, size), np.int64)
        for batch in batches:
            points, found = _assigned(batch, books)
            for part, (code, _, _) in enumerate(found):
                member = (code == np.arange(entries)[:, None]).astype(float)
                counts[part] += member.sum(axis=1).astype(np.int64)
                sums[part] += (member @ points[part].astype(float)).astype(np.int64)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "total"],
        )

    totals = prepared.select("numbers", "from_pivots").mapInArrow(run, "part int, entry int, n long, total array<long>")
    summed = [F.sum(F.get("total", F.lit(k))) for k in range(size)]
    moved = books.entries.copy()
    for r in totals.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*summed).alias("total")).collect():
        moved[r.part, r.entry] = [t // r.n for t in r.total]
    return books._replace(entries=moved)


def compress(vectors: DataFrame, keep: list[str] | None = None, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks | None]:
    """The columns ``keep`` (``vec_id`` by default) with ``code`` and ``error``, and the codebooks.

    ``code`` has two hexadecimal digits for each of the ``parts`` equal parts
    of a vector: its nearest entry, the first on ties.  ``error`` is the
    squared distance to those entries, summed over the parts.  The codebooks
    start from the ``entries`` smallest ids.

    A vector that is null or holds a null, NaN or infinite component has no
    row.  Of different vectors with one id the smallest one starts, and null
    ids come last there.  Shorter vectors are filled up with zeros, and
    components beyond 2**26 (less for vectors of over 256 components) after
    scaling are cut to that.  Repeated rows count as often as they occur.
    Without vectors the result is empty and the codebooks are None.
    """
    keep = keep or ["vec_id"]
    usable = _usable(vectors)
    schema = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in keep) + ", code string, error long"
    books = _first_codebooks(usable, parts, entries)
    if books is None:
        return vectors.sparkSession.createDataFrame([], schema), None
    prepared = cut_lineage(_prepared(usable, books, keep))
    for _ in range(rounds):
        books = _next_entries(prepared, books)

    def run(batches):
        for batch in batches:
            _, found = _assigned(batch, books)
            digits = np.stack([code for code, _, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = [digits[at : at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(codes, pa.string()), pa.array(sum(e for _, e, _ in found))], [*keep, "code", "error"])

    return prepared.mapInArrow(run, schema), books
