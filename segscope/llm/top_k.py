"""Exact top-k inner products, skipping blocks of rows that cannot reach a query's best scores.

Each vector is a document whose terms are its components, as integers.  A
block of rows keeps the largest and smallest weight of each term; with them
a query knows the highest score that the block can hold.  Every query first
scores the block of its highest bound, and then only those whose bound is not
below the k-th score found there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segscope.session import cut_lineage

SCALE = 256
#: Rows in a block, and queries that are scored together.
BLOCK_ROWS = 2048
QUERY_ROWS = 256
LIMIT = 2.0**62
PACKED = "block long, ids binary, width int, weights binary, high binary, low binary"


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors that are sorted alike, with the extremes of each term."""

    def run(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), rows):
                ids, values = batch.column(0)[at : at + rows].to_numpy(), batch.column(1)[at : at + rows]
                lengths = values.value_lengths().to_numpy()
                weights = np.zeros((len(ids), max(1, lengths.max())))
                weights[np.arange(weights.shape[1]) < lengths[:, None]] = values.flatten().to_numpy()
                weights = np.clip(np.floor(SCALE * weights), -LIMIT, LIMIT)
                order = np.argsort(ids, kind="stable")
                ids, weights = ids[order], weights[order]
                row = [number, ids.tobytes(), weights.shape[1], weights.tobytes(), weights.max(0).tobytes(), weights.min(0).tobytes()]
                number += 1
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["block", "ids", "width", "weights", "high", "low"]).cast(
                    pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("width", pa.int32()), ("weights", pa.binary()), ("high", pa.binary()), ("low", pa.binary())])
                )

    return vectors.mapInArrow(run, PACKED)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer ``a @ b.T``, kept within a long."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = np.array([[int(x) for x in r] for r in a], object) @ np.array([[int(x) for x in r] for r in b], object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def _bounds(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """The highest score that each block can hold for each query."""

    def run(batches):
        for batch in batches:
            for q in batch.to_pylist():
                own = np.frombuffer(q["weights"]).reshape(-1, q["width"])
                high, low = np.frombuffer(q["high"])[None], np.frombuffer(q["low"])[None]
                best = np.maximum(own, 0)[:, : high.shape[1]] @ high[:, : own.shape[1]].T + np.minimum(own, 0)[:, : high.shape[1]] @ low[:, : own.shape[1]].T
                n = len(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(q["ids"], np.int64)), pa.array([q["query_block"]] * n), pa.array(np.arange(n)), pa.array([q["block"]] * n), pa.array(best[:, 0] * (1 + 1e-12 * np.sign(best[:, 0])))],
                    ["query_id", "query_block", "row", "block", "bound"],
                )

    asked = queries.select(F.col("block").alias("query_block"), "ids", "width", "weights")
    return asked.join(blocks.select("block", "high", "low")).mapInArrow(run, "query_id long, query_block long, row long, block long, bound double")


def _scored(wanted: DataFrame, queries: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each wanted block for each of its queries."""

    def run(batches):
        for batch in batches:
            for p in batch.to_pylist():
                rows = np.sort(np.array(p["rows"]))
                own = np.frombuffer(p["own"]).reshape(-1, p["own_width"])[rows]
                own_ids, ids = np.frombuffer(p["own_ids"], np.int64)[rows], np.frombuffer(p["ids"], np.int64)
                scores = _product(own, np.frombuffer(p["weights"]).reshape(-1, p["width"]))
                found, repeated = [], len(np.unique(ids)) < len(ids)
                for query, line in zip(own_ids, scores):
                    at = np.flatnonzero(ids != query)
                    if repeated:
                        at = at[np.lexsort((-line[at].astype(float), ids[at]))]
                        at = at[np.r_[True, ids[at][1:] != ids[at][:-1]][: len(at)]]
                    if len(at) > k:
                        at = at[line[at] >= np.partition(line[at], len(at) - k)[len(at) - k]]
                    at = at[np.lexsort((ids[at], -line[at].astype(object) if (line[at] == -(2**63)).any() else -line[at]))][:k]
                    found.append((np.full(len(at), query), ids[at], line[at]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    pairs = wanted.groupBy("query_block", "block").agg(F.collect_list("row").alias("rows"))
    own = queries.select(F.col("block").alias("query_block"), F.col("ids").alias("own_ids"), F.col("width").alias("own_width"), F.col("weights").alias("own"))
    return pairs.join(own, "query_block").join(blocks.select("block", "ids", "width", "weights"), "block").mapInArrow(run, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query with all other rows.

    ``vectors`` holds ``vec_id`` and ``embedding``; components become
    ``floor(256 * x)``.  Rows without an id take no part.  Of several vectors
    with one id, the smallest asks, and the best match counts.  Ties go to the smaller ``vec_id``.  A vector that is
    null, or holds a null, NaN or infinite component, takes no part; one that
    is shorter than another has zeros in the missing places.  Components
    beyond 2**62 and scores beyond a long are cut to those limits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
    usable = usable.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
    main_term = F.array_position("embedding", F.array_max("embedding"))
    n, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    tasks, query_tasks = n // (8 * BLOCK_ROWS) + 1, asking // (8 * QUERY_ROWS) + 1
    alike = usable.repartitionByRange(main_term, F.xxhash64("vec_id")).sortWithinPartitions(main_term, F.array_max("embedding"))
    blocks = cut_lineage(_packed(alike.select("vec_id", "embedding").coalesce(tasks), BLOCK_ROWS))
    asked = usable.where("asks").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    queries = cut_lineage(_packed(asked.repartition(query_tasks), QUERY_ROWS))
    bounds = cut_lineage(_bounds(queries, blocks))

    best = bounds.groupBy("query_id").agg(F.max_by(F.struct("query_block", "row", "block"), "bound").alias("b")).select("query_id", "b.*")
    first = cut_lineage(_scored(best, queries, blocks, k))
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    tried = best.select("query_id", F.col("block").alias("tried")).join(kth, "query_id", "left")
    rest = bounds.join(tried, "query_id").where("block <> tried AND (kth IS NULL OR bound >= kth)")
    scored = first.unionByName(_scored(rest, queries, blocks, k)).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
