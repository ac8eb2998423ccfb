"""Removing lines that other documents already hold, in a way that can be undone.

The index of a corpus has two parts.  An exact table lists which documents
hold which line, as a log of additions and removals.  Cuckoo filters, one per
shard of line keys, hold the lines that two or more documents share.  Lines
that the filters don't know are unique and never touch the exact table.
Taking documents out lowers the counts and clears lines from the filters, so
the result is the same as if those documents had never been added.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.llm.cuckoo import CuckooFilter, found, marks
from segscope.session import cut_lineage, new_work_dir

#: Shorter lines, in code points after stripping, are never removed.
MIN_CHARS = 10
#: A new index gets one filter for so many lines of its first documents, but at least ``MIN_SHARDS``.
SHARD_LINES = 4_000_000
MIN_SHARDS = 64


def line_key(line: bytes) -> bytes | None:
    """128-bit hash of a line without outer ASCII white space and with A-Z as a-z; None if it is too short."""
    line = line.strip().lower()
    if len(line) < 4 * MIN_CHARS and len(line.decode("utf-8", "surrogatepass")) < MIN_CHARS:
        return None
    return xxhash.xxh3_128_digest(line)


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def line_keys(docs: DataFrame) -> DataFrame:
    """``(doc_id, key)``, once for each line key of a document."""

    def run(batches):
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {line_key(line) for line in _lines(text)} - {None}
                ids += [doc] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, key binary")


def _numbers(keys: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), "<u8")[::2]


class LineIndex:
    """Which lines the documents of a corpus share, kept as tables in a folder that all executors reach.

    ``batch`` counts the changes made so far; pass it, with the same path, to
    go on with an index that an earlier session wrote.  The number of filters,
    ``shards``, follows from the first documents unless it is given.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, shards: int | None = None, batch: int = 0):
        self.spark, self.shards, self.batch = spark, shards, batch
        self.path = path or new_work_dir(spark, "line-index")
        if batch:
            self.shards = spark.read.parquet(f"{self.path}/filters-{batch}").count()

    def add(self, docs: DataFrame) -> None:
        """Take documents in; adding a document again changes nothing."""
        self._change(line_keys(docs), held=True)

    def remove(self, docs: DataFrame) -> None:
        """Take documents out, by ``doc_id``, as if they had never been added."""
        gone = docs.select("doc_id").distinct()
        self._change(self._log().join(gone, "doc_id", "left_semi").select("doc_id", "key").distinct(), held=False)

    def shared_lines(self, keys: DataFrame) -> DataFrame:
        """Of distinct ``key`` rows those that two documents or more hold: ``(key, holders, first_doc)``."""

        def probe(batches):
            stored = None
            for batch in batches:
                key, filters = batch.column(1), batch.column(3)
                starts = np.flatnonzero(key.is_null().to_numpy(zero_copy_only=False)).tolist()
                for start, end in zip([-1, *starts], [*starts, len(key)]):
                    stored = filters[start].as_py() if start >= 0 else stored
                    keys = key[start + 1 : end]
                    if len(keys) and stored:
                        yield pa.RecordBatch.from_arrays([keys.filter(pa.array(found(stored, _numbers(keys))))], ["key"])

        asked = self._with_filters(keys.select("key", F.lit(True).alias("add")), self.batch, self.shards)
        maybe = asked.mapInArrow(probe, "key binary")
        return self._holders(self._log_of(maybe)).where("holders > 1").drop("were")

    def _log(self) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/lines-{k}" for k in range(1, self.batch + 1)])

    def _log_of(self, keys: DataFrame) -> DataFrame:
        """The log of some keys, dealt out anew so that one key's documents lie in many tasks."""
        return self._log().join(keys, "key", "left_semi").repartition("key", "doc_id")

    def _holders(self, log: DataFrame) -> DataFrame:
        """Exact number of documents that hold each key, now and before the last change, and the first of them."""
        earlier = F.max_by("held", F.when(F.col("batch") < self.batch, F.col("batch")))
        held = log.groupBy("key", "doc_id").agg(F.max_by("held", "batch").alias("now"), earlier.alias("was"))
        return held.groupBy("key").agg(
            F.count_if("now").alias("holders"),
            F.count_if("was").alias("were"),
            F.min(F.when(F.col("now"), F.col("doc_id"))).alias("first_doc"),
        )

    def _change(self, lines: DataFrame, held: bool) -> None:
        self.batch += 1
        new = f"{self.path}/lines-{self.batch}"
        lines.select("key", "doc_id", F.lit(held).alias("held"), F.lit(self.batch).alias("batch")).write.parquet(new)
        log = self._log()
        self.shards = self.shards or max(MIN_SHARDS, log.count() // SHARD_LINES)
        if self.batch > 1:
            log = self._log_of(self.spark.read.parquet(new).select("key").distinct())
        moved = self._holders(log).where("(holders > 1) <> (were > 1)").select("key", (F.col("holders") > 1).alias("add"))

        def update(batches):
            shard, kept = None, None
            for batch in batches:
                for own, key, add, stored in zip(*(c.to_pylist() for c in batch.columns)):
                    if key is None:
                        if kept is not None:
                            yield _filter_row(shard, kept)
                        shard, kept = own, CuckooFilter(stored)
                    else:
                        mark = int(marks(np.frombuffer(key[:8], "<u8"))[0])
                        kept.add(mark) if add else kept.remove(mark)
            if kept is not None:
                yield _filter_row(shard, kept)

        filters = self._with_filters(moved, self.batch - 1, self.shards).mapInArrow(update, "shard int, filter binary")
        filters.write.parquet(f"{self.path}/filters-{self.batch}")

    def _with_filters(self, keys: DataFrame, batch: int, shards: int) -> DataFrame:
        """The keys of each shard in one task, behind a row with the shard's filter."""
        if batch:
            filters = self.spark.read.parquet(f"{self.path}/filters-{batch}")
        else:
            filters = self.spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(None).cast("binary").alias("filter"))
        first = filters.select("shard", F.lit(None).cast("binary").alias("key"), F.lit(None).cast("boolean").alias("add"), "filter")
        shard = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")
        rows = first.unionByName(keys.select(shard.alias("shard"), "key", "add", F.lit(None).cast("binary").alias("filter")))
        return rows.repartition("shard").sortWithinPartitions("shard", F.col("key").isNotNull())


def _filter_row(shard: int, kept: CuckooFilter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([kept.to_bytes()], pa.binary())], ["shard", "filter"])


def drop_shared_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` without the lines that a document of a smaller id holds, plus ``n_lines`` and ``n_dropped``.

    A line counts as shared if at least two documents of the index hold it,
    compared without outer ASCII white space and with A-Z as a-z, from
    ``MIN_CHARS`` code points on.  All its copies go, except in the document
    with the smallest ``doc_id``, which keeps them all.  The other lines stay
    as they are.  A null text is one empty line and comes back empty; repeated
    rows of a document are treated alike; other columns pass through.
    """
    lines = line_keys(docs)
    # Written first, so that Spark can split the join where very many documents hold one line.
    shared = cut_lineage(index.shared_lines(lines.select("key").distinct()))
    surplus = lines.join(shared, "key").where("doc_id > first_doc").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    rows = docs.select(F.struct(*docs.columns).alias("doc")).join(
        surplus.withColumnRenamed("doc_id", "id"), F.col("doc.doc_id") == F.col("id"), "left"
    )
    schema = docs.select(F.struct(*docs.columns).alias("doc")).schema
    out = f"doc {schema['doc'].dataType.simpleString()}, kept string, n_lines long, n_dropped long"

    def rewrite(batches):
        for batch in batches:
            kept, before, dropped = [], [], []
            for text, keys in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                lines, gone = _lines(text), set(keys or ())
                stay = [line for line in lines if line_key(line) not in gone] if gone else lines
                kept.append(b"\n".join(stay).decode("utf-8", "surrogatepass"))
                before.append(len(lines))
                dropped.append(len(lines) - len(stay))
            arrays = [batch.column(0), pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc", "kept", "n_lines", "n_dropped"])

    done = rows.select("doc", "doc.text", "keys").mapInArrow(rewrite, out)
    columns = [F.col("kept").alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return done.select(*columns, "n_lines", "n_dropped")
