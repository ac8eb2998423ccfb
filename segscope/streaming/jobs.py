"""Structured Streaming jobs: first-line ingestion, live segments, live scoring, and the scored segment mix.

All read a folder of Parquet files as a stream and keep their progress in a
checkpoint folder, so a stopped or crashed query resumes where it left off.
A batch that is replayed after a crash overwrites what it wrote before, so
nothing is applied twice.

* Ingestion merges each batch's first line per customer into a keyed table,
  so a later batch only ever replaces a line with an earlier one.
* Live segments do the same with each customer's newest line, after cleaning
  and assigning it.
* Live scoring scores each batch with the newest usable run at that moment.
  A retry repeats the request's time of receipt, so a batch looks for its ids
  only in what was written for the same days, however late a retry comes.
  Nothing is kept in memory between batches.
* The segment mix drops retries in the same way and writes one count per day,
  channel and segment for each batch; readers add them up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.cleaning import Limits, coerce, first_per_key, integrate, newest_per_key, within_limits
from ..operators.model import SegmentModel, assign_segments
from ..operators.scoring import parse, recommend, score
from ..schema import BEHAVIOUR_DDL, BEHAVIOUR_FEATURES, KEY, ORDER, REQUEST_DDL
from .keyed_table import KeyedTable, read_or_empty

SCORED_COLUMNS = ["request_id", "received_at", "customer_id", "run_id", "cluster", "strategy", "error"]


def file_stream(spark: SparkSession, source_dir: str, ddl: str, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ddl)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_dir)


def _run(writer, checkpoint_dir: str, wait: bool) -> StreamingQuery:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def read_batches(spark: SparkSession, table_dir: str, ddl: str) -> DataFrame:
    """Union of every batch folder of a per-batch output table (empty before the first batch)."""
    return read_or_empty(spark, table_dir, ddl)


# ---------------------------------------------------------------------------
# First-line ingestion of the behaviour export.


def ingest_first_lines(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       glob: str | None = None, max_files: int | None = None, wait: bool = True) -> StreamingQuery:
    """Stream export files into a keyed table of each customer's earliest line."""
    table = KeyedTable(table_dir, BEHAVIOUR_DDL, KEY)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(first_per_key(batch), batch_id, first_per_key)

    stream = file_stream(spark, source_dir, BEHAVIOUR_DDL, glob, max_files)
    return _run(stream.writeStream.foreachBatch(upsert), checkpoint_dir, wait)


def read_first_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table: per customer, the line with the smallest row_seq seen so far."""
    return KeyedTable(table_dir, BEHAVIOUR_DDL, KEY).read(spark)


# ---------------------------------------------------------------------------
# Every customer's current segment.

LIVE_DDL = "customer_id bigint, row_seq bigint, exported_at timestamp, run_id bigint, cluster int"


def live_segments_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, profile: DataFrame,
                         model: SegmentModel, limits: dict[str, Limits], glob: str | None = None,
                         max_files: int | None = None, wait: bool = True) -> StreamingQuery:
    """Keep the segment of each customer's newest export line; a late line never replaces a newer one."""
    table, keep = KeyedTable(table_dir, LIVE_DDL, KEY), [KEY, ORDER, "exported_at"]

    def update(batch: DataFrame, batch_id: int) -> None:
        joined = integrate(newest_per_key(batch.select(*keep, *BEHAVIOUR_FEATURES)), profile)
        cleaned = within_limits(coerce(joined, model.features, keep), limits, keep)
        rows = assign_segments(cleaned, model).select(*keep, F.lit(model.run_id).cast("bigint").alias("run_id"), "cluster")
        table.merge(rows, batch_id, newest_per_key)

    return _run(file_stream(spark, source_dir, BEHAVIOUR_DDL, glob, max_files).writeStream.foreachBatch(update), checkpoint_dir, wait)


def read_live_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    return KeyedTable(table_dir, LIVE_DDL, KEY).read(spark)


# ---------------------------------------------------------------------------
# Requests that come once, whatever clients send again.


def utc_day(ts: str) -> F.Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.expr(f"date_from_unix_date(CAST(floor(unix_micros({ts}) / 86400000000) AS INT))")


def _new_requests(batch: DataFrame, batch_id: int, done_dir: str) -> DataFrame:
    """The requests of a batch, with their ``day``, that no earlier batch has written to ``done_dir``."""
    requests = batch.dropDuplicates(["request_id"]).withColumn("day", utc_day("received_at"))
    days = [str(r.day or "__HIVE_DEFAULT_PARTITION__") for r in requests.select("day").distinct().collect()]
    if not days:
        return requests
    done = read_or_empty(batch.sparkSession, f"{done_dir}/day={{{','.join(days)}}}", "request_id bigint, day date, batch bigint", done_dir)
    return requests.join(done.where(F.col("batch") < batch_id).select("request_id"), "request_id", "left_anti")


def _write_by_day(rows: DataFrame, batch_id: int, done_dir: str) -> None:
    """Write a batch's requests below their days, in place of what the same batch wrote before a crash."""
    rows = rows.withColumn("batch", F.lit(batch_id)).hint("rebalance", "day")
    rows.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("day", "batch").parquet(done_dir)


# ---------------------------------------------------------------------------
# Live scoring.


def score_requests_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          model_loader: Callable[[], SegmentModel], glob: str | None = None,
                          max_files: int | None = None, wait: bool = True) -> StreamingQuery:
    """Score each request once, with the newest usable run at the time of its batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = _new_requests(batch, batch_id, out_dir)
        scored = recommend(score(parse(new, dedupe=False), model_loader())).select(*SCORED_COLUMNS)
        _write_by_day(scored.withColumn("day", utc_day("received_at")), batch_id, out_dir)
        batch.unpersist()

    return _run(file_stream(spark, source_dir, REQUEST_DDL, glob, max_files).writeStream.foreachBatch(write), checkpoint_dir, wait)


SCORED_DDL = (
    "request_id bigint, received_at timestamp, customer_id bigint, run_id bigint, cluster int, "
    "strategy string, error string"
)


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, SCORED_DDL).select(*SCORED_COLUMNS)


# ---------------------------------------------------------------------------
# Scored segment mix per day and channel.


def clean_channel(col: str) -> F.Column:
    return F.coalesce(F.lower(F.trim(F.col(col))), F.lit("unknown"))


def segment_mix_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       model: SegmentModel, glob: str | None = None, max_files: int | None = None,
                       wait: bool = True) -> StreamingQuery:
    """Count scored requests per (UTC day, channel, segment); late requests count in their day."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = _new_requests(batch, batch_id, f"{out_dir}/requests")
        scored = score(parse(new, dedupe=False), model).where(F.col("error").isNull())
        mix = scored.groupBy(utc_day("received_at").alias("day"), clean_channel("channel").alias("channel"), "cluster").agg(F.count("*").alias("requests"))
        mix.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/counts/batch={batch_id}")
        _write_by_day(new.select("request_id", "day"), batch_id, f"{out_dir}/requests")
        batch.unpersist()

    return _run(file_stream(spark, source_dir, REQUEST_DDL, glob, max_files).writeStream.foreachBatch(write), checkpoint_dir, wait)


MIX_DDL = "day date, channel string, cluster int, requests bigint"


def read_mix(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts of all batches so far, added up."""
    return read_batches(spark, f"{out_dir}/counts", MIX_DDL).groupBy("day", "channel", "cluster").agg(F.sum("requests").alias("requests"))
