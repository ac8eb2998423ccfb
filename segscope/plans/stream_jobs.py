"""Streaming jobs over a table folder: each runs its stream to the end of the available input.

The streams read the table files of the folder as their source, keep their
checkpoints and outputs in a new folder under the shared folder, and return
the output table once every available file has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.model import load_model
from ..session import new_work_dir
from ..sources.tables import read_table, table_path
from ..streaming import jobs as S
from .cleaning_jobs import BEHAVIOUR, PROFILE, cleaning_limits
from .segment_jobs import latest_model


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter that stream a table.

    A table is a folder of files, which is streamed as it is, or one file,
    which Spark streams only as part of the folder around it.
    """
    path = table_path(tables_dir, name)
    one_file = any(f.endswith(f"/{name}.parquet") for f in read_table(spark, tables_dir, name).inputFiles())
    return (tables_dir, f"{name}.parquet") if one_file else (path, None)


def ingest_behaviour_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's first export line, ingested as a stream into a keyed table."""
    work = new_work_dir(spark, "ingest")
    source, glob = stream_source(spark, tables_dir, "viewing_activity")
    S.ingest_first_lines(spark, source, f"{work}/table", f"{work}/checkpoint", glob=glob)
    return S.read_first_lines(spark, f"{work}/table")


def live_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's current segment, kept up to date while export lines stream in.

    Lines are cleaned with the medians and fences of the last cleaning and
    assigned by the newest complete run.
    """
    work = new_work_dir(spark, "live_segments")
    source, glob = stream_source(spark, tables_dir, BEHAVIOUR)
    S.live_segments_stream(spark, source, f"{work}/table", f"{work}/checkpoint", read_table(spark, tables_dir, PROFILE),
                           latest_model(spark, tables_dir), cleaning_limits(spark, tables_dir), glob=glob)
    return S.read_live_segments(spark, f"{work}/table")


def score_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live scoring of the request stream: one output row per request id."""
    work = new_work_dir(spark, "score_stream")

    def newest_model():
        return load_model(read_table(spark, tables_dir, "segment_models"))

    source, glob = stream_source(spark, tables_dir, "scoring_requests")
    S.score_requests_stream(spark, source, f"{work}/scored", f"{work}/checkpoint", newest_model, glob=glob)
    return S.read_scored(spark, f"{work}/scored")


def scored_segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored requests per UTC day, channel and segment, kept up to date by a stream."""
    work = new_work_dir(spark, "segment_mix")
    model = load_model(read_table(spark, tables_dir, "segment_models"))
    source, glob = stream_source(spark, tables_dir, "scoring_requests")
    S.segment_mix_stream(spark, source, f"{work}/mix", f"{work}/checkpoint", model, glob=glob)
    return S.read_mix(spark, f"{work}/mix")
