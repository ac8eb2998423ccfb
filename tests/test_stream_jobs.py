"""Streaming jobs: final output equals the batch result, and restarts lose or repeat nothing."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from segscope.operators.model import load_model
from segscope.plans.reference_sql import reference_sql
from segscope.streaming import jobs as S

from oracle import assert_same


def _split_into_files(spark, src, folder, order_col, pieces=4):
    """Write the table as several files in ``order_col`` order, one folder per piece."""
    df = spark.read.parquet(src)
    bounds = df.approxQuantile(order_col, [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(pieces):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) <= edges[i + 1])
        path = os.path.join(folder, f"piece{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_ingest_survives_stop_restart_and_replayed_batch(spark, sf_small):
    work = tempfile.mkdtemp(prefix="ingest-")
    pieces = _split_into_files(spark, os.path.join(sf_small, "viewing_activity.parquet"),
                               os.path.join(work, "pieces"), "row_seq")
    source = os.path.join(work, "source")
    os.makedirs(source)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")

    def publish(i):
        for name in os.listdir(pieces[i]):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(pieces[i], name), os.path.join(source, f"p{i}-{name}"))

    publish(0)
    publish(1)
    S.ingest_first_lines(spark, source, table, ckpt, max_files=1)
    _drop_last_commit(ckpt)  # as if the job died after writing its last batch
    publish(2)
    publish(3)
    S.ingest_first_lines(spark, source, table, ckpt, max_files=1)
    got = S.read_first_lines(spark, table)
    assert_same(got, sf_small, reference_sql("ingest_behaviour_stream"))


def test_streams_keep_no_state(spark, sf_small):
    work = tempfile.mkdtemp(prefix="state-")
    model = load_model(spark.read.parquet(os.path.join(sf_small, "segment_models.parquet")))
    glob = "scoring_requests.parquet"
    S.score_requests_stream(spark, sf_small, f"{work}/out", f"{work}/a", lambda: model, glob=glob)
    S.segment_mix_stream(spark, sf_small, f"{work}/mix", f"{work}/b", model, glob=glob)
    assert not any(os.path.exists(f"{work}/{c}/state") for c in "ab")
