"""Segment jobs (newest saved run, reports) against their reference SQL."""

from __future__ import annotations

import json

import pytest

from segscope.operators.model import NotTrainedError
from segscope.plans import segment_jobs as J
from segscope.schema import FEATURES


def test_export_records_round_trip(spark, sf_small):
    seg = {r["customer_id"]: r for r in J.segment_customers(spark, sf_small).collect()}
    out = J.export_records(spark, sf_small).collect()
    assert len(out) == len(seg)
    for r in out:
        rec = json.loads(r["record"])
        assert set(rec) == {"customer_id", "cluster", *FEATURES}
        want = seg[r["customer_id"]]
        assert rec["cluster"] == want["cluster"] == r["cluster"]
        for f in FEATURES:
            assert rec[f] == pytest.approx(want[f])


def test_no_complete_run_is_not_trained(spark):
    # Made-up runs for the test: one failed, one still running.
    rows = [
        (1, "2026-01-01 00:00:00", "failed", 2, 0, "hours_month", 0, 1.0, 1.0, 1.0),
        (2, "2026-02-01 00:00:00", "running", 2, 0, "hours_month", 0, 1.0, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "run_id bigint, trained_at string, status string, k int, cluster int, "
                               "feature string, position int, mean double, scale double, centre double")
    from segscope.operators.model import latest_run_rows

    with pytest.raises(NotTrainedError, match="not trained"):
        latest_run_rows(df.withColumn("trained_at", df.trained_at.cast("timestamp")))


def test_cluster_labels_parse_back_to_their_ids(spark, sf_small):
    from pyspark.sql import functions as F

    from segscope.functions.text import cluster_from_label

    labels = J.segment_labels(spark, sf_small).where("kind = 'cluster'")
    back = labels.select(F.col("name").cast("int").alias("id"), cluster_from_label(F.col("label")).alias("parsed"))
    assert back.where("id <> parsed").count() == 0 and back.count() >= 1
