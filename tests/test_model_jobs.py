"""Modelling jobs: checked against brute-force NumPy, hand-worked examples and their stated laws."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from segscope.plans import model_jobs as J
from segscope.plans import segment_jobs as SJ
from segscope.schema import FEATURES, KEY


def _matrix(df, cols):
    rows = df.orderBy(KEY).collect()
    return np.array([[r[c] for c in cols] for r in rows], dtype=float), rows


def brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        s[i] = (b - a) / max(a, b)
    return s.mean()


def test_standardized_columns_have_mean_zero_and_unit_variance(spark, sf_small):
    x, _ = _matrix(J.standardize(spark, sf_small), FEATURES)
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
    var = x.var(axis=0)
    assert np.all(np.isclose(var, 1, atol=1e-9) | np.isclose(var, 0, atol=1e-12))


def test_silhouette_score_matches_brute_force(spark, sf_small):
    got = J.silhouette_score(spark, sf_small).collect()[0]
    z = J.standardize(spark, sf_small)
    seg = SJ.segment_customers(spark, sf_small).select(KEY, "cluster")
    x, rows = _matrix(z.join(seg, KEY), FEATURES + ["cluster"])
    want = brute_silhouette(x[:, :-1], x[:, -1].astype(int))
    assert got["rows"] == len(rows)
    assert got["silhouette"] == pytest.approx(want, abs=1e-9)


def test_silhouette_estimate_within_stated_error(spark, sf_small):
    exact = J.silhouette_score(spark, sf_small).collect()[0]["silhouette"]
    est = J.silhouette_estimate(spark, sf_small, sample_size=800).collect()[0]
    assert est["scored_rows"] < est["rows"]
    assert abs(est["silhouette"] - exact) <= 0.02


def test_pca_matches_numpy_eigendecomposition(spark, sf_small):
    x, _ = _matrix(J.standardize(spark, sf_small), FEATURES)
    cov = np.cov(x, rowvar=False, bias=True)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(2):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    pcs, _ = _matrix(J.pca_projection(spark, sf_small), ["pc1", "pc2"])
    assert np.allclose(pcs, x @ vecs[:, :2], atol=1e-8)
    var = {r["component"]: r for r in J.pca_variance(spark, sf_small).collect()}
    ratios = vals / vals.sum()
    assert var[1]["variance_ratio"] == pytest.approx(round(ratios[0], 4), abs=1e-12)
    assert var[2]["cumulative_ratio"] == pytest.approx(round(ratios[0] + ratios[1], 4), abs=1e-12)
    assert var[1]["total_ratio"] == pytest.approx(ratios[0] + ratios[1], abs=1e-9)


def test_kmeans_laws(spark, sf_small):
    labels = J.kmeans_segments(spark, sf_small, k=3)
    z = J.standardize(spark, sf_small)
    x, rows = _matrix(z.join(labels, KEY), FEATURES + ["cluster"])
    lab = x[:, -1].astype(int)
    pts = x[:, :-1]
    assert sorted(set(lab.tolist())) == [0, 1, 2]
    centres = np.array([pts[lab == c].mean(axis=0) for c in range(3)])
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(lab)), lab] <= d.min(axis=1) + 1e-9).all()
    spend = FEATURES.index("spend_month")
    assert list(np.argsort(centres[:, spend])) == [0, 1, 2]
    again = {r[KEY]: r["cluster"] for r in J.kmeans_segments(spark, sf_small, k=3).collect()}
    assert all(again[r[KEY]] == int(r["cluster"]) for r in rows)


def test_forest_audit_counts_and_accuracy(spark, sf_small):
    row = J.forest_audit(spark, sf_small).collect()[0]
    n = SJ.segment_customers(spark, sf_small).count()
    assert row["n_trees"] == 200 and row["train_rows"] + row["test_rows"] == n
    assert 0.0 <= row["accuracy"] <= 1.0


def test_surrogate_tree_rules_partition_the_customers(spark, sf_small):
    leaves = J.surrogate_tree(spark, sf_small).collect()
    seg = SJ.segment_customers(spark, sf_small)
    n = seg.count()
    assert 1 <= len(leaves) <= 8
    assert sum(r["rows"] for r in leaves) == n
    hits = seg.select(sum(F.expr(r["rule"]).cast("int") for r in leaves).alias("hits"))
    assert hits.where("hits <> 1").count() == 0
    for r in leaves:
        assert 0 < r["purity"] <= 1


def test_training_job_saves_a_complete_run(spark, sf_small):
    doc = J.train_segmentation(spark, sf_small).collect()[0]
    assert 2 <= doc["k"] <= 8 and doc["k_method"] in ("elbow", "silhouette")
    assert [r["k"] for r in doc["inertia_by_k"]] == list(range(2, 9))
    assert -1 <= doc["silhouette"] <= 1
    assert doc["preprocessing_summary"]["numeric_columns"] == FEATURES
    assert doc["preprocessing_summary"]["sources"] == ["viewing_activity", "customer_profile"]
    assert doc["comparison_models"][0]["name"] == "ward"
    summary = J.model_summary(spark, sf_small).collect()[0]
    assert summary["k"] is not None and summary["business_takeaway"]
    root = J.latest_or_train(spark, sf_small)
    scored = J.score_with_forest(spark, sf_small, root=root)
    ok = scored.where("error IS NULL")
    assert ok.where("forest_cluster IS NULL").count() == 0 and ok.count() > 0


def test_segment_map_places_every_customer_and_centre(spark, sf_small):
    got = J.segment_map(spark, sf_small)
    seg = SJ.segment_customers(spark, sf_small)
    n = seg.count()
    counts = {(r["view"], r["kind"]): r["count"] for r in got.groupBy("view", "kind").count().collect()}
    k = seg.select("cluster").distinct().count()
    assert counts == {("pca", "customer"): n, ("pca", "centre"): k, ("business", "customer"): n, ("business", "centre"): k}
    means = {r["cluster"]: r for r in seg.groupBy("cluster").agg(F.avg("hours_month").alias("h"),
                                                                  F.avg("spend_month").alias("s")).collect()}
    for r in got.where("view = 'business' AND kind = 'centre'").collect():
        assert r["x"] == pytest.approx(means[r["cluster"]]["h"]) and r["y"] == pytest.approx(means[r["cluster"]]["s"])
    pcs = {r[KEY]: (r["pc1"], r["pc2"]) for r in J.pca_projection(spark, sf_small).collect()}
    for r in got.where("view = 'pca' AND kind = 'customer'").limit(50).collect():
        assert (r["x"], r["y"]) == pytest.approx(pcs[r["id"]])


@pytest.fixture(scope="module")
def without_forests(sf_small, tmp_path_factory):
    """The table folder without saved forests."""
    folder = tmp_path_factory.mktemp("tables")
    for name in ("viewing_activity", "customer_profile", "segment_models", "scoring_requests"):
        os.symlink(os.path.join(sf_small, f"{name}.parquet"), folder / f"{name}.parquet")
    return str(folder)


def test_scoring_uses_the_audited_forest_and_predicts_as_mllib(spark, without_forests):
    assert J.score_with_forest(spark, without_forests).where("forest_cluster IS NOT NULL").count() == 0
    J.forest_audit(spark, without_forests)
    scored = J.score_with_forest(spark, without_forests)
    assert scored.where("(error IS NULL) <> (forest_cluster IS NOT NULL)").count() == 0 and scored.where("forest_cluster = cluster").count() > 0


def test_second_opinion_counts_the_votes_of_the_runs_trees(spark, sf_small, without_forests):
    got = {r[KEY]: r for r in J.segment_second_opinion(spark, sf_small).collect()}
    model = SJ.latest_model(spark, sf_small)
    nodes = {(r["tree"], r["node"]): r for r in spark.read.parquet(os.path.join(sf_small, "segment_forests.parquet")).where(F.col("run_id") == model.run_id).collect()}
    trees = {tree for tree, _ in nodes}
    for row in SJ.segment_customers(spark, sf_small).limit(25).collect():
        votes = Counter()
        for tree in trees:
            at = 1
            while (node := nodes[tree, at])["position"] >= 0:
                i = node["position"]
                at = 2 * at + ((row[model.features[i]] - model.mean[i]) / model.scale[i] > node["threshold"])
            votes[node["cluster"]] += 1
        best = min(votes, key=lambda c: (-votes[c], c))
        mine = got[row[KEY]]
        assert (mine["forest_cluster"], mine["agrees"]) == (best, best == row["cluster"]) and mine["vote_share"] == pytest.approx(votes[best] / len(trees))
    none = J.segment_second_opinion(spark, without_forests)
    assert none.where("forest_cluster IS NULL AND vote_share IS NULL AND agrees IS NULL").count() == none.count() == len(got)


def test_dashboard_records(spark, sf_small):
    rows = J.export_dashboard_data(spark, sf_small).collect()
    records = {(r["section"], r["id"]): json.loads(r["record"]) for r in rows}
    model = SJ.latest_model(spark, sf_small)
    assert Counter(s for s, _ in records) == {"customers": J.prepare(spark, sf_small).n, "centroids": len(model.centres), "metrics": 1}
    metrics = records["metrics", model.run_id]
    assert metrics["feature_columns"] == model.features and metrics["trained_at"].endswith("Z") and -1 <= metrics["silhouette"] <= 1
    assert records["centroids", 0] == {"cluster": 0} | dict(zip(model.features, model.centres[0]))
    assert all(set(r) == {KEY, "cluster", "pc1", "pc2", *model.features} for (s, _), r in records.items() if s == "customers")


def test_an_empty_cluster_keeps_its_centre(spark):
    z = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "a double")
    assert J.K.polish(z, ["a"], [[0.0], [9.0], [99.0]], keep_empty=True) == [[0.5], [10.0], [99.0]]
