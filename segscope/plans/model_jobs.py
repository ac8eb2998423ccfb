"""Modelling jobs: scaling, projection, k sweep and choice, k-means, silhouettes, audits, saved runs.

Each job takes ``(spark, tables_dir)``.  The training job persists the
standardised customers once and runs every fit against that frame; only
model parameters and per-segment summaries reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even
from ..operators import audit as A
from ..operators import kmeans as K
from ..operators.elbow import choose_k
from ..operators.scaling import Projection, Scaler, fit_pca, fit_scaler
from ..operators.scoring import parse, recommend, score
from ..operators.forest import NODES_DDL, NodeForest, forest_nodes
from ..operators.model import SegmentModel, usable_runs
from ..operators.silhouette import centre_silhouettes, silhouettes
from ..operators.ward import ward
from ..schema import BEHAVIOUR_FEATURES, FEATURES, KEY, PROFILE_FEATURES, SPEND
from ..session import cut_lineage, new_work_dir, persist, shared_dir
from ..sources import model_store
from ..sources.tables import read_table, table_path
from ..streaming.keyed_table import read_or_empty
from .cleaning_jobs import (
    BEHAVIOUR, PROFILE, SUMMARY_DDL, cleaned_table, input_fingerprint, preflight, require_preflight, run_cleaning, summary_row,
)
from .segment_jobs import latest_model, segmented
from .source_jobs import STAGING, profiles_with_fallback

# Customers that ``silhouette_estimate`` scores, each exactly against all others.
SILHOUETTE_SAMPLE = 20_000


@dataclass
class Prepared:
    cleaned: DataFrame
    scaler: Scaler
    z: DataFrame
    n: int
    features: list[str]
    key: str

    def release(self) -> None:
        self.z.unpersist()


def prepare(spark: SparkSession, tables_dir: str) -> Prepared:
    """Cleaned and standardised customers, checkpointed for the many passes that follow.

    The checkpoint goes to the shared checkpoint folder, so an executor lost
    during the sweep costs a re-read of that table, not a replay of the join
    and deduplication.
    """
    return prepared(cleaned_table(spark, tables_dir))


def prepared(cleaned: DataFrame, features: list[str] = FEATURES, key: str = KEY) -> Prepared:
    scaler = fit_scaler(cleaned, features)
    z = persist(cut_lineage(scaler.transform(cleaned, [key])))
    return Prepared(cleaned, scaler, z, z.count(), features, key)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned feature centred and scaled by its population standard deviation."""
    cleaned = cleaned_table(spark, tables_dir)
    scaler = fit_scaler(cleaned, FEATURES)
    return scaler.transform(cleaned, [KEY])


def _projection(p: Prepared) -> Projection:
    return fit_pca(p.z, p.features, 2)


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First two principal-component coordinates of every customer."""
    p = prepare(spark, tables_dir)
    return _projection(p).transform(p.z, [KEY])


def pca_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explained-variance ratios of the first two components, running and total share."""
    p = prepare(spark, tables_dir)
    proj = _projection(p)
    p.release()
    r = proj.ratios
    rows = [(j + 1, r[j], sum(r[: j + 1]), r[0] + r[1]) for j in range(2)]
    df = spark.createDataFrame(rows, "component int, v double, c double, total_ratio double")
    return df.select(
        "component",
        round_half_even(F.col("v"), 4).alias("variance_ratio"),
        round_half_even(F.col("c"), 4).alias("cumulative_ratio"),
        "total_ratio",
    )


@dataclass
class Sweep:
    ks: list[int]
    inertia: list[float]
    silhouette: list[float | None]
    fits: dict[int, K.Fit]
    k: int = 0
    method: str = ""

    def frame(self, spark: SparkSession, n: int) -> DataFrame:
        rows = [(k, i, s, n) for k, i, s in zip(self.ks, self.inertia, self.silhouette)]
        return spark.createDataFrame(rows, "k int, inertia double, centre_silhouette double, rows bigint")


def run_sweep(p: Prepared, max_k: int = 8, n_init: int = 10, seed: int = 29) -> Sweep:
    """Best-of-``n_init`` k-means for k = 2 … min(max_k, n − 1), with inertia and centre silhouette."""
    ks = list(range(2, min(max_k, p.n - 1) + 1))
    if len(ks) < 2:
        raise ValueError("fewer than two candidate k")
    fits = K.fit_many(p.z, p.key, p.features, ks, n_init=n_init, seed=seed)
    sil = centre_silhouettes(p.z, p.features, {f"k{k}": fits[k].centres for k in ks})
    sweep = Sweep(
        ks,
        [fits[k].cost for k in ks],
        [sil[f"k{k}"] for k in ks],
        fits,
    )
    sweep.k, sweep.method = choose_k(ks, sweep.inertia, sweep.silhouette)
    return sweep


def k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inertia and centre silhouette of best-of-10 k-means for each candidate k."""
    p = prepare(spark, tables_dir)
    sweep = run_sweep(p)
    p.release()
    return sweep.frame(spark, p.n)


def select_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The elbow of the inertia curve, else the best silhouette."""
    p = prepare(spark, tables_dir)
    sweep = run_sweep(p)
    p.release()
    return spark.createDataFrame([(sweep.k, sweep.method)], "k int, method string")


RETRAINED_DDL = (
    "previous_run_id bigint, cluster int, position int, feature string, mean double, scale double, centre double, "
    "previous_centre double, customers bigint"
)


def retrain_from_last_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit today's customers from the last run's centres, so that segments keep their ids, and save the new run.

    A segment that nobody belongs to any more keeps its centre.  The run is
    saved under ``out_dir`` (a new shared folder by default).
    """
    last, p = latest_model(spark, tables_dir), prepare(spark, tables_dir)
    scaler = fit_scaler(p.cleaned, last.features)
    start = [[(x - m) / s for x, m, s in zip(centre, scaler.mean, scaler.scale)] for centre in last.centres]
    centres = K.polish(p.z, last.features, start, keep_empty=True)
    sizes = {r["c"]: r["count"] for r in p.z.groupBy(K.nearest(centres, last.features).alias("c")).count().collect()}
    p.release()
    now = dt.datetime.now(dt.timezone.utc)
    model_store.save_run(spark, out_dir or new_work_dir(spark, "retrained"), int(now.timestamp() * 1000), now, scaler, centres)
    rows = [
        (last.run_id, c, i, f, scaler.mean[i], scaler.scale[i], scaler.mean[i] + centre[i] * scaler.scale[i], float(last.centres[c][i]), sizes.get(c, 0))
        for c, centre in enumerate(centres) for i, f in enumerate(last.features)
    ]
    return spark.createDataFrame(rows, RETRAINED_DDL)


@dataclass
class Segmentation:
    k: int
    centres: list[list[float]]
    labels: DataFrame


def fit_segments(p: Prepared, k: int, fit: K.Fit | None = None, n_init: int = 10, seed: int = 29,
                 order_by: str = SPEND) -> Segmentation:
    """Best-of-``n_init`` k-means at k, polished to a fixed point, ids ordered by the mean of ``order_by``."""
    if fit is None:
        fit = K.fit_many(p.z, p.key, p.features, [k], n_init=n_init, seed=seed)[k]
    centres = K.polish(p.z, p.features, fit.centres)
    order = K.order_by_column(p.z, p.features, centres, order_by)
    centres = [centres[old] for old in order]
    labels = p.z.select(p.key, K.nearest(centres, p.features).alias("cluster"))
    return Segmentation(k, centres, labels)


def kmeans_segments(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """k-means segment of every customer; k defaults to the chosen k of the sweep."""
    p = prepare(spark, tables_dir)
    fit = None
    if k is None:
        sweep = run_sweep(p)
        k, fit = sweep.k, sweep.fits[sweep.k]
    seg = fit_segments(p, k, fit)
    return seg.labels


def segments_on(cleaned: DataFrame, features: list[str], out_dir: str, max_k: int = 8, n_init: int = 10) -> DataFrame:
    """``(customer_id, cluster)`` from k-means on some of the features, numbered by rising mean spend; saves the run.

    The run lists its features in order.  k is chosen as for all features.
    """
    spark, p = cleaned.sparkSession, prepared(cleaned, features)
    sweep = run_sweep(p, max_k=max_k, n_init=n_init)
    found = fit_segments(p, sweep.k, sweep.fits[sweep.k], order_by=features[0])
    spend = found.labels.join(cleaned.select(KEY, F.col(SPEND).alias("spend")), KEY).groupBy("cluster").agg(F.avg("spend").alias("spend"))
    centres = [found.centres[r["cluster"]] for r in spend.orderBy("spend", "cluster").collect()]
    labels = cut_lineage(p.z.select(KEY, K.nearest(centres, features).alias("cluster")))
    now = dt.datetime.now(dt.timezone.utc)
    model_store.save_run(spark, out_dir, int(now.timestamp() * 1000), now, p.scaler, centres)
    p.release()
    return labels


def segment_by_source(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every customer's segment by viewing behaviour alone, and by profile alone."""
    cleaned, out = cleaned_table(spark, tables_dir), out_dir or new_work_dir(spark, "runs_by_source")
    behaviour = segments_on(cleaned, BEHAVIOUR_FEATURES, f"{out}/behaviour").withColumnRenamed("cluster", "behaviour_cluster")
    profile = segments_on(cleaned, PROFILE_FEATURES, f"{out}/profile").withColumnRenamed("cluster", "profile_cluster")
    return behaviour.join(profile, KEY)


def _saved_segments(spark: SparkSession, tables_dir: str, p: Prepared) -> DataFrame:
    """z-values of the cleaned customers with the segment of the newest saved run."""
    model = latest_model(spark, tables_dir)
    labels = p.cleaned.select(KEY, model.assign().alias("cluster"))
    return p.z.join(labels, KEY)


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean silhouette of the saved segmentation (every pair of customers counts)."""
    p = prepare(spark, tables_dir)
    res = silhouettes(_saved_segments(spark, tables_dir, p), KEY, FEATURES, ["cluster"])["cluster"]
    return spark.createDataFrame([(res["silhouette"], res["rows"])], "silhouette double, rows bigint")


def silhouette_estimate(spark: SparkSession, tables_dir: str, sample_size: int = SILHOUETTE_SAMPLE) -> DataFrame:
    """Mean silhouette from a hash sample of anchors, each scored against every customer.

    If scores have a standard deviation of 0.3, Bernstein's bound puts the
    chance of an error above 0.02 below 1e-16 at the default ``sample_size``;
    inputs no larger than the sample are scored exactly.
    """
    p = prepare(spark, tables_dir)
    res = silhouettes(_saved_segments(spark, tables_dir, p), KEY, FEATURES, ["cluster"],
                      sample_size=sample_size if p.n > sample_size else None)["cluster"]
    return spark.createDataFrame(
        [(res["silhouette"], res["rows"], res["scored_rows"])], "silhouette double, rows bigint, scored_rows bigint"
    )


def _challenger(p: Prepared, k: int) -> dict:
    result = ward(p.z, KEY, FEATURES, k)
    means = result.labelled.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES]).orderBy("cluster").collect()
    sil = centre_silhouettes(result.labelled, FEATURES, {"cluster": [[r[f] for f in FEATURES] for r in means]})["cluster"]
    return {"name": "ward", "k": k, "silhouette": sil, "groups": result.groups}


def ward_challenger(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Ward clustering at the chosen k and its silhouette; k-means stays the model."""
    p = prepare(spark, tables_dir)
    if k is None:
        k = run_sweep(p).k
    c = _challenger(p, k)
    return spark.createDataFrame(
        [(c["name"], c["k"], c["silhouette"], c["groups"], p.n)],
        "model string, k int, centre_silhouette double, summaries int, rows bigint",
    )


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """75/25 train/test split of the segmented customers, stratified by segment (seed 29)."""
    seg, _ = segmented(spark, tables_dir)
    return A.stratified_split(persist(seg), KEY)


def forests_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the audit forests for the present state of a table folder are saved."""
    return f"{shared_dir(spark)}/segscope/forests/{input_fingerprint(spark, tables_dir, [BEHAVIOUR, PROFILE, 'segment_models'])}"


def forest_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out accuracy of a 200-tree forest predicting the saved segment from z-values.

    The trained forest is saved with the run, as a table of nodes in
    ``out_dir`` (by default where ``score_with_forest`` looks for it).
    """
    p = prepare(spark, tables_dir)
    labelled = persist(_saved_segments(spark, tables_dir, p))
    split = A.stratified_split(labelled, KEY)
    res = A.forest_audit(labelled.drop("cluster"), split, KEY, FEATURES)
    if res.model is not None:
        fitted, run_id = new_work_dir(spark, "forest"), latest_model(spark, tables_dir).run_id
        res.model.save(fitted)
        nodes = forest_nodes(spark.read.parquet(f"{fitted}/data"))
        nodes.write.mode("overwrite").parquet(f"{out_dir or forests_dir(spark, tables_dir)}/run_id={run_id}")
    return spark.createDataFrame(
        [(res.n_trees, res.train_rows, res.test_rows, res.accuracy)],
        "n_trees int, train_rows bigint, test_rows bigint, accuracy double",
    )


def surrogate_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf rules of a depth-3 tree explaining the saved segments from unscaled features."""
    seg, _ = segmented(spark, tables_dir)
    return A.surrogate_tree(persist(seg), FEATURES, new_work_dir(spark, "surrogate_tree"))


# ---------------------------------------------------------------------------
# The training job and its saved runs.

METRICS_DDL = (
    "run_id bigint, k int, n_clusters int, n_customers bigint, trained_at timestamp, k_method string, "
    "business_takeaway string, silhouette double, silhouette_scored_rows bigint, classifier_accuracy double, "
    "pca_variance double, explained_variance_ratio array<double>, cumulative_variance_ratio array<double>, "
    "inertia_by_k array<struct<k:int,inertia:double>>, silhouette_by_k array<struct<k:int,silhouette:double>>, "
    "feature_columns array<string>, comparison_models array<struct<name:string,silhouette:double>>, "
    f"preprocessing_summary struct<{SUMMARY_DDL.replace(' bigint', ':bigint').replace(' int', ':int').replace(' array<', ':array<').replace(' map<', ':map<')}>"
)


def takeaway(k: int, silhouette: float | None) -> str:
    sil = "n/a" if silhouette is None else f"{silhouette:.3f}"
    return f"Customers fall into {k} segments (mean silhouette {sil})."


def runs_root(spark: SparkSession, tables_dir: str) -> str:
    """The saved-runs folder for the present state of a table folder, inside the shared folder."""
    tag = input_fingerprint(spark, tables_dir, [BEHAVIOUR, PROFILE, STAGING])
    return f"{shared_dir(spark)}/segscope/runs/{tag}"


@dataclass
class TrainingRun:
    run_id: int
    path: str
    metrics: DataFrame
    extras: dict = field(default_factory=dict)


def train(spark: SparkSession, tables_dir: str, root: str | None = None, max_k: int = 8, n_init: int = 10,
          seed: int = 29, with_forest: bool = True, now: dt.datetime | None = None) -> TrainingRun:
    """Clean, scale, sweep k, fit k-means, project, audit, and save the run with its metrics.

    Profiles come from the database table or, when that fails or is empty, from
    its export.  One cleaning of them feeds both the model and the summary.
    """
    trained_at = now or dt.datetime.now(dt.timezone.utc)
    run_id = int(trained_at.timestamp() * 1000)
    profile, used = profiles_with_fallback(spark, table_path(tables_dir, PROFILE), table_path(tables_dir, STAGING))
    behaviour = read_table(spark, tables_dir, BEHAVIOUR)
    require_preflight(preflight(behaviour, profile, max_k=max_k), behaviour, profile)
    cleaning = run_cleaning(spark, tables_dir, profile=profile)
    p = prepared(cut_lineage(cleaning.cleaned))
    summary = summary_row(cleaning, [BEHAVIOUR, PROFILE if used == "primary" else STAGING])
    cleaning.release()
    sweep = run_sweep(p, max_k=max_k, n_init=n_init, seed=seed)
    seg = fit_segments(p, sweep.k, sweep.fits[sweep.k])
    proj = _projection(p)
    labelled = p.z.select(*FEATURES, K.nearest(seg.centres, FEATURES).alias("cluster"))
    final = centre_silhouettes(labelled, FEATURES, {"cluster": seg.centres})["cluster"]
    forest = A.ForestAudit(0, 0, 0, 0.0, None)
    if with_forest:
        split = A.stratified_split(seg.labels, KEY, seed=seed)
        forest = A.forest_audit(p.z, split.drop("cluster").join(seg.labels, KEY), KEY, FEATURES, seed=seed)
    challenger = _challenger(p, sweep.k)
    r = proj.ratios
    doc = (
        run_id, sweep.k, sweep.k, p.n, trained_at, sweep.method, takeaway(sweep.k, final), final, p.n, forest.accuracy, r[0] + r[1],
        [round(x, 4) for x in r], [round(sum(r[: j + 1]), 4) for j in range(len(r))],
        [(k, i) for k, i in zip(sweep.ks, sweep.inertia)], [(k, s) for k, s in zip(sweep.ks, sweep.silhouette)],
        list(FEATURES), [(challenger["name"], challenger["silhouette"])], summary,
    )
    metrics = spark.createDataFrame([doc], METRICS_DDL)
    root = root or runs_root(spark, tables_dir)
    path = model_store.save_run(spark, root, run_id, trained_at, p.scaler, seg.centres, proj, metrics, forest.model)
    p.release()
    return TrainingRun(run_id, path, metrics, {"sweep": sweep, "forest": forest, "challenger": challenger})


def latest_or_train(spark: SparkSession, tables_dir: str) -> str:
    """Runs folder for the table folder, training and saving a first run when it holds none."""
    root = runs_root(spark, tables_dir)
    if model_store.complete_runs(spark, root).limit(1).count() == 0:
        train(spark, tables_dir, root=root)
    return root


def train_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training job: returns the metrics document of the run it saved."""
    run = train(spark, tables_dir)
    return spark.read.schema(METRICS_DDL).json(f"{run.path}/metrics")


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save a run, then load the newest complete run back: its parameter rows."""
    root = new_work_dir(spark, "runs")
    train(spark, tables_dir, root=root)
    return model_store.latest_run(spark, root)["params"]


def write_metrics_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested metrics document of the newest saved run, read back from its JSON file."""
    root = latest_or_train(spark, tables_dir)
    return model_store.load_metrics(spark, root, METRICS_DDL)


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline results of the newest saved run; absent fields read as NULL."""
    root = latest_or_train(spark, tables_dir)
    doc = model_store.load_metrics(spark, root, METRICS_DDL)
    return doc.select(
        "run_id", "k", "silhouette", "pca_variance", "business_takeaway",
        F.col("classifier_accuracy"),
        F.transform("comparison_models", lambda m: m["name"]).alias("challengers"),
        F.transform("comparison_models", lambda m: m["silhouette"]).alias("challenger_silhouettes"),
    )


def saved_forest(spark: SparkSession, tables_dir: str, run_id: int) -> DataFrame | None:
    """The nodes of the forest saved with a run, or None."""
    try:
        nodes = read_table(spark, tables_dir, "segment_forests").where(F.col("run_id") == run_id)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if nodes.isEmpty() else nodes


def _standardised(model: SegmentModel) -> F.Column:
    """A customer's features as an array in the run's standardised units; missing ones count as 0."""
    return F.array(*[(F.coalesce(F.col(f), F.lit(0.0)) - model.mean[i]) / model.scale[i] for i, f in enumerate(model.features)])


def segment_second_opinion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which customers does the run's own forest place in another segment, and how sure is it?

    ``vote_share`` is the share of trees for ``forest_cluster``.  Both, and
    ``agrees``, are NULL if the run was saved without a forest.
    """
    seg, model = segmented(spark, tables_dir)
    nodes = saved_forest(spark, tables_dir, model.run_id)
    if nodes is None:
        judged = seg.withColumn("o", F.lit(None).cast("struct<cluster:int,share:double>"))
    else:
        judged = seg.select(KEY, "cluster", _standardised(model).alias("z")).withColumn("o", NodeForest(nodes).opinion(F.col("z")))
    return judged.select(KEY, "cluster", F.col("o.cluster").alias("forest_cluster"), F.col("o.share").alias("vote_share"), (F.col("o.cluster") == F.col("cluster")).alias("agrees"))


def export_dashboard_data(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Everything that a dashboard loads, as JSON records of the newest complete run.

    The sections ``customers``, ``centroids`` and ``metrics`` are written as
    JSON lines to a folder each and read back.  Without a usable run there are
    no rows.
    """
    saved = read_table(spark, tables_dir, "segment_models")
    if usable_runs(saved).limit(1).count() == 0:
        return spark.createDataFrame([], "section string, id bigint, cluster int, record string")
    model, p = latest_model(spark, tables_dir), prepare(spark, tables_dir)
    proj = _projection(p)
    customers = segmented(spark, tables_dir)[0].join(proj.transform(p.z, [KEY]), KEY).select(KEY, *FEATURES, "cluster", "pc1", "pc2")
    centroids = spark.createDataFrame([(c, *map(float, centre)) for c, centre in enumerate(model.centres)], "cluster int, " + ", ".join(f"`{f}` double" for f in model.features))
    score_ = silhouettes(_saved_segments(spark, tables_dir, p), KEY, FEATURES, ["cluster"], sample_size=SILHOUETTE_SAMPLE)["cluster"]["silhouette"]
    at = F.date_format(F.to_utc_timestamp(F.max("trained_at"), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    metrics = saved.where(F.col("run_id") == model.run_id).groupBy("run_id").agg(
        at.alias("trained_at"), F.lit(len(model.centres)).alias("k"), F.lit(p.n).alias("customers"), F.array(*map(F.lit, model.features)).alias("feature_columns"),
        F.array(*[F.lit(round(r, 4)) for r in proj.ratios[:2]]).alias("explained_variance_ratio"), F.lit(score_).cast("double").alias("silhouette"),
    )
    out, sections = out_dir or new_work_dir(spark, "dashboard"), []
    for name, rows, key in (("customers", customers, KEY), ("centroids", centroids, "cluster"), ("metrics", metrics, "run_id")):
        rows.select(F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})).write.mode("overwrite").text(f"{out}/{name}")
        field = lambda f, kind: F.get_json_object("record", f"$.{f}").cast(kind)
        read = spark.read.text(f"{out}/{name}").withColumnRenamed("value", "record")
        sections.append(read.select(F.lit(name).alias("section"), field(key, "bigint").alias("id"), field("cluster", "int").alias("cluster"), "record"))
    return sections[0].unionByName(sections[1]).unionByName(sections[2])


def score_with_forest(spark: SparkSession, tables_dir: str, root: str | None = None, forests: str | None = None) -> DataFrame:
    """Score requests with a saved run and add its forest's segment when the run has a forest.

    Without ``root`` the newest complete run of ``segment_models`` is used, with
    the forest that ``segment_forests`` holds for it, or else the one that
    ``forest_audit`` saved (in the folder ``forests``).  ``forest_cluster`` is
    NULL when the run has no forest and for requests that cannot be scored.
    """
    requests = read_table(spark, tables_dir, "scoring_requests")
    forest = None
    if root:
        model = model_store.load_model(spark, root)
        forest = model_store.load_forest(spark, root)
    else:
        model = latest_model(spark, tables_dir)
    scored = recommend(score(parse(requests), model))
    if not root:
        nodes = saved_forest(spark, tables_dir, model.run_id)
        if nodes is None:
            audited = read_or_empty(spark, f"{forests or forests_dir(spark, tables_dir)}/run_id={model.run_id}", NODES_DDL)
            nodes = None if audited.isEmpty() else audited
        if nodes is not None:
            z = _standardised(model)
            kept = ["request_id", "customer_id", "run_id", "cluster", "strategy"]
            voted = scored.select(*kept, "error", z.alias("z")).withColumn("vote", NodeForest(nodes).column(F.col("z")))
            return voted.select(*kept, F.when(F.col("error").isNull(), F.col("vote")).alias("forest_cluster"), "error")
    if forest is None:
        return scored.select("request_id", "customer_id", "run_id", "cluster", "strategy",
                             F.lit(None).cast("int").alias("forest_cluster"), "error")
    zs = [f"CASE WHEN error IS NULL THEN ((coalesce(`{f}`, 0.0D) - {model.mean[i]!r}D) / {model.scale[i]!r}D) END"
          for i, f in enumerate(model.features)]
    from pyspark.ml.feature import VectorAssembler

    staged = scored.selectExpr("*", *[f"{z} AS `_z{i}`" for i, z in enumerate(zs)])
    ok = staged.where("error IS NULL")
    vec = VectorAssembler(inputCols=[f"_z{i}" for i in range(len(zs))], outputCol="_x").transform(ok)
    forest.setFeaturesCol("_x").setPredictionCol("_forest")
    pred = forest.transform(vec).select("request_id", F.col("_forest").cast("int").alias("forest_cluster"))
    return scored.join(pred, "request_id", "left").select(
        "request_id", "customer_id", "run_id", "cluster", "strategy", "forest_cluster", "error"
    )


def segment_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and segment centres on two maps: principal components, and hours against spend.

    Centres are the unrounded feature means of each segment's customers; on the
    PCA map they are standardised with the customers' scaler and projected on
    the same two components.
    """
    p = prepare(spark, tables_dir)
    proj = _projection(p)
    model = latest_model(spark, tables_dir)
    seg = persist(p.cleaned.select("*", model.assign().alias("cluster")))
    z = p.scaler.transform(seg, [KEY, "cluster"])
    centres = seg.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES])
    centre_z = p.scaler.transform(centres, ["cluster"])
    pc = [proj.pc_sql(0), proj.pc_sql(1)]
    customers_pca = z.selectExpr("'pca' AS view", "'customer' AS kind", f"CAST(`{KEY}` AS BIGINT) AS id", "cluster",
                                 f"{pc[0]} AS x", f"{pc[1]} AS y")
    centres_pca = centre_z.selectExpr("'pca' AS view", "'centre' AS kind", "CAST(cluster AS BIGINT) AS id", "cluster",
                                      f"{pc[0]} AS x", f"{pc[1]} AS y")
    customers_biz = seg.selectExpr("'business' AS view", "'customer' AS kind", f"CAST(`{KEY}` AS BIGINT) AS id",
                                   "cluster", "hours_month AS x", "spend_month AS y")
    centres_biz = centres.selectExpr("'business' AS view", "'centre' AS kind", "CAST(cluster AS BIGINT) AS id",
                                     "cluster", "hours_month AS x", "spend_month AS y")
    return customers_pca.unionByName(centres_pca).unionByName(customers_biz).unionByName(centres_biz)


COMPARISON_DDL = "run_id bigint, previous_run_id bigint, cluster int, previous_cluster int, distance double, nearest boolean"


def run_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the centres moved and the segments' sizes changed between the two newest complete runs.

    One row per current and previous cluster.  Distances are in the current
    run's standardised units; every cleaned customer is assigned by both runs.
    Without two complete runs there are no rows.
    """
    saved = read_table(spark, tables_dir, "segment_models")
    runs = [r["run_id"] for r in usable_runs(saved).limit(2).collect()]
    rows = []
    if len(runs) == 2:
        new, old = (SegmentModel.from_rows(saved.where(F.col("run_id") == r).dropDuplicates(["cluster", "position"]).collect()) for r in runs)
        at = [old.features.index(f) for f in new.features]
        for c, centre in enumerate(new.centres):
            away = [sum(((x - other[j]) / s) ** 2 for x, j, s in zip(centre, at, new.scale)) ** 0.5 for other in old.centres]
            rows += [(*runs, c, o, d, o == away.index(min(away))) for o, d in enumerate(away)]
    pairs = spark.createDataFrame(rows, COMPARISON_DDL)
    if not rows:
        zero = F.lit(0).cast("bigint")
        return pairs.select("*", *[zero.alias(c) for c in ("customers", "previous_customers", "size_change", "shared_customers")])
    moves = cleaned_table(spark, tables_dir).groupBy(new.assign().alias("cluster"), old.assign().alias("previous_cluster")).agg(
        F.count("*").alias("shared_customers")
    )
    both = pairs.join(moves, ["cluster", "previous_cluster"], "left").fillna(0, ["shared_customers"])
    size = {c: F.sum("shared_customers").over(Window.partitionBy(c)) for c in ("cluster", "previous_cluster")}
    both = both.select("*", size["cluster"].alias("customers"), size["previous_cluster"].alias("previous_customers"))
    return both.withColumn("size_change", F.col("customers") - F.col("previous_customers")).select(
        *pairs.columns, "customers", "previous_customers", "size_change", "shared_customers"
    )
