"""Segment jobs: attach segments with the newest saved run and profile them.

Each job takes ``(spark, tables_dir)``.  Segments come from the cleaned
customers (``cleaning_jobs``) and the newest complete run in
``segment_models``; every report is an aggregate over that segmented table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import cluster_label, feature_label, percent_text
from ..operators import model as M
from ..operators.cleaning import coerce, integrate, within_limits
from ..operators.moves import monthly_moves, segment_steps
from ..operators import profiles as P
from ..schema import BEHAVIOUR_FEATURES, FEATURES, KEY, KPIS, ORDER
from ..session import cut_lineage, new_work_dir
from ..sources.tables import read_table
from .cleaning_jobs import BEHAVIOUR, PROFILE, cleaned_table, cleaning_limits

MODELS = "segment_models"


def latest_model(spark: SparkSession, tables_dir: str) -> M.SegmentModel:
    return M.load_model(read_table(spark, tables_dir, MODELS))


def segmented(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, M.SegmentModel]:
    """Cleaned customers with the cluster of the newest complete run."""
    model = latest_model(spark, tables_dir)
    return M.assign_segments(cleaned_table(spark, tables_dir), model), model


def load_latest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest complete run; fails with 'not trained' when none is usable."""
    return M.latest_run_rows(read_table(spark, tables_dir, MODELS))


def segment_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every cleaned customer with its segment; written as Parquet and read back."""
    seg, _ = segmented(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "segmented")
    seg.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg, _ = segmented(spark, tables_dir)
    return P.summarize(seg, FEATURES)


def segment_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.sizes(summary(spark, tables_dir))


def segment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.shares(summary(spark, tables_dir))


def segment_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.means(summary(spark, tables_dir), FEATURES)


def segment_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data centres (unrounded means) beside the centres stored in the run."""
    seg, model = segmented(spark, tables_dir)
    centres = P.unpivot_means(P.cluster_rows(P.summarize(seg, FEATURES)), FEATURES, "centre")
    stored = spark.createDataFrame(
        [(c, model.features[i], model.centres[c][i]) for c in range(model.k) for i in range(len(model.features))],
        "cluster int, feature string, model_centre double",
    )
    return centres.join(F.broadcast(stored), ["cluster", "feature"], "left").select(
        "cluster", "feature", "centre", "model_centre"
    )


def segment_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.deltas(summary(spark, tables_dir), FEATURES)


def segment_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.zscores(P.means(summary(spark, tables_dir), FEATURES))


def segment_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.drivers(P.deltas(summary(spark, tables_dir), FEATURES), FEATURES)


def segment_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    summ = summary(spark, tables_dir)
    return P.segment_rules(P.deltas(summ, FEATURES), P.sizes(summ))


def driver_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    summ = summary(spark, tables_dir)
    return P.driver_text(P.drivers(P.deltas(summ, FEATURES), FEATURES), P.sizes(summ))


def report(seg: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row per segment: size, share, profile, dominant and lacking features, action."""
    summ = P.summarize(seg, features)
    delta = P.deltas(summ, features)
    share = P.shares(summ)
    clusters = share.select("cluster")
    texts = P.driver_text(P.drivers(delta, features), clusters)
    rules_df = P.segment_rules(delta, clusters)
    return (
        share.join(rules_df, "cluster")
        .join(texts, "cluster")
        .select(
            "cluster",
            "customers",
            percent_text(F.col("share_pct")).alias("share_text"),
            "profile",
            F.col("dominant_text").alias("dominant"),
            F.col("lacking_text").alias("lacking"),
            "action",
        )
    )


def segment_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The segment profiling job; writes the report table and returns it read back."""
    seg, _ = segmented(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "segment_report")
    report(seg).coalesce(1).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def kpi_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.kpi_means(summary(spark, tables_dir), KPIS)


def segment_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg, _ = segmented(spark, tables_dir)
    return P.box_stats(seg, FEATURES)


def segment_filter(spark: SparkSession, tables_dir: str, segment: int | str = 0) -> DataFrame:
    """Customers of one segment id, or every customer for 'all'."""
    seg, _ = segmented(spark, tables_dir)
    if segment == "all":
        return seg
    return seg.where(F.col("cluster") == F.lit(int(segment)))


def distinct_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg, _ = segmented(spark, tables_dir)
    ids = seg.select("cluster").distinct()
    w_all = F.count("*").over(Window.partitionBy())
    w_pos = F.row_number().over(Window.orderBy("cluster"))
    return ids.select("cluster", w_pos.cast("int").alias("position"), w_all.cast("int").alias("n_segments"))


def segment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels for segments ('Cluster N' with its share) and features (title case)."""
    clusters = P.shares(summary(spark, tables_dir)).select(
        F.lit("cluster").alias("kind"),
        F.col("cluster").cast("string").alias("name"),
        cluster_label(F.col("cluster")).alias("label"),
        percent_text(F.col("share_pct")).alias("detail"),
    )
    feats = spark.createDataFrame([(f,) for f in FEATURES], "name string").select(
        F.lit("feature").alias("kind"), "name", feature_label(F.col("name")).alias("label"),
        F.lit(None).cast("string").alias("detail"),
    )
    return clusters.unionByName(feats)


def segment_inertia(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of squared standardised distances of customers to their run centre."""
    seg, model = segmented(spark, tables_dir)
    total = seg.agg(F.sum(model.distance_to_own("cluster")).alias("inertia"))
    return total.select(
        F.lit(model.run_id).cast("bigint").alias("run_id"), F.lit(model.k).cast("int").alias("k"), "inertia"
    )


def segment_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often do customers change segment, or stay, from one export line to the next?  Counts per month.

    Every line is cleaned with the medians and fences of the whole tables and
    assigned by the newest complete run.  Repeated lines count once.
    """
    lines = read_table(spark, tables_dir, BEHAVIOUR).select(KEY, ORDER, "exported_at", *BEHAVIOUR_FEATURES)
    joined = integrate(lines.where(F.col(KEY).isNotNull()).dropDuplicates([ORDER]), read_table(spark, tables_dir, PROFILE))
    keep = [KEY, ORDER, "exported_at"]
    cleaned = within_limits(coerce(joined, FEATURES, keep), cleaning_limits(spark, tables_dir), keep)
    assigned = M.assign_segments(cleaned, latest_model(spark, tables_dir)).select(*keep, "cluster")
    return monthly_moves(segment_steps(cut_lineage(assigned)))


def export_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One JSON object per segmented customer, written as JSON lines and returned."""
    seg, _ = segmented(spark, tables_dir)
    out = seg.select(
        KEY, "cluster", F.to_json(F.struct(KEY, *FEATURES, "cluster")).alias("record")
    )
    out_dir = out_dir or new_work_dir(spark, "export_records")
    out.select("record").write.mode("overwrite").text(out_dir)
    back = spark.read.text(out_dir).withColumnRenamed("value", "record")
    return back.select(
        F.get_json_object("record", f"$.{KEY}").cast("bigint").alias(KEY),
        F.get_json_object("record", "$.cluster").cast("int").alias("cluster"),
        "record",
    )
