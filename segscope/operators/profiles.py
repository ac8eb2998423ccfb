"""Segment profiles: sizes, shares, means, deltas, drivers, rules and box statistics.

All reports start from one ``rollup("cluster")`` over the segmented
customers (k + 1 rows, one partial aggregate per task), so they cost one scan
no matter how many customers there are.  Everything after that works on
k × d values; windows without a partition key are only used on those small
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.numeric import round_half_even
from ..functions.text import LEVEL_TEXT, delta_text
from ..schema import SPEND, USAGE
from .cleaning import fences
from .quantiles import exact_quantiles, to_long

POSITION = "_position"


def _position_of(features: list[str]):
    expr = F.lit(None).cast("int")
    for i, f in enumerate(features):
        expr = F.when(F.col("feature") == f, F.lit(i)).otherwise(expr)
    return expr


# Largest number of segments whose summary rows may come to the Spark driver.
MAX_SEGMENTS = 1_000


def summarize(segmented: DataFrame, features: list[str]) -> DataFrame:
    """Customers and unrounded feature means per non-empty cluster, plus the overall row.

    One ``rollup`` pass over the segmented customers; the k + 1 result rows are
    brought into a local relation so every report after this works on them
    without touching the customers again.  ``overall`` marks the total row.
    """
    aggs = ["count(1) AS customers", *[f"avg(`{f}`) AS `{f}`" for f in features]]
    rolled = segmented.rollup("cluster").agg(
        *[F.expr(a) for a in aggs], F.expr("grouping(cluster) = 1").alias("overall")
    )
    rows = rolled.limit(MAX_SEGMENTS + 2).collect()
    if len(rows) > MAX_SEGMENTS + 1:
        raise ValueError(f"more than {MAX_SEGMENTS} segments")
    ddl = "cluster int, customers bigint, " + ", ".join(f"`{f}` double" for f in features) + ", overall boolean"
    return segmented.sparkSession.createDataFrame([tuple(r) for r in rows], ddl)


def cluster_rows(summary: DataFrame) -> DataFrame:
    return summary.where(~F.col("overall")).drop("overall")


def unpivot_means(stats: DataFrame, features: list[str], value: str = "mean_value") -> DataFrame:
    pairs = ", ".join(f"named_struct('feature', '{f}', '{value}', `{f}`)" for f in features)
    return stats.selectExpr("cluster", f"inline(array({pairs}))")


def sizes(summary: DataFrame) -> DataFrame:
    return cluster_rows(summary).select("cluster", "customers")


def shares(summary: DataFrame) -> DataFrame:
    """customers and share_pct = 100 × customers / all, rounded half-even to one decimal."""
    total = F.sum("customers").over(Window.partitionBy())
    return cluster_rows(summary).select(
        "cluster",
        "customers",
        round_half_even(F.lit(100.0) * F.col("customers") / total, 1).alias("share_pct"),
    )


def means(summary: DataFrame, features: list[str], digits: int = 2) -> DataFrame:
    long = unpivot_means(cluster_rows(summary), features)
    return long.select("cluster", "feature", round_half_even(F.col("mean_value"), digits).alias("mean_value"))


def deltas(summary: DataFrame, features: list[str]) -> DataFrame:
    """(cluster, feature, delta_pct): percent gap of the cluster mean from the overall mean.

    An overall mean of exactly 0 is replaced by 0.001 in numerator and denominator.
    """
    stats = unpivot_means(cluster_rows(summary), features, "m")
    overall = unpivot_means(summary.where(F.col("overall")), features, "g").drop("cluster")
    g = F.when(F.col("g") == 0, F.lit(0.001)).otherwise(F.col("g"))
    return stats.join(overall, "feature").select(
        "cluster", "feature", round_half_even((F.col("m") - g) / g * F.lit(100.0), 1).alias("delta_pct")
    )


def zscores(rounded_means: DataFrame) -> DataFrame:
    """Standardise each feature across the clusters' rounded means (each cluster counts once)."""
    w = Window.partitionBy("feature")
    avg = F.avg("mean_value").over(w)
    sd = F.stddev_pop("mean_value").over(w)
    z = F.when(sd == 0, F.lit(0.0)).otherwise((F.col("mean_value") - avg) / sd)
    return rounded_means.select("cluster", "feature", z.alias("zscore"))


def drivers(delta: DataFrame, features: list[str], top: int = 2, threshold: float = 5.0) -> DataFrame:
    """Per cluster, the ``top`` features most above (> threshold) and below (< −threshold) the mean."""
    pos = _position_of(features)
    tagged = delta.withColumn(POSITION, pos).withColumn(
        "direction",
        F.when(F.col("delta_pct") > threshold, F.lit("dominant")).when(
            F.col("delta_pct") < -threshold, F.lit("lacking")
        ),
    ).where(F.col("direction").isNotNull())
    signed = F.when(F.col("direction") == "dominant", -F.col("delta_pct")).otherwise(F.col("delta_pct"))
    w = Window.partitionBy("cluster", "direction").orderBy(signed, F.col(POSITION))
    return (
        tagged.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("cluster", "direction", "rank", "feature", "delta_pct")
    )


def driver_text(drv: DataFrame, clusters: DataFrame) -> DataFrame:
    """Readable 'feature (+d%)' lists per cluster; 'Level with the mean' when a direction is empty."""
    item = F.struct(F.col("rank"), delta_text(F.col("feature"), F.col("delta_pct")).alias("text"))

    def joined(direction: str):
        items = F.array_sort(F.collect_list(F.when(F.col("direction") == direction, item)))
        return F.array_join(F.transform(items, lambda x: x["text"]), ", ")

    texts = drv.groupBy("cluster").agg(joined("dominant").alias("d"), joined("lacking").alias("l"))
    out = clusters.select("cluster").join(texts, "cluster", "left")
    level = F.lit(LEVEL_TEXT)
    return out.select(
        "cluster",
        F.when(F.coalesce(F.col("d"), F.lit("")) == "", level).otherwise(F.col("d")).alias("dominant_text"),
        F.when(F.coalesce(F.col("l"), F.lit("")) == "", level).otherwise(F.col("l")).alias("lacking_text"),
    )


def segment_rules(delta: DataFrame, clusters: DataFrame, spend: str = SPEND, usage: str = USAGE) -> DataFrame:
    """Profile and action per cluster from its rounded spend and usage deltas (absent → 0)."""
    pivot = delta.groupBy("cluster").agg(
        F.max(F.when(F.col("feature") == spend, F.col("delta_pct"))).alias("spend_delta_pct"),
        F.max(F.when(F.col("feature") == usage, F.col("delta_pct"))).alias("usage_delta_pct"),
    )
    out = clusters.select("cluster").join(pivot, "cluster", "left")
    s = F.coalesce(F.col("spend_delta_pct"), F.lit(0.0))
    u = F.coalesce(F.col("usage_delta_pct"), F.lit(0.0))
    return out.select(
        "cluster",
        "spend_delta_pct",
        "usage_delta_pct",
        rules.segment_profile(s, u).alias("profile"),
        rules.segment_action(s, u).alias("action"),
    )


def kpi_means(summary: DataFrame, kpis: list[str], digits: int = 1) -> DataFrame:
    """Mean of each KPI per cluster and, with cluster NULL, over all customers."""
    present = [k for k in kpis if k in summary.columns]
    pairs = ", ".join(f"named_struct('kpi', '{k}', 'v', `{k}`)" for k in present)
    long = summary.selectExpr(
        "CASE WHEN overall THEN CAST(NULL AS INT) ELSE cluster END AS cluster", f"inline(array({pairs}))"
    )
    return long.select("cluster", "kpi", round_half_even(F.col("v"), digits).alias("mean_value"))


def box_stats(segmented: DataFrame, features: list[str], whisker: float = 1.5,
              exact_limit: int = 1_000_000) -> DataFrame:
    """Quartiles, whiskers and outlier counts of every feature per cluster.

    Quartiles are exact per (cluster, feature); whiskers and outliers come from
    one aggregate over the unpivoted values joined with the k × d fence table,
    which is broadcast (its size is bounded by the number of segments).
    """
    spark = segmented.sparkSession
    qs = exact_quantiles(
        segmented, features, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=("cluster",), exact_limit=exact_limit
    )
    rows = []
    for (cluster, feature), q in qs.items():
        lo, hi = fences(q["q1"], q["q3"], whisker)
        rows.append((cluster, feature, q["q1"], q["median"], q["q3"], lo, hi))
    table = spark.createDataFrame(
        rows, "cluster int, feature string, q1 double, median double, q3 double, lo double, hi double"
    )
    long = to_long(segmented, features, ("cluster",))
    v = F.col("value")
    agg = (
        long.join(F.broadcast(table), ["cluster", "feature"])
        .groupBy("cluster", "feature")
        .agg(
            F.min(F.when(v >= F.col("lo"), v)).alias("lower_whisker"),
            F.max(F.when(v <= F.col("hi"), v)).alias("upper_whisker"),
            F.count_if((v < F.col("lo")) | (v > F.col("hi"))).alias("outliers"),
        )
    )
    return table.join(agg, ["cluster", "feature"]).select(
        "cluster", "feature", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )
