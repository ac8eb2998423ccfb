"""Saved segmentation runs: choosing the newest usable run and applying it.

A run is stored in long form, one row per (cluster, feature position):
run_id, trained_at, status, k, cluster, feature, position, mean, scale,
centre.  The parameters of one run are k × d numbers, so the chosen run is
brought to the Spark driver and applied as column expressions: nearest-centre
assignment becomes one projection inside whole-stage code generation, with no
join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import sql_double
from ..schema import FEATURES

# A run may have at most this many segments (bounds what is brought to the driver).
MAX_SEGMENTS = 1_000


class NotTrainedError(RuntimeError):
    """No usable (complete) segmentation run exists."""

    def __init__(self, detail: str = "no complete segmentation run exists"):
        super().__init__(f"not trained: {detail}")


def usable_runs(models: DataFrame, n_features: int = len(FEATURES)) -> DataFrame:
    """Runs with status 'complete' holding every cluster 0…k−1 at every position 0…d−1.

    Returns one row per usable run (run_id, trained_at, k), newest first.
    """
    rows = models.dropDuplicates(["run_id", "cluster", "position"])
    in_range = (
        (F.col("cluster") >= 0)
        & (F.col("cluster") < F.col("k"))
        & (F.col("position") >= 0)
        & (F.col("position") < n_features)
    )
    per_run = rows.groupBy("run_id").agg(
        F.min("trained_at").alias("trained_at"),
        F.max("trained_at").alias("_t_max"),
        F.min("k").alias("k"),
        F.max("k").alias("_k_max"),
        F.count_if(F.col("status") != "complete").alias("_not_complete"),
        F.count_if(in_range).alias("_cells"),
        F.count("*").alias("_rows"),
    )
    ok = (
        (F.col("_not_complete") == 0)
        & (F.col("k") == F.col("_k_max"))
        & (F.col("trained_at") == F.col("_t_max"))
        & (F.col("_cells") == F.col("k") * n_features)
        & (F.col("_rows") == F.col("_cells"))
    )
    return per_run.where(ok).select("run_id", "trained_at", "k").orderBy(F.desc("trained_at"), F.desc("run_id"))


def latest_run_rows(models: DataFrame, n_features: int = len(FEATURES)) -> DataFrame:
    """The rows of the newest usable run; raises ``NotTrainedError`` if there is none."""
    best = usable_runs(models, n_features).limit(1).collect()
    if not best:
        raise NotTrainedError()
    run_id = best[0]["run_id"]
    return (
        models.where(F.col("run_id") == F.lit(run_id))
        .dropDuplicates(["run_id", "cluster", "position"])
        .select("run_id", "k", "cluster", "position", "feature", "mean", "scale", "centre")
    )


@dataclass
class SegmentModel:
    """One run's parameters: feature order, scaler and centres in original units."""

    run_id: int
    k: int
    features: list[str]
    mean: list[float]
    scale: list[float]
    centres: list[list[float]]

    @classmethod
    def from_rows(cls, rows: list) -> "SegmentModel":
        if not rows:
            raise NotTrainedError("the run holds no rows")
        k = rows[0]["k"]
        if k > MAX_SEGMENTS:
            raise ValueError(f"run has {k} segments; at most {MAX_SEGMENTS} are supported")
        d = 1 + max(r["position"] for r in rows)
        features = [""] * d
        mean = [0.0] * d
        scale = [1.0] * d
        centres = [[0.0] * d for _ in range(k)]
        for r in rows:
            p = r["position"]
            features[p] = r["feature"]
            mean[p] = r["mean"]
            scale[p] = r["scale"]
            centres[r["cluster"]][p] = r["centre"]
        return cls(rows[0]["run_id"], k, features, mean, scale, centres)

    def z_centres(self) -> list[list[float]]:
        return [[(c[i] - self.mean[i]) / self.scale[i] for i in range(len(self.features))] for c in self.centres]

    def distance_sql(self, cluster: int, values: list[str] | None = None) -> str:
        """Squared standardised distance to one centre, as SQL text over ``values``."""
        values = values or [f"`{f}`" for f in self.features]
        zc = self.z_centres()[cluster]
        terms = []
        for i, v in enumerate(values):
            diff = f"(({v} - {sql_double(self.mean[i])}) / {sql_double(self.scale[i])} - {sql_double(zc[i])})"
            terms.append(f"{diff} * {diff}")
        return "(" + " + ".join(terms) + ")"

    def assign_sql(self, values: list[str] | None = None) -> str:
        candidates = ", ".join(
            f"named_struct('d', {self.distance_sql(c, values)}, 'c', {c})" for c in range(self.k)
        )
        return f"CAST(array_min(array({candidates})).c AS INT)"

    def assign(self, values: list[str] | None = None) -> Column:
        """Id of the nearest centre (lowest id on ties) as one column expression."""
        return F.expr(self.assign_sql(values))

    def distance_to_own(self, cluster: str = "cluster", values: list[str] | None = None) -> Column:
        """Squared distance of each row to the centre named by column ``cluster``.

        Computed in batches: as an expression it would hold the terms of every
        centre next to those that chose the cluster, too much for Spark to compile.
        """
        mean, scale, centres = np.array(self.mean), np.array(self.scale), np.array(self.z_centres())

        def away(own: pd.Series, *columns: pd.Series) -> pd.Series:
            apart = (np.column_stack(columns) - mean) / scale - centres[own.fillna(0).to_numpy(dtype=np.int64)]
            return pd.Series((apart * apart).sum(axis=1)).where(own.notna())

        columns = [F.expr(v).cast("double") for v in values or [f"`{f}`" for f in self.features]]
        return F.pandas_udf(away, "double")(F.col(cluster), *columns)


def load_model(models: DataFrame, n_features: int = len(FEATURES)) -> SegmentModel:
    return SegmentModel.from_rows(latest_run_rows(models, n_features).collect())


def assign_segments(features_df: DataFrame, model: SegmentModel) -> DataFrame:
    """Append ``cluster``: the nearest centre of ``model`` for every row."""
    missing = [f for f in model.features if f not in features_df.columns]
    if missing:
        raise ValueError(f"input lacks model features: {', '.join(missing)}")
    return features_df.withColumn("cluster", model.assign())

