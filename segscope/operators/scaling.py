"""Standardisation with the population standard deviation, and PCA on the result.

MLlib's ``StandardScaler`` uses the sample deviation and does not centre by
default, so the scaler here is one aggregate (mean and ``stddev_pop`` of every
feature) applied as a projection.  A constant feature gets scale 1 and z = 0.

PCA uses MLlib (the covariance is aggregated on the executors; only the d × d
matrix reaches the driver).  Components are signed so that their largest
absolute loading is positive, and customers are projected with plain column
arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import sql_double


@dataclass
class Scaler:
    features: list[str]
    mean: list[float]
    scale: list[float]
    constant: list[bool]

    def z_sql(self, i: int, value: str | None = None) -> str:
        v = value or f"`{self.features[i]}`"
        if self.constant[i]:
            return "0.0D"
        return f"(({v} - {sql_double(self.mean[i])}) / {sql_double(self.scale[i])})"

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return df.selectExpr(
            *[f"`{c}`" for c in keep], *[f"{self.z_sql(i)} AS `{f}`" for i, f in enumerate(self.features)]
        )


def fit_scaler(df: DataFrame, features: list[str]) -> Scaler:
    row = df.agg(
        *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"s_{i}") for i, f in enumerate(features)],
    ).collect()[0]
    mean = [row[f"m_{i}"] for i in range(len(features))]
    sd = [row[f"s_{i}"] for i in range(len(features))]
    constant = [s is None or s == 0 for s in sd]
    scale = [1.0 if c else s for c, s in zip(constant, sd)]
    return Scaler(list(features), mean, scale, constant)


@dataclass
class Projection:
    features: list[str]
    components: list[list[float]]
    ratios: list[float]

    def pc_sql(self, j: int) -> str:
        return " + ".join(f"`{f}` * {sql_double(self.components[j][i])}" for i, f in enumerate(self.features))

    def transform(self, z: DataFrame, keep: list[str], names: tuple[str, ...] = ("pc1", "pc2")) -> DataFrame:
        return z.selectExpr(*[f"`{c}`" for c in keep], *[f"({self.pc_sql(j)}) AS {n}" for j, n in enumerate(names)])


def fit_pca(z: DataFrame, features: list[str], k: int = 2) -> Projection:
    """Top-k principal components of the standardised features (MLlib fit)."""
    vec = VectorAssembler(inputCols=features, outputCol="_z").transform(z).select("_z")
    model = PCA(k=k, inputCol="_z").fit(vec)
    matrix = model.pc.toArray()
    components = []
    for j in range(k):
        col = [float(x) for x in matrix[:, j]]
        biggest = max(range(len(col)), key=lambda i: abs(col[i]))
        if col[biggest] < 0:
            col = [-x for x in col]
        components.append(col)
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    return Projection(list(features), components, ratios)
