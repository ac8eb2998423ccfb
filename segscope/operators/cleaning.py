"""The cleaning operators: join, first line per customer, coercion, imputation, clipping.

Design for scale:

* ``first_per_key`` is an aggregation (``min`` of a struct ordered by the
  export order), not a window.  Spark combines map-side, so a hot key — the
  shared household account holds a tenth of all lines — collapses to one row
  per task before the shuffle instead of landing whole in one task.
* The first line is chosen on the behaviour side *before* the join.  Profile
  keys are unique, so this gives the same rows as deduplicating after the
  join, shuffles far less, and the join reuses the aggregate's hash
  partitioning on the key.
* Medians and fences are exact (``quantiles.exact_quantiles``) and reach the
  plan as literals, so the cleaned table is a single projection over the
  deduplicated rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import StringType

from ..functions.numeric import (
    sql_clip,
    sql_double,
    sql_finite,
    sql_name,
    sql_number_from_trimmed,
    sql_to_double,
    sql_trim,
)
from ..schema import FEATURES, KEY, ORDER
from ..session import persist
from .quantiles import exact_quantiles, median_filled_quantiles


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; the message names all of them."""


class EmptyFeatureError(ValueError):
    """Raised when a feature has no value at all, so it has no median to impute."""


def require_columns(df: DataFrame, columns: list[str], table: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")


def missing_columns(behaviour: DataFrame, profile: DataFrame, features: list[str], key: str = KEY,
                    order: str = ORDER) -> list[str]:
    """All columns that a cleaning run needs and the two tables lack, with the table where only one can have it."""
    missing = [f"behaviour.{c}" for c in (key, order) if c not in behaviour.columns]
    missing += [f"profile.{key}"] if key not in profile.columns else []
    return missing + [f for f in features if f not in behaviour.columns and f not in profile.columns]


def integrate(behaviour: DataFrame, profile: DataFrame, key: str = KEY) -> DataFrame:
    """Inner equi-join on the key: behaviour columns, then profile columns but the key.

    NULL keys never match; repeated behaviour lines stay repeated.
    """
    require_columns(behaviour, [key], "behaviour")
    require_columns(profile, [key], "profile")
    extra = [c for c in profile.columns if c != key]
    clash = [c for c in extra if c in behaviour.columns]
    if clash:
        raise ValueError(f"columns present on both sides: {', '.join(clash)}")
    return behaviour.join(profile, key, "inner").select(
        *[behaviour[c] for c in behaviour.columns], *[profile[c] for c in extra]
    )


def first_per_key(df: DataFrame, key: str = KEY, order: str = ORDER) -> DataFrame:
    """One row per non-NULL key: the row with the smallest ``order``.

    Rows that tie on ``order`` must be identical (as export lines are).
    """
    others = [c for c in df.columns if c not in (key, order)]
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(order, *others)).alias("_first"))
    )
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in df.columns if c != key]).select(
        *df.columns
    )


def newest_per_key(df: DataFrame, key: str = KEY, order: tuple[str, ...] = ("exported_at", ORDER)) -> DataFrame:
    """One row per non-NULL key: the row with the largest ``order``."""
    others = [c for c in df.columns if c not in (key, *order)]
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*order, *others)).alias("_last"))
    return picked.select(*[key if c == key else F.col(f"_last.{c}") for c in df.columns])


def feature_columns(behaviour: DataFrame, profile: DataFrame, key: str = KEY, order: str = ORDER) -> list[str]:
    """The columns of both sources that describe a customer: all but the key and the line order."""
    return [c for df in (behaviour, profile) for c in df.columns if c not in (key, order)]


def keep_first(behaviour: DataFrame, profile: DataFrame, key: str = KEY, order: str = ORDER) -> DataFrame:
    """First joined line per customer in export order (behaviour deduplicated before the join)."""
    return integrate(first_per_key(behaviour, key, order), profile, key)


def kept_features(behaviour: DataFrame, profile: DataFrame, features: list[str], key: str = KEY,
                  order: str = ORDER) -> DataFrame:
    """First joined line per customer with its features coerced to doubles.

    Only the key, the order and the features travel through the deduplication,
    so the scans read no other column.
    """
    b_cols = [key, order, *[f for f in features if f in behaviour.columns]]
    p_cols = [key, *[f for f in features if f in profile.columns and f not in behaviour.columns]]
    first = keep_first(behaviour.select(*b_cols), profile.select(*p_cols), key, order)
    present = [f for f in features if f in first.columns]
    return coerce(first, present, [key])


def coerce(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Keep ``keep`` as they are and turn each of ``columns`` into a finite double or NULL.

    Three stacked projections (trimmed text, parsed number, finite check) so
    that each text is trimmed and parsed once per row; Catalyst keeps costly
    expressions that are referenced twice in their own projection.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = [c for c in columns if isinstance(types[c], StringType)]
    staged = df.selectExpr(
        *[sql_name(c) for c in keep],
        *[sql_name(c) for c in columns if c not in texts],
        *[f"{sql_trim(sql_name(c))} AS `_t_{c}`" for c in texts],
    )
    numbers = staged.selectExpr(
        *[sql_name(c) for c in keep],
        *[
            (f"{sql_number_from_trimmed(f'`_t_{c}`')} AS `_n_{c}`" if c in texts else f"{sql_to_double(c, types[c])} AS `_n_{c}`")
            for c in columns
        ],
    )
    return numbers.selectExpr(
        *[sql_name(c) for c in keep], *[f"{sql_finite(f'`_n_{c}`')} AS {sql_name(c)}" for c in columns]
    )


def clip_expr(c: Column, lo: float, hi: float) -> Column:
    """Cap at the fences; NULL stays NULL (``least/greatest`` would turn it into a fence)."""
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def fences(q1: float, q3: float, whisker: float = 1.5) -> tuple[float, float]:
    iqr = q3 - q1
    return q1 - whisker * iqr, q3 + whisker * iqr


def with_fences(row: dict, whisker: float = 1.5) -> dict:
    """Quartiles ``{n, q1, q3}`` with their ``iqr`` and fences, which are None without values."""
    if row["n"] == 0:
        return {**row, "iqr": None, "lower": None, "upper": None}
    lower, upper = fences(row["q1"], row["q3"], whisker)
    return {**row, "iqr": row["q3"] - row["q1"], "lower": lower, "upper": upper}


def iqr_bounds(df: DataFrame, features: list[str], whisker: float = 1.5, by: tuple[str, ...] = (),
               exact_limit: int = 1_000_000) -> dict[tuple, dict]:
    """Exact quartiles and fences per feature (and group): {key: {n, q1, q3, iqr, lower, upper}}."""
    qs = exact_quantiles(df, features, {"q1": 0.25, "q3": 0.75}, by=by, exact_limit=exact_limit)
    return {k: with_fences(row, whisker) for k, row in qs.items()}


@dataclass
class Cleaning:
    """Everything one cleaning run produces; frames are lazy, statistics are small dicts."""

    behaviour: DataFrame
    profile: DataFrame
    joined: DataFrame
    kept: DataFrame
    imputed: DataFrame
    cleaned: DataFrame
    features: list[str]
    medians: dict[str, float]
    bounds: dict[str, dict]
    outliers: dict[str, int] = field(default_factory=dict)

    @property
    def limits(self) -> dict[str, Limits]:
        return {f: Limits(self.medians[f], self.bounds[f]["lower"], self.bounds[f]["upper"]) for f in self.features}

    def release(self) -> None:
        self.kept.unpersist()


def clean(
    behaviour: DataFrame,
    profile: DataFrame,
    features: list[str] | None = None,
    key: str = KEY,
    order: str = ORDER,
    whisker: float = 1.5,
    exact_limit: int = 1_000_000,
) -> Cleaning:
    """Join, keep the first line per customer, coerce, impute exact medians, clip at IQR fences."""
    features = list(features or FEATURES)
    missing = missing_columns(behaviour, profile, features, key, order)
    if missing:
        raise MissingColumnsError(f"inputs lack required columns: {', '.join(missing)}")
    joined = integrate(behaviour, profile, key)
    kept = persist(kept_features(behaviour, profile, features, key, order))
    found = median_filled_quantiles(kept, features, {"q1": 0.25, "q3": 0.75}, exact_limit=exact_limit)
    medians = {f: found[f].pop("median") for f in features}
    empty = [f for f in features if medians[f] is None]
    if empty:
        kept.unpersist()
        raise EmptyFeatureError(f"features without any value: {', '.join(empty)}")
    imputed = kept.selectExpr(
        sql_name(key), *[f"coalesce({sql_name(f)}, {sql_double(medians[f])}) AS {sql_name(f)}" for f in features]
    )
    bounds = {f: with_fences(found[f], whisker) for f in features}
    cleaned = imputed.selectExpr(
        sql_name(key),
        *[f"{sql_clip(sql_name(f), bounds[f]['lower'], bounds[f]['upper'])} AS {sql_name(f)}" for f in features],
    )
    return Cleaning(behaviour, profile, joined, kept, imputed, cleaned, features, medians, bounds)


@dataclass(frozen=True)
class Limits:
    """What a cleaning run learnt about one feature: the value for gaps and the fences."""

    median: float
    lower: float
    upper: float


def within_limits(df: DataFrame, limits: dict[str, Limits], keep: list[str]) -> DataFrame:
    """``keep`` as it is, and each feature with gaps filled and outliers capped as in the run that set the limits."""
    filled = df.selectExpr(*map(sql_name, keep), *[f"coalesce({sql_name(f)}, {sql_double(x.median)}) AS {sql_name(f)}" for f, x in limits.items()])
    return filled.selectExpr(*map(sql_name, keep), *[f"{sql_clip(sql_name(f), x.lower, x.upper)} AS {sql_name(f)}" for f, x in limits.items()])


def outlier_counts(imputed: DataFrame, bounds: dict[str, dict]) -> dict[str, int]:
    """Values strictly outside each feature's fences, in one aggregate."""
    row = imputed.agg(
        *[
            F.expr(f"count_if({sql_name(f)} < {sql_double(b['lower'])} OR {sql_name(f)} > {sql_double(b['upper'])})").alias(f)
            for f, b in bounds.items()
        ]
    ).collect()[0]
    return {f: int(row[f]) for f in bounds}
