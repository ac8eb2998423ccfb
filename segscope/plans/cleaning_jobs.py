"""Cleaning and data-quality jobs over a folder of project tables.

Each job takes ``(spark, tables_dir)``, reads ``viewing_activity`` and
``customer_profile`` from that folder and returns a DataFrame.  The cleaning
job itself also writes the cleaned table and the outlier audit to the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning as C
from ..operators import quality as Q
from ..schema import BEHAVIOUR_FEATURES, FEATURES, KEY, ORDER
from ..session import new_work_dir, persist, shared_dir
from ..sources.tables import read_table

BEHAVIOUR = "viewing_activity"
PROFILE = "customer_profile"


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, BEHAVIOUR), read_table(spark, tables_dir, PROFILE)


def run_cleaning(spark: SparkSession, tables_dir: str, profile: DataFrame | None = None, **options) -> C.Cleaning:
    behaviour, primary = _inputs(spark, tables_dir)
    return C.clean(behaviour, primary if profile is None else profile, **options)


def integrate_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour lines joined with their customer's profile; unmatched and NULL keys dropped."""
    return C.integrate(*_inputs(spark, tables_dir))


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first joined line of each customer in export order, raw values."""
    return C.keep_first(*_inputs(spark, tables_dir))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line with its nine behaviour measures as finite doubles or NULL."""
    behaviour = read_table(spark, tables_dir, BEHAVIOUR)
    return C.coerce(behaviour, BEHAVIOUR_FEATURES, [KEY, ORDER])


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose first line has all 15 features present, before imputation."""
    behaviour, profile = _inputs(spark, tables_dir)
    return C.kept_features(behaviour, profile, FEATURES).na.drop(subset=FEATURES)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept customers with each missing feature set to that feature's exact median."""
    c = run_cleaning(spark, tables_dir)
    return c.imputed


def clean_and_integrate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning job: cleaned feature table, written with its outlier audit and its summary.

    Each run writes ``cleaned``, ``outlier_audit`` and ``summary`` to a new
    folder under ``out_dir`` (by default one for these tables in the shared
    folder) and then announces it, so that it replaces the previous run for
    ``latest_cleaning`` without a moment in which neither can be read.
    """
    c = run_cleaning(spark, tables_dir)
    out_dir = out_dir or cleaning_dir(spark, tables_dir)
    path = f"{out_dir}/run-{uuid.uuid4().hex[:12]}"
    c.cleaned.write.parquet(f"{path}/cleaned")
    _audit(c).write.parquet(f"{path}/outlier_audit")
    spark.createDataFrame([summary_row(c, [BEHAVIOUR, PROFILE])], SUMMARY_DDL).write.parquet(f"{path}/summary")
    c.release()
    spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("at")).write.mode("append").parquet(f"{out_dir}/runs")
    return spark.read.parquet(f"{path}/cleaned")


def cleaning_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the cleaning runs of a table folder go by default."""
    return f"{shared_dir(spark)}/segscope/cleaning/{hashlib.sha1(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def latest_cleaning(spark: SparkSession, out_dir: str, table: str = "cleaned") -> DataFrame:
    """``cleaned``, ``outlier_audit`` or ``summary`` of the newest cleaning run under ``out_dir``."""
    newest = spark.read.parquet(f"{out_dir}/runs").orderBy(F.desc("at")).first()
    return spark.read.parquet(f"{newest['path']}/{table}")


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per feature before and after imputation, plus an 'all' total row."""
    behaviour, profile = _inputs(spark, tables_dir)
    counts = Q.null_counts(C.kept_features(behaviour, profile, FEATURES), FEATURES)
    rows = [(f, b, a) for f, (b, a) in counts.items()]
    rows.append(("all", sum(r[1] for r in rows), sum(r[2] for r in rows)))
    return Q.long_frame(spark, rows, "feature string, nulls_before bigint, nulls_after bigint")


def _bounds_rows(bounds: dict[str, dict]) -> list[tuple]:
    return [(f, b["q1"], b["q3"], b["iqr"], b["lower"], b["upper"]) for f, b in bounds.items()]


BOUNDS_DDL = "feature string, q1 double, q3 double, iqr double, lower_fence double, upper_fence double"


def iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and 1.5 × IQR fences of every feature after imputation."""
    c = run_cleaning(spark, tables_dir)
    c.release()
    return Q.long_frame(spark, _bounds_rows(c.bounds), BOUNDS_DDL)


def outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose imputed value lies strictly outside each feature's fences."""
    c = run_cleaning(spark, tables_dir)
    counts = C.outlier_counts(c.imputed, c.bounds)
    c.release()
    return Q.long_frame(spark, list(counts.items()), "feature string, outliers bigint")


def _audit(c: C.Cleaning) -> DataFrame:
    """Before/after values of every customer for each feature with an outlier, in one scan."""
    counts = c.outliers or C.outlier_counts(c.imputed, c.bounds)
    c.outliers = counts
    flagged = [f for f in c.features if counts[f] > 0]
    if not flagged:
        return c.kept.sparkSession.createDataFrame(
            [], "variable string, customer_id bigint, stage string, value double"
        )
    pairs = []
    for f in flagged:
        b = c.bounds[f]
        before = F.coalesce(F.col(f), F.lit(c.medians[f]))
        after = C.clip_expr(before, b["lower"], b["upper"])
        pairs.append(F.struct(F.lit(f).alias("variable"), F.lit("before").alias("stage"), before.alias("value")))
        pairs.append(F.struct(F.lit(f).alias("variable"), F.lit("after").alias("stage"), after.alias("value")))
    return c.kept.select(KEY, F.inline(F.array(*pairs))).select("variable", KEY, "stage", "value")


def outlier_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's value before and after clipping, for features with an outlier."""
    c = run_cleaning(spark, tables_dir)
    return _audit(c)


def duplicate_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All joined lines of customers with two or more joined lines."""
    behaviour, profile = _inputs(spark, tables_dir)
    rows = Q.duplicate_key_rows(behaviour, Q.lines_per_key(behaviour, profile))
    return rows.select(KEY, ORDER, "exported_at", "lines_for_key")


def duplicate_key_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten repeated customer keys in order of first appearance."""
    return Q.duplicate_key_preview(Q.lines_per_key(*_inputs(spark, tables_dir)))


SUMMARY_DDL = (
    "rows_before_dedup bigint, rows_after_cleaning bigint, duplicate_rows_count bigint, "
    "duplicate_ids_preview array<bigint>, columns_before_cleaning int, columns_after_cleaning int, "
    "numeric_columns array<string>, nulls_before map<string,bigint>, nulls_after map<string,bigint>, "
    "outlier_counts map<string,bigint>, sources array<string>"
)


def summary_row(c: C.Cleaning, sources: list[str]) -> tuple:
    """The one-row data-quality summary of a cleaning run, as plain values."""
    per_key = persist(Q.lines_per_key(c.behaviour, c.profile))
    lines = F.col("lines_for_key")
    rows_before, dup_count = per_key.agg(
        F.coalesce(F.sum(lines), F.lit(0)), F.coalesce(F.sum(F.when(lines > 1, lines)), F.lit(0))
    ).first()
    preview = [r[KEY] for r in Q.duplicate_key_preview(per_key).orderBy("position").collect()]
    per_key.unpersist()
    nulls = Q.null_counts(c.kept, c.features)
    counts = c.outliers or C.outlier_counts(c.imputed, c.bounds)
    c.outliers = counts
    rows_after = c.kept.count()
    return (
        rows_before,
        rows_after,
        dup_count,
        preview,
        len(c.joined.columns),
        1 + len(c.features),
        list(c.features),
        {f: v[0] for f, v in nulls.items()},
        {f: v[1] for f, v in nulls.items()},
        counts,
        sources,
    )


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary: row and column counts, duplicates, NULLs, outliers and sources."""
    c = run_cleaning(spark, tables_dir)
    row = summary_row(c, [BEHAVIOUR, PROFILE])
    c.release()
    return spark.createDataFrame([row], SUMMARY_DDL)


def duplicate_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus fully identical export lines (the first copy is not counted)."""
    rows, surplus = Q.surplus_rows(read_table(spark, tables_dir, BEHAVIOUR))
    return spark.createDataFrame([(rows, surplus)], "rows bigint, duplicate_rows bigint")


def residual_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlying cells left in the cleaned table, fences recomputed on its complete rows."""
    c = run_cleaning(spark, tables_dir)
    cells = Q.outlying_cells(c.cleaned, c.features)
    c.release()
    return spark.createDataFrame([(cells,)], "outlier_cells bigint")


def _null_cells(df: DataFrame, features: list[str]) -> int:
    row = df.agg(sum(F.count_if(F.col(f).isNull()) for f in features).alias("n")).collect()[0]
    return int(row["n"] or 0)


def quality_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULL cells, duplicate rows and outlying cells before and after cleaning."""
    c = run_cleaning(spark, tables_dir)
    before = persist(C.coerce(c.joined, c.features, [KEY]))
    after = c.cleaned
    metrics = []
    rows_b, dup_b = Q.surplus_rows(before)
    rows_a, dup_a = Q.surplus_rows(after)
    metrics.append(("rows", rows_b, rows_a))
    metrics.append(("nulls", _null_cells(before, c.features), _null_cells(after, c.features)))
    metrics.append(("duplicates", dup_b, dup_a))
    metrics.append(("outliers", Q.outlying_cells(before, c.features), Q.outlying_cells(after, c.features)))
    before.unpersist()
    c.release()
    return spark.createDataFrame(metrics, "metric string, before bigint, after bigint")


def feature_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum and mean of every cleaned feature, as limits for an input form."""
    c = run_cleaning(spark, tables_dir)
    row = c.cleaned.agg(
        *[
            F.struct(F.min(f).alias("lo"), F.max(f).alias("hi"), F.avg(f).alias("mean")).alias(f)
            for f in c.features
        ]
    ).collect()[0]
    c.release()
    rows = [(f, row[f]["lo"], row[f]["hi"], row[f]["mean"]) for f in c.features]
    return spark.createDataFrame(rows, "feature string, min_value double, max_value double, mean_value double")


def iqr_clip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line with its measures capped at fences computed over all lines."""
    lines = coerce_numeric(spark, tables_dir)
    bounds = C.iqr_bounds(lines, BEHAVIOUR_FEATURES)
    cols = []
    for f in BEHAVIOUR_FEATURES:
        b = bounds[(f,)]
        cols.append(F.col(f) if b["n"] == 0 else C.clip_expr(F.col(f), b["lower"], b["upper"]).alias(f))
    return lines.select(KEY, ORDER, *cols)


def approx_iqr_bounds(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch quartiles and fences of each measure over all lines, in one streaming-friendly pass.

    ``percentile_approx`` keeps a bounded summary per measure; its rank error is
    at most ``non_null / accuracy``.
    """
    lines = coerce_numeric(spark, tables_dir)
    row = lines.agg(
        *[
            F.struct(
                F.count(f).alias("n"),
                F.percentile_approx(f, [0.25, 0.75], accuracy).alias("q"),
            ).alias(f)
            for f in BEHAVIOUR_FEATURES
        ]
    ).collect()[0]
    out = []
    for f in BEHAVIOUR_FEATURES:
        n, q = row[f]["n"], row[f]["q"]
        if not n:
            out.append((f, 0, None, None, None, None))
            continue
        lo, hi = C.fences(q[0], q[1])
        out.append((f, n, q[0], q[1], lo, hi))
    return spark.createDataFrame(
        out, "feature string, non_null bigint, q1 double, q3 double, lower_fence double, upper_fence double"
    )


def join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the inner join keeps and drops: NULL keys, unmatched lines and profiles."""
    cov = Q.join_coverage(*_inputs(spark, tables_dir))
    order = [
        "behaviour_lines",
        "null_key_lines",
        "matched_lines",
        "unmatched_lines",
        "unmatched_behaviour_customers",
        "unmatched_profiles",
    ]
    return spark.createDataFrame([(m, cov[m]) for m in order], "measure string, value bigint")


class PreflightError(ValueError):
    """Raised when a training input fails a preflight check; names every failure."""


def preflight(behaviour: DataFrame, profile: DataFrame, features: list[str] | None = None,
              max_k: int = 8) -> list[tuple[str, bool, int]]:
    """(check, passed, observed) for each preflight check before training."""
    features = list(features or FEATURES)
    checks = [
        ("behaviour_key", KEY in behaviour.columns, int(KEY in behaviour.columns)),
        ("profile_key", KEY in profile.columns, int(KEY in profile.columns)),
    ]
    if not all(c[1] for c in checks) or ORDER not in behaviour.columns:
        return checks
    joined = C.integrate(behaviour, profile)
    joined_rows = joined.count()
    checks.append(("joined_rows", joined_rows > 0, joined_rows))
    present = [f for f in features if f in joined.columns]
    kept = C.kept_features(behaviour, profile, present)
    row = kept.agg(F.count("*").alias("_n"), *[F.count(f).alias(f) for f in present]).collect()[0]
    usable = sum(1 for f in present if row[f] > 0)
    checks.append(("features", usable == len(features), usable))
    n = int(row["_n"])
    checks.append(("min_rows", n >= 2, n))
    k_count = max(0, min(max_k, n - 1) - 2 + 1)
    checks.append(("candidate_k", k_count >= 2, k_count))
    return checks


def require_preflight(checks: list[tuple[str, bool, int]], behaviour: DataFrame, profile: DataFrame,
                      features: list[str] | None = None) -> None:
    failed = [c[0] for c in checks if not c[1]]
    features = list(features or FEATURES)
    missing = C.missing_columns(behaviour, profile, features)
    if failed or missing:
        raise PreflightError(
            f"preflight failed: {', '.join(failed) or 'columns'}"
            + (f"; missing columns: {', '.join(missing)}" if missing else "")
        )


def validate_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preflight checks before training; raises naming every failed check and missing column."""
    behaviour, profile = _inputs(spark, tables_dir)
    checks = preflight(behaviour, profile)
    require_preflight(checks, behaviour, profile)
    return spark.createDataFrame(checks, "check string, passed boolean, observed bigint")


# ---------------------------------------------------------------------------
# The cleaned snapshot that downstream jobs share.


#: Raise this when cleaning gives other results for the same input, so that saved tables are not reused.
CLEANING_VERSION = 3


def input_fingerprint(spark: SparkSession, tables_dir: str, names: list[str]) -> str:
    """A fingerprint of the input files: path, size and modification time of every file.

    Read from Spark's file metadata columns; no data column is read.  A table
    that cannot be read counts as absent.
    """
    parts = [str(CLEANING_VERSION), tables_dir.rstrip("/")]
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    for name in names:
        try:
            files = read_table(spark, tables_dir, name).select(file.alias("h")).distinct()
            parts.append(f"{name}:{tuple(files.agg(F.count('*'), F.bit_xor('h')).first())}")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            parts.append(f"{name}:absent")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:20]


def cleaned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned customers, computed once per version of the inputs and shared."""
    return spark.read.parquet(f"{_cleaned_snapshot(spark, tables_dir)}/customers")


def cleaning_limits(spark: SparkSession, tables_dir: str) -> dict[str, C.Limits]:
    """The medians and fences stored with ``cleaned_table``, by feature."""
    rows = spark.read.parquet(f"{_cleaned_snapshot(spark, tables_dir)}/limits").collect()
    stored = {r["feature"]: C.Limits(r["median"], r["lower"], r["upper"]) for r in rows}
    return {f: stored[f] for f in FEATURES}


def _cleaned_snapshot(spark: SparkSession, tables_dir: str) -> str:
    """Folder with the cleaned customers and their limits.

    It is new in the shared folder and then named in a small pointer table, so
    readers never see a half-written table.  A later call with unchanged input
    files finds it again instead of joining, deduplicating and cleaning once
    more; changed files give a new fingerprint.
    """
    root = f"{shared_dir(spark)}/segscope/cleaned/{input_fingerprint(spark, tables_dir, [BEHAVIOUR, PROFILE])}"
    try:
        current = spark.read.parquet(f"{root}/current").collect()
        if current:
            return current[0]["path"]
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    c = run_cleaning(spark, tables_dir)
    data = f"{root}/data-{uuid.uuid4().hex[:12]}"
    c.cleaned.write.parquet(f"{data}/customers")
    limits = [(f, x.median, x.lower, x.upper) for f, x in c.limits.items()]
    spark.createDataFrame(limits, "feature string, median double, lower double, upper double").coalesce(1).write.parquet(f"{data}/limits")
    c.release()
    spark.createDataFrame([(data,)], "path string").coalesce(1).write.mode("overwrite").parquet(f"{root}/current")
    return data
