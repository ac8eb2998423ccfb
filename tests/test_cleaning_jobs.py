"""Cleaning and quality jobs against their reference SQL, on real and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from segscope.plans import cleaning_jobs as J


def test_exact_quantiles_agree_when_slices_are_narrowed(spark, sf_small):
    """The sketch-and-count path gives the same exact quartiles as sorting whole columns."""
    from segscope.operators.cleaning import iqr_bounds
    from segscope.schema import BEHAVIOUR_FEATURES

    lines = J.coerce_numeric(spark, sf_small)
    whole = iqr_bounds(lines, BEHAVIOUR_FEATURES)
    narrowed = iqr_bounds(lines, BEHAVIOUR_FEATURES, exact_limit=50)
    for key, row in whole.items():
        assert narrowed[key]["q1"] == row["q1"] and narrowed[key]["q3"] == row["q3"]


def test_grouped_quantiles_agree_when_slices_are_narrowed(spark, sf_small):
    from segscope.operators.quantiles import exact_quantiles

    lines = J.coerce_numeric(spark, sf_small).withColumn("grp", (F.col("row_seq") % 3).cast("int"))
    probs = {"a": 0.1, "b": 0.5, "c": 0.93}
    whole = exact_quantiles(lines, ["hours_month", "spend_month"], probs, by=("grp",))
    narrowed = exact_quantiles(lines, ["hours_month", "spend_month"], probs, by=("grp",), exact_limit=20)
    assert whole == narrowed


def test_approx_bounds_ranks_within_tolerance(spark, sf_small):
    import bisect

    from segscope.schema import BEHAVIOUR_FEATURES

    lines = J.coerce_numeric(spark, sf_small)
    got = {r["feature"]: r for r in J.approx_iqr_bounds(spark, sf_small).collect()}
    for f in BEHAVIOUR_FEATURES:
        vals = sorted(r[0] for r in lines.select(f).where(f"{f} IS NOT NULL").collect())
        n = len(vals)
        assert got[f]["non_null"] == n
        for p, q in ((0.25, got[f]["q1"]), (0.75, got[f]["q3"])):
            lo, hi = bisect.bisect_left(vals, q), bisect.bisect_right(vals, q) - 1
            target = p * (n - 1)
            assert q in vals
            assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_cleaning_summary_agrees_with_the_parts(spark, sf_small):
    row = J.cleaning_summary(spark, sf_small).collect()[0]
    assert row["rows_before_dedup"] == J.integrate_sources(spark, sf_small).count()
    assert row["rows_after_cleaning"] == J.clean_and_integrate(spark, sf_small).count()
    assert row["duplicate_rows_count"] == J.duplicate_key_rows(spark, sf_small).count()
    preview = J.duplicate_key_preview(spark, sf_small).orderBy("position").collect()
    assert row["duplicate_ids_preview"] == [r["customer_id"] for r in preview]
    assert (row["columns_before_cleaning"], row["columns_after_cleaning"]) == (19, 16)
    nulls = {r["feature"]: r for r in J.null_counts(spark, sf_small).collect()}
    assert row["nulls_before"] == {f: nulls[f]["nulls_before"] for f in row["numeric_columns"]}
    outliers = {r["feature"]: r["outliers"] for r in J.outlier_counts(spark, sf_small).collect()}
    assert row["outlier_counts"] == outliers
    assert row["sources"] == ["viewing_activity", "customer_profile"]
