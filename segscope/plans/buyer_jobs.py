"""Segmenting the customers of an order system by how they buy, with the training steps of the viewing segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean, feature_columns
from ..operators.scaling import fit_pca
from ..schema import ORDER
from ..session import cut_lineage, new_work_dir
from ..sources import model_store
from ..sources.tables import read_table
from .model_jobs import fit_segments, prepared, run_sweep

BUYER = "customer_key"


def _finite(column: str) -> Column:
    return F.when(F.abs(column) < float("inf"), F.col(column))


def buying_behaviour(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``(customer_key, orders, spend, quantity, discount)`` of everyone who ordered.

    Lines are summed per order before they meet the orders.  NULL, NaN and
    infinite values stay out of sums and means.
    """
    per_order = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.sum(_finite("l_quantity")).alias("quantity"), F.sum(_finite("l_discount")).alias("discounts"), F.count(_finite("l_discount")).alias("n")
    )
    bought = orders.where(F.col("o_custkey").isNotNull()).select("o_custkey", "o_orderkey", _finite("o_totalprice").alias("price"))
    return bought.join(per_order, "o_orderkey", "left").groupBy(F.col("o_custkey").alias(BUYER)).agg(
        F.count("*").alias("orders"), F.sum("price").alias("spend"), F.sum("quantity").alias("quantity"),
        F.try_divide(F.sum("discounts"), F.sum("n")).alias("discount"),
    )


def segment_buyers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which groups of buyers are there?  Each buyer's cleaned features and segment.

    The features are all columns of the two sources but the key.  The number of
    segments is chosen as for the viewing segments; they are numbered by rising
    spend.  The run is saved with its ordered feature list under ``out_dir``.
    """
    behaviour = buying_behaviour(read_table(spark, tables_dir, "orders"), read_table(spark, tables_dir, "lineitem"))
    profile = read_table(spark, tables_dir, "customer").select(F.col("c_custkey").alias(BUYER), F.col("c_acctbal").alias("balance"))
    features = feature_columns(behaviour, profile, BUYER)
    cleaning = clean(behaviour.withColumn(ORDER, F.lit(0)), profile, features, BUYER)
    p = prepared(cut_lineage(cleaning.cleaned), features, BUYER)
    cleaning.release()
    sweep = run_sweep(p)
    found = fit_segments(p, sweep.k, sweep.fits[sweep.k], order_by="spend")
    now = dt.datetime.now(dt.timezone.utc)
    root = out_dir or new_work_dir(spark, "buyer_runs")
    model_store.save_run(spark, root, int(now.timestamp() * 1000), now, p.scaler, found.centres, fit_pca(p.z, features, 2))
    result = cut_lineage(p.cleaned.join(found.labels, BUYER).select(BUYER, *features, "cluster"))
    p.release()
    return result
