"""Steps between segments along each customer's lines.

A customer may have any share of all lines, so no task sorts a whole customer:
lines are chained within an hour, and the hours of a customer by one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import KEY, ORDER

HOUR_MICROS = 3_600_000_000


def segment_steps(lines: DataFrame) -> DataFrame:
    """``(customer_id, exported_at, from_cluster, to_cluster)`` for every line but a customer's first.

    ``lines`` holds customer_id, row_seq, exported_at and cluster, once for
    each line.  They follow each other by ``exported_at``, then ``row_seq``.
    It is read twice.
    """
    at = F.struct("exported_at", ORDER)
    lines = lines.withColumn("hour", F.floor(F.unix_micros("exported_at") / HOUR_MICROS))
    within = lines.withColumn("from_cluster", F.lag("cluster").over(Window.partitionBy(KEY, "hour").orderBy("exported_at", ORDER)))
    ends = lines.groupBy(KEY, "hour").agg(
        F.min(F.struct("exported_at", ORDER, "cluster")).alias("first"), F.max_by("cluster", at).alias("last")
    )
    between = ends.select(
        KEY, "first.exported_at", F.lag("last").over(Window.partitionBy(KEY).orderBy("hour")).alias("from_cluster"), F.col("first.cluster").alias("to_cluster")
    )
    steps = within.select(KEY, "exported_at", "from_cluster", F.col("cluster").alias("to_cluster")).unionByName(between)
    return steps.where(F.col("from_cluster").isNotNull())


def monthly_moves(steps: DataFrame) -> DataFrame:
    """``(month, from_cluster, to_cluster, steps, customers)`` by the UTC month of the later line."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("exported_at") / (24 * HOUR_MICROS)).cast("int"))
    keys = ["month", "from_cluster", "to_cluster"]
    own = steps.withColumn("month", F.trunc(day, "month").cast("date")).groupBy(*keys, KEY).agg(F.count("*").alias("n"))
    return own.groupBy(*keys).agg(F.sum("n").alias("steps"), F.count("*").alias("customers"))
