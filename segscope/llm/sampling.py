"""Bounded samples for fitting models, chosen by a hash so that each run takes the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 10**9


def hash_sample(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """The ``n`` rows with the smallest hash of ``keys``, or all if there are fewer.

    Only about twice as many rows get past the tasks that read them, however
    large the table is.
    """
    share = int(PARTS * min(1.0, (2 * n + 100) / max(1, rows.count())))
    near = rows.where(F.pmod(F.xxhash64(*keys), F.lit(PARTS)) < share)
    return near.orderBy(F.pmod(F.xxhash64(*keys), F.lit(PARTS)), *keys).limit(n)
