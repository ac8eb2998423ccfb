"""Business rules: segment profile and action, and the strategy for a scored request."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (profile, action) pairs of the segment rules, in the order they are tried.
HIGH_VALUE = ("High value, high engagement", "Premium retention and upsell")
LOW_VALUE = ("Low value, low activity", "Reactivate with entry offers")
INFREQUENT = ("High spend, infrequent use", "Prompt usage with recommendations")
STABLE = ("Stable", "Standard loyalty programme")

# Strategy per scored segment id: 0 is the lowest-spend segment.
STRATEGY_BY_CLUSTER = {0: "activate", 1: "maintain"}
DEFAULT_STRATEGY = "retain_premium"


def _choose(spend: Column, usage: Column, pick: int) -> Column:
    return (
        F.when((spend > 10) & (usage > 10), F.lit(HIGH_VALUE[pick]))
        .when((spend < -10) & (usage < -10), F.lit(LOW_VALUE[pick]))
        .when((spend > 5) & (usage < -5), F.lit(INFREQUENT[pick]))
        .otherwise(F.lit(STABLE[pick]))
    )


def segment_profile(spend_delta: Column, usage_delta: Column) -> Column:
    """First matching profile for rounded spend and usage deltas (percent); strict comparisons."""
    return _choose(spend_delta, usage_delta, 0)


def segment_action(spend_delta: Column, usage_delta: Column) -> Column:
    return _choose(spend_delta, usage_delta, 1)


def strategy(cluster: Column) -> Column:
    """Commercial strategy for a segment id; NULL for an unscored request."""
    expr = F.when(cluster.isNull(), F.lit(None).cast("string"))
    for cid, name in STRATEGY_BY_CLUSTER.items():
        expr = expr.when(cluster == cid, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_STRATEGY))
