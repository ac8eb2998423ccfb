"""Display text: segment names, feature labels, percent deltas and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import one_decimal_text

LEVEL_TEXT = "Level with the mean"


def cluster_label(cluster: Column) -> Column:
    """'Cluster N' for segment id N."""
    return F.concat(F.lit("Cluster "), cluster.cast("string"))


def cluster_from_label(label: Column) -> Column:
    """Inverse of ``cluster_label``."""
    return F.split_part(label, F.lit(" "), F.lit(2)).cast("int")


def feature_label(name: Column) -> Column:
    """'spend_month' → 'Spend Month'."""
    return F.initcap(F.replace(name, F.lit("_"), F.lit(" ")))


def percent_text(value: Column) -> Column:
    """A share already rounded to one decimal, as '12.3%'."""
    return F.concat(one_decimal_text(value), F.lit("%"))


def delta_text(feature: Column, delta: Column) -> Column:
    """'feature (+12.3%)' above the mean, 'feature (-7.1%)' below it."""
    sign = F.when(delta > 0, F.lit("+")).otherwise(F.lit(""))
    return F.concat(feature, F.lit(" ("), sign, one_decimal_text(delta), F.lit("%)"))
