"""Exact weighted medians of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areapulse.operators.joins import broadcast_if_small


def weighted_median(df: DataFrame, group: str, value: str, weight: str, bin_width: float, out: str = "median") -> DataFrame:
    """(group, out): the smallest value at or below which at least half of the group's weight lies.

    No group is sorted in one task.  Weights are first summed in bins of
    ``bin_width``; only the rows in each group's middle bin are then summed by
    value and run through.  The width sets how much work is left for that,
    never the result.  Weights are whole numbers; rows without a positive one
    do not count, and a group without any has no row.  NULL is a group.
    """
    rows = df.where((F.col(weight) > 0) & F.col(value).isNotNull()).withColumn("__bin", F.floor(F.col(value) / bin_width))
    upto = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, 0)
    bins = rows.groupBy(group, "__bin").agg(F.sum(weight).alias("__w"))
    bins = bins.select(group, "__bin", "__w", F.sum("__w").over(upto(group, "__bin")).alias("__upto"), F.sum("__w").over(Window.partitionBy(group)).alias("__all"))
    middle = bins.where((2 * F.col("__upto") >= F.col("__all")) & (2 * (F.col("__upto") - F.col("__w")) < F.col("__all")))
    middle = broadcast_if_small(middle.select(F.col(group).alias("__g"), F.col("__bin").alias("__b"), (F.col("__upto") - F.col("__w")).alias("__before"), "__all"))
    inside = rows.join(middle, rows[group].eqNullSafe(middle["__g"]) & (F.col("__bin") == F.col("__b")))
    summed = inside.groupBy(group, value, "__before", "__all").agg(F.sum(weight).alias("__w"))
    reached = F.col("__before") + F.sum("__w").over(upto(group, value))
    return summed.withColumn("__reached", reached).where(2 * F.col("__reached") >= F.col("__all")).groupBy(group).agg(F.min(value).alias(out))
