"""Keeping the current issue of keyed, re-published rows."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts or groups at a time.
TASK_ROWS = 500_000


def deal_by_key(df: DataFrame, key_cols: Sequence[str], task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` with the rows of each key in one partition, and about ``task_rows`` rows in a partition at most.

    A larger table gets more partitions, so what a task sorts or groups does
    not grow with it.  Sorts, windows and groups by these keys need no further
    shuffle.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, ceil(df.count() / task_rows)), *key_cols)


def latest_issue(df: DataFrame, key_cols: Sequence[str], issue_col: str) -> DataFrame:
    """Rows of each key carrying its largest ``issue_col``; exact repeated rows once.

    One scan and one shuffle by the key: the rank lets each task drop older
    issues before the shuffle, and the copies collapse after it in place.  NULL
    keys form a key; rows whose issue is NULL are never the latest.  Different
    rows sharing the latest issue are all kept.
    """
    newest = F.rank().over(Window.partitionBy(*key_cols).orderBy(F.desc(issue_col)))
    ranked = df.where(F.col(issue_col).isNotNull()).withColumn("__rank", newest)
    return ranked.where("__rank = 1").drop("__rank").distinct()
