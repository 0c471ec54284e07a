"""Ranks and ordered selections.

Orderings are lists of ``(column, descending)`` pairs; NULL always sorts last,
ascending or descending, which is how the index orders areas.

``percent_rank`` is exact and does not funnel rows into one task: a window
without a partition key would run the whole table in a single task.  It
counts rows per distinct value, cuts the value range at approximate quantile
split points (only the split points reach the driver), runs a running count
per range in parallel, and offsets each range by the totals of the ranges
below it.  The split points only affect balance, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areapulse.operators.joins import broadcast_if_small, fits_broadcast

OrderSpec = Sequence[tuple[str, bool]]


def sort_columns(spec: OrderSpec) -> list[Column]:
    """Sort columns for ``spec`` with NULL last in both directions."""
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in spec]


def reversed_sort_columns(spec: OrderSpec) -> list[Column]:
    """Exact reverse of ``sort_columns(spec)`` (NULL first)."""
    return [F.col(c).asc_nulls_first() if desc else F.col(c).desc_nulls_first() for c, desc in spec]


def top_k(df: DataFrame, k: int, spec: OrderSpec) -> DataFrame:
    """First ``k`` rows of ``df`` in ``spec`` order (a bounded top-k, no global sort)."""
    return df.orderBy(*sort_columns(spec)).limit(k)


def tail_k(df: DataFrame, k: int, spec: OrderSpec) -> DataFrame:
    """Last ``k`` rows of ``df`` in ``spec`` order.

    As NULL sorts last, rows with a NULL in the first key are taken before any
    non-NULL row.  Computed as a top-k of the reversed order.
    """
    return df.orderBy(*reversed_sort_columns(spec)).limit(k)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], n: int, spec: OrderSpec, pos_col: str | None = None
) -> DataFrame:
    """First ``n`` rows of every group in ``spec`` order (NULL keys form groups).

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most ``n`` rows per group.
    """
    pos = pos_col or "__pos"
    w = Window.partitionBy(*group_cols).orderBy(*sort_columns(spec))
    out = df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= n)
    return out if pos_col else out.drop(pos)


def _default_ranges(df: DataFrame) -> int:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(n, 1024))


#: Up to this many distinct (partition, value) pairs the running count runs as one window task.
SINGLE_RANGE_MAX = 100_000


def percent_rank(
    df: DataFrame,
    value_col: str,
    partition_cols: Sequence[str] = (),
    out_col: str = "pct",
    ranges: int | None = None,
    single_range_max: int = SINGLE_RANGE_MAX,
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col`` = (rows of the partition with a smaller non-NULL value) / (non-NULL rows - 1).

    NULL (and NaN) values get NULL; a partition with a single non-NULL value
    gets NULL; equal values get equal ranks; NULL partition keys form a
    partition.  Every input row is kept.

    Work is done on one row per distinct (partition, value).  When there are
    at most ``single_range_max`` of them the running count is one small window;
    above that the values are cut into ``ranges`` ranges at approximate
    quantiles and the ranges are counted in parallel.

    ``bounded_by`` is a table whose row count plus one is known to be at least
    the number of distinct (partition, value) pairs of ``df`` (for per-area
    scores: the area dimension, plus one group for a missing name).  Its size check, kept for the session, then decides the path,
    so the pipeline that produces ``df`` is not run once more just to count it.
    """
    parts = list(partition_cols)
    dtype = df.schema[value_col].dataType
    v = F.col(value_col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        v = F.when(~F.isnan(v), v)
    keyed = df.withColumn("__v", v)
    counts = keyed.where(F.col("__v").isNotNull()).groupBy(*parts, "__v").agg(F.count(F.lit(1)).alias("__n"))

    k = ranges or _default_ranges(df)
    if bounded_by is not None:
        small = single_range_max > 1 and fits_broadcast(bounded_by, single_range_max - 1)
    else:
        small = single_range_max > 0 and fits_broadcast(counts, single_range_max)
    if small or k <= 1:
        below = Window.partitionBy(*parts).orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
        ranked = counts.select(
            *parts, "__v",
            F.coalesce(F.sum("__n").over(below), F.lit(0)).alias("__below"),
            F.sum("__n").over(Window.partitionBy(*parts)).alias("__tot"),
        )
    else:
        fractions = [i / k for i in range(1, k)]
        row = counts.agg(F.percentile_approx("__v", fractions, 1000).alias("s")).first()
        splits = sorted(set(x for x in (row["s"] or []) if x is not None))
        arr = F.array(*[F.lit(s).cast(dtype) for s in splits])
        counts = counts.withColumn("__b", F.size(F.filter(arr, lambda s: s < F.col("__v"))))
        totals = counts.groupBy(*parts, "__b").agg(F.sum("__n").alias("__bn"))
        below_ranges = Window.partitionBy(*parts).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(
            *parts, "__b",
            F.coalesce(F.sum("__bn").over(below_ranges), F.lit(0)).alias("__off"),
            F.sum("__bn").over(Window.partitionBy(*parts)).alias("__tot"),
        )
        # Without partition columns the offsets table has at most `k` rows.
        offsets = F.broadcast(offsets) if not parts else broadcast_if_small(offsets)
        in_range = Window.partitionBy(*parts, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
        ranked = _inner_null_safe(counts, offsets, [*parts, "__b"]).select(
            *parts, "__v",
            (F.col("__off") + F.coalesce(F.sum("__n").over(in_range), F.lit(0))).alias("__below"),
            "__tot",
        )
    ranked = ranked.select(
        *[F.col(p).alias(f"__p{i}") for i, p in enumerate(parts)], "__v",
        F.when(F.col("__tot") > 1, F.col("__below").cast("double") / (F.col("__tot") - 1).cast("double")).alias("__pct"),
    )
    if small:
        ranked = F.broadcast(ranked)
    else:
        ranked = broadcast_if_small(ranked)
    cond = [keyed["__v"] == ranked["__v"]] + [keyed[p].eqNullSafe(ranked[f"__p{i}"]) for i, p in enumerate(parts)]
    joined = keyed.join(ranked, cond, "left")
    return joined.select(*[keyed[c] for c in df.columns], ranked["__pct"].alias(out_col))


def _inner_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on same-named keys with NULL matching NULL; keeps the left key columns."""
    renamed = right.withColumnsRenamed({k: f"__j{i}" for i, k in enumerate(keys)})
    cond = [left[k].eqNullSafe(renamed[f"__j{i}"]) for i, k in enumerate(keys)]
    return left.join(renamed, cond, "inner").drop(*[f"__j{i}" for i in range(len(keys))])


def percent_rank_window(df: DataFrame, value_col: str, partition_cols: Sequence[str] = (), out_col: str = "pct") -> DataFrame:
    """Same result as ``percent_rank`` with one Spark window per partition.

    Only for inputs known to be small per partition; kept as the reference
    the scalable form is tested against.
    """
    dtype = df.schema[value_col].dataType
    v = F.col(value_col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        v = F.when(~F.isnan(v), v)
    keyed = df.withColumn("__v", v)
    w = Window.partitionBy(*partition_cols, F.col("__v").isNull()).orderBy("__v")
    n = F.count(F.lit(1)).over(Window.partitionBy(*partition_cols, F.col("__v").isNull()))
    pct = F.when(F.col("__v").isNotNull() & (n > 1), F.percent_rank().over(w))
    return keyed.withColumn(out_col, pct).drop("__v")
