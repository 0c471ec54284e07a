"""Joins with the key rules of the index.

* Name and id keys match NULL to NULL where the index joins tables of areas
  (an unnamed area in one table meets the unnamed area of the next).
* A full join merges the two key columns into one.
* Dimension tables are broadcast only after their rows and bytes are checked
  against bounds; above them the join is left to Spark's shuffle joins (and AQE).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest dimension (rows) that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
#: Largest size of its values, outlines and other text included.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
#: What a row takes for each column beside the text or bytes that it points to.
CELL_BYTES = 16

_MEASURED: dict[tuple, tuple[int, int]] = {}


def measured(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and the bytes that they take in memory, from one aggregation over all partitions.

    The answer is kept for the query plan and the files that it reads.  Files
    written by Spark have names of their own, so a table written again is
    measured again.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), frozenset(df.inputFiles()))
    if key not in _MEASURED:
        texts = [F.octet_length(f.name) for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
        size = reduce(lambda a, b: a + F.coalesce(b, F.lit(0)), texts, F.lit(CELL_BYTES * len(df.columns)).cast("long"))
        row = df.agg(F.count(F.lit(1)), F.sum(size)).first()
        _MEASURED[key] = row[0], row[1] or 0
    return _MEASURED[key]


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``BROADCAST_MAX_BYTES`` bytes."""
    rows, size = measured(df)
    return rows <= max_rows and size <= BROADCAST_MAX_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``broadcast(df)`` when it is within the bounds (see ``fits_broadcast``), else ``df`` (shuffle join)."""
    return F.broadcast(df) if fits_broadcast(df) else df


def broadcast_within(df: DataFrame, source: DataFrame) -> DataFrame:
    """Broadcast ``df`` when ``source`` passes the size check and ``df`` can be no larger than it.

    For tables reduced from ``source`` by projection, filter, distinct or
    grouping on ``source``'s rows: their size is bounded by ``source``'s, so
    the check of ``source`` covers them without another count.
    """
    return F.broadcast(df) if fits_broadcast(source) else df


def _on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], null_safe: bool):
    conds = [
        left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk]
        for lk, rk in pairs
    ]
    return reduce(lambda a, b: a & b, conds)


def left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] | Sequence[tuple[str, str]],
    null_safe: bool = True,
    broadcast_right: bool = False,
) -> DataFrame:
    """Left join keeping the left key columns; right key columns are dropped.

    ``keys`` holds names present on both sides or (left, right) name pairs.
    Right-side non-key columns must not clash with left columns.
    """
    pairs = [(k, k) if isinstance(k, str) else tuple(k) for k in keys]
    renamed = right.withColumnsRenamed({rk: f"__rk{i}" for i, (_, rk) in enumerate(pairs)})
    tmp_pairs = [(lk, f"__rk{i}") for i, (lk, _) in enumerate(pairs)]
    if broadcast_right:
        renamed = broadcast_if_small(renamed)
    joined = left.join(renamed, _on(left, renamed, tmp_pairs, null_safe), "left")
    return joined.drop(*[t for _, t in tmp_pairs])


def full_join(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Full outer join on same-named keys, the two key columns merged into one.

    With ``null_safe`` a NULL key meets a NULL key, so unmatched NULL-named
    rows of both sides become one row instead of two.
    """
    renamed = right.withColumnsRenamed({k: f"__rk{i}" for i, k in enumerate(keys)})
    cond = _on(left, renamed, [(k, f"__rk{i}") for i, k in enumerate(keys)], null_safe)
    joined = left.join(renamed, cond, "full")
    merged = [F.coalesce(left[k], renamed[f"__rk{i}"]).alias(k) for i, k in enumerate(keys)]
    others = [left[c] for c in left.columns if c not in keys] + [
        renamed[c] for c in renamed.columns if not c.startswith("__rk")
    ]
    return joined.select(*merged, *others)


def fold_full_join(frames: Sequence[DataFrame], keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Full-join a list of tables in order on the same keys (one plan, n-1 joins)."""
    return reduce(lambda a, b: full_join(a, b, keys, null_safe), frames)
