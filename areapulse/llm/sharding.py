"""Shards of equal size by histogram sort.

Rows get a sort key that keeps equal texts together.  Exact bytes below candidate keys are counted over all
partitions; the candidates close in on the boundaries until each has its share of the bytes to within a tolerance.
Then the rows are exchanged once, each to the range between two boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.llm.common import read_table, stored

FIRST, LAST = -(1 << 63), (1 << 63) - 1
PROBES = 32
HIGH = -1 << 32  # the bits of a sort key that the rows of a group share


def bytes_below(rows: DataFrame, column: str, probes: list[int]) -> list[int]:
    """Exact bytes of the rows whose key lies below each of the sorted `probes`."""
    edges = np.array(probes, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(edges) + 1, np.int64)
        for batch in batches:
            np.add.at(total, np.searchsorted(edges, batch[0].to_numpy(), "right"), batch[1].to_numpy())
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bin", "bytes"])

    found = rows.select(column, "_size").mapInArrow(count, "bin long, bytes long").groupBy("bin").agg(F.sum("bytes")).collect()
    total = np.zeros(len(edges) + 1, np.int64)
    for at, size in found:
        total[at] = size
    return np.cumsum(total)[:-1].tolist()


Span = tuple[int, int, int, int]


def close_in(rows: DataFrame, column: str, targets: list[float], slack: list[float], total: int) -> list[tuple[int, Span]]:
    """For each target a key with near that many bytes below it, and the last span (key, bytes below, key, bytes below).

    Where no key comes within the slack, because one row or several with the same key lie across the target, the nearer
    side is taken; the span is then a single key wide.
    """
    spans: list[Span] = [(FIRST, 0, LAST, total)] * len(targets)
    found: dict[int, int] = {}
    while len(found) < len(targets):
        wanted = {i: [lo + (hi - lo) * k // PROBES for k in range(1, PROBES)] for i, (lo, _, hi, _) in enumerate(spans) if i not in found}
        probes = sorted({p for own in wanted.values() for p in own})
        below = dict(zip(probes, bytes_below(rows, column, probes)))
        for i, own in wanted.items():
            lo, under, hi, over = spans[i]
            for p in own:
                if p > lo and below[p] <= targets[i]:
                    lo, under = p, below[p]
                elif lo < p < hi:
                    hi, over = p, below[p]
                    break
            spans[i] = lo, under, hi, over
            near, miss = min(((lo, targets[i] - under), (hi, over - targets[i])), key=lambda x: x[1])
            if miss <= slack[i] or hi - lo <= 1:
                found[i] = near
    return [(found[i], spans[i]) for i in range(len(targets))]


def find_splitters(rows: DataFrame, targets: list[float], slack: list[float], total: int) -> list[tuple[int, int]]:
    """Boundaries (key, copy) with the wanted bytes below; `copy` parts rows that share the key at a boundary."""
    first = close_in(rows, "_key", targets, slack, total)
    out = [(key, FIRST) for key, _ in first]
    tied = {i: span for i, (_, span) in enumerate(first) if span[2] - span[0] <= 1 and min(targets[i] - span[1], span[3] - targets[i]) > slack[i]}
    if tied:
        keys = rows.where(F.col("_key").isin(sorted({x[0] for x in tied.values()}))).groupBy("_key").agg(F.sum("_size").alias("size"), F.count("*").alias("n"))
        before, places = 0, {}
        for key, size, n in sorted(map(tuple, keys.collect())):
            if n > 1:
                places[key] = len(places), before
                before += size
        shared = {i: x for i, x in tied.items() if x[0] in places}
        if shared:
            number = F.create_map(*(F.lit(x) for key, (no, _) in places.items() for x in (key, no)))
            inner = rows.where(F.col("_key").isin(list(places))).select((F.shiftleft(number[F.col("_key")].cast("long"), 32) + F.col("_copy")).alias("_place"), "_size")
            inner = stored(inner, "copies")
            wanted = [targets[i] - x[1] + places[x[0]][1] for i, x in shared.items()]
            for (i, x), (place, _) in zip(shared.items(), close_in(inner, "_place", wanted, [slack[i] for i in shared], before)):
                out[i] = x[0], place - (places[x[0]][0] << 32)
    return sorted(out)


def whole_groups(rows: DataFrame, splitters: list[tuple[int, int]], targets: list[float], slack: float) -> list[tuple[int, int]]:
    """The splitters moved to the nearer edge of the group in which they lie, unless that is over `slack` bytes off."""
    edges = {key: [x for x in (key & HIGH, (key & HIGH) + (1 << 32)) if x <= LAST] for key, _ in splitters}
    probes = sorted({x for own in edges.values() for x in own})
    below = dict(zip(probes, bytes_below(rows, "_key", probes)))
    out = []
    for (key, copy), target in zip(splitters, targets):
        miss, edge = min((abs(below[x] - target), x) for x in edges[key])
        out.append((edge, FIRST) if miss <= slack else (key, copy))
    return sorted(out)


def _ranges(splitters: list[tuple[int, int]], key: Column, copy: Column) -> Column:
    """How many splitters are at or below a row's (key, copy)."""
    edges = np.array([k for k, _ in splitters], np.int64)
    inner = [(k, c) for k, c in splitters if c != FIRST]

    @F.arrow_udf("int")
    def of(keys: pa.Array, copies: pa.Array) -> pa.Array:
        keys, copies = keys.to_numpy(zero_copy_only=False), copies.to_numpy(zero_copy_only=False)
        at = np.searchsorted(edges, keys, "right")
        for k, c in inner:
            at -= (keys == k) & (copies < c)
        return pa.array(at, pa.int32())

    return of(key, copy)


def shard_by_bytes(
    docs: DataFrame, *, size: Column, group: Column | None = None, tie: Column, shards: int, tolerance: float = 0.001,
    group_share: float = 0.1, range_bytes: int = 256 << 20,
) -> DataFrame:
    """`docs` with `shard` (0 to shards - 1) and `slot` (0, 1, ... in each shard); columns of these names are replaced.

    Shards hold near equal sums of `size`, to within `tolerance` of a shard or half the row at the boundary.  Rows of
    one `group` lie in the same shard, ordered by `tie`, as long as this moves a boundary by no more than `group_share`
    of a shard; a larger group is parted between neighbouring ones.  Without `group` all rows are shuffled, the copies
    of a row too.  Large shards are ordered in ranges of about `range_bytes`, so no task holds a whole shard.
    An empty table gives an empty result, and with few rows some shards stay empty.
    """
    if group is None:
        key = F.xxhash64(F.monotonically_increasing_id(), tie)
    else:
        key = F.xxhash64(group).bitwiseAND(F.lit(HIGH)).bitwiseOR(F.xxhash64(tie, group).bitwiseAND(F.lit((1 << 32) - 1)))
    rows = stored(docs.select(F.struct("*").alias("_row"), size.cast("long").alias("_size"), key.alias("_key"), F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << 32) - 1)).alias("_copy")), "keys")
    total = rows.agg(F.sum("_size")).first()[0] or 0
    parts = max(1, round(total / shards / range_bytes))
    targets = [total * i / (shards * parts) for i in range(1, shards * parts)]
    slack = [total / shards * (tolerance if i % parts == 0 else 0.1 / parts) for i in range(1, shards * parts)]
    splitters = find_splitters(rows, targets, slack, total) if total else []
    if splitters and group is not None:
        ends = whole_groups(rows, splitters[parts - 1 :: parts], targets[parts - 1 :: parts], group_share * total / shards)
        bounds = [(FIRST, FIRST), *ends, (LAST, LAST)]
        splitters = [min(max(x, bounds[i // parts]), bounds[i // parts + 1]) for i, x in enumerate(splitters)]
        splitters[parts - 1 :: parts] = ends
    ranged = rows.withColumn("_range", _ranges(splitters, F.col("_key"), F.col("_copy")))
    slot = F.row_number().over(Window.partitionBy("_range").orderBy("_key", "_copy")) - 1
    if parts > 1:
        counts = np.zeros(shards * parts, np.int64)
        for at, n in ranged.groupBy("_range").count().collect():
            counts[at] = n
        starts = counts.reshape(shards, parts).cumsum(axis=1).reshape(-1) - counts
        offsets = docs.sparkSession.createDataFrame(list(enumerate(starts.tolist())), "_range int, _before long")
        ranged, slot = ranged.join(F.broadcast(offsets), "_range"), slot + F.col("_before")
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return ranged.select(*kept, F.floor(F.col("_range") / parts).cast("int").alias("shard"), slot.cast("long").alias("slot"))


def text_size(text: Column) -> Column:
    """What a text takes in a shard: its UTF-8 bytes and 16 bytes of framing."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def shard_documents(docs: DataFrame, shards: int = 40, *, shuffled: bool = False) -> DataFrame:
    """Whole documents with their shard and slot.

    Equal texts lie together or, if `shuffled`, in random places, as a corpus with repeated documents wants them.  A
    missing text takes no bytes; an empty table gives an empty result.
    """
    return shard_by_bytes(docs, size=text_size(F.col("text")), group=None if shuffled else F.col("text"), tie=F.col("doc_id"), shards=shards)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes among 40 shards, with its size and the checksum of its text (0 if it is missing).

    No documents give no rows, and repeated ones a row each.
    """
    text = F.col("text")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", text_size(text).alias("size"), F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"), F.lit("bytes").alias("law"), F.xxhash64(text).alias("group")
    )
    sharded = shard_by_bytes(rows, size=F.col("size"), group=F.col("group"), tie=F.col("doc_id"), shards=40)
    return sharded.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
