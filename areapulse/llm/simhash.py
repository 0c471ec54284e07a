"""Near duplicates by SimHash, found with vantage-point trees.

Two fingerprints within `max_bits` bits agree on at least one of several bit ranges but for one bit.  For each
range a vantage-point tree cuts the fingerprints into shards by their distance to chosen fingerprints.  Each
fingerprint has one home shard and also visits every shard that the triangle inequality cannot rule out, so each
close pair meets.  Inside a shard the tree goes on down to small leaves, where whole fingerprints are compared.
A shard returns spanning links, not all pairs; joined star by star, these give the groups of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.llm.common import hash_sample, read_table, stored

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    n, ones = len(words) - k + 1, np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        size = min(BLOCK, n - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), SEED) for _ in range(size)), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle_words) for x in texts], pa.int64())

    return of(text.cast("binary"))


def bit_ranges(max_bits: int) -> tuple[list[np.uint64], int]:
    """Masks of the ranges, and the most bits in which a close pair differs on at least one of them."""
    n = max_bits // 2 + 1
    ends = [64 * i // n for i in range(n + 1)]
    return [np.uint64((1 << b) - (1 << a)) for a, b in zip(ends, ends[1:])], max_bits // n


def _distance(values: np.ndarray, vantage: np.uint64, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((values ^ vantage) & mask)


def _cut(values: np.ndarray, mask: np.uint64) -> tuple[np.uint64, int] | None:
    """A vantage point and a radius that leave values on both sides; None if all agree on the mask."""
    vantage = values[len(values) // 2]
    far = _distance(values, vantage, mask)
    return (vantage, int(min(np.median(far), far.max() - 1))) if far.max() else None


def grow_tree(sample: np.ndarray, mask: np.uint64, depth: int) -> tuple | None:
    """Nested (vantage point, radius, inside, outside); None is a leaf."""
    if not depth or len(sample) < 8 or not (cut := _cut(sample, mask)):
        return None
    inside = _distance(sample, cut[0], mask) <= cut[1]
    return *cut, grow_tree(sample[inside], mask, depth - 1), grow_tree(sample[~inside], mask, depth - 1)


def visits(tree: tuple | None, values: np.ndarray, mask: np.uint64, margin: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each leaf: its number, which values come to it, and which of those are at home there."""
    todo = [(tree, 1, np.arange(len(values)), np.ones(len(values), bool))]
    while todo:
        node, number, rows, home = todo.pop()
        if not len(rows):
            continue
        if node is None:
            yield number, rows, home
            continue
        vantage, radius, inside, outside = node
        far = _distance(values[rows], vantage, mask).astype(int)
        near, distant = far <= radius + margin, far > radius - margin
        todo.append((inside, 2 * number, rows[near], home[near] & (far[near] <= radius)))
        todo.append((outside, 2 * number + 1, rows[distant], home[distant] & (far[distant] > radius)))


class Groups:
    """Joins linked members of one shard; keeps one link for each member, however many pairs there are."""

    def __init__(self, values: np.ndarray):
        self.values, self.root, self.held, self.size = np.unique(values), None, [], 0
        self.root = np.arange(len(self.values))

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        self.held.append((a, b))
        self.size += len(a)
        if self.size > 1 << 20:
            self.settle()

    def settle(self) -> None:
        if self.held:
            a, b = (np.searchsorted(self.values, np.concatenate(x)) for x in zip(*self.held))
            while len(a):
                x, y = self.root[a], self.root[b]
                np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
                while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                    self.root = up
                apart = self.root[a] != self.root[b]
                a, b = a[apart], b[apart]
        self.held, self.size = [], 0

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        self.settle()
        moved = self.root != np.arange(len(self.root))
        return self.values[moved], self.values[self.root[moved]]


def close_links(points: np.ndarray, queries: np.ndarray, max_bits: int, mask: np.uint64, margin: int, leaf: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every query to every point within `max_bits` bits, directly or over others."""
    groups, todo = Groups(np.concatenate([points, queries])), [(points, queries)]
    while todo:
        p, q = todo.pop()
        if not len(p) or not len(q):
            continue
        if len(p) <= leaf or not (cut := _cut(p, mask)):
            step = max(1, (1 << 20) // len(p))
            for i in range(0, len(q), step):
                a, b = np.nonzero(np.bitwise_count(q[i : i + step, None] ^ p[None, :]) <= max_bits)
                apart = q[i + a] != p[b]
                groups.link(q[i + a[apart]], p[b[apart]])
            continue
        dp, dq = _distance(p, cut[0], mask).astype(int), _distance(q, cut[0], mask).astype(int)
        todo += [(p[dp <= cut[1]], q[dq <= cut[1] + margin]), (p[dp > cut[1]], q[dq > cut[1] - margin])]
    return groups.links()


def near_links(prints: DataFrame, max_bits: int, *, shard_size: int = 1 << 14, max_points: int = 1 << 18, sample_size: int = 1 << 14) -> DataFrame:
    """Links (src, dst) between the distinct fingerprints of `prints` (column fp) that join all close ones.

    Vantage points come from at most `sample_size` fingerprints; they set how even the shards are, never what is
    found.  A shard with over `max_points` fingerprints is dealt to a grid of tasks, so that each pair still meets.
    """
    masks, margin = bit_ranges(max_bits)
    depth = max(0, int(np.ceil(np.log2(max(1, prints.count()) / shard_size))))
    sample = np.array([r.fp for r in hash_sample(prints, "fp", sample_size).orderBy("fp").collect()], np.int64).view(np.uint64)
    trees = [grow_tree(sample, m, depth) for m in masks]

    def shards(values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for i, (tree, mask) in enumerate(zip(trees, masks)):
            for number, rows, home in visits(tree, values, mask, margin):
                yield number * len(masks) + i, rows, home

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(s, int(home.sum())) for s, _, home in shards(batch["fp"].to_numpy().view(np.uint64))]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["shard", "n"])

    homes = prints.mapInArrow(count, "shard long, n long").groupBy("shard").agg(F.sum("n").alias("n")).where(F.col("n") > max_points)
    grid = {r.shard: -(-r.n // max_points) for r in homes.collect()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fp"].to_numpy().view(np.uint64)
            for shard, rows, home in shards(values):
                n = grid.get(shard, 1)
                cell = (values[rows] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % n
                for other in range(n):
                    for at, who, point in ((cell * n + other, home, True), (other * n + cell, np.ones(len(rows), bool), False)):
                        if who.any():
                            size = int(who.sum())
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(size, shard)), pa.array(at[who]), pa.array(np.full(size, point)), pa.array(values[rows[who]].view(np.int64))],
                                ["shard", "cell", "point", "fp"],
                            )

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values, point = rows["fp"].to_numpy().view(np.uint64), rows["point"].to_numpy()
        a, b = close_links(values[point], values[~point], max_bits, masks[key[0] % len(masks)], margin)
        return pd.DataFrame({"src": a.view(np.int64), "dst": b.view(np.int64)})

    dealt = prints.mapInArrow(deal, "shard long, cell long, point boolean, fp long")
    return dealt.groupBy("shard", "cell").applyInPandas(search, "src long, dst long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (src, dst); the component is its smallest node.

    Each round hangs all neighbours of a node on the smallest of them, first the larger and then the smaller ones.
    A node with many links is reduced to its minimum before the join, and the join may be split.
    """
    edges = stored(links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where("src != dst").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("dst", "src"))
        low = both.groupBy("src").agg(F.min("dst").alias("low"))
        large = both.join(low, "src").where("dst > src").select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct()
        low = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(low, "src").select(F.explode(F.array(F.struct("src", F.col("low").alias("dst")), F.struct(F.col("dst").alias("src"), F.col("low").alias("dst")))).alias("e"))
        edges = stored(small.select("e.*").where("src != dst").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(edges.select("dst", "dst").distinct())
        state = now


def _grouped(rows: DataFrame, order: Column, max_bits: int) -> DataFrame:
    """(fp, first): for each fingerprint the smallest `order` in its group.  Copies fall together before anything else."""
    prints = stored(rows.groupBy("fp").agg(F.min(order).alias("own")), "fingerprints")
    parts = stored(connected(near_links(prints.select("fp"), max_bits)), "components")
    linked = prints.join(parts, prints.fp == parts.node).select("fp", "component", "own")
    best = linked.groupBy("component").agg(F.min("own").alias("best"))
    best = linked.join(best, "component").select(F.col("fp").alias("node"), "best")
    return prints.join(best, prints.fp == best.node, "left").select("fp", F.coalesce("best", "own").alias("first"))


def near_duplicates(docs: DataFrame, *, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of each row of `docs`.

    Texts whose fingerprints differ in at most `max_bits` bits are linked; component_id is the smallest doc_id that can
    be reached over links.  Texts without words, missing ones included, have fingerprint 0 and are linked like others.
    A row without doc_id gets the component of its text, and null if that has no other row.
    """
    rows = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fp")), "prints")
    first = _grouped(rows, F.col("doc_id"), max_bits)
    return rows.join(first, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, *, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest doc_id; columns as they are."""
    keys = {"_key1": F.xxhash64("doc_id", "text"), "_key2": F.xxhash64("text", "doc_id")}
    rows = stored(docs.select("doc_id", *(v.alias(k) for k, v in keys.items()), fingerprints(F.col("text"), shingle_words).alias("fp")), "prints")
    first = _grouped(rows, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *keys), max_bits)
    kept = first.select("first._key1", "first._key2").distinct()
    whole = docs.select(*(v.alias(k) for k, v in keys.items()), F.struct("*").alias("row"))
    return whole.join(kept, [*keys], "left_semi").dropDuplicates([*keys]).select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
