"""Near duplicates by the overlap of their shingles, found with SuperMinHash signatures.

Each shingle of a text visits the places of its signature in a random order of its own, and each place keeps the lowest
visit.  The visits of one shingle spread over all places, so signatures vary less than with independent hashes; and once
every place has been visited, later visits cannot be lower and are left out.  Texts that agree on a band of places are
candidates.  They are compared by their whole shingle sets: first each with one text of its band, then, in bands that
this did not join into one group, each with all others.  The links are joined into groups star by star.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from areapulse.llm.common import _joined, read_table, stored, window_hashes, word_hashes
from areapulse.llm.simhash import connected
from areapulse.operators.joins import broadcast_if_small

#: Texts that share 80 percent of their shingles agree on none of 50 bands of 6 places in one of 4 million cases.
BANDS, ROWS = 50, 6
UNSEEN = np.uint64(0xFFFFFFFFFFFFFFFF)
LOW = np.uint64(0xFFFFFFFF)
STEP = 1 << 16


def shingles(text: bytes, width: int) -> np.ndarray:
    """The different shingles of `width` words, hashed and sorted; a shorter text is one shingle, one without words none."""
    words = text.lower().split()
    return np.unique(window_hashes(word_hashes(words), min(width, len(words)))) if words else np.empty(0, np.uint64)


def signatures(sets: list[np.ndarray], places: int) -> np.ndarray:
    """The SuperMinHash signature of each set of hashes, one row each."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    out, order = np.full((len(sets), places), UNSEEN), None
    for turn in range(places):
        draw = _joined(values, np.uint64(turn))
        pick = turn + ((draw >> np.uint64(32)) * np.uint64(places - turn) >> np.uint64(32)).astype(np.int64)
        every = np.arange(len(values))
        place = pick if order is None else order[every, pick]
        np.minimum.at(out, (owner, place), np.uint64(turn << 32) | draw & LOW)
        open_sets = (out == UNSEEN).any(axis=1)
        going = open_sets[owner]
        if not going.any():
            break
        if order is None:
            values, owner, pick = values[going], owner[going], pick[going]
            order = np.tile(np.arange(places, dtype=np.uint16), (len(values), 1))
            order[np.arange(len(values)), pick] = 0
        else:
            order[every, pick] = order[:, turn]
            if np.count_nonzero(going) < 0.7 * len(going):
                values, owner, order = values[going], owner[going], order[going]
    return out


def bands(sets: list[np.ndarray], count: int, rows: int) -> np.ndarray:
    """A hash for each band of the signature of each set."""
    parts = signatures(sets, count * rows).reshape(len(sets), count, rows)
    total = np.broadcast_to(np.arange(count, dtype=np.uint64), parts.shape[:2])
    for i in range(rows):
        total = _joined(total, parts[:, :, i])
    return total


SKETCH = StructType([StructField("n", LongType()), StructField("bands", ArrayType(LongType()))])


def sketches(text: Column, width: int) -> Column:
    """Number of different shingles, and the bands; no bands for a text without words."""

    @F.arrow_udf(SKETCH)
    def of(texts: pa.Array) -> pa.Array:
        sizes, out, held = [], [], []
        for i, text in enumerate(texts):
            found = shingles(text.as_py() or b"", width)
            sizes.append(len(found))
            if len(found):
                held.append(found)
            if held and (sum(map(len, held)) >= STEP or i + 1 == len(texts)):
                out.append(bands(held, BANDS, ROWS).view(np.int64).reshape(-1))
                held = []
        ends = np.concatenate([[0], np.cumsum(np.array(sizes) > 0) * BANDS]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(out) if out else np.empty(0, np.int64)))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), lists], SKETCH.names)

    return of(text.cast("binary"))


def shingle_sets(text: Column, width: int) -> Column:
    @F.arrow_udf("array<long>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(x.as_py(), width).view(np.int64) for x in texts], pa.list_(pa.int64()))

    return of(text.cast("binary"))


def linked_within(sets: list[np.ndarray], group: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets of different groups that share `percent` of their members; each one found joins two groups."""
    sizes = np.array([len(x) for x in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    member = np.zeros(len(codes), bool)
    for i in range(len(sets) - 1):
        if (group[i + 1 :] == group[i]).all():
            continue
        own = codes[starts[i] : starts[i + 1]]
        member[own] = True
        shared = np.add.reduceat(member[codes[starts[i + 1] :]], starts[i + 1 : -1] - starts[i + 1], dtype=np.int64)
        member[own] = False
        for j in i + 1 + np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1 :] - shared)):
            if group[i] != group[j]:
                yield i, int(j)
                group[group == group[j]] = group[i]


def overlap_links(texts: DataFrame, sketched: DataFrame, *, width: int, percent: int, cell: int = 1 << 22) -> DataFrame:
    """Links (src, dst) between the keys of `texts` (key, text) that join all texts with enough shingles in common.

    `sketched` has key and bands of the same texts.  A band whose texts have over `cell` shingles together is dealt to
    a grid of tasks, in which each two of its texts still meet.
    """
    places = sketched.select("key", F.xxhash64("key").alias("short"), F.explode("bands").alias("band"))
    shared = places.groupBy("band").agg(F.min("short").alias("low"), F.max("short").alias("high")).where("low != high").select("band")
    members = stored(places.join(broadcast_if_small(stored(shared, "bands")), "band").select("band", "key").distinct(), "members")
    needed = stored(members.select("key").distinct(), "candidates")
    chosen = texts.join(broadcast_if_small(needed), "key").dropDuplicates(["key"])
    sets = stored(chosen.select("key", shingle_sets(F.col("text"), width).alias("set")), "sets")

    first = members.groupBy("band").agg(F.min("key").alias("dst"))
    pairs = members.join(first, "band").where("key != dst").select(F.col("key").alias("src"), "dst").distinct()
    both = pairs.join(sets.select(F.col("key").alias("src"), F.col("set").alias("one")), "src").join(sets.select(F.col("key").alias("dst"), F.col("set").alias("two")), "dst")
    both = both.select("src", "dst", F.size(F.array_intersect("one", "two")).alias("shared"), (F.size("one") + F.size("two")).alias("sizes"))
    star = stored(both.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("src", "dst"), "star")

    # Bands that are still in several groups; those with two texts have been compared, and one of several alike is enough.
    groups = stored(connected(star), "groups")
    placed = members.join(groups, members.key == groups.node, "left").select("band", "key", F.coalesce("component", "key").alias("group"))
    sized = placed.join(sets.select("key", F.size("set").alias("size")), "key")
    mixed = sized.groupBy("band").agg(
        F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("key")).alias("alike")
    ).where("n > 2 and low != high").groupBy("n", "alike", "size").agg(F.min("band").alias("band"))
    parts = F.ceil(F.col("size") / cell).cast("int")
    own = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    dealt = placed.join(mixed.select("band", parts.alias("parts")), "band").withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("band", "key", "group", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"))

    def compare(table: pa.Table) -> pa.Table:
        keys = table["key"].to_pylist()
        group = np.unique(np.array([x.hex() for x in table["group"].to_pylist()]), return_inverse=True)[1]
        found = list(linked_within([x.values.to_numpy() for x in table["set"]], group, percent))
        return pa.table({"src": pa.array([keys[i] for i, _ in found], pa.binary()), "dst": pa.array([keys[j] for _, j in found], pa.binary())})

    rest = dealt.join(sets, "key").groupBy("band", "row", "column").applyInArrow(compare, "src binary, dst binary")
    return star.union(stored(rest, "rest"))


def shingle_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of `docs` (doc_id, text).

    Texts are linked if they share at least `percent` of all their different shingles, in lower case for A-Z;
    component_id is the smallest doc_id that can be reached over links.  A text shorter than a shingle is one; texts
    without words, missing ones included, are linked with nothing.  A row without doc_id gets the component of its text,
    and null if no other row has one.
    """
    texts = docs.select("doc_id", F.unhex(F.md5("text")).alias("key"), "text")
    rows = stored(texts.select("doc_id", "key", sketches(F.col("text"), shingle_words).alias("made")).select("doc_id", "key", "made.*"), "sketches")
    worded = rows.where("n > 0")
    groups = connected(overlap_links(texts.select("key", "text"), worded, width=shingle_words, percent=percent))
    own = stored(worded.groupBy("key").agg(F.min("doc_id").alias("own")), "texts")
    linked = stored(own.join(stored(groups, "groups"), F.col("key") == F.col("node")).select("key", "component", "own"), "linked")
    best = linked.groupBy("component").agg(F.min("own").alias("best"))
    best = linked.join(best, "component").select(F.col("key").alias("node"), "best")
    first = own.join(best, own.key == best.node, "left").select(F.col("key").alias("node"), F.coalesce("best", "own").alias("first"))
    out = rows.join(first, (rows.key == first.node) & (rows.n > 0), "left")
    return out.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"))


def document_shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, with the one of each group to keep."""
    found = shingle_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
