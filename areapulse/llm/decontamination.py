"""Removal of benchmark passages from training text.

The word windows of all benchmark items form a broadcast set of hashes.  Each document is scanned once: its windows are
looked up, hits are compared word by word, and the words inside them are marked.  A benchmark with more windows than
one broadcast may hold is scanned in blocks, one after the other.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from areapulse.llm.common import covered, read_table, stored, window_hashes, word_hashes

WIDTH = 10
MAX_WINDOWS = 2_000_000
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a blank.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
FILTER_BITS = 22

MARKS = "struct<n_words: long, spans: array<struct<first: long, last: long>>, items: array<string>>"


def normal_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


class WindowSet:
    """Benchmark windows by width: sorted hashes, each with its item and its place in that item's text."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.ids, self.texts = [item for item, _ in items], []
        found: dict[int, list[tuple[np.ndarray, ...]]] = defaultdict(list)
        for no, (_, text) in enumerate(items):
            words = normal_words(text and text.encode())
            self.texts.append(b" ".join([*words, b""]))
            if words:
                width = min(WIDTH, len(words))
                hashes = window_hashes(word_hashes(words), width)
                places = np.cumsum([0, *(len(w) + 1 for w in words)])[: len(hashes)]
                found[width].append((hashes, np.full(len(hashes), no), places))
        self.by_width: dict[int, tuple[np.ndarray, ...]] = {}
        for width, parts in found.items():
            columns = [np.concatenate(x) for x in zip(*parts)]
            order = np.argsort(columns[0])
            self.by_width[width] = tuple(x[order] for x in columns)

    @cached_property
    def tables(self) -> dict[int, np.ndarray]:
        """For each width, which leading bits occur among its hashes; turns away most windows at once."""
        out = {}
        for width, (hashes, _, _) in self.by_width.items():
            out[width] = np.zeros(1 << FILTER_BITS, bool)
            out[width][hashes >> np.uint64(64 - FILTER_BITS)] = True
        return out

    def marks(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, stretches of hit words (first, one past the last), and the items that occur."""
        words = normal_words(text)
        hashes, hit, items = word_hashes(words), np.zeros(len(words), bool), set()
        for width, (known, item, place) in self.by_width.items():
            rolled = window_hashes(hashes, width)
            at = np.flatnonzero(self.tables[width][rolled >> np.uint64(64 - FILTER_BITS)])
            first, last = (np.searchsorted(known, rolled[at], side) for side in ("left", "right"))
            starts = []
            for i, a, b in zip(*(x[first < last].tolist() for x in (at, first, last))):
                window = b" ".join([*words[i : i + width], b""])
                if same := [k for k, start in zip(item[a:b].tolist(), place[a:b].tolist()) if self.texts[k].startswith(window, start)]:
                    starts.append(i)
                    items.update(self.ids[k] for k in same)
            if starts:
                hit |= covered(np.array(starts), width, len(words))
        items.discard(None)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
        return len(words), list(zip(edges[::2].tolist(), edges[1::2].tolist())), items


def _union(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(a + b):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _blocks(benchmark: DataFrame, max_windows: int) -> list[DataFrame]:
    """The benchmark in parts of at most about `max_windows` words, by a hash of the text."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    words = items.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    n = -(-words * 2 // max_windows) if words > max_windows else 1
    return [items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == i) for i in range(n)]


def mark_benchmark(docs: DataFrame, benchmark: DataFrame, *, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """`docs` as a struct `row` with `marks`: n_words, spans of hit words and the ids of the items that occur.

    A window is ten words of an item, or the whole of a shorter one.  Missing texts have no words.  An item without an
    id marks words but is not listed; items that share an id count once.  Without benchmark rows nothing is marked.
    """
    spark, rows = docs.sparkSession, docs.select(F.struct("*").alias("row"), F.lit(None).cast(MARKS).alias("marks"))
    blocks = _blocks(benchmark, max_windows)
    for i, block in enumerate(blocks):
        shared = spark.sparkContext.broadcast(WindowSet([tuple(r) for r in block.collect()]))

        @F.arrow_udf(MARKS)
        def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
            out = []
            for text, old in zip(texts, before):
                n, spans, items = shared.value.marks(text.as_py())
                if old := old.as_py():
                    spans, items = _union(spans, [(x["first"], x["last"]) for x in old["spans"]]), items | set(old["items"])
                out.append({"n_words": n, "spans": [{"first": a, "last": b} for a, b in spans], "items": sorted(items)})
            span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            return pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", span), ("items", pa.list_(pa.string()))]))

        rows = rows.select("row", scan(F.col("row.text").cast("binary"), "marks").alias("marks"))
        if i + 1 < len(blocks):
            rows = stored(rows, "marks")
    return rows


@F.arrow_udf(StringType())
def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the bytes from the first to the last word of each span."""
    out = []
    for text, cut in zip(texts, spans):
        text, cut = text.as_py(), cut.as_py()
        if text is not None and cut:
            normal = np.frombuffer(text.translate(NORMAL), np.uint8) != 32
            edges = np.flatnonzero(np.diff(np.concatenate([[False], normal, [False]]).astype(np.int8)))
            begins, ends, at, kept = edges[::2], edges[1::2], 0, []
            for x in cut:
                kept.append(text[at : begins[x["first"]]])
                at = ends[x["last"] - 1]
            text = b"".join([*kept, text[at:]])
        out.append(None if text is None else text.decode())
    return pa.array(out, pa.string())


def decontaminated(docs: DataFrame, benchmark: DataFrame, *, whole_documents: bool = True) -> DataFrame:
    """`docs` without the documents that hold benchmark windows, or without just those words; columns as they are."""
    rows = mark_benchmark(docs, benchmark)
    if whole_documents:
        return rows.where(F.size("marks.spans") == 0).select("row.*")
    text = _without_spans(F.col("row.text").cast("binary"), F.col("marks.spans"))
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document how many of its words lie in benchmark passages, and a digest of the items they come from."""
    rows = mark_benchmark(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("marks.spans", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"])
    return rows.select(
        "row.doc_id", "marks.n_words", n_hit.alias("n_hit"), F.size("marks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("marks.items", ","), 256).alias("items_sha256"), (F.size("marks.spans") > 0).alias("contaminated"),
    )
