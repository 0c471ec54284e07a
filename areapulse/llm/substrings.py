"""Removal of repeated passages, found with fixed-block anchors.

Any repeat of `width` words holds a whole block of half that width that starts at a multiple of its length in the
earlier text.  These reference blocks are indexed and probed with every rolling window of the same length.  Only around
hits are whole passages compared, by hashes of 96 bits, of which no two different passages are likely to share one even
among 10 ** 13.  Passages that overlap make up the longest exact repeat, and all but its first place is removed.

Hashes travel packed: a record holds what one stretch of documents sends to one bucket of the hash range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from areapulse.llm.common import _joined, covered, read_table, stored, window_hashes, word_hashes

BUCKET_WORDS = 1 << 22
MIN_BUCKETS = 32
FLUSH_WORDS = 1 << 21


def _hashes(text: bytes | None) -> np.ndarray:
    return word_hashes((text or b"").split())


def _binary(parts: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose rows hold `counts` values of `parts` each."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * parts.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64).tobytes()), pa.py_buffer(parts.tobytes())]).cast(pa.binary())


def _values(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _send(bucket: np.ndarray, doc: np.ndarray, columns: dict[str, np.ndarray], docs: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One record for each bucket: its values in document order, and which documents they belong to."""
    order = np.argsort(bucket, kind="stable")
    bucket, doc = bucket[order], doc[order]
    new = np.flatnonzero(np.diff(bucket, prepend=-1))
    fresh = np.flatnonzero((np.diff(bucket, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
    sizes = np.diff(np.append(fresh, len(doc)))
    each, per_bucket = np.diff(np.append(new, len(doc))), np.diff(np.append(np.searchsorted(fresh, new), len(fresh)))
    out = {"bucket": pa.array(bucket[new].astype(np.int32)), "sizes": _binary(sizes.astype(np.int32), per_bucket)}
    out |= {k: _binary(v[doc[fresh]], per_bucket) for k, v in docs.items()} | {k: _binary(v[order], each) for k, v in columns.items()}
    return pa.RecordBatch.from_arrays(list(out.values()), list(out))


def _anchor_keys(grams: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and 31-bit key of each rolling window."""
    return ((grams >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), (grams & np.uint64(0x7FFFFFFF)).astype(np.uint32)


def anchor_hits(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """(mark, bucket, keys): the rolling windows of each document that equal a reference block elsewhere, or are one."""
    block = width // 2

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks: list[int] = []
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            grams, sizes = np.concatenate(held), [len(x) for x in held]
            bucket, key = _anchor_keys(grams, buckets)
            anchor = np.concatenate([np.arange(n) % block == 0 for n in sizes])
            keys = key << np.uint32(1) | anchor
            return _send(bucket, np.repeat(np.arange(len(held)), sizes), {"keys": keys}, {"marks": np.array(marks, np.int64)})

        for batch in batches:
            for mark, text in zip(batch["mark"].to_pylist(), batch["text"]):
                if len(grams := window_hashes(_hashes(text.as_py()), block)) > width - block:
                    marks.append(mark)
                    held.append(grams)
                    if sum(map(len, held)) > FLUSH_WORDS:
                        yield flush()
                        marks.clear()
                        held.clear()
        if held:
            yield flush()

    def match(rows: pa.Table) -> pa.Table:
        keys, marks, sizes = _values(rows["keys"], np.uint32), _values(rows["marks"], np.int64), _values(rows["sizes"], np.int32)
        _, inverse, counts = np.unique(keys >> np.uint32(1), return_inverse=True, return_counts=True)
        anchored = np.bincount(inverse, keys & np.uint32(1)) > 0
        hit = np.flatnonzero(((counts > 1) & anchored)[inverse])
        doc = np.repeat(np.arange(len(marks)), sizes)[hit]
        found, n = np.unique(doc, return_counts=True)
        return pa.table({"mark": marks[found], "bucket": np.full(len(found), rows["bucket"][0].as_py(), np.int32), "keys": _binary(keys[hit] >> np.uint32(1), n)})

    probes = docs.select("mark", "text").mapInArrow(probe, "bucket int, sizes binary, marks binary, keys binary")
    return probes.groupBy("bucket").applyInArrow(match, "mark long, bucket int, keys binary")


def _first_places(hashes: np.ndarray, checks: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which passages stand where their words come first; rows of one id and place count as one.

    Passages are the same if both their hashes and their checks are.
    """
    order = np.lexsort((starts, ids, checks, hashes))
    h, c, i, s = hashes[order], checks[order], ids[order], starts[order]
    fresh = (np.diff(h, prepend=h[:1]) != 0) | (np.diff(c, prepend=c[:1]) != 0)
    lead = np.maximum.accumulate(np.where(fresh, np.arange(len(h)), 0))
    out = np.empty(len(h), bool)
    out[order] = (i == i[lead]) & (s == s[lead])
    return out


def repeated_starts(docs: DataFrame, hits: DataFrame, width: int, buckets: int) -> DataFrame:
    """(id, mark, starts): where passages of `width` words begin that also stand earlier.

    Each stretch of documents settles its own repeats first, so a passage found everywhere is sent once by each.
    """
    block = width // 2
    columns = "bucket int, sizes binary, ids binary, marks binary, starts binary, hashes binary, checks binary"

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            sizes = [len(x[2]) for x in held]
            ids, marks = (np.array([x[k] for x in held], np.int64) for k in (0, 1))
            starts, hashes, checks = (np.concatenate([x[k] for x in held]) for k in (2, 3, 4))
            doc = np.repeat(np.arange(len(held)), sizes)
            first = _first_places(hashes, checks, ids[doc], starts)
            bucket = ((hashes >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
            places = {"starts": starts, "hashes": hashes, "checks": checks}
            yield _send(bucket[first], doc[first], {k: v[first] for k, v in places.items()}, {"ids": ids, "marks": marks})
            if not first.all():
                done = _send((marks[doc] % buckets)[~first], doc[~first], {"starts": starts[~first]}, {"ids": ids, "marks": marks})
                empty = pa.array([b""] * len(done), pa.binary())
                yield pa.RecordBatch.from_arrays([*done.columns, empty, empty], [*done.schema.names, "hashes", "checks"])

        for batch in batches:
            for doc, mark, text, own in zip(*(batch[c].to_pylist() for c in ("id", "mark", "text", "hits"))):
                words = _hashes(text)
                grams = window_hashes(words, block)
                bucket, key = _anchor_keys(grams, buckets)
                known = np.concatenate([np.frombuffer(x["keys"], np.uint32).astype(np.int64) + (x["bucket"] << 31) for x in own])
                at = np.flatnonzero(np.isin(key + (bucket << 31), known))
                near = np.flatnonzero(covered(at, width - block + 1, len(key))[width - block :])
                check = _joined(grams[near], grams[near + width - block]) >> np.uint64(32)
                held.append((doc, mark, near.astype(np.int32), window_hashes(words, width)[near], check.astype(np.uint32)))
                if sum(len(x[2]) for x in held) > FLUSH_WORDS:
                    yield from flush()
                    held.clear()
        if held:
            yield from flush()

    def settle(rows: pa.Table) -> pa.Table:
        settled = np.array([not x for x in rows["hashes"].to_pylist()])
        out = []
        for part, open_ in ((rows.filter(pa.array(~settled)), True), (rows.filter(pa.array(settled)), False)):
            ids, marks, sizes, starts = (_values(part[c], t) for c, t in (("ids", np.int64), ("marks", np.int64), ("sizes", np.int32), ("starts", np.int32)))
            doc = np.repeat(np.arange(len(ids)), sizes)
            if open_ and len(doc):
                again = ~_first_places(_values(part["hashes"], np.uint64), _values(part["checks"], np.uint32), ids[doc], starts)
                doc, starts = doc[again], starts[again]
            found, n = np.unique(doc, return_counts=True)
            out.append(pa.table({"id": ids[found], "mark": marks[found], "starts": _binary(starts, n)}))
        return pa.concat_tables(out)

    near = hits.dropDuplicates(["mark", "bucket"]).groupBy("mark").agg(F.collect_list(F.struct("bucket", "keys")).alias("hits"))
    sent = docs.join(near, "mark").select("id", "mark", "text", "hits").mapInArrow(passages, columns)
    return sent.groupBy("bucket").applyInArrow(settle, "id long, mark long, starts binary")


def _cut(width: int, with_text: bool):
    """A UDF on (text, starts): the words that stay, how many there are and how many go."""
    fields = [("n_words", LongType()), ("n_removed", LongType()), ("sha256", StringType())] + [("text", StringType())] * with_text

    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, starts):
            words, text = (text.as_py() or b"").split(), text.as_py()
            own = own.as_py()
            gone = covered(np.frombuffer(b"".join(own), np.int32), width, len(words)) if own else np.zeros(len(words), bool)
            kept = b" ".join([w for w, x in zip(words, gone.tolist()) if not x] if own else words)
            row = {"n_words": len(words), "n_removed": int(gone.sum()), "sha256": hashlib.sha256(kept).hexdigest()}
            out.append(row | ({"text": None if text is None else (kept if gone.any() else text).decode()} if with_text else {}))
        kinds = [("n_words", pa.int64()), ("n_removed", pa.int64()), ("sha256", pa.string())] + [("text", pa.string())] * with_text
        return pa.array(out, pa.struct(kinds))

    return F.arrow_udf(cut, StructType([StructField(n, t) for n, t in fields]))


def without_repeats(docs: DataFrame, *, id: Column, text: Column, width: int = 20, with_text: bool = True) -> DataFrame:
    """`docs` as a struct `row` with `kept`: n_words, n_removed, sha256 of the words that stay, and these as `text`.

    A word goes if it lies in a passage of `width` words that also stands in a document with a smaller id, or earlier
    in its own.  Passages are judged on the text as it comes.  Rows with one id count as one document and those without
    an id as the last one.  A missing text has no words and stays missing; a text that loses nothing stays as it is.
    """
    last = F.lit((1 << 63) - 1)
    named = docs.select(F.struct("*").alias("row"), F.coalesce(id, last).alias("id"), F.xxhash64(id, text).alias("mark"), text.cast("binary").alias("text"))
    words = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(MIN_BUCKETS, words // 6 // BUCKET_WORDS)
    lean = named.select("id", "mark", "text")
    hits = stored(anchor_hits(lean, width, buckets), "anchors")
    starts = repeated_starts(lean, hits, width, buckets)
    gone = stored(starts, "repeats").groupBy("id", "mark").agg(F.collect_set("starts").alias("starts"))
    return named.join(gone, ["id", "mark"], "left").select("row", _cut(width, with_text)(F.col("text"), F.col("starts")).alias("kept"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of 20 words from earlier text, and a digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = without_repeats(docs, id=F.col("doc_id"), text=F.col("text"), with_text=False)
    return rows.select("row.doc_id", "kept.n_words", "kept.n_removed", F.col("kept.sha256").alias("kept_sha256"))
