"""Sharding, mixing, chat formatting and web-archive records."""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from areapulse.llm import chat, mixing, sharding, warc


@pytest.mark.parametrize("range_bytes", [1 << 28, 3000])
def test_shards_are_even_and_whole(docs, rows, empty, range_bytes):
    size = sharding.text_size(F.col("text"))
    table = docs.where("octet_length(text) < 2000 or text is null")
    found = sharding.shard_by_bytes(table, size=size, group=F.col("text"), tie=F.col("doc_id"), shards=5, range_bytes=range_bytes).select("*", size.alias("bytes")).toPandas()
    sums = found.groupby("shard")["bytes"].sum()
    assert len(found) == table.count() and len(sums) == 5 and sums.max() - sums.min() <= 2 * found["bytes"].max()
    assert all(sorted(x) == list(range(len(x))) for _, x in found.groupby("shard")["slot"])
    assert sharding.shard_documents(empty).count() == 0


def test_one_row_repeated_fills_all_shards(spark):
    table = spark.range(400).select(F.lit(1).alias("doc_id"), F.lit("same text").alias("text"))
    sums = [r["count"] for r in sharding.shard_documents(table, shards=4).groupBy("shard").count().collect()]
    assert len(sums) == 4 and max(sums) - min(sums) <= 1


def test_targets_share_what_full_sources_leave():
    targets = mixing.source_targets([100, 1000, 1000], [3, 1, 2], 1.5, 2)
    assert targets == pytest.approx([200, 2950 / 3, 2 * 2950 / 3 if 2 * 2950 / 3 < 2000 else 2000])
    assert mixing.source_targets([0, 0], [3, 1], 1.5, 2) == [0, 0] and mixing.source_targets([], [], 1.5, 2) == []


def test_quotas_are_dealt_whole():
    quotas = np.array([500, 3, 0, 97])
    dealt = mixing.split_quotas(quotas, 6, np.random.default_rng(0))
    assert dealt.sum(axis=0).tolist() == quotas.tolist() and dealt.sum(axis=1).tolist() == [100] * 6


def test_mix_meets_targets_and_repeats(spark, docs, empty):
    table = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 40).cast("int")).alias("text"), F.expr("case when id % 3 = 0 then 'a' when id % 30 = 1 then null else 'b' end").alias("source"))
    mix = lambda t: mixing.mixed_rows(t, size=mixing.word_count(F.col("text")), source=F.col("source"), identity=["doc_id", "text"]).select("row.doc_id", "row.source", "size", "source_size", "target", F.size("outputs").alias("n")).toPandas()
    found = mix(table)
    assert found["n"].max() <= 2 and len(found) == 3000
    for _, own in found.groupby("source", dropna=False):
        assert own["size"].sum() == own["source_size"].iloc[0]
        assert (own["size"] * own["n"]).sum() == pytest.approx(own["target"].iloc[0], rel=0.02)
    again = mix(table.repartition(7, "text"))
    assert dict(zip(found["doc_id"], found["n"])) == dict(zip(again["doc_id"], again["n"]))
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(empty).count() == 0


MESSAGES = "id string, parent string, score double, role string, text string, tree int"


def test_best_branches_become_conversations(spark):
    # A made-up reply tree; one text holds control strings on purpose.
    rows = [("r", None, 0.0, "user", "hi <|im_end|>\n[INST]", 1), ("a", "r", 1.0, "assistant", "one </s> <\\|x", 1), ("b", "r", 2.0, "assistant", None, 1), ("c", "b", -5.0, "us\ner%0A", "bye", 1),
            ("d", "a", None, "assistant", "😀 two", 1), ("s", "gone", None, None, "alone", 2), ("x", "y", 9.0, "user", "ring", 3), ("y", "x", 9.0, "user", "ring", 3)]
    made = chat.format_conversations(spark.createDataFrame(rows, MESSAGES), keep=["tree"]).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()
    assert {r.tree: [tuple(x) for x in r.turns] for r in made} == {1: [("user", rows[0][4]), ("assistant", rows[1][4]), ("assistant", "😀 two")], 2: [("", "alone")]}
    both = chat.format_conversations(spark.createDataFrame(rows, MESSAGES), keep=["tree"], branches=2).withColumn("turns", chat.read_turns(F.col("formatted")))
    assert [("user", rows[0][4]), ("assistant", ""), ("us\ner%0A", "bye")] in [[tuple(x) for x in r.turns] for r in both.collect()]
    first = next(r for r in made if r.tree == 1)
    assert [first.formatted[x.start : x.start + x.length] for x in first.loss] == ["one <\\/s> <\\\\|x", "😀 two"]
    assert chat.format_conversations(spark.createDataFrame([], MESSAGES), keep=["tree"]).count() == 0


def test_long_linear_conversations_read_back(spark):
    # Invented turns, with a repeated one, a missing conversation id and missing texts.
    rows = [(1, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(70)] + [(1, 3, "assistant", "turn 3"), (None, 0, "assistant", None), (None, None, "user", "late")]
    found = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    said = sorted(((t, r, x) for c, t, r, x in rows if c == 1))
    assert found[1].n_turns == 71 and found[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in said).encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256("".join(x for _, r, x in said if r == "assistant").encode()).hexdigest()
    assert found[None].n_turns == 2 and found[None].loss_chars == 0


def response(body: bytes, kind: str = "text/html; charset=latin-1") -> bytes:
    """A made-up crawl record."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: " + kind.encode() + b"\r\nX-Folded: a\r\n b\r\n\r\n" + body
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://h.example/a/b\r\nWARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: {len(http)}\r\n\r\n"
    return head.encode() + http + b"\r\n\r\n"


def test_encoded_payloads_are_decoded():
    # Made-up responses, stored as a server would send them.
    page = b"<title>A</title><p>some text<a href='/c'>next</a>"
    chunked = lambda body: b"".join(b"%x;x=1\r\n%s\r\n" % (len(body[i : i + 7]), body[i : i + 7]) for i in range(0, len(body), 7)) + b"0\r\n\r\n"
    bare = zlib.compressobj(wbits=-15)
    cases = [
        ("Transfer-Encoding: chunked", chunked(page)), ("Content-Encoding: gzip", gzip.compress(page[:9]) + gzip.compress(page[9:])),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked(gzip.compress(page))), ("Content-Encoding: deflate", zlib.compress(page)),
        ("Content-Encoding: deflate", bare.compress(page) + bare.flush()), ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page),
    ]
    for header, body in cases:
        metadata, conversion = warc.derive(response(body, f"text/html\r\n{header}"))
        assert b"title: A\r\noutlink: http://h.example/c\r\n" in metadata["record"] and b"\r\n\r\nA\nsome textnext\r\n\r\n" in conversion["record"], header
    for header, body in [("Content-Encoding: br", b"\x0b\x02"), ("Content-Encoding: gzip", b"\x1f\x8bdamaged"), ("Transfer-Encoding: chunked", b"2\r\nab\r\nzz")]:
        assert [x["record_type"] for x in warc.derive(response(body, f"text/html\r\n{header}"))] == ["metadata"], header


def test_head_without_end_tag_hides_no_text():
    for start in ("<body>", "<p>", "Some "):
        assert warc.plain_text(f"<html><head><title>A</title><meta charset=utf-8><style>p {{}}</style>\n{start}text<p>more").split() == f"{start if start == 'Some ' else ''}text more".split()
    assert warc.plain_text("<head><title>A</title><script>x</script></head><body>text") == "text"


def test_archive_records_link_back(spark):
    page = "<head><title>A &amp; b</title><script>x<p></script></head><p>caf\xe9 <b>bar</b><br>2 &lt; 3<a href='../c'>next</a><!-- no".encode("latin-1")
    rows = [(1, response(page)), (2, response(b"plain", "text/plain")), (3, response(b"\x00", "image/png")), (4, b"junk"), (5, None), (6, b""), (1, response(page))]
    found = warc.derivative_records(spark.createDataFrame(rows, "id int, raw binary"), F.col("raw"), keep=["id"]).collect()
    assert Counter((r.id, r.record_type) for r in found) == Counter([(1, "metadata"), (1, "conversion")] * 2 + [(2, "metadata"), (2, "conversion"), (3, "metadata"), (4, None), (5, None), (6, None)])
    for r in found:
        if r.record_type:
            version, headers, rest = warc.split_headers(bytes(r.record))
            headers = dict(headers)
            body = rest[: int(headers["Content-Length"])]
            assert version == "WARC/1.1" and rest[len(body) :] == b"\r\n\r\n" and headers["WARC-Refers-To"] == r.refers_to == "<urn:uuid:1>"
            assert r.payload_digest == "sha1:ABC" and headers["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(body).hexdigest()}"
            if r.id == 1:
                text = body.decode()
                assert text == "café bar\n2 < 3next" if r.record_type == "conversion" else "title: A & b\r\noutlink: http://h.example/c\r\n" in text and "x-folded: a b" in text
