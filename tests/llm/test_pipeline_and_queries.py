"""The corpus pipeline stage by stage, and the result columns of the queries, on tables made for the test."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from areapulse.llm import decontamination, language, mixing, privacy, quality, sharding, simhash, substrings, warc
from tests.llm.test_text_operators import WORD


@pytest.fixture(scope="module")
def folder(spark):
    """Documents in two invented languages, with copies, a near copy, a benchmark passage, and texts of a poor kind."""
    rng = random.Random(11)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    word = lambda lang: "".join(rng.choice("aeiou" if i % 2 else ("bdgklm" if lang == "xa" else "prstvz")) for i in range(rng.randint(3, 8)))
    text = lambda lang, n: " ".join(word(lang) + rng.choice(["", "", "", ".", ","]) for _ in range(n))
    item = text("xa", 14)
    rows = [(i, text(lang := rng.choice(["xa", "xb"]), rng.randint(60, 160)), lang, rng.choice(["a", "b", None])) for i in range(900)]
    rows += [(900 + i, " ".join(rng.choice("#*$%&|<>") + word("xa") for _ in range(90)), "xa", "a") for i in range(300)]
    rows += [(1200, rows[5][1], "xa", "b"), (1201, rows[6][1] + " end", "xa", "b"), (1202, f"{text('xa', 50)} {item} {text('xa', 50)}", "xa", "a"), (1203, None, None, None), (1204, "too short", "xa", "a")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 900), 0) for i in range(1200) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("item", item)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, folder)
        assert out.columns == (columns if i + 1 < len(corpus_pipeline.STAGES) else [*columns, "shard", "slot"])
        path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/stage"
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
    good = kept["quality rules"]
    assert set(good) == {*range(900), 1200, 1201, 1202}  # poor, short and missing texts are gone
    assert set(good) - set(kept["near duplicates"]) == {1200, 1201}
    assert set(kept["near duplicates"]) - set(kept["benchmark passages"]) == {1202}
    mixed = kept["source mix"]
    assert max(mixed.values()) == 2 and set(mixed) <= set(kept["benchmark passages"]) and mixed == kept["shards"]
    placed = docs.select("doc_id", "shard", "slot").collect()
    by_place = {(r.shard, r.slot): r.doc_id for r in placed}
    beside = sum(by_place.get((r.shard, r.slot + 1)) == r.doc_id for r in placed)
    assert len(by_place) == sum(mixed.values()) and beside < 0.05 * sum(n == 2 for n in mixed.values())
    assert corpus_pipeline.run(spark, folder).count() == sum(mixed.values())


def test_shards_keep_groups_whole(spark, folder):
    rows = {r.doc_id: r for r in sharding.document_shards(spark, folder).collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {i: (r.size, r.text_crc32, r.law, r.grown_shard) for i, r in rows.items()} == {
        i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode()), "bytes", None) for i, t in texts.items()
    }
    sums, slots = Counter(), defaultdict(list)
    for r in rows.values():
        sums[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(sums) == 40 and max(sums.values()) - min(sums.values()) < 0.25 * sum(sums.values()) / 40
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    # Groups of copies in many places: none is parted, also when a shard is ordered in several ranges.
    table = spark.range(6000).select("id", F.concat(F.lit("text "), (F.col("id") % 1500).cast("string")).alias("text"))
    for size in (1 << 28, 800):
        found = sharding.shard_by_bytes(table, size=F.lit(10), group=F.col("text"), tie=F.col("id"), shards=7, range_bytes=size)
        assert found.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
        assert found.groupBy("shard").agg((F.max("slot") + 1 - F.count("*")).alias("gap")).where("gap != 0").count() == 0


def test_mix_deals_every_draw_to_a_shard(spark, folder):
    rows = mixing.document_mix(spark, folder).collect()
    dealt = Counter()
    for r in rows:
        assert r.taken == r["size"] * len(r.outputs) and len(r.outputs) <= 2 and all(0 <= x < 64 for x in r.outputs)
        for shard in r.outputs:
            dealt[shard] += 1
    assert len(dealt) == 64 and max(dealt.values()) < 4 * sum(dealt.values()) / 64
    targets = {r.source_size: r.target for r in rows}
    assert sum(r.taken for r in rows) == pytest.approx(sum(targets.values()), rel=0.02)


def test_language_query_learns_from_its_part_only(spark, folder):
    rows = language.document_languages(spark, folder).collect()
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out and r.doc_id < 900]
    assert sum(held) > 0.97 * len(held) > 100
    assert {r.doc_id: r.lang_pred for r in rows}[1203] == "und"


def test_digests_of_the_other_queries(spark, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in substrings.document_repeats(spark, folder).collect():
        words = WORD.findall(texts[r.doc_id])
        gone = {1200: len(words), 1201: len(words) - 1}.get(r.doc_id, 0)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), gone, hashlib.sha256(" ".join(words[gone:]).encode()).hexdigest())
    hits = {r.doc_id: (r.n_hit, r.n_items, r.contaminated) for r in decontamination.document_contamination(spark, folder).collect()}
    assert hits.pop(1202) == (14, 1, True) and set(hits.values()) == {(0, 0, False)}
    assert {r.component_id for r in simhash.document_groups(spark, folder).collect() if r.doc_id in (5, 1200)} == {5}
    assert {r.kept for r in quality.document_quality(spark, folder).collect() if 900 <= r.doc_id < 1200} == {False}
    assert {r.spans for r in privacy.document_private_data(spark, folder).collect()} == {""}


def test_columns_with_the_operators_own_names(spark):
    table = spark.createDataFrame([(1, "some text here", 7, 8), (2, "some text here", 7, 8)], "doc_id long, text string, _key1 int, _key2 int")
    assert [tuple(r) for r in simhash.drop_near_duplicates(table).collect()] == [(1, "some text here", 7, 8)]


def test_pages_are_read_as_browsers_read_them():
    page = warc.Page('<p title="a>b">one<a href=\'/x y\'>two</a><a HREF=z>three<!-- no --> 2 < 3 <a title="open>four<br>five<script>gone')
    assert page.text == "onetwothree 2 < 3 four\nfive" and page.links == ["/x y", "z"] and page.title is None
    for kind in ("undefined", "idna", "hex", "none-such"):  # made-up responses with unusable encodings
        head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\n\r\nHTTP/1.1 200 OK\r\nContent-Type: text/html; charset="
        assert "café".encode() in warc.derive(head + kind.encode() + b"\r\n\r\n<p>caf\xc3\xa9")[1]["record"]


def test_archives_are_read_record_by_record(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = [f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {n}\r\n\r\n".encode() + b"x\r\n" * (n // 3) + b"\r\n\r\n" for n in (0, 3, 30000)]
    with open(os.path.join(folder, "a.warc"), "wb") as f:
        f.write(b"".join(records))
    with open(os.path.join(folder, "b.warc.gz"), "wb") as f:
        f.write(b"".join(map(gzip.compress, records)))
    found = Counter((os.path.basename(r.file), bytes(r.record)) for r in warc.read_archives(spark, folder).collect())
    assert found == Counter((name, x) for name in ("a.warc", "b.warc.gz") for x in records)


def test_many_addresses_in_one_text(spark):
    # Invented addresses, more than one block of them.
    text = " ".join(f"é u{i}@x.example and" for i in range(700))
    row = spark.createDataFrame([(text,)], "text string").select(privacy.personal_data(F.col("text")).alias("spans"), privacy.generalised(F.col("text"), privacy.personal_data(F.col("text"))).alias("clean")).first()
    assert [text[x.start : x.end] for x in row.spans] == [f"u{i}@x.example" for i in range(700)]
    assert row.clean == " ".join(["é [EMAIL] and"] * 700)
