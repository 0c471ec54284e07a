"""Shingle overlap, infilling and collocations, each against a plain version written from its definition."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from areapulse.llm import collocations, infill, minhash
from tests.llm.test_text_operators import WORD, lower


def shingle_sets(texts, width):
    out = []
    for text in texts:
        words = WORD.findall(lower(text))
        k = min(width, len(words))
        out.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set())
    return out


def grouped(sets, percent=80):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                old = root[i]
                root = [root[j] if x == old else x for x in root]
    return root


@pytest.mark.parametrize("width", [2, 5])
def test_overlap_groups_match_all_pairs(docs, rows, empty, width):
    sets = shingle_sets([r[1] for r in rows], width)
    groups = grouped(sets)
    lowest = {g: min((r[0] for r, x in zip(rows, groups) if x == g and r[0] is not None), default=None) for g in set(groups)}
    wanted = Counter((r[0], len(s), lowest[g] if s else r[0]) for r, s, g in zip(rows, sets, groups))
    assert Counter(map(tuple, minhash.shingle_duplicates(docs, shingle_words=width).collect())) == wanted
    assert minhash.shingle_duplicates(empty).count() == 0


@pytest.mark.parametrize("cell", [1 << 22, 200])
def test_chains_of_overlapping_texts_join_whole_groups(spark, cell):
    # Windows over one row of words: each overlaps the next ones enough, but not those farther off.
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[i : i + 60]) for i in range(0, 160, 4)] + [" ".join(words[i : i + 60]) for i in range(250, 330, 20)]
    order = random.Random(4).sample(range(len(texts)), len(texts))
    table = spark.createDataFrame(list(zip(order, texts)), "doc_id long, text string")
    keyed = table.select("doc_id", F.unhex(F.md5("text")).alias("key"), "text")
    sketched = keyed.select("key", minhash.sketches(F.col("text"), 2).alias("s")).select("key", "s.*")
    links = minhash.overlap_links(keyed.select("key", "text"), sketched, width=2, percent=80, cell=cell)
    name = {bytes(r.key): i for i, r in zip(order, keyed.collect())}
    found = {frozenset((name[bytes(a)], name[bytes(b)])) for a, b in links.collect()}
    sets = dict(zip(order, shingle_sets(texts, 2)))
    assert all(100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) for a, b in map(tuple, found))
    root = {i: i for i in order}
    for a, b in map(tuple, found):
        root = {k: root[a] if v == root[b] else v for k, v in root.items()}
    wanted = dict(zip(order, grouped([sets[i] for i in order])))
    assert len(set(zip(root.values(), (wanted[i] for i in root)))) == len(set(root.values())) == len(set(wanted.values()))


def test_signatures_estimate_overlap():
    rng = np.random.default_rng(0)
    agree = []
    for _ in range(40):
        pool = np.unique(rng.integers(0, 1 << 63, 450).astype(np.uint64))
        one, two = minhash.signatures([pool[:400], pool[50:]], 300)
        agree.append((one == two).mean())
    assert np.mean(agree) == pytest.approx(350 / 450, abs=0.01) and np.std(agree) < 0.024  # independent hashes: 0.024
    single = np.array([5], np.uint64)
    mixed = minhash.signatures([single, pool, np.append(single, pool)], 300)
    assert (mixed[2] == np.minimum(mixed[0], mixed[1])).all() and (mixed < minhash.UNSEEN).all()


TOKEN = re.compile("[A-Za-z]+|[^A-Za-z]")


def test_rank_index_is_exact():
    rng = np.random.default_rng(3)
    for n in (0, 1, 5, 3000, 40000):
        offsets = np.concatenate([[0], np.cumsum(rng.integers(1, rng.choice([2, 9, 400]), n))])
        for error in (1, 127):
            index = infill.RankIndex(offsets, error)
            assert (index.offsets(np.arange(n + 1)) == offsets).all() and np.abs(index.residuals.astype(int)).max() <= error
    assert len(infill.RankIndex(np.arange(100_000) * 5).starts) == 1
    for text in ("", "a", "ab1 é😀[`{@Zz", "x" * 999 + "\n"):
        assert infill.boundaries(text).tolist() == np.cumsum([0, *map(len, TOKEN.findall(text))]).tolist()


def test_infills_follow_their_draws_and_rebuild_the_text(spark, docs, rows, empty):
    made = docs.select("doc_id", "text", infill.infill(F.col("text"), F.col("doc_id")).alias("m")).select("doc_id", "text", "m.*")
    found = made.withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert {r.form for r in found} == {"plain", "psm", "spm"} and len(found) == len(rows)
    for r in found:
        text = r.text or ""
        tokens = TOKEN.findall(text)
        digest = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
        first, middle, last = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
        form = "plain" if not text or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "spm": f"<S>{last}<P>{first}<M>{middle}", "psm": f"<P>{first}<S>{last}<M>{middle}"}[form]
        lengths = (None, None) if form == "plain" else (len(first), len(middle))
        assert (r.n, r.form, r.output, r.back, r.prefix_chars, r.middle_chars) == (len(tokens), form, output, text, *lengths)
    marked = spark.createDataFrame([(i, "some <M> text") for i in range(20)], "doc_id long, text string")
    assert {(r.form, r.text) for r in infill.infill_documents(marked.withColumn("form", F.lit(1))).collect()} == {("plain", "some <M> text")}
    assert infill.infill_documents(docs).columns == [*docs.columns, "form"] and infill.infill_documents(empty).count() == 0


def strongest(rows, least, first, percent=100):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        found = []
        for p, a in often.items():
            if not any(len(q) > len(p) and 100 * b >= percent * a and inside(p, q) for q, b in often.items()):
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:first])]
    return sorted(out)


@pytest.mark.parametrize("bits, percent", [(None, 100), (3, 60)])
def test_collocations_match_plain_counts(docs, rows, empty, bits, percent):
    found = collocations.strongest_collocations(docs, first=50, at_least=8, bits=bits, contained_percent=percent)
    assert sorted(map(tuple, found.collect())) == strongest([(r[2], r[1]) for r in rows], 8, 50, percent)
    assert collocations.strongest_collocations(empty).count() == 0


@pytest.mark.parametrize("most", [9, 1 << 30])
def test_phrases_are_counted_from_one_row_for_each_place(most):
    """Each place gives one row at most, not one for each frequent phrase there; counts hold across batches of any length."""
    numbers = np.random.default_rng(5).choice([0, 1, 2, 3, most], 3000, p=[0.1, 0.5, 0.2, 0.1, 0.1])
    layout = collocations.Layout(most)
    made = pa.Table.from_batches(collocations._windows(numbers, layout))
    assert made.num_rows <= len(numbers) and sum(made["n"].to_pylist()) == np.count_nonzero((numbers[1:] > 0) & (numbers[:-1] > 0))
    plain = Counter(tuple(x) for k in range(2, 6) for x in np.lib.stride_tricks.sliding_window_view(numbers, k).tolist() if min(x) > 0)
    for length in (1, 7, 5000):
        found = [(tuple(x), n) for rows, times in collocations._beginnings(made.to_batches(length), layout, 4) for x, n in zip(rows.tolist(), times)]
        assert sorted(found) == sorted((x, n) for x, n in plain.items() if n >= 4)
