"""Operators on texts, each against a plain version written from its definition."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from areapulse.llm import decontamination, language, privacy, quality, simhash, substrings
from tests.llm.conftest import SCHEMA

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = (1 << 63) - 1


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fingerprint(text: str | None) -> int:
    words = WORD.findall(lower(text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: np.ndarray) -> np.ndarray:
    near, out = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4, np.arange(len(prints))
    while (new := np.array([out[x].min() for x in near])).tolist() != out.tolist():
        out = new
    return out


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    groups = components(np.array([fingerprint(r[1]) for r in rows], np.uint64))
    lowest = {g: min((r[0] for r, x in zip(rows, groups) if x == g and r[0] is not None), default=None) for g in set(groups)}
    wanted = Counter((r[0], f"{fingerprint(r[1]):016x}", lowest[g]) for r, g in zip(rows, groups))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == wanted
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(lowest)
    assert {r.doc_id for r in kept.collect()} == set(lowest.values())
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0


def test_close_links_join_random_fingerprints():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 63, 40, np.uint64)
    values = np.unique(np.concatenate([seeds, *(s ^ (np.uint64(1) << rng.integers(0, 64, 30, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 30, np.uint64)) for s in seeds)]))
    wanted, found = components(values), np.arange(len(values))
    for mask in simhash.bit_ranges(4)[0]:
        a, b = simhash.close_links(values, values, 4, mask, simhash.bit_ranges(4)[1], leaf=8)
        for x, y in zip(np.searchsorted(values, a), np.searchsorted(values, b)):
            found[found == max(found[x], found[y])] = min(found[x], found[y])
    assert found.tolist() == wanted.tolist()


def kept_words(rows: list[tuple], width: int = 20) -> list[tuple]:
    first: dict[tuple, tuple] = {}
    texts = [(LAST if r[0] is None else r[0], WORD.findall(r[1] or ""), r) for r in rows]
    for i, words, _ in texts:
        for j in range(len(words) - width + 1):
            key = tuple(words[j : j + width])
            first[key] = min(first.get(key, (i, j)), (i, j))
    out = []
    for i, words, r in texts:
        gone = {k for j in range(len(words) - width + 1) if first[tuple(words[j : j + width])] < (i, j) for k in range(j, j + width)}
        out.append((r[0], len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone), r[1]))
    return out


def test_repeated_passages_go_but_for_their_first_place(docs, rows, empty):
    found = substrings.without_repeats(docs, id=F.col("doc_id"), text=F.col("text")).select("row.doc_id", "kept.*").collect()
    wanted = kept_words(rows)
    assert any(n for _, _, n, _, _ in wanted)
    assert Counter(map(tuple, found)) == Counter((i, n, gone, sha(kept), kept if gone else text) for i, n, gone, kept, text in wanted)
    assert substrings.without_repeats(empty, id=F.col("doc_id"), text=F.col("text")).count() == 0


def test_passages_that_share_a_hash_are_told_apart():
    hashes, checks = np.array([7, 7, 7, 7], np.uint64), np.array([1, 2, 1, 2], np.uint32)
    first = substrings._first_places(hashes, checks, np.array([4, 5, 6, 5]), np.array([0, 9, 0, 3], np.int32))
    assert first.tolist() == [True, False, False, True]


def test_benchmark_windows(spark, docs, rows, empty):
    long = next(r[1] for r in rows if r[1] and len(WORD.findall(r[1])) == 120)
    items = [(1, " ".join(long.split()[20:50]).upper().replace("É", "é")), (2, "quiet; lamps"), (2, long), (None, "stone the of"), (3, None), (4, "?"), (5, "never seen words here")]
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    normal = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    wanted = []
    for i, text, *_ in rows:
        words, hit, ids = normal(text), set(), set()
        for item, passage in items:
            own = normal(passage)
            width = min(10, len(own))
            for j in range(len(own) - width + 1 if own else 0):
                at = [k for k in range(len(words) - width + 1) if words[k : k + width] == own[j : j + width]]
                hit |= {x for k in at for x in range(k, k + width)}
                ids |= {str(item)} if at and item is not None else set()
        wanted.append((i, len(words), len(hit), tuple(sorted(ids))))
    for most in (2_000_000, 60):
        marked = decontamination.mark_benchmark(docs, benchmark, max_windows=most).select("row.doc_id", "marks.*").collect()
        assert Counter((r.doc_id, r.n_words, sum(x.last - x.first for x in r.spans), tuple(r["items"])) for r in marked) == Counter(wanted)
    clean = decontamination.decontaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not n for _, _, n, _ in wanted)
    cut = decontamination.decontaminated(docs, benchmark, whole_documents=False)
    assert cut.columns == docs.columns and cut.count() == len(rows)
    assert decontamination.decontaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert decontamination.decontaminated(empty, benchmark).count() == 0


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def personal(text: str) -> list[tuple]:
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    return sorted((m.start(), i, m.end(), kind) for i, (kind, (p, valid)) in enumerate(kinds.items()) for m in re.finditer(p, text) if valid(m[0]))


def test_personal_data_matches_plain_patterns(spark):
    # Invented addresses and numbers; the card numbers are well-known test numbers.
    texts = ["a@b.com_x@y.org", "x@@y@b.com a@b@c.com é😀 q.r@c-d.e.f.", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.255", "4111 1111 1111 1111", "4111-1111-1111-11119999999",
             "5500000000000004 and +1 (555) 010-9999 +12", "", "1" * 3000, "a" * 3000, "+1" + "-" * 3000]
    rng = np.random.default_rng(2)
    texts += ["".join(rng.choice(list("aé1234 .-+@()😀"), rng.integers(1, 60))) for _ in range(600)]
    found = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", privacy.personal_data(F.col("t")).alias("spans")).collect()
    for r in found:
        assert [tuple(x) for x in r.spans] == personal(texts[r.i]), texts[r.i]


def test_terms_that_disclose_an_entity_are_generalised(spark, empty):
    # Invented people: "marbury", "roof" and "someone1" each stand only beside one address, "write" beside all of them.
    texts = [f"please write to marbury at m.one@example.org about {w} matters" for w in ("roof", "garden", "tax", "water")]
    texts += [f"please write to someone{i} at p{i}@example.org today" for i in range(30)] + ["nothing about such matters"] * 30 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in privacy.sanitised(docs).collect()}
    assert out[0] == "please write to [TERM] at [EMAIL] about [TERM] matters"
    assert out[5] == "please write to [TERM] at [EMAIL] today"
    assert out[40] == "nothing about such matters" and out[64] is None and out[65] == ""
    assert privacy.sanitised(empty).count() == 0


def test_terms_beside_a_value_seen_once_are_marked(spark):
    # Invented people.  Copies of a text count once, so they hide nothing.
    texts = ["call marbury at +1 (555) 010-9999 today"] * 5 + [f"call number{i} today" for i in range(30)]
    out = {r.doc_id: r.text for r in privacy.sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert {out[i] for i in range(5)} == {"call [TERM] at [PHONE] today"} and out[7] == texts[7]


def test_terms_far_from_a_value_are_marked(spark):
    # Invented people: the name stands in the greeting and in the signature, far from the address.
    filler = "some plain words that everybody uses each day " * 20
    texts = [f"Dear Marbury, {filler}mail m.one@example.org {filler}Yours, MARBURY"] + [f"Dear reader, {filler}mail Yours {i}" for i in range(30)]
    out = {r.doc_id: r.text for r in privacy.sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert out[0] == f"Dear [TERM], {filler}mail [EMAIL] {filler}Yours, [TERM]" and out[7] == texts[7]


def test_quality_statistics_and_rules(spark, docs, rows, empty):
    for r in docs.select("text", quality.text_statistics(F.col("text")).alias("s")).collect():
        text = r.text or ""
        words, seen, repeated = WORD.findall(text), Counter(), set()
        lines = [x for x in text.split("\n") if WORD.search(x)]
        places: dict[tuple, list[int]] = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        for at in places.values():
            repeated |= {k for i in at for k in range(i, i + 8)} if len(at) > 1 else set()
        assert tuple(r.s)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)), seen
    good, poor = "plain words go on and on in this text about {} rivers and {} stones that nobody has seen before today at noon", "$$ {} ## buy ** now && {} || cheap $$ best ## deal ** of && the || day $$ ever ## made ** by && us || all"
    made = [(i, (poor if i % 3 == 0 else good).format(i, i * 7), None, None, None, None, None) for i in range(300)]
    table = spark.createDataFrame([*made, made[3], (None, None, None, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)] + [(None, 1), (7, None)], "doc_id long, quality int")
    kept = quality.keep_good(table, labels)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {i for i in range(300) if i % 3}
    assert quality.keep_good(table, labels.limit(0)).count() == 301
    assert quality.keep_good(empty, labels).count() == 0


def test_rare_kinds_of_bad_rows_get_a_rule():
    # One kind is a hundredth of the rows and differs in one number only; a fifth of the others is bad without a pattern.
    rng = np.random.default_rng(5)
    table = {"a": rng.random(12_000), "b": rng.random(12_000)}
    rare = table["a"] > 0.99
    rules = quality.learn_rules(table, rare | (rng.random(12_000) < 0.2))
    caught = np.any([np.all([c.holds(table[c.feature]) for c in rule], axis=0) for rule in rules], axis=0)
    assert (caught & rare).sum() > 0.95 * rare.sum() and (caught & ~rare).sum() < 0.001 * len(rare)


def test_language_models(spark, empty):
    english, german = "the quick brown fox jumps over the lazy dog near the river", "der schnelle braune fuchs springt über den faulen hund am fluss"
    mixed = lambda t, i: " ".join(sorted(t.split(), key=lambda w: xxhash.xxh64_intdigest(w, i)))
    rows = [(i, mixed(t, i), lang) for i in range(120) for t, lang in ((english, "en"), (german, "de"))]
    docs = spark.createDataFrame([*rows, (1, None, "en"), (2, "123 ...", "de"), (3, "den Hund", None)], "doc_id long, text string, lang string")
    models = language.fit_languages(docs.where("doc_id < 90"))
    found = docs.select("text", "lang", language.detect(F.col("text"), models, spark).alias("found")).collect()
    for r in found:
        wanted = "und" if r.text in (None, "123 ...") else r.lang or "de"
        assert r.found.lang == wanted and 0 <= r.found.score <= 1
    context = language.characters("the fo")
    total = sum(2.0 ** -(models.cross_entropy(np.append(context, np.uint32(c))) * (len(context) + 1) - models.cross_entropy(context) * len(context)) for c in {*language.characters(" ".join(x[1] for x in rows)).tolist()})
    assert (total > 0.9).all() and (total < 1.0001).all()  # the rest is left for unseen characters
    long = docs.where("doc_id < 90").withColumn("text", F.repeat(F.concat("text", F.lit(" "), F.col("doc_id").cast("string")), 50))
    short = language.fit_languages(long, length=30)
    assert max(map(len, (table for level in short.levels for table in level))) <= 2 * 90 * 30 and short.predict(english)[0] == "en"
    assert language.fit_languages(empty) is None
    assert docs.select(language.detect(F.col("text"), None, spark).alias("x")).where("x.lang != 'und'").count() == 0
