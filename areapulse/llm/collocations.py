"""Phrases whose words stand together far more often than chance would have it.

Frequent phrases are counted exactly over all texts.  Words are counted first.  Then each place in a text gives one window
of up to five frequent words, and the windows are sorted: all places of a phrase lie together there, as the beginnings of
windows.  So the rows to sort grow with the number of words, however many phrases are frequent.

The counts are then laid out as two sorted streams.  In prefix order the beginnings of a phrase come before it and what
extends it to the right comes after; in suffix order the same holds for its endings and for what extends it to the left.
One pass over each stream gives the counts of all parts and extensions, and a merge join of both streams puts them together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain, count, islice
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.llm.common import read_table, stored
from areapulse.operators.rank import top_n_per_group

LONGEST = 5
COUNTS = "lang string, phrase string, n long"
CHUNK_WORDS = 1 << 22
WINDOWS_AT_ONCE = 1 << 20
PART_WORDS = 1 << 21
MAX_BITS = 13  # beyond that, parts grow and are sorted on disk
#: ASCII letters in lower case, and every mark that ends a piece as a full stop.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9)


def _text(word: bytes) -> str:
    return word.decode("utf-8", "replace")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """For some million words of one language at a time: the different words, and the number of each word in a row.

    Number 0 is a full stop, which stands between pieces and at the end.
    """
    held, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            numbers, rows = held.setdefault(lang, (defaultdict(count(1).__next__, {b".": 0}), []))
            words = text.as_py().translate(PLAIN).replace(b".", b" . ").split()
            words.append(b".")
            rows.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            size += len(words)
            if size >= CHUNK_WORDS:
                yield from ((lang, list(numbers), np.concatenate(rows)) for lang, (numbers, rows) in held.items())
                held, size = {}, 0
    yield from ((lang, list(numbers), np.concatenate(rows)) for lang, (numbers, rows) in held.items())


def _word_counts(texts: DataFrame, at_least: int) -> DataFrame:
    """(lang, phrase, n) for each frequent word, and with an empty phrase the number of all words of each language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, row in _chunks(batches):
            times = np.bincount(row, minlength=len(words))
            times[0] = np.count_nonzero(row)
            made = [pa.repeat(lang, len(words)), pa.array(["", *map(_text, words[1:])]), pa.array(times)]
            yield pa.RecordBatch.from_arrays(made, ["lang", "phrase", "n"])

    found = texts.mapInArrow(counted, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(found.where((F.col("n") >= at_least) | (F.col("phrase") == "")), "words")


class Layout:
    """Windows of five word numbers up to `most`, as two or three integers of 64 bits that sort like the words.

    The first integer has the first two words.  Numbers take no more bits than they need, which keeps the rows small.
    """

    def __init__(self, most: int) -> None:
        self.width = max(1, most.bit_length())
        self.sizes = (2, 3) if 3 * self.width < 64 else (2, 2, 1)
        self.keys = [f"key{i}" for i in range(len(self.sizes))]

    def packed(self, words: list[np.ndarray]) -> list[np.ndarray]:
        words = iter(words)
        return [reduce(lambda x, y: x << self.width | y, islice(words, size)) for size in self.sizes]

    def words(self, keys: list[np.ndarray]) -> list[np.ndarray]:
        mask = (1 << self.width) - 1
        return [key >> self.width * i & mask for key, size in zip(keys, self.sizes) for i in reversed(range(size))]


def _windows(numbers: np.ndarray, layout: Layout) -> Iterator[pa.RecordBatch]:
    """The different windows in a row of word numbers, sorted, with how often each stands there.

    A window has the five words from one place on, or those before the first zero, if these are two or more.
    """
    numbers = np.concatenate([numbers, np.zeros(LONGEST - 1, np.int64)])
    for start in range(0, len(numbers) - LONGEST + 1, WINDOWS_AT_ONCE):
        part = numbers[start : start + WINDOWS_AT_ONCE + LONGEST - 1]
        at = np.flatnonzero((part[: 1 - LONGEST] > 0) & (part[1 : 2 - LONGEST] > 0))
        if not len(at):
            continue
        words = [part[at], part[at + 1]]
        for i in range(2, LONGEST):
            words.append(np.where(words[-1] > 0, part[at + i], 0))
        keys = layout.packed(words)
        order = np.lexsort(keys[::-1])
        keys = [x[order] for x in keys]
        first = np.flatnonzero(np.concatenate([[True], np.any([x[1:] != x[:-1] for x in keys], axis=0)]))
        times = np.diff(first, append=len(at))
        yield pa.RecordBatch.from_arrays([*(pa.array(x[first]) for x in keys), pa.array(times)], [*layout.keys, "n"])


def _beginnings(batches: Iterator[pa.RecordBatch], layout: Layout, at_least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The frequent beginnings of two to five words of sorted windows: the numbers of their words, and their counts.

    Equal beginnings lie together.  Those still open at the end of a batch go on into the next as one row for each length.
    """
    still_open = np.zeros((LONGEST + 1, 0), np.int64)
    for batch in chain(batches, [None]):
        if batch is None:  # a word that no window has ends what is open
            rows = np.array([[-1]] * LONGEST + [[0]])
        elif batch.num_rows:
            *keys, n = (x.to_numpy() for x in batch.columns)
            rows = np.array([*layout.words(keys), n])
        else:
            continue
        rows = np.concatenate([still_open, rows], axis=1)
        changes, totals = rows[:LONGEST, 1:] != rows[:LONGEST, :-1], []
        new = changes[0]
        for size in range(2, LONGEST + 1):
            new = new | changes[size - 1]
            first = np.concatenate([[0], np.flatnonzero(new) + 1])
            total = np.add.reduceat(rows[LONGEST], first)
            often = np.flatnonzero((total[:-1] >= at_least) & (rows[size - 1, first[:-1]] > 0))
            if len(often):
                yield rows[:size, first[often]].T, total[often]
            totals.append(total[-1])
        still_open = np.repeat(rows[:, -1:], LONGEST - 1, axis=1)
        for i in range(LONGEST - 2):
            still_open[i + 2 : LONGEST, i] = 0
        still_open[LONGEST] = -np.diff(totals, append=0)


def frequent_phrases(texts: DataFrame, at_least: int, *, bits: int | None = None) -> DataFrame:
    """(lang, phrase, n) for each phrase of up to five words that stands at least `at_least` times in `texts` (lang, text).

    A phrase lies within one piece of a text.  The row with an empty phrase has the number of all words of its language.
    Windows are sorted in 2 ** `bits` parts, by default as many as keep a part at two million words or fewer.
    """
    counts = _word_counts(texts, at_least)
    if bits is None:
        words = counts.where("phrase = ''").agg(F.sum("n")).first()[0] or 0
        bits = min(MAX_BITS, ceil(log2(max(1, words / PART_WORDS))))
    # A phrase is frequent only if all its words are, so these alone get numbers; a language may hold spaces, a word may not.
    frequent = counts.where("phrase != ''").select(F.concat_ws(" ", "lang", "phrase").alias("name")).toArrow()
    layout = Layout(len(frequent))
    names = texts.sparkSession.sparkContext.broadcast(frequent["name"].combine_chunks())

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, row in _chunks(batches):
            known = pc.index_in(pa.array([f"{lang} {_text(x)}" for x in words]), value_set=names.value)
            yield from _windows((known.fill_null(-1).to_numpy().astype(np.int64) + 1)[row], layout)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, times in _beginnings(batches, layout, at_least):
            parts = [[x.rsplit(" ", 1) for x in names.value.take(pa.array(row - 1)).to_pylist()] for row in numbers]
            made = [pa.array([x[0][0] for x in parts]), pa.array([" ".join(word for _, word in x) for x in parts]), pa.array(times)]
            yield pa.RecordBatch.from_arrays(made, ["lang", "phrase", "n"])

    made = texts.mapInArrow(windows, ", ".join(f"{x} long" for x in [*layout.keys, "n"]))
    longer = made.repartition(1 << bits, layout.keys[0]).sortWithinPartitions(*layout.keys).mapInArrow(summed, COUNTS)
    return stored(longer, "phrases").unionByName(counts)


def _stream(phrases: DataFrame, words: Column, parts: str, longer: str) -> DataFrame:
    """`phrases` in the order of `words`, each with the counts of its first 1, 2, ... words and of its commonest extension."""
    keys = [f"_w{i}" for i in range(LONGEST)]
    rows = phrases.select("lang", "phrase", "n", F.size(words).alias("_size"), *(F.get(words, F.lit(i)).alias(k) for i, k in enumerate(keys)))
    rows = rows.repartition("lang", keys[0]).sortWithinPartitions("lang", *keys)
    size, counts, extended = F.col("_size"), [], F.lit(None)
    for i in range(1, LONGEST):
        same = Window.partitionBy("lang", *keys[:i])
        counts.append(F.max(F.when(size == i, F.col("n"))).over(same))
        extended = F.when(size == i, F.max(F.when(size == i + 1, F.col("n"))).over(same)).otherwise(extended)
    return rows.select("lang", "phrase", "n", size.alias("size"), F.array(*counts).alias(parts), extended.alias(longer))


def collocations(texts: DataFrame, *, at_least: int = 100, contained_percent: int = 100, bits: int | None = None) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) for the phrases of two to five words in `texts` (lang, text).

    a is how often the phrase stands there, l and r how often its two parts do, n the number of words of the language.
    The score is 1000 * a * n / (l * r), rounded down, for the cut into parts where it is lowest (the earliest of
    these).  A phrase is left out if a longer one holds it in at least `contained_percent` of its places.  Missing texts
    have no words, and a missing language is "und".  Counts are exact for every size of corpus.
    """
    texts = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).where("text is not null")
    found = frequent_phrases(texts, at_least, bits=bits)
    words, phrases = F.split("phrase", " "), found.where("phrase != ''")
    before = _stream(phrases, words, "begins", "right").where("size > 1")
    after = _stream(phrases, F.reverse(words), "ends", "left").where("size > 1").drop("n", "size")
    both = before.withColumnRenamed("n", "a").hint("merge").join(after, ["lang", "phrase"])
    longer = F.greatest(F.coalesce("left", F.lit(0)), F.coalesce("right", F.lit(0)))
    both = both.where(100 * longer < contained_percent * F.col("a"))
    both = both.join(F.broadcast(found.where("phrase = ''").select("lang", F.col("n"))), "lang")
    exact = lambda x: x.cast("decimal(19,0)")

    def cut(i: Column) -> Column:
        l, r = F.get("begins", i - 1), F.get("ends", F.col("size") - i - 1)
        score = F.call_function("div", exact(F.col("a")) * exact(F.col("n")) * F.lit(1000), exact(l) * exact(r))
        return F.struct(score.alias("score"), i.alias("at"), l.alias("l"), r.alias("r"))

    lowest = F.array_min(F.transform(F.sequence(F.lit(1), F.col("size") - 1), cut))
    return both.select("lang", "phrase", "a", "n", lowest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def strongest_collocations(texts: DataFrame, *, first: int = 2000, **options: int) -> DataFrame:
    """The `first` collocations of each language by score, then by count and phrase, with their `rank`."""
    order = [("score", True), ("a", True), ("phrase", False)]
    top = top_n_per_group(collocations(texts, **options), ["lang"], first, order, pos_col="rank")
    return top.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language over all documents."""
    return strongest_collocations(read_table(spark, folder, "documents"))
