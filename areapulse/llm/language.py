"""Language identification by character models with interpolated Kneser-Ney smoothing.

The models are trained on a bounded sample of labelled documents.  For each order one sorted array holds the hashes of
the n-grams of all languages, with a column of probabilities for each language, so one search serves them all.  The
prediction is the language with the lowest cross-entropy per character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.llm.common import read_table

ORDER = 5
UNKNOWN = "und"
PRIME = np.uint64(0x9E3779B97F4A7C15)
PIECE = 1 << 18
LETTERS: list[np.ndarray] = []


def characters(text: str | None) -> np.ndarray:
    """Lower-case code points, each run of other characters as one blank; empty if there is no letter."""
    if not LETTERS:
        LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    letter = LETTERS[0][codes]
    if not letter.any():
        return codes[:0]
    return np.where(letter, codes, 32)[letter | np.insert(letter[:-1], 0, False)].astype(np.uint32)


def windows(codes: np.ndarray, order: int) -> np.ndarray:
    """For each character a row with it and the `order` - 1 before it; the text follows a blank."""
    return sliding_window_view(np.concatenate([np.full(order - 1, 32, np.uint32), codes]), order)


def hashes(grams: np.ndarray) -> np.ndarray:
    out = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        out = out * PRIME + column + np.uint64(1)
    return out


def _found(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


class LanguageModels:
    """Probabilities of all n-grams of a sample, under each language."""

    def __init__(self, names: list[str], samples: list[list[np.ndarray]], order: int = ORDER):
        self.names, self.order, self.sharpness, self.limits = names, order, 1.0, np.full(len(names), np.inf)
        grams = np.concatenate([windows(x, order) for own in samples for x in own])
        language = np.repeat(np.arange(len(names)), [sum(map(len, own)) for own in samples])
        levels = []
        counts, which = np.ones(len(grams), np.int64), language
        for k in range(order, 0, -1):
            _, first, inverse = np.unique(hashes(grams), return_index=True, return_inverse=True)
            table = np.bincount(inverse * len(names) + which, counts, len(first) * len(names)).reshape(-1, len(names))
            levels.append((grams[first], table))
            row, which = np.nonzero(table)  # lower orders count the different characters that an n-gram follows
            grams, counts = levels[-1][0][row, 1:], np.ones(len(row), np.int64)
        self.unseen = np.full(len(names), -np.log2(len(levels[-1][0]) + 1.0))
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        lower = None
        for grams, counts in reversed(levels):
            once, twice = (counts == 1).sum(axis=0), (counts == 2).sum(axis=0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.95)
            contexts, inverse = np.unique(hashes(grams[:, :-1]), return_inverse=True)
            total, kinds = np.zeros((len(contexts), len(names))), np.zeros((len(contexts), len(names)))
            np.add.at(total, inverse, counts)
            np.add.at(kinds, inverse, counts > 0)
            rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            under = np.exp2(self.unseen) if lower is None else lower[1][np.searchsorted(lower[0], hashes(grams[:, 1:]))]
            lower = hashes(grams), np.maximum(counts - discount, 0) / np.maximum(total[inverse], 1) + rest[inverse] * under
            self.levels.insert(0, (lower[0], np.log2(lower[1]).astype(np.float32), contexts, np.log2(rest).astype(np.float32)))

    def cross_entropy(self, codes: np.ndarray) -> np.ndarray:
        """Bits per character of a text under each language."""
        bits = np.zeros(len(self.names))
        rows = windows(codes, self.order)
        for start in range(0, len(rows), PIECE):
            left = rows[start : start + PIECE]
            for k, (grams, logp, contexts, rest) in zip(range(self.order, 0, -1), self.levels):
                at, hit = _found(grams, hashes(left[:, -k:]))
                bits -= logp[at[hit]].sum(axis=0, dtype=float)
                if hit.all():
                    break
                left = left[~hit]
                at, hit = _found(contexts, hashes(left[:, -k:-1]))
                bits -= rest[at[hit]].sum(axis=0, dtype=float)
            else:
                bits -= len(left) * self.unseen
        return bits / max(1, len(codes))

    def calibrate(self, samples: list[list[np.ndarray]]) -> None:
        """Fit how sharply scores follow the cross-entropies, and the highest one that each language still accepts."""
        found = [(i, self.cross_entropy(x)) for i, own in enumerate(samples) for x in own]
        if found:
            truth, bits = np.array([i for i, _ in found]), np.array([x for _, x in found])
            grid = np.exp2(np.arange(0, 8))
            self.sharpness = float(max(grid, key=lambda s: np.log(shares(bits, s)[np.arange(len(truth)), truth] + 1e-9).sum()))
            for i in np.unique(truth):
                self.limits[i] = 1.1 * np.quantile(bits[truth == i, i], 0.995)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """A language, how sure it is (0 to 1), and whether the text is close enough to what the model knows."""
        codes = characters(text)
        if not len(codes) or not self.names:
            return UNKNOWN, 0.0, False
        bits = self.cross_entropy(codes)
        best = int(bits.argmin())
        return self.names[best], float(shares(bits[None], self.sharpness)[0, best]), bool(bits[best] <= self.limits[best])


def shares(bits: np.ndarray, sharpness: float) -> np.ndarray:
    weights = np.exp2(sharpness * (bits.min(axis=1, keepdims=True) - bits))
    return weights / weights.sum(axis=1, keepdims=True)


def fit_languages(docs: DataFrame, *, text: str = "text", label: str = "lang", sample: int = 240, length: int = 20_000) -> LanguageModels | None:
    """Models from at most `sample` documents of each language, those with the smallest hashes; None without any.

    A longer text gives `length` characters from a place that its hash picks, so the models, and what is fetched for
    them, stay bounded however long the texts are.  Every fourth one is held back for calibration.  Missing labels and texts are left out.
    """
    key = F.xxhash64(text, label)
    known = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    first = known.select(F.col(label).alias("name"), key.alias("key")).distinct()
    first = first.withColumn("n", F.row_number().over(Window.partitionBy("name").orderBy("key"))).where(F.col("n") <= sample)
    start = F.pmod(key, F.greatest(F.char_length(text) - length, F.lit(0)) + 1) + 1
    rows = known.select(F.col(label).alias("name"), F.substr(text, start.cast("int"), F.lit(length)).alias("text"), key.alias("key"))
    rows = rows.join(F.broadcast(first.select("name", "key")), ["name", "key"]).dropDuplicates(["name", "key"])
    own: dict[str, list[np.ndarray]] = {}
    for r in sorted(rows.collect(), key=lambda r: (r.name, r.key)):
        if len(codes := characters(r.text)):
            own.setdefault(r.name, []).append(codes)
    if not own:
        return None
    models = LanguageModels(list(own), [[x for i, x in enumerate(texts) if i % 4 != 3] for texts in own.values()])
    models.calibrate([texts[3::4] for texts in own.values()])
    return models


def detect(text: Column, models: LanguageModels | None, spark: SparkSession) -> Column:
    """A struct of lang, score and accepted; `und` with score 0 for texts without a letter, or without any model."""
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf("struct<lang: string, score: double, accepted: boolean>")
    def of(texts: pa.Array) -> pa.Array:
        known = shared.value
        out = [known.predict(x.as_py()) if known else (UNKNOWN, 0.0, False) for x in texts]
        kinds = (("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_()))
        return pa.StructArray.from_arrays([pa.array([x[i] for x in out], t) for i, (_, t) in enumerate(kinds)], [n for n, _ in kinds])

    return of(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document.  A quarter of them, chosen by doc_id, is held out: nothing is learned from it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    models = fit_languages(docs.where(part != 2))
    found = docs.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), detect(F.col("text"), models, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
