"""Quality rules: text statistics and a decision list learned from labelled documents.

Statistics come from one pass over each whole text.  Sequential covering learns the list: a rule is grown one
threshold at a time on two thirds of the labelled rows, pruned on the rest, and kept while it is precise enough
there; the rows that it covers are set aside before the next rule is grown, until no precise rule is left.  The result is an ordered conditional
expression that Spark evaluates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from areapulse.llm.common import covered, hash_sample, read_table, stored, window_hashes, word_hashes

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_upper", "n_digits", "n_stops", "n_lines", "n_distinct_words",
)
REPEAT_WIDTH = 8


def measure(text: bytes | None) -> tuple[int, ...]:
    """The STATISTICS of one UTF-8 text; all zero if it is missing or has no word (but for its symbols and lines)."""
    text = text or b""
    words = text.split()
    letters = np.frombuffer(b"".join(words), np.uint8)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    repeated = 0
    if len(words) > REPEAT_WIDTH:
        windows = window_hashes(word_hashes(words), REPEAT_WIDTH)
        order = np.argsort(windows)
        same = np.diff(windows[order]) == 0
        if same.any():
            twice = np.append(same, False) | np.insert(same, 0, False)
            repeated = int(covered(order[twice], REPEAT_WIDTH, len(words)).sum())
    return (
        len(words),
        int(((letters & 0xC0) != 0x80).sum()),
        sum(text.count(x) for x in (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")),
        len(lines) - len(set(lines)),
        repeated,
        int(((letters >= 65) & (letters <= 90)).sum()),
        int(((letters >= 48) & (letters <= 57)).sum()),
        sum(text.count(x) for x in (b".", b"!", b"?")),
        len(lines),
        len(set(words)),
    )


@F.arrow_udf(StructType([StructField(x, LongType()) for x in STATISTICS]))
def _statistics(texts: pa.Array) -> pa.Array:
    rows = np.array([measure(x.as_py()) for x in texts], np.int64).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(STATISTICS))], list(STATISTICS))


def text_statistics(text: Column) -> Column:
    """A struct of STATISTICS for a text column."""
    return _statistics(text.cast("binary"))


def features(stats: Column) -> dict[str, Column]:
    """What rules may test: sizes, and shares that do not depend on the length of the text."""
    words, chars = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["word_chars"], F.lit(1))
    return {
        "n_words": stats["n_words"].cast("double"),
        "word_length": stats["word_chars"] / words,
        "symbols_per_word": stats["n_symbols"] / words,
        "repeated_share": stats["n_repeat_words"] / words,
        "repeated_lines": stats["n_dup_lines"] / F.greatest(stats["n_lines"], F.lit(1)),
        "upper_share": stats["n_upper"] / chars,
        "digit_share": stats["n_digits"] / chars,
        "sentence_ends": stats["n_stops"] / words,
        "distinct_share": stats["n_distinct_words"] / words,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, values: Column) -> Column:
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for c in rule:
        out &= c.holds(table[c.feature])
    return out


def _best(name: str, values: np.ndarray, bad: np.ndarray, barred: set[tuple[str, bool]]) -> tuple[float, Condition | None]:
    """The condition on one feature with the highest information gain, of all thresholds between two different values."""
    order = np.argsort(values, kind="stable")
    values, hits = values[order], np.cumsum(bad[order])
    at = np.flatnonzero(values[:-1] < values[1:])
    best, gain = None, 1e-9
    for above in (False, True):
        if (name, above) in barred or not len(at):
            continue
        hit, n = (hits[-1] - hits[at], len(values) - 1 - at) if above else (hits[at], at + 1)
        gains = hit * (np.log2(np.maximum(hit, 1) / n) - np.log2(hits[-1] / len(values)))
        if gains[i := int(gains.argmax())] > gain:
            best, gain = Condition(name, above, float(values[at[i]])), float(gains[i])
    return gain, best


def _grown(table: dict[str, np.ndarray], bad: np.ndarray, most: int, barred: set[tuple[str, bool]]) -> Rule:
    """Add the threshold with the highest information gain until the rule covers no good row; it may not begin with one of `barred`."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (inside & bad).any() and (inside & ~bad).any():
        found = [_best(name, values[inside], bad[inside], set() if rule else barred) for name, values in table.items()]
        best = max(found, key=lambda x: (x[1] is not None, x[0]))[1]
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(table[best.feature])
    return rule


def _by_chance(hit: int, n: int, share: float) -> float:
    """Upper bound of the chance that at least `hit` of `n` rows are bad if the given share of all rows is."""
    p = hit / max(1, n)
    if p <= share:
        return 1.0
    return float(np.exp(-n * (p * np.log(p / share) + ((1 - p) * np.log((1 - p) / (1 - share)) if p < 1 else 0.0))))


def _centred(rule: Rule, table: dict[str, np.ndarray]) -> Rule:
    """The rule with each threshold half way between the rows that it covers and the nearest that it leaves."""
    out = []
    for c in rule:
        values = table[c.feature]
        covers = _covers(rule, table, len(values))
        inside, outside = values[covers], values[~c.holds(values)]
        if len(inside) and len(outside):
            c = Condition(c.feature, c.above, float(inside.min() + outside.max() if c.above else inside.max() + outside.min()) / 2)
        out.append(c)
    return tuple(out)


def learn_rules(
    table: dict[str, np.ndarray], bad: np.ndarray, *, max_conditions: int = 4, min_precision: float = 0.95, max_chance: float = 1e-4
) -> list[Rule]:
    """An ordered list of rules that cover the bad rows.

    Every third row is held back for pruning.  A rule joins the list only if at least `min_precision` of the held-back
    rows that it covers are bad, and are so by chance in at most `max_chance` of cases, so that good documents stay.
    After a rule that fails this, the next one must begin with another feature or direction; the search ends when none
    is left.  No labels, or no bad ones: no rules.
    """
    rules: list[Rule] = []
    keep, grown = np.ones(len(bad), bool), np.arange(len(bad)) % 3 != 2
    part = lambda rows: {k: v[rows] for k, v in table.items()}
    barred: set[tuple[str, bool]] = set()
    while (keep & grown & bad).any():
        learned, rows = keep & grown, keep & ~grown
        rule = _grown(part(learned), bad[learned], max_conditions, barred)
        if not rule:
            break
        first, judged, truth = (rule[0].feature, rule[0].above), part(rows), bad[rows]

        def worth(r: Rule) -> float:
            inside = _covers(r, judged, len(truth))
            return float((inside & truth).sum() - (inside & ~truth).sum()) / max(1, inside.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        rule = _centred(rule, part(learned))
        inside = _covers(rule, judged, len(truth))
        hit, n = int((inside & truth).sum()), int(inside.sum())
        if n and hit >= min_precision * n and _by_chance(hit, n, truth.mean()) <= max_chance:
            rules.append(rule)
            keep &= ~_covers(rule, table, len(bad))
            barred = set()
        else:
            barred.add(first)
    return rules


def rules_expression(rules: list[Rule], values: dict[str, Column]) -> Column:
    """True for a document that no rule rejects; rules apply in order."""
    out = None
    for rule in rules:
        test = F.lit(True)
        for c in rule:
            test = test & c.column(values[c.feature])
        out = F.when(test, False) if out is None else out.when(test, False)
    return F.lit(True) if out is None else out.otherwise(True)


def fit(rated: DataFrame, *, stats: str, label: str, key: str, max_labelled: int = 50_000) -> list[Rule]:
    """Learn rules from rows with statistics and a 0/1 quality label that pass the fixed limits.

    At most `max_labelled` rows are fetched, chosen by the hash of their key: the same ones on each run.
    """
    values = features(F.col(stats))
    known = hash_sample(rated.where(F.col(label).isNotNull() & ~base_failed(F.col(stats))), key, max_labelled)
    rows = known.select(F.xxhash64(F.col(key)).alias("_order"), (F.col(label) == 0).cast("double").alias("_bad"), *(v.alias(k) for k, v in values.items())).toPandas()
    rows = rows.sort_values(["_order", "_bad", *values])
    return learn_rules({k: rows[k].to_numpy(float) for k in values}, rows["_bad"].to_numpy(float) > 0)


def base_failed(stats: Column) -> Column:
    """Too short, or more than 30 percent of its words lie in repeated passages."""
    return (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])


def _labels(labels: DataFrame) -> DataFrame:
    """One label for each document: the lowest, if there are several."""
    return labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_labelled")).agg(F.min("quality").alias("_quality"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, whether it fails the fixed limits, and whether the learned rules keep it.

    A missing text counts as empty and fails.  Labels of unknown documents are not used.
    """
    rated = stored(read_table(spark, folder, "documents").select("doc_id", text_statistics(F.col("text")).alias("stats")), "statistics")
    labelled = rated.join(_labels(read_table(spark, folder, "labels")), F.col("doc_id") == F.col("_labelled"))
    rules = fit(labelled, stats="stats", label="_quality", key="doc_id")
    stats = F.col("stats")
    failed = base_failed(stats)
    return rated.select(
        "doc_id", *(stats[x].alias(x) for x in STATISTICS[:5]), failed.alias("base_failed"),
        (~failed & rules_expression(rules, features(stats))).alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, *, max_labelled: int = 50_000) -> DataFrame:
    """The rows of `docs` that pass the fixed limits and the rules learned from `labels`; columns as they are.

    At most `max_labelled` labels are used, chosen by the hash of their doc_id.  Their texts are stored first, so that
    learning measures these alone; every other text is measured once.  A missing text counts as empty and goes.
    """
    stats = text_statistics(F.col("text"))
    known = F.broadcast(hash_sample(_labels(labels), "_labelled", max_labelled))
    texts = stored(docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("_labelled")), "labelled")
    measured = stored(texts.select("doc_id", "_quality", stats.alias("stats")), "measured")
    rules = fit(measured, stats="stats", label="_quality", key="doc_id")
    rated = docs.select(F.struct("*").alias("row"), stats.alias("stats"))
    return rated.where(~base_failed(F.col("stats")) & rules_expression(rules, features(F.col("stats")))).select("row.*")
