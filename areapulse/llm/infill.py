"""Fill-in-the-middle rows: documents cut into prefix, middle and suffix at token boundaries, and put in a new order.

Where the boundaries of a text lie is kept in a learned rank index.  Straight segments, each within a bounded error,
map the number of a boundary to its offset; a small residual for each boundary makes the answer exact.  A cut then
costs one look-up, and the index takes about a byte for each token however long the text is.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from areapulse.llm.common import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = "|".join((PREFIX, SUFFIX, MIDDLE))
ERROR = 127  # what a residual of one byte can hold


class RankIndex:
    """The offset of each of a text's boundaries, by its number.

    `starts` are the first boundaries of the segments, `slopes` their steps; offset = start's offset + slope * distance
    + residual.
    """

    def __init__(self, offsets: np.ndarray, error: int = ERROR):
        starts, slopes, at, reach = [], [], 0, 1024
        while at < len(offsets):
            slope, n = _longest_segment(offsets[at : at + reach], error)
            if n == reach and at + n < len(offsets):  # it may go on: look farther
                reach *= 4
                continue
            starts.append(at)
            slopes.append(slope)
            at, reach = at + n, 1024
        self.starts, self.slopes = np.array(starts), np.array(slopes)
        self.bases = offsets[self.starts]
        self.residuals = (offsets - self._predicted(np.arange(len(offsets)))).astype(np.int8 if error <= ERROR else np.int64)

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        own = np.searchsorted(self.starts, ranks, "right") - 1
        return self.bases[own] + np.rint(self.slopes[own] * (ranks - self.starts[own])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        return self._predicted(ranks) + self.residuals[ranks]


def _longest_segment(offsets: np.ndarray, error: int) -> tuple[float, int]:
    """Slope and length of the longest line from the first offset that stays within `error` of those it passes."""
    steps = np.arange(1, len(offsets))
    rise, slack = offsets[1:] - offsets[0], error - 0.5  # half a unit is left for rounding
    low, high = np.maximum.accumulate((rise - slack) / steps), np.minimum.accumulate((rise + slack) / steps)
    apart = low > high
    n = int(apart.argmax()) if apart.any() else len(steps)
    return (float(low[n - 1] + high[n - 1]) / 2 if n else 0.0), n + 1


def boundaries(text: str) -> np.ndarray:
    """Offsets, in code points, between which the tokens lie: runs of the letters A-Z and a-z, and single characters."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = (points | 32) - 97 < 26  # wraps around below "a"
    inner = np.flatnonzero(~(letter[1:] & letter[:-1])) + 1
    return np.concatenate([[0], inner, [len(points)]]) if len(points) else np.zeros(1, np.int64)


CUTS = StructType([StructField(x, LongType()) for x in ("n", "first", "second")])


@F.arrow_udf(CUTS)
def _cuts(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    """Tokens of each text, and the offsets of the cuts that the numbers `one` and `two` choose among its boundaries."""
    out = np.zeros((3, len(texts)), np.int64)
    for i, (text, a, b) in enumerate(zip(texts, one.to_numpy(), two.to_numpy())):
        index = RankIndex(boundaries(text.as_py()))
        total = len(index.residuals)
        out[0, i], out[1:, i] = total - 1, index.offsets(np.sort([a % total, b % total]))
    return pa.StructArray.from_arrays([pa.array(x) for x in out], CUTS.names)


def infill(text: Column, name: Column, *, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> Column:
    """A struct of form, output, n (tokens), prefix_chars and middle_chars for each text.

    All draws come from a digest of `seed` and `name`, so a row gets the same cuts in every run.  Form "psm" puts the
    prefix first, "spm" the suffix; "plain" leaves the text as it is and its lengths null: `plain_percent` of the rows,
    empty texts, and texts that hold one of the marks themselves.  A missing text is empty, a missing name an empty one.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(name.cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    plain = (text == "") | F.regexp_like(text, F.lit(MARK)) | (draw[2] % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")

    def laid_out(made: Column) -> Column:
        form, n, first, second = made["form"], made["cut"]["n"], made["cut"]["first"], made["cut"]["second"]
        piece = lambda start, end: F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))
        parts = {PREFIX: piece(F.lit(0), first), SUFFIX: piece(second, F.length(text)), MIDDLE: piece(first, second)}
        joined = lambda *order: F.concat(*(x for mark in order for x in (F.lit(mark), parts[mark])))
        output = F.when(form == "plain", text).when(form == "spm", joined(SUFFIX, PREFIX, MIDDLE)).otherwise(joined(PREFIX, SUFFIX, MIDDLE))
        marked = lambda x: F.when(form != "plain", x)
        return F.struct(form.alias("form"), output.alias("output"), n.alias("n"), marked(first).alias("prefix_chars"), marked(second - first).alias("middle_chars"))

    # A transform over one element binds form and cuts to a name, so that they are worked out once.
    chosen = F.struct(form.alias("form"), _cuts(text, draw[0], draw[1]).alias("cut"))
    return F.element_at(F.transform(F.array(chosen), laid_out), 1)


def restored(output: Column, form: Column) -> Column:
    """The text that `infill` started from."""
    parts = F.split(output, MARK)
    at = lambda *order: F.concat(*(F.get(parts, F.lit(i)) for i in order))
    return F.when(form == "plain", output).when(form == "spm", at(2, 3, 1)).otherwise(at(1, 3, 2))


def infill_documents(docs: DataFrame, **options: int) -> DataFrame:
    """`docs` with each text laid out for infilling, and its `form`; a column of that name is replaced."""
    rows = docs.select(F.struct("*").alias("row"), infill(F.col("text"), F.col("doc_id"), **options).alias("made"))
    kept = [F.col("made.output" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns if c.lower() != "form"]
    return rows.select(*kept, "made.form")


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and laid out, with digests of the output and of the text rebuilt from it."""
    rows = read_table(spark, folder, "documents").select("doc_id", infill(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    digest = lambda x, name: F.sha2(x, 256).alias(name)
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output"), "output_sha256"), digest(restored(F.col("output"), F.col("form")), "restored_sha256"))
