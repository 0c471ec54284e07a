"""Helpers shared by the corpus operators: stored intermediate tables and rolling word hashes."""

from __future__ import annotations

import uuid

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.sources.workspace import checkpoint_root, remove_at_exit

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor reaches, so a lost executor costs only its own tasks.  The
    shuffle files behind the table are dropped once it is written, and the table when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def hash_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """`rows` if they are no more than `most`, else about that many of them, the same ones on each run.

    The hash of the key decides on each row where it lies, so no task and no driver gathers more than the sample.
    """
    n = rows.count()
    if n <= most:
        return rows
    margin = max(0.0, 1 - 5 / most**0.5)  # chance leaves the sample within the bound
    return rows.where(F.xxhash64(key) < F.lit(round((1 << 64) * most * margin / n) - (1 << 63)))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash for each run of `width` consecutive words; empty if there are fewer.

    Windows double in width at each step, so the cost grows with the logarithm of `width`.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, done, power, span = None, 0, hashes, 1
    while True:
        if width & span:
            part = power[done : done + n]
            total = part if total is None else _joined(total, part)
            done += span
        span *= 2
        if span > width:
            return total
        power = _joined(power[: len(power) - span // 2], power[span // 2 :])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of each two runs of words that follow one another, from the hashes of both."""
    out = left * MIX[0]
    out ^= out >> np.uint64(29)
    out += right
    out *= MIX[1]
    out ^= out >> np.uint64(32)
    return out


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of `n` words lie inside a window of `width` words that begins at one of `starts`."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + width, n), -1)
    return np.cumsum(edge[:n]) > 0
