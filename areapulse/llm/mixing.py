"""A mix of sources in given proportions, dealt to output shards by a splitting tree.

Each source is cut into blocks of documents.  Its target says how many blocks the mix draws, some of them twice.  A
tree then splits these quotas among the output shards: at each node a multivariate hypergeometric draw says how many
blocks of each source go left.  The shards take disjoint stretches of each source's permuted blocks, and every shard
is shuffled by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.llm.common import read_table, stored

WEIGHTS = (3, 1, 2)
BLOCKS = 1024
BROADCAST_SOURCES = 512


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Split `share` times all sizes by weight; what a source gets above `most` times its size goes to the others."""
    targets, rest, free = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
            rest -= targets[i]
        free -= full or free
    return targets


def draw_blocks(sizes: np.ndarray, order: np.ndarray, target: float) -> np.ndarray:
    """How often each block is drawn: all blocks as often as the target allows, then blocks in `order` while they fit."""
    total = sizes.sum()
    whole = int(target // total) if total else 0
    times, rest = np.full(len(sizes), whole), target - whole * total
    for i in order:
        if 0 < sizes[i] <= rest:
            times[i] += 1
            rest -= sizes[i]
    left = [i for i in order if times[i] == whole and 0 < sizes[i] < 2 * rest]
    if left:
        times[min(left, key=lambda i: abs(sizes[i] - rest))] += 1
    return times


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Deal `quotas` (blocks of each source) to shards of equal block counts; one row for each shard."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    part = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(part, left, random), split_quotas(quotas - part, shards - left, random)])


def mixed_rows(
    docs: DataFrame, *, size: Column, source: Column, identity: list[str], share: float = 1.5, most: float = 2.0, shards: int = 64, seed: int = 17
) -> DataFrame:
    """`docs` as a struct `row` with its `size`, its source's `source_size` and `target`, and `outputs`.

    `outputs` lists the output shards that take the row: none, one, or two for a row that the mix repeats.  Sources in
    code point order, missing last, weigh 3, 1, 2 and so on.  Rows with equal `identity` columns go together.  The same
    rows give the same mix, in whatever order or partitions they come.  The driver holds a few numbers for each source.
    """
    spark = docs.sparkSession
    block = F.pmod(F.xxhash64(*identity), F.lit(BLOCKS)).cast("int")
    rows = docs.select(F.struct("*").alias("row"), size.alias("size"), source.alias("_source"), block.alias("_block"))
    blocks = stored(rows.groupBy("_source", "_block").agg(F.sum("size").alias("size")), "blocks")
    sums = sorted(((r[0], r[1]) for r in blocks.groupBy("_source").agg(F.sum("size")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    targets = source_targets([n for _, n in sums], [WEIGHTS[i % 3] for i in range(len(sums))], share, most)
    sources = spark.createDataFrame([(i, s, n, t) for i, ((s, n), t) in enumerate(zip(sums, targets))], "_no int, _name string, source_size long, target double")

    def draw(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("_block")
        random = np.random.default_rng([seed, key[0]])
        times = draw_blocks(own["size"].to_numpy(), random.permutation(len(own)), targets[key[0]])
        drawn = np.repeat(own["_block"].to_numpy(), times)
        return pd.DataFrame({"_no": key[0], "_block": drawn, "turn": random.permutation(len(drawn))})

    named = lambda df: df.join(F.broadcast(sources) if len(sums) <= BROADCAST_SOURCES else sources, F.col("_source").eqNullSafe(F.col("_name"))).drop("_source", "_name")
    draws = stored(named(blocks).groupBy("_no").applyInPandas(draw, "_no int, _block int, turn long"), "draws")
    quotas = np.zeros(len(sums), np.int64)
    for no, n in draws.groupBy("_no").count().collect():
        quotas[no] = n
    ends = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0)

    @F.arrow_udf("int")
    def output(no: pa.Array, turn: pa.Array) -> pa.Array:
        return pa.array([int(np.searchsorted(ends[:, s], t, "right")) for s, t in zip(no.to_pylist(), turn.to_pylist())], pa.int32())

    dealt = draws.groupBy("_no", "_block").agg(F.sort_array(F.collect_list(output("_no", "turn"))).alias("outputs"))
    dealt = F.broadcast(dealt) if len(sums) <= BROADCAST_SOURCES else dealt
    return named(rows).join(dealt, ["_no", "_block"], "left").select(
        "row", "size", "source_size", "target", F.coalesce("outputs", F.array().cast("array<int>")).alias("outputs")
    )


def mix_documents(docs: DataFrame, *, shards: int = 64) -> DataFrame:
    """The mix itself: rows of `docs`, left out or repeated, shuffled within each output shard; columns as they are."""
    rows = mixed_rows(docs, size=word_count(F.col("text")), source=F.col("source"), identity=["doc_id", "text"], shards=shards)
    taken = rows.select("row", F.posexplode("outputs").alias("_turn", "_output"))
    pieces = max(1, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)  # of each output shard
    return taken.repartition("_output", F.pmod(F.xxhash64("row.doc_id"), F.lit(pieces))).sortWithinPartitions("_output", F.xxhash64("row.doc_id", "_turn")).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes and into which output shards, with the size and target of its source."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text"))
    rows = mixed_rows(docs, size=F.col("size"), source=F.col("source"), identity=["doc_id", "text"])
    return rows.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("outputs")).alias("taken"), "outputs")
