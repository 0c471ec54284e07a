"""Tasks hold about the same number of rows however large the tables are."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from areapulse.operators.dedup import deal_by_key, latest_issue
from areapulse.plans.flows import area_pair_sums
from areapulse.plans.series import latest_values
from areapulse.plans.study import Study
from areapulse.sources.keyed import KeyedTable
from areapulse.sources.schemas import BLOCK_RESIDENCE
from areapulse.sources.tables import read_source_file, write_delimited


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_larger_tables_get_more_partitions(spark):
    dealt = deal_by_key(spark.range(1000).select((F.col("id") % 500).alias("k")), ["k"], task_rows=10)
    where = dealt.select("k", F.spark_partition_id().alias("p"))
    assert dealt.rdd.getNumPartitions() == 100
    assert where.distinct().count() == 500


def test_merges_sort_rows_only_after_they_are_dealt(spark):
    seen = []

    def resolve(df):
        out = latest_issue(df, ["k"], "d")
        seen.append(plan(out))
        return out

    table = KeyedTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), ["k"])
    for issue in ("1", "2"):
        table.merge(spark.range(20).select((F.col("id") % 7).alias("k"), F.lit(issue).alias("d")), resolve)
    assert [tuple(r) for r in table.read().orderBy("k").collect()] == [(k, "2") for k in range(7)]
    for text in seen:
        assert text.count("Exchange") == 1 and "Sort" not in text[text.index("Exchange"):]


def test_current_values_take_one_shuffle_without_copies_of_the_rows(spark):
    rows = [("a", 2020, "M01", v, code) for v, code in (("1", None), ("1", "P"), ("4", None), ("x", "R"))]
    rows += [("a", 2020, "M02", v, code) for v, code in (("1", None), ("2", "R"), ("2", None), ("2", "R"), ("5", "R"))]
    found = latest_values(spark.createDataFrame(rows, "series_id string, year int, period string, value string, footnote_codes string"))
    assert plan(found).count("Exchange") == 1 and "Expand" not in plan(found)
    assert sorted(map(tuple, found.collect())) == [("a", 2020, "M01", 2.5, "P"), ("a", 2020, "M02", 3.5, "R")]


def test_flows_are_dealt_before_they_are_summed(spark, sf0001):
    study = Study(spark, sf0001)
    text = plan(area_pair_sums(study.read("block_flows"), study.crosswalk()))
    assert "REPARTITION_BY_NUM" in text[text.rindex("HashAggregate"):]


def test_many_zipped_files_are_not_dealt_out_again(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/block_residence.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for files, dealt in ((1, True), (2 * spark.sparkContext.defaultParallelism, False)):
        path = os.path.join(folder, f"{files}.csv.gz")
        write_delimited(table.repartition(files), path, compression="gzip")
        found = read_source_file(spark, path, BLOCK_RESIDENCE, multi_line=False)
        assert ("RoundRobinPartitioning" in plan(found)) == dealt
        assert found.count() == table.count()
