"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from areapulse.operators.rank import top_k, top_n_per_group
from areapulse.plans.flows import annotate_flows, summarize_flows
from areapulse.plans.series import measure_means
from areapulse.plans.study import Study


def plan(df, mode="simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_flow_labels_are_broadcast_and_flows_shuffle_once(spark, sf001):
    study = Study(spark, sf001)
    text = plan(summarize_flows(annotate_flows(study.read("block_flows"), study.crosswalk())))
    assert text.count("BroadcastHashJoin") >= 2
    # Only the aggregation shuffles the flow rows (partial aggregation runs before it).
    assert text.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" in text


def test_series_filter_and_columns_reach_the_scan(spark, sf001):
    from areapulse.plans.series import build_series_clean

    study = Study(spark, sf001)
    text = plan(build_series_clean(study.read("area_series"), study.area_dimension()).select("muni_id", "value"))
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2018)" in text
    assert "ReadSchema: struct<series_id:string,year:int,period:string,value:string>" in text


def test_four_measures_in_one_scan_and_one_shuffle(spark, sf001):
    clean = Study(spark, sf001).series_clean()
    text = plan(measure_means(clean, "year_month"))
    assert text.count("FileScan parquet") == 1
    assert text.count("Exchange hashpartitioning") == 1


def test_top_k_is_a_bounded_sort(spark, sf001):
    demog = Study(spark, sf001).area_dimension()
    text = plan(top_k(demog, 100, [("popest_2019", True), ("muni_name", False)]))
    assert "TakeOrderedAndProject" in text and "Exchange rangepartitioning" not in text


def test_top_n_per_group_limits_before_the_shuffle(spark, sf001):
    summary = Study(spark, sf001).flow_area_summary()
    text = plan(top_n_per_group(summary, ["h_muni_id"], 5, [("lowinc_jobs", True), ("w_muni_id", False)]))
    assert text.count("WindowGroupLimit") >= 2


def test_percent_rank_has_no_single_partition_window_for_large_inputs(spark):
    from areapulse.operators.rank import percent_rank

    df = spark.range(5000).select((F.col("id") % 997).cast("double").alias("x"))
    text = plan(percent_rank(df, "x", ranges=8, single_range_max=0))
    assert "SinglePartition" not in text.split("BroadcastExchange")[0]
