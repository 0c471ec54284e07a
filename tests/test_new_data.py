"""Later files, changed sources, header-based text reading and stable scores, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from areapulse.__main__ import parameters
from areapulse.operators.dedup import latest_issue
from areapulse.plans import flows, runs, series
from areapulse.sources.schemas import AREA_SERIES, BLOCK_RESIDENCE, CASE_COUNTS, SOURCES
from areapulse.sources.keyed import KeyedTable
from areapulse.sources.tables import SourceTables, read_source_file


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("own_output", [False, True])
def test_full_run_notices_a_changed_source(spark, sf0001, own_output):
    folder, output = fresh(), fresh() if own_output else None
    for name in SOURCES:
        if name != "case_counts":
            os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    cases, path = spark.read.parquet(os.path.join(sf0001, "case_counts.parquet")), os.path.join(folder, "case_counts.parquet")
    cases.write.parquet(path)
    total = lambda: runs.index_full_run(spark, folder, output).agg(F.sum("covid_tot_cases")).first()[0]
    before = total()
    cases.withColumn("covid_tot_cases", F.col("covid_tot_cases") * 1000).write.mode("overwrite").parquet(path)
    assert before and total() == 1000 * before


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_revised_series_values_survive_later_files(spark, order):
    key = ("LAUCT250000100000003", 2020, "M04")
    files = [[(*key, "4.0", "R"), (*key, "4.0", "R")], [(*key, "9.0", None)]]
    folder = fresh()
    for i in order:
        spark.createDataFrame(files[i], AREA_SERIES).write.mode("overwrite").parquet(os.path.join(folder, "area_series.parquet"))
        found = series.series_latest_upsert(spark, folder)
    assert [tuple(r) for r in found.collect()] == [(*key, 4.0, "R")]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_newer_block_issue_replaces_the_older_one(spark, order):
    def block(issue: str, jobs: int) -> tuple:
        return tuple({"h_geocode": "250010001001000", "createdate": issue, "C000": jobs}.get(f.name) for f in BLOCK_RESIDENCE.fields)

    files, folder = [block("20190101", 5), block("20200101", 7)], fresh()
    for i in order:
        spark.createDataFrame([files[i]], BLOCK_RESIDENCE).write.mode("overwrite").parquet(os.path.join(folder, "block_residence.parquet"))
        found = flows.residence_latest_upsert(spark, folder)
    assert [r.C000 for r in found.collect()] == [7]


def test_latest_issue_takes_one_shuffle(spark):
    df = spark.range(100).selectExpr("id % 7 k", "cast(id % 3 as string) d", "id c")
    plan = latest_issue(df, ["k"], "d")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_text_columns_are_found_by_name(spark):
    folder = fresh()
    names = [f.name for f in CASE_COUNTS.fields]
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write(",".join(["extra", *reversed(names)]) + "\nx,1.5,2.5,30,Alpha\nx,oops,,7,Beta\n")
    rows = {r.muni_name: r for r in read_source_file(spark, os.path.join(folder, "a.csv"), CASE_COUNTS).collect()}
    assert (rows["Alpha"].covid_tot_cases, rows["Alpha"].covid_pc_pv, rows["Alpha"].covid_rel_change) == (30, 2.5, 1.5)
    assert rows["Beta"].covid_rel_change is None and rows["Beta"].covid_tot_cases == 7
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("muni_name\nAlpha\n")
    with pytest.raises(ValueError, match="lacks the columns"):
        read_source_file(spark, os.path.join(folder, "b.csv"), CASE_COUNTS)
    spark.range(1).write.parquet(os.path.join(folder, "c.parquet"))
    with pytest.raises(ValueError, match="lacks the columns"):
        read_source_file(spark, os.path.join(folder, "c.parquet"), CASE_COUNTS)


def test_equal_rates_tie_in_any_order(spark):
    months = [dt.date(2020, m, 1) for m in range(4, 8)]
    rates = [3.1, 7.7, 5.3, 2.9]
    rows = [(f"area{i}", str(i), m, rates[(i + k) % 4]) for i in range(4) for k, m in enumerate(months)]
    noisy = (1.4 + 1.4 + 1.4) / 3
    rows += [("flat", "8", m, 1.4) for m in months] + [("flat too", "9", m, noisy if k else 1.4) for k, m in enumerate(months)]
    found = {r.muni_name: r for r in series.score_volatility(spark.createDataFrame(rows, "muni_name string, muni_id string, year_month date, ue_rate double")).collect()}
    assert {found[f"area{i}"].emp_vltl for i in range(4)} == {0.0}
    assert found["flat"].sd_ue_rate == found["flat too"].sd_ue_rate == 0 and found["flat"].emp_vltl == found["flat too"].emp_vltl == 0.8


def test_landing_reports_empty_sources(spark, sf0001):
    folder = fresh()
    for name in SOURCES:
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    os.unlink(os.path.join(folder, "travel_times.parquet"))
    spark.createDataFrame([], SOURCES["travel_times"]).write.parquet(os.path.join(folder, "travel_times.parquet"))
    found = {r.source: r for r in runs.sources_landing(spark, folder).collect()}
    assert set(found) == set(SOURCES) and found["travel_times"].rows_read == 0


def test_files_are_merged_once(spark):
    folder = fresh()
    rows = lambda *blocks: spark.createDataFrame([tuple({"h_geocode": b, "createdate": "20190101"}.get(f.name) for f in BLOCK_RESIDENCE.fields) for b in blocks], BLOCK_RESIDENCE)
    write = lambda df: df.write.mode("overwrite").parquet(os.path.join(folder, "block_residence.parquet"))
    table = KeyedTable(spark, os.path.join(folder, "keyed"), ["h_geocode"])
    merge = lambda: table.merge_files(SourceTables(spark, folder), "block_residence", lambda df: latest_issue(df, ["h_geocode"], "createdate")).count()
    write(rows("1", "2"))
    assert (merge(), merge(), table.current_version()) == (2, 2, 1)
    write(rows("2", "3"))
    assert (merge(), merge(), table.current_version()) == (3, 3, 2)


def test_command_line_parameters_take_declared_types():
    assert parameters(series.volatility_window, ["start=2020-05-01"]) == {"start": dt.date(2020, 5, 1)}
    assert parameters(flows.flow_sample_destinations, ["home_area=A=B"]) == {"home_area": "A=B"}
    with pytest.raises(SystemExit, match="no parameter"):
        parameters(flows.flow_area_summary, ["home_area=A"])


def test_a_setting_points_one_source_elsewhere(spark):
    spark.conf.set("areapulse.source.block_flows", "/elsewhere/flows.csv")
    try:
        sources = SourceTables(spark, "/data")
        assert (sources.path("block_flows"), sources.path("block_xwalk")) == ("/elsewhere/flows.csv", "/data/block_xwalk.parquet")
    finally:
        spark.conf.unset("areapulse.source.block_flows")
