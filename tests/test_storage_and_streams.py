"""Outline text, keyed merges, resumable runs and streaming restarts."""

from __future__ import annotations

import os
import shutil
import struct
import subprocess
import sys
import tempfile
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import areapulse
from areapulse.functions.geometry import wkb_to_wkt, wkb_to_wkt_value
from areapulse.operators.dedup import latest_issue
from areapulse.plans import flows, runs, series
from areapulse.sources.keyed import KeyedTable
from areapulse.sources.workspace import Workspace
from areapulse.streaming import aggregates
from tests.compare import rows_of


def polygon_wkb(rings, little=True):
    order = "<" if little else ">"
    out = bytes([1 if little else 0]) + struct.pack(order + "I", 3) + struct.pack(order + "I", len(rings))
    for ring in rings:
        out += struct.pack(order + "I", len(ring))
        for x, y in ring:
            out += struct.pack(order + "dd", x, y)
    return out


def test_wkb_to_wkt_values():
    square = [(0.0, 0.0), (1.5, 0.0), (1.5, 2.0), (0.0, 0.0)]
    assert wkb_to_wkt_value(polygon_wkb([square])) == "POLYGON ((0.0 0.0, 1.5 0.0, 1.5 2.0, 0.0 0.0))"
    assert wkb_to_wkt_value(polygon_wkb([square], little=False)) == wkb_to_wkt_value(polygon_wkb([square]))
    point = b"\x01" + struct.pack("<I", 1) + struct.pack("<dd", 236000.125, 900000.5)
    assert wkb_to_wkt_value(point) == "POINT (236000.125 900000.5)"
    multi = b"\x01" + struct.pack("<I", 6) + struct.pack("<I", 2) + polygon_wkb([square]) + polygon_wkb([square])
    assert wkb_to_wkt_value(multi) == "MULTIPOLYGON (((0.0 0.0, 1.5 0.0, 1.5 2.0, 0.0 0.0)), ((0.0 0.0, 1.5 0.0, 1.5 2.0, 0.0 0.0)))"
    assert wkb_to_wkt_value(None) is None


def test_wkt_of_real_outlines_round_trips(spark, sf001):
    outlines = spark.read.parquet(os.path.join(sf001, "area_boundary.parquet"))
    rows = outlines.select("geometry", wkb_to_wkt("geometry").alias("wkt")).collect()
    for r in rows:
        raw = bytes(r.geometry)
        n_points = struct.unpack("<I", raw[9:13])[0]
        coords = struct.unpack(f"<{2 * n_points}d", raw[13:13 + 16 * n_points])
        text = r.wkt[len("POLYGON (("):].split(")")[0]
        parsed = [float(v) for pair in text.split(", ") for v in pair.split(" ")]
        assert parsed == list(coords)


def test_keyed_table_merge_replaces_keys(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = KeyedTable(spark, os.path.join(root, "t"), ["k"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert table.merge(first) == 1
    assert table.merge(spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")) == 2
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1), ("b", 3), ("c", 4)]
    # A version without its completion marker is ignored.
    os.makedirs(os.path.join(root, "t", "v00003-ab"))
    assert table.current_version() == 2
    assert table.merge(spark.createDataFrame([("d", 5)], "k string, v int")) == 3 and table.read().count() == 4
    shutil.rmtree(root)


def test_keyed_latest_issue_merge(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = KeyedTable(spark, os.path.join(root, "t"), ["k"])

    def resolve(df):
        return latest_issue(df, ["k"], "d")

    table.merge(spark.createDataFrame([("a", "20190101", 1), ("b", "20200101", 2)], "k string, d string, v int"), resolve)
    table.merge(spark.createDataFrame([("a", "20200101", 5), ("b", "20190101", 9)], "k string, d string, v int"), resolve)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", "20200101", 5), ("b", "20200101", 2)]
    shutil.rmtree(root)


def test_workspace_rebuilds_incomplete_table(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ws = Workspace(spark, root)
    os.makedirs(os.path.join(root, "t"))
    open(os.path.join(root, "t", "part-stale.parquet"), "w").close()
    assert not ws.has("t")
    out = ws.table("t", lambda: spark.range(3))
    assert out.count() == 3 and ws.has("t")
    # A complete table is reused, not rebuilt.
    assert ws.table("t", lambda: spark.range(10)).count() == 3
    shutil.rmtree(root)


def split_source(spark, src_dir, name, parts, dest):
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dest, name)
    for i in range(parts):
        df.where(F.abs(F.xxhash64(*df.columns)) % parts == i).coalesce(1).write.parquet(os.path.join(dest, f"_{name}_{i}"))
        os.makedirs(folder, exist_ok=True)
        for f in os.listdir(os.path.join(dest, f"_{name}_{i}")):
            if f.endswith(".parquet"):
                shutil.move(os.path.join(dest, f"_{name}_{i}", f), os.path.join(folder, f"part-{i}.parquet"))
    return folder


def test_flow_stream_restart_matches_batch(spark, sf0001):
    from areapulse.plans.study import Study

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream_dir = os.path.join(work, "in")
    os.makedirs(stream_dir)
    full = split_source(spark, sf0001, "block_flows", 3, work)
    files = sorted(os.listdir(full))
    for f in files[:2]:
        shutil.copy(os.path.join(full, f), os.path.join(stream_dir, f))
    paths = {"block_flows": stream_dir}
    out = os.path.join(work, "out")

    def run():
        study = Study(spark, sf0001, paths=paths)
        study.workspace = Workspace(spark, out)
        flows_df = aggregates._stream(spark, study, "block_flows", 1)
        summary = flows.summarize_flows(flows.annotate_flows(flows_df, study.crosswalk()), aggregates.STREAM_FLOW_COUNTS)
        return aggregates.run_to_table(summary, study.workspace, "s")

    run()
    shutil.copy(os.path.join(full, files[2]), os.path.join(stream_dir, files[2]))
    got = run()
    batch = flows.flow_area_summary(spark, sf0001)
    cols = flows.FLOW_KEYS + ["S000", "SE01", "SE02", "SE03", "lowinc_jobs"]
    assert rows_of(cols, [r.asDict() for r in got.collect()]) == rows_of(cols, [r.asDict() for r in batch.collect()])
    shutil.rmtree(work)


def test_streams_start_anew_when_a_source_was_rewritten(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out = os.path.join(work, "in"), os.path.join(work, "out")
    os.mkdir(src)
    for name in os.listdir(sf0001):
        shutil.copyfile(os.path.join(sf0001, name), os.path.join(src, name))

    def rewrite(name, change):
        path = os.path.join(src, f"{name}.parquet")
        table = pq.read_table(path)
        pq.write_table(change(table), path)

    def check(stream, batch, cols):
        got = [r.asDict() for r in stream(spark, src, out).collect()]
        assert rows_of(cols, got) == rows_of(cols, [r.asDict() for r in batch(spark, src).collect()])

    flow_cols = flows.FLOW_KEYS + ["S000", "SE01", "SE02", "SE03", "lowinc_jobs"]
    rewrite("block_flows", lambda t: t.slice(0, t.num_rows // 2))
    check(aggregates.flows_stream_area_summary, flows.flow_area_summary, flow_cols)
    rewrite("block_flows", lambda t: pq.read_table(os.path.join(sf0001, "block_flows.parquet")))
    check(aggregates.flows_stream_area_summary, flows.flow_area_summary, flow_cols)
    rewrite("block_xwalk", lambda t: t.slice(0, t.num_rows // 2))
    check(aggregates.flows_stream_area_summary, flows.flow_area_summary, flow_cols)
    check(aggregates.flows_stream_area_summary, flows.flow_area_summary, flow_cols)
    assert len([f for f in os.listdir(out) if "_state-" in f]) == 3
    shutil.rmtree(work)


def test_series_stream_matches_batch(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = aggregates.series_stream_monthly(spark, sf0001, out)
    batch = series.series_monthly_long(spark, sf0001)
    cols = batch.columns
    assert rows_of(cols, [r.asDict() for r in got.collect()]) == rows_of(cols, [r.asDict() for r in batch.collect()])
    shutil.rmtree(out)


def test_approximate_quantiles_and_distinct_counts(spark, table_dir):
    sf001 = table_dir
    from areapulse.plans.flows import annotate_residence, annotate_flows
    from areapulse.plans.study import Study

    study = Study(spark, sf001)
    q = {(r.scope, r.muni_name): r for r in flows.block_jobs_quantiles_approx(spark, sf001).collect()}
    rows = annotate_residence(study.read("block_residence"), study.crosswalk()).select("muni_name", "C000").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault(("area", r.muni_name), []).append(r.C000)
        groups.setdefault(("state", None), []).append(r.C000)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for i in range(1, 10):
            v = q[key][f"q{i * 10}"]
            le = sum(1 for x in values if x <= v) / n
            lt = sum(1 for x in values if x < v) / n
            assert lt - 0.01 <= i / 10 <= le + 0.01, (key, i, v)
    approx = {r.w_muni_id: r for r in flows.home_blocks_per_work_area_approx(spark, sf001).collect()}
    exact: dict = {}
    for r in annotate_flows(study.read("block_flows"), study.crosswalk()).select("w_muni_id", "h_geocode").collect():
        exact.setdefault(r.w_muni_id, set()).add(r.h_geocode)
    for key, blocks in exact.items():
        assert abs(approx[key].home_blocks - len(blocks)) <= 0.05 * len(blocks)


def test_sources_landing_counts(spark, sf001):
    import duckdb

    from areapulse.plans import runs
    from areapulse.sources.schemas import SOURCES

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {r.source: (r.rows_read, r.rows_landed) for r in runs.sources_landing(spark, sf001, out).collect()}
    assert set(report) == set(SOURCES)
    con = duckdb.connect()
    for name in SOURCES:
        n = con.execute(f"SELECT count(*) FROM read_parquet('{os.path.join(sf001, name + '.parquet')}')").fetchall()[0][0]
        quarantined = series.series_quarantine(spark, sf001).count() if name == "area_series" else 0
        assert report[name] == (n, n - quarantined), name
    landed = spark.read.parquet(os.path.join(out, "landed_subcounty_population"))
    assert landed.where("COUSUB = '08130'").count() > 0
    shutil.rmtree(out)


def test_travel_requests_cover_top_destinations(spark, sf001):
    from areapulse.plans import travel

    requests = travel.travel_time_lookup(spark, sf001).collect()
    pairs = {(r.origin, r.destination) for r in requests}
    assert len(pairs) == len(requests)
    top = flows.top5_destinations_all_areas(spark, sf001).collect()
    expected = {
        (r.h_muni_name.replace(" ", "+") + "+MA", r.w_muni_name.replace(" ", "+") + "+MA")
        for r in top
        if r.h_muni_name is not None and r.w_muni_name is not None and r.h_muni_name != r.w_muni_name
    }
    # Requests are taken from the top five among named destinations, so they include every named
    # top-five destination of the unrestricted list.
    assert expected <= pairs
    assert all(r.odpair == f"{r.origin}+{r.destination}" for r in requests)


STEPS = """
import sys
from pyspark.sql import SparkSession
from areapulse.sources.workspace import Workspace
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
own = Workspace(spark, sys.argv[1])
assert own.step(spark.range(3)).count() == own.table("kept", lambda: spark.range(3)).count() == 3
"""


def test_steps_are_removed_when_the_application_ends():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    home = os.path.dirname(os.path.dirname(os.path.abspath(areapulse.__file__)))
    subprocess.run([sys.executable, "-c", STEPS, root], check=True, cwd=home, timeout=300)
    for _ in range(100):  # the JVM ends a little after Python
        if not os.listdir(os.path.join(root, "steps")):
            break
        time.sleep(0.2)
    assert os.listdir(os.path.join(root, "steps")) == [] and os.listdir(os.path.join(root, "kept"))
