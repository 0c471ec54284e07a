"""End-to-end runs and source landing.

A run writes every published output into one run folder.  Each output is a
separate table whose completion is marked by Spark's ``_SUCCESS`` file; a rerun
after a stop skips complete outputs and overwrites incomplete ones, so no
output is duplicated or left half-written, and one that writes to a given
folder also replaces outputs older than the newest source file.  The run folder defaults to a
stable place under ``spark.checkpoint.dir`` keyed by the inputs, so simply
calling the run again resumes it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.plans import index
from areapulse.plans.flows import attach_work_outline
from areapulse.plans.series import quarantine_reasons
from areapulse.plans.study import Study
from areapulse.sources.schemas import SOURCES
from areapulse.sources.tables import SourceTables
from areapulse.sources.workspace import Workspace


#: Driver threads that submit independent jobs of one run at the same time.
RUN_THREADS = 4


def run_together(steps: Sequence[Callable[[], object]], threads: int | None = None) -> list:
    """Run independent steps (each ends in Spark jobs) from a few driver threads; return their results in order.

    A run has many small jobs (dimension tables, lists of ten areas) beside
    large ones; submitted one at a time, each small job leaves most executors
    idle.  Steps that need the same shared table wait on that table's write
    lock, so it is still written once.  The first failure is raised.
    """
    threads = RUN_THREADS if threads is None else threads
    if len(steps) <= 1 or threads <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(threads, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def _run_study(spark: SparkSession, source_dir: str, output_dir: str | None, kind: str) -> Study:
    sources = SourceTables(spark, source_dir)
    workspace = (
        Workspace(spark, output_dir, since=sources.changed) if output_dir
        else Workspace.for_run(spark, f"{kind}|{sources.fingerprint}")
    )
    return Study(spark, source_dir, workspace=workspace)


def index_full_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """All raw sources -> demographic table (geo + text), dictionary, map data, ridge data and vital lists.

    Returns the demographic table as written.
    """
    study = _run_study(spark, source_dir, output_dir, "index")
    ws = study.workspace
    run_together([study.series_clean, study.crosswalk, study.boundary_dimension, study.travel_clean])
    table = study.demographic_table()
    run_together([
        lambda: index.publish_demographic_table(study),
        lambda: ws.table("map_data", lambda: index.population_pool(table)),
        lambda: ws.table("ridge_data", lambda: index.ridge(table, index.monthly_long(study.series_clean()))),
        lambda: ws.text_table("vital_stats_top", lambda: index._vital_list(study, ascending=False)),
        lambda: ws.text_table("vital_stats_bottom", lambda: index._vital_list(study, ascending=True)),
    ])
    return table


def commuter_full_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw blocks and flows -> area-pair summary, outlines, top destinations, travel; returns travel means."""
    study = _run_study(spark, source_dir, output_dir, "commuter")
    ws = study.workspace
    run_together([study.flow_area_summary, study.demographic_table, study.travel_clean])
    summary = study.flow_area_summary()
    _, top = run_together([
        lambda: ws.table("flow_summary_geo", lambda: attach_work_outline(summary, study.boundary_dimension())),
        lambda: ws.table(
            "top_destinations_per_extreme",
            lambda: index.top_destinations(study.demographic_table(), summary, study.boundary_dimension()),
        ),
    ])
    dest = ws.table("destinations_with_travel", lambda: index.with_travel(top, study.travel_clean()))
    return ws.table("travel_averages", lambda: index.travel_means(dest))


def sources_landing(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read every source with its declared schema, land it as a typed table, report rows read and landed.

    Series rows that fail validation go to their own quarantine table instead
    of the landed series.  A rerun replaces the landed tables.
    """
    study = _run_study(spark, source_dir, output_dir, "landing")
    ws = study.workspace

    def land(name: str) -> list[DataFrame]:
        raw = study.read(name)
        if name == "area_series":
            checked = quarantine_reasons(raw)
            checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(ws.path("quarantine_area_series"))
            landed = checked.where(F.col("reason").isNull()).select(*raw.columns)
        else:
            landed = raw
        landed.write.mode("overwrite").parquet(ws.path(f"landed_{name}"))
        stored = spark.read.parquet(ws.path(f"landed_{name}"))
        return [raw.select(F.lit(name).alias("source"), F.lit(1).alias("r"), F.lit(0).alias("l")),
                stored.select(F.lit(name).alias("source"), F.lit(0).alias("r"), F.lit(1).alias("l"))]

    counted = run_together([lambda n=name: land(n) for name in SOURCES])
    stacked = reduce(DataFrame.unionByName, [frame for pair in counted for frame in pair])
    names = spark.createDataFrame([(name, 0, 0) for name in SOURCES], stacked.schema)  # sources without rows show too
    return stacked.unionByName(names).groupBy("source").agg(
        F.sum("r").cast("bigint").alias("rows_read"), F.sum("l").cast("bigint").alias("rows_landed")
    )
