"""Incremental area aggregates over sources that arrive as a stream of files.

The flow and series tables are read with Structured Streaming (declared
schema, a bounded number of files per micro-batch); the crosswalk and the area
dimension are static tables joined to every batch.  Spark keeps the running
sums and means in its state store and records progress in a checkpoint, so a
restarted query resumes where it stopped without losing or double-counting
rows.  Each micro-batch writes the complete current result to a table
(overwriting the previous one), which makes a replayed batch harmless.

Files may be added between runs.  If a file that was already read, or a source
of the static tables, has changed or is gone, the sums start anew.
"""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from areapulse.plans.flows import annotate_flows, summarize_flows
from areapulse.plans.series import build_series_clean, monthly_long
from areapulse.plans.study import Study
from areapulse.sources.schemas import SOURCES
from areapulse.sources.tables import file_stamps
from areapulse.sources.workspace import Workspace, digest, path_exists

STREAM_FLOW_COUNTS = ["S000", "SE01", "SE02", "SE03"]


def _stream(spark: SparkSession, study: Study, name: str, files_per_batch: int | None) -> DataFrame:
    """Stream the files of source ``name``: a folder of part files, or a single file.

    A batch takes all files that have arrived, or at most ``files_per_batch``.
    """
    path = study.sources.path(name)
    reader = spark.readStream.schema(SOURCES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and not fs.getFileStatus(jpath).isDirectory():
        # A file stream watches a folder: watch the file's folder for this one name.
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)


def _files_read(spark: SparkSession, checkpoint: str) -> set[tuple[str, int]]:
    """Name and change time of every file that the stream has taken, from its own log."""
    log = f"{checkpoint}/sources/0"
    if not path_exists(spark, log):
        return set()
    entries = [json.loads(r.value) for r in spark.read.text(log).where("value like '{%'").collect()]
    return {(unquote(e["path"].rpartition("/")[2]), e["timestamp"]) for e in entries}


def _state(study: Study, name: str, streamed: str, static: list[str]) -> Workspace:
    """Where progress and static tables of stream ``name`` are kept: the latest folder if all it has read is unchanged, else a new one."""
    spark, root = study.spark, study.workspace.root
    stamps = lambda source: file_stamps(spark, study.sources.path(source))
    key = digest("|".join([study.sources.location, *(f"{source}:{stamp}" for source in static for stamp in stamps(source))]))
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}_state-*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted(status.getPath().getName() for status in fs.globStatus(pattern) or [])
    if found and found[-1].endswith(key):
        latest = Workspace(spark, f"{root}/{found[-1]}")
        now = {(stamp.rsplit("/", 2)[0], int(stamp.rsplit("/", 2)[2])) for stamp in stamps(streamed)}
        if _files_read(spark, f"{latest.path(name)}_checkpoint") <= now:
            return latest
    number = int(found[-1].split("-")[-2]) + 1 if found else 0
    return Workspace(spark, f"{root}/{name}_state-{number:06d}-{key}")


def run_to_table(result: DataFrame, workspace: Workspace, name: str, state: Workspace | None = None) -> DataFrame:
    """Run a streaming aggregate over all available input; return the result table.

    Progress is kept in ``state``, or beside the table.
    """
    target = workspace.path(name)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", (state or workspace).path(f"{name}_checkpoint"))
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return workspace.spark.read.parquet(target)


def _study(spark: SparkSession, source_dir: str, output_dir: str | None, kind: str) -> Study:
    study = Study(spark, source_dir)
    if output_dir:
        study.workspace = Workspace(spark, output_dir)
    else:
        study.workspace = Workspace.for_run(spark, f"{kind}|{study.sources.location}")
    return study


def flows_stream_area_summary(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Area-pair flow sums (S000, SE01-SE03, low-income jobs) maintained as flow files arrive."""
    study = _study(spark, source_dir, output_dir, "flows_stream")
    output, name = study.workspace, "flows_stream_area_summary"
    study.workspace = _state(study, name, "block_flows", ["block_xwalk", "subcounty_population"])
    flows = _stream(spark, study, "block_flows", files_per_batch)
    summary = summarize_flows(annotate_flows(flows, study.crosswalk()), STREAM_FLOW_COUNTS)
    return run_to_table(summary, output, name, study.workspace)


def series_stream_monthly(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Monthly strict means of the four labour measures per area, maintained as series files arrive.

    Rows arriving late for an earlier month update that month: the state holds
    every (area, month) group, which is bounded by areas x months.
    """
    study = _study(spark, source_dir, output_dir, "series_stream")
    output, name = study.workspace, "series_stream_monthly"
    study.workspace = _state(study, name, "area_series", ["subcounty_population"])
    series = _stream(spark, study, "area_series", files_per_batch)
    monthly = monthly_long(build_series_clean(series, study.area_dimension()))
    return run_to_table(monthly, output, name, study.workspace)
