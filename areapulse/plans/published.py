"""Importing the sources as they are published: delimited text, some of it compressed, with columns in any order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areapulse.plans.runs import run_together
from areapulse.plans.study import Study
from areapulse.sources.schemas import CODE_TABLES, SOURCES
from areapulse.sources.shapefile import read_outlines
from areapulse.sources.tables import read_source_file

#: Sources of which only some columns are wanted, with the names that they get.
SELECTED = {"block_xwalk": {"tabblk2010": "censusblk_id", "ctycsub": "muni_id"}}


def published_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The wanted columns of the published file of source ``name``, typed and renamed."""
    wanted = SELECTED.get(name, {f.name: f.name for f in SOURCES[name].fields})
    schema = T.StructType([f for f in SOURCES[name].fields if f.name in wanted])
    return read_source_file(spark, path, schema, multi_line=name not in CODE_TABLES).withColumnsRenamed(wanted)


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column of ``table``: rows, filled cells, different values, sum of numbers, longest text.

    All columns are turned into one long column of cells, equal cells are
    counted first, and everything else follows from these counts: one scan and
    one large shuffle, however many columns there are.  ``total`` is null for
    text, ``longest`` for numbers, and both where nothing is filled.
    """
    text = {f.name for f in table.schema.fields if isinstance(f.dataType, T.StringType)}
    cells = F.array(*(
        F.struct(
            F.lit(i).alias("at"), (F.col(c) if c in text else F.lit(None).cast("string")).alias("text"),
            (F.lit(None) if c in text else F.col(c)).cast("double").alias("number"),
        )
        for i, c in enumerate(table.columns)
    ))
    counted = table.select(F.explode(cells).alias("cell")).groupBy("cell.at", "cell.text", "cell.number").agg(F.count("*").alias("n"))
    filled = F.col("text").isNotNull() | F.col("number").isNotNull()
    profile = counted.groupBy("at").agg(
        F.sum("n").alias("rows"), F.sum(F.when(filled, F.col("n"))).alias("filled"), F.count(F.when(filled, 1)).alias("distinct_values"),
        F.sum(F.col("number") * F.col("n")).alias("total"), F.max(F.length("text")).alias("longest"),
    )
    names = table.sparkSession.createDataFrame(list(enumerate(table.columns)), "at int, column_name string")
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return names.join(profile, "at", "left").select("column_name", *map(whole, ("rows", "filled", "distinct_values")), "total", "longest")


def import_published(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Write the published files (source name -> path) as typed tables and profile every imported column.

    Files may have their columns in any order, and more than those wanted; a
    wanted column that is missing is an error.  The typed tables stay in the
    workspace as ``published_<source>``.
    """
    study = Study(spark, "", paths=paths)

    def land(name: str) -> DataFrame:
        return study.workspace.table(f"published_{name}", lambda: published_table(spark, paths[name], name))

    tables = run_together([lambda name=name: land(name) for name in paths])
    profiles = [column_profile(table).select(F.lit(name).alias("source"), "*") for name, table in zip(paths, tables)]
    return reduce(DataFrame.unionByName, profiles)


def import_outlines(spark: SparkSession, path: str) -> DataFrame:
    """Area outlines from the published shapefile at ``path``, written as a typed table.

    Names are as the format keeps them, without trailing blanks; an outline may
    have holes and several outer rings.  Measures are in the units of the
    coordinate system, which stays with the table.
    """
    study = Study(spark, "", paths={"area_boundary": path})
    attribute = lambda name: F.try_element_at("attributes", F.lit(name))

    def build() -> DataFrame:
        return read_outlines(spark, path).select(
            attribute("municipal").alias("municipal"), attribute("area_acres").try_cast("double").alias("area_acres"),
            "rings", "points", F.col("area").alias("area_m2"), "geometry",
        )

    return study.workspace.table("published_outlines", build)
