"""Area keys: the area dimension and the tables re-keyed or named from it.

The area dimension holds one row per active, primary county subdivision with
its 13-char id (state + subdivision code right-padded with zeros), the name
without its ' town' / ' Town' / ' city' suffix, and the 2010 and 2019
population estimates.  Every other source is matched to it: survey tables by
re-keyed id, outlines and name-keyed tables by name, census blocks by the id
embedded in the crosswalk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.functions.nulls import to_number
from areapulse.functions.text import area_id13, cut_chars, pad_right, remove_first, replace_whole
from areapulse.operators.joins import broadcast_within, left_join
from areapulse.plans.study import Study
from areapulse.sources.schemas import STATE_PLANE_CRS_WKT

# Subdivision codes that the population file still carries in an outdated form,
# mapped to the codes all other sources use (whole-value replacement).
OUTDATED_COUSUB = {"08130": "08085", "56000": "55955"}

# Outline names that differ from the dimension name (whole-value replacement).
OUTLINE_NAME_FIXES = {"Manchester": "Manchester-by-the-Sea"}

GEOMETRY_METADATA = {"encoding": "WKB", "crs": STATE_PLANE_CRS_WKT, "comment": "Geometry Shape"}


def clean_area_name(name) -> F.Column:
    """Drop the first ' town' or ' Town', then the first ' city': 'X Town city' -> 'X'."""
    return remove_first(remove_first(name, " town", " Town"), " city")


def build_area_dimension(population: DataFrame) -> DataFrame:
    cousub = F.col("COUSUB")
    for old, new in OUTDATED_COUSUB.items():
        cousub = replace_whole(cousub, old, new)
    return population.where((F.col("FUNCSTAT") == "A") & (F.col("PRIMGEO_FLAG") == 1)).select(
        clean_area_name(F.col("NAME")).alias("muni_name"),
        area_id13(F.col("STATE"), cousub).alias("muni_id"),
        F.col("POPESTIMATE2010").cast("double").alias("popest_2010"),
        F.col("POPESTIMATE2019").cast("double").alias("popest_2019"),
    )


def survey_id13(muni_id) -> F.Column:
    """Survey geography id ('0600000US' + state 2 + county 3 + subdivision 5) to the 13-char area id."""
    return pad_right(cut_chars(remove_first(muni_id, "0600000US"), 3, 5), 13)


def build_household(tenure: DataFrame, income: DataFrame, dimension: DataFrame) -> DataFrame:
    hh = left_join(tenure, income, ["muni_id", "muni_name"], null_safe=True)
    hh = hh.withColumn("muni_id", survey_id13(F.col("muni_id"))).drop("muni_name")
    hh = left_join(hh, dimension.select("muni_id", "muni_name"), ["muni_id"])
    return hh.select(
        "muni_name",
        F.col("tot_hu").cast("double").alias("hu_tot"),
        to_number("me_tot_hu").alias("hu_tot_me"),
        F.col("oo_hu").cast("double").alias("hu_oo"),
        to_number("me_oo_hu").alias("hu_oo_me"),
        F.col("ro_hu").cast("double").alias("hu_ro"),
        to_number("me_ro_hu").alias("hu_ro_me"),
        F.col("pc_inc").cast("double").alias("inc_pcap"),
        F.col("me_pc_inc").cast("double").alias("inc_pcap_me"),
    )


def build_boundary_dimension(boundary: DataFrame, dimension: DataFrame) -> DataFrame:
    name = F.col("municipal")
    for old, new in OUTLINE_NAME_FIXES.items():
        name = replace_whole(name, old, new)
    outlines = boundary.select(name.alias("muni_name"), "geometry")
    joined = left_join(outlines, dimension, ["muni_name"])
    return joined.select(
        "muni_name", "muni_id", "popest_2010", "popest_2019",
        F.col("geometry").alias("geometry", metadata=GEOMETRY_METADATA),
    )


def block_area_id(ctycsub) -> F.Column:
    """Subdivision code of a block (state 2 + county 3 + subdivision 5) to the 13-char area id."""
    return pad_right(cut_chars(ctycsub, 3, 5), 13)


def build_block_crosswalk(xwalk: DataFrame, dimension: DataFrame) -> DataFrame:
    blocks = xwalk.select(F.col("tabblk2010").alias("censusblk_id"), block_area_id(F.col("ctycsub")).alias("muni_id"))
    return left_join(blocks, dimension.select("muni_id", "muni_name"), ["muni_id"])


# --- queries ---------------------------------------------------------------------------


def area_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active primary subdivisions with 13-char id, cleaned name and 2010/2019 population."""
    return Study(spark, source_dir).area_dimension()


def household_characteristics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Housing tenure and per-capita income per area, keyed and named by the area dimension."""
    study = Study(spark, source_dir)
    return build_household(study.read("housing_tenure"), study.read("percapita_income"), study.area_dimension())


def boundary_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area outlines (WKB, state-plane metres) with area id and population, written once."""
    return Study(spark, source_dir).boundary_dimension()


def block_crosswalk_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Census block -> 13-char area id and area name."""
    return Study(spark, source_dir).crosswalk()


def area_name_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names in the outline, case and crowding tables that match no dimension name.

    For each unmatched (source, name): the number of rows with it and, when
    exactly one dimension name equals it after trimming and case folding, that
    name as the likely intended match.
    """
    study = Study(spark, source_dir)
    fix = F.col("municipal")
    for old, new in OUTLINE_NAME_FIXES.items():
        fix = replace_whole(fix, old, new)
    names = (
        study.read("area_boundary").select(F.lit("boundary").alias("source"), fix.alias("name"))
        .unionByName(study.read("case_counts").select(F.lit("cases").alias("source"), F.col("muni_name").alias("name")))
        .unionByName(study.read("area_crowding").select(F.lit("crowding").alias("source"), F.col("muni_name").alias("name")))
    )
    counted = names.groupBy("source", "name").agg(F.count(F.lit(1)).alias("rows"))
    dimension = study.area_dimension()
    dim_names = dimension.select(F.col("muni_name").alias("dim_name")).where(F.col("dim_name").isNotNull())
    unmatched = counted.join(broadcast_within(dim_names.distinct(), dimension), counted["name"] == F.col("dim_name"),
                             "left_anti")
    folded = (
        dim_names.distinct()
        .groupBy(F.lower(F.trim("dim_name")).alias("fold"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("dim_name").alias("near_match"))
        .where(F.col("n") == 1)
        .drop("n")
    )
    out = unmatched.join(broadcast_within(folded, dimension), F.lower(F.trim(unmatched["name"])) == folded["fold"], "left")
    return out.select("source", "name", "rows", "near_match")


MARGIN_COLUMNS = ["me_tot_hu", "me_oo_hu", "me_ro_hu"]


def margin_sentinel_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count non-numeric survey margin cells (sentinel codes such as '**', '(X)') per column and code."""
    tenure = Study(spark, source_dir).read("housing_tenure").select(*MARGIN_COLUMNS)
    cells = tenure.unpivot([], MARGIN_COLUMNS, "column_name", "cell")
    code = F.trim(F.col("cell"))
    return (
        cells.where(F.col("cell").isNotNull() & code.try_cast("double").isNull())
        .groupBy("column_name", code.alias("code"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
