"""Where people work, seen from where they live: labour market zones and the way to work."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.functions.nulls import ratio
from areapulse.functions.sphere import great_circle_km
from areapulse.operators.graph import connected_components
from areapulse.operators.joins import broadcast_if_small, left_join
from areapulse.operators.quantile import weighted_median
from areapulse.plans.areas import block_area_id
from areapulse.plans.flows import area_pair_sums
from areapulse.plans.study import Study

#: Two areas belong to one labour market if this share of the workers of either one works in the other.
TIE_SHARE = Fraction(1, 5)
#: Distances are first summed in steps of this many kilometres to find where the median lies.
MEDIAN_STEP_KM = 0.1


def commuters(flows: DataFrame, xwalk: DataFrame) -> DataFrame:
    """(home, work, jobs): workers of each pair of area ids, every flow row once; NULL for blocks without an area."""
    blocks = xwalk.select(F.col("tabblk2010").alias("censusblk_id"), block_area_id(F.col("ctycsub")).alias("muni_id")).distinct()
    sums = area_pair_sums(flows, blocks.withColumn("muni_name", F.lit(None).cast("string")), ["S000", "SE01", "SE02"])
    return sums.select(F.col("h_muni_id").alias("home"), F.col("w_muni_id").alias("work"), F.col("S000").alias("jobs"))


def zones(areas: DataFrame, pairs: DataFrame, workspace, share: Fraction = TIE_SHARE) -> DataFrame:
    """Areas (muni_id) joined into zones by the ties in ``pairs`` (see ``commuters``), with the zone's own workers.

    The share is a fraction, so that an area with exactly that share counts.
    """
    pairs = workspace.step(pairs)
    workers = workspace.step(left_join(areas.select("muni_id"), pairs.groupBy("home").agg(F.sum("jobs").alias("workers")),
                                       [("muni_id", "home")], null_safe=False).select("muni_id", F.coalesce("workers", F.lit(0)).alias("workers")))
    between = pairs.join(workers, pairs["home"] == workers["muni_id"]).where("home != work")
    tied = between.where((F.col("jobs") * share.denominator >= F.col("workers") * share.numerator) & (F.col("workers") > 0))
    known = tied.join(areas.select(F.col("muni_id").alias("work")), "work", "left_semi")
    parts = connected_components(areas.select(F.col("muni_id").alias("node")), known.select(F.col("home").alias("a"), F.col("work").alias("b")), workspace)

    place = lambda role: parts.select(F.col("node").alias(role), F.col("component").alias(f"{role}_zone"))
    local = pairs.join(place("home"), "home").join(place("work"), "work").where("home_zone = work_zone")
    local = local.groupBy(F.col("home_zone").alias("zone_id")).agg(F.sum("jobs").alias("local"))
    members = parts.join(workers, parts["node"] == workers["muni_id"]).select("muni_id", F.col("component").alias("zone_id"), "workers")
    sizes = members.groupBy("zone_id").agg(F.count("*").alias("zone_areas"), F.sum("workers").alias("zone_workers"))
    out = members.join(sizes, "zone_id").join(local, "zone_id", "left")
    return out.select("muni_id", "zone_id", "zone_areas", "zone_workers", ratio(F.coalesce("local", F.lit(0)), "zone_workers").alias("local_share"))


def flow_distances(flows: DataFrame, xwalk: DataFrame) -> DataFrame:
    """(muni_id, km, jobs, lowinc_jobs) for each flow row whose two blocks have coordinates; muni_id is the home area's."""
    places = broadcast_if_small(xwalk.select("tabblk2010", "blklatdd", "blklondd", block_area_id(F.col("ctycsub")).alias("muni_id")))
    home = places.select(F.col("tabblk2010").alias("h_geocode"), F.col("blklatdd").alias("h_lat"), F.col("blklondd").alias("h_lon"), "muni_id")
    work = places.select(F.col("tabblk2010").alias("w_geocode"), F.col("blklatdd").alias("w_lat"), F.col("blklondd").alias("w_lon"))
    km = great_circle_km(F.col("h_lat"), F.col("h_lon"), F.col("w_lat"), F.col("w_lon"))
    both = flows.join(home, "h_geocode").join(work, "w_geocode")
    return both.select("muni_id", km.alias("km"), F.col("S000").cast("long").alias("jobs"), (F.col("SE01") + F.col("SE02")).cast("long").alias("lowinc_jobs"))


def distance_summary(ways: DataFrame) -> DataFrame:
    """Per home area, from ``flow_distances``: weighted mean and median kilometres to work."""
    mean = lambda jobs: F.try_divide(F.sum(F.col("km") * F.col(jobs)), F.sum(jobs))
    means = ways.groupBy("muni_id").agg(
        F.sum("jobs").alias("jobs"), mean("jobs").alias("mean_km"),
        F.sum("lowinc_jobs").alias("lowinc_jobs"), mean("lowinc_jobs").alias("lowinc_mean_km"),
    )
    out = left_join(means, weighted_median(ways, "muni_id", "km", "jobs", MEDIAN_STEP_KM, "median_km"), ["muni_id"])
    return out.select("muni_id", "jobs", "mean_km", "median_km", "lowinc_jobs", "lowinc_mean_km")


# --- queries ---------------------------------------------------------------------------


def labour_market_zones(spark: SparkSession, source_dir: str, share: Fraction = TIE_SHARE) -> DataFrame:
    """Areas grouped into zones by their commuting ties, so that relief can follow job markets instead of borders."""
    study = Study(spark, source_dir)
    areas = study.area_dimension().select("muni_id").where("muni_id is not null").distinct()
    return zones(areas, commuters(study.read("block_flows"), study.read("block_xwalk")), study.workspace, share)


def commute_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each area's workers, and its low-income workers, travel to their jobs."""
    study = Study(spark, source_dir)
    return distance_summary(flow_distances(study.read("block_flows"), study.read("block_xwalk")))
