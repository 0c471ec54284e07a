"""Where relief is needed and can be reached: certain income differences, relief sites, and jobs within a transit ride."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.functions.nulls import ratio
from areapulse.functions.sphere import EARTH_RADIUS_KM, great_circle_km
from areapulse.operators.joins import left_join
from areapulse.plans.flows import residence_latest_upsert
from areapulse.plans.study import Study
from areapulse.plans.travel import place
from areapulse.sources.workspace import Workspace

#: Incomes and margins are first compared in cells of this width.
INCOME_STEP = 2000
MARGIN_STEP = 1000
#: A relief site serves blocks up to this distance.
REACH_KM = 2.0
SITES = 20
#: Longest transit ride, in seconds, and the decimals to which rides are compared with it.
RIDE_SECONDS = 3600
RIDE_DECIMALS = 3


def surely_above(high: Column, low: Column, margin: Column, other_margin: Column) -> Column:
    """Whether ``high`` is above ``low`` by more than the margin of error of their difference; exact for whole numbers."""
    gap = high - low
    return (gap > 0) & (gap * gap > margin * margin + other_margin * other_margin)


def income_certainty(incomes: DataFrame, workspace: Workspace) -> DataFrame:
    """For each row of ``incomes``: how many others are poorer, richer or neither beyond the margins of error.

    Equal values are counted once, and values are gathered in cells of similar
    income and margin.  Most pairs of cells are decided as a whole by their
    smallest and largest values; only values of the remaining pairs, near the
    edge of certainty, are compared with each other.
    """
    compared = incomes.where("pc_inc is not null and me_pc_inc is not null")
    values = compared.groupBy(F.col("pc_inc").alias("income"), F.abs("me_pc_inc").alias("margin")).agg(F.count("*").alias("n"))
    cell = F.struct(F.floor(F.col("income") / INCOME_STEP).alias("income"), F.floor(F.col("margin") / MARGIN_STEP).alias("margin"))
    values = workspace.step(values.withColumn("cell", cell))

    ends = [f(c).alias(f"{name}_{c}") for c in ("income", "margin") for name, f in (("min", F.min), ("max", F.max))]
    cells = values.groupBy("cell").agg(F.sum("n").alias("n"), *ends)
    every = cells.agg(F.collect_list(F.struct(*cells.columns)).alias("others"), F.sum("n").alias("compared"))  # a single row
    own = lambda c: F.col(c)
    poorer = lambda o: surely_above(own("min_income"), o["max_income"], own("max_margin"), o["max_margin"])
    richer = lambda o: surely_above(o["min_income"], own("max_income"), own("max_margin"), o["max_margin"])
    some = lambda o: (surely_above(own("max_income"), o["min_income"], own("min_margin"), o["min_margin"])
                      | surely_above(o["max_income"], own("min_income"), own("min_margin"), o["min_margin"]))
    count = lambda test: F.aggregate(F.filter("others", test), F.lit(0).cast("long"), lambda total, o: total + o["n"])
    near = F.transform(F.filter("others", lambda o: some(o) & ~poorer(o) & ~richer(o)), lambda o: o["cell"])
    decided = workspace.step(cells.join(F.broadcast(every)).select(
        "cell", "compared", count(poorer).alias("far_poorer"), count(richer).alias("far_richer"), near.alias("near")))

    other = values.select(F.col("cell").alias("other_cell"), F.col("income").alias("o_income"), F.col("margin").alias("o_margin"), F.col("n").alias("o_n"))
    open_pairs = values.join(decided.select("cell", F.explode("near").alias("other_cell")), "cell").join(other, "other_cell")
    counted = lambda high, low: F.sum(F.when(surely_above(F.col(high), F.col(low), F.col("margin"), F.col("o_margin")), F.col("o_n")).otherwise(0))
    close = open_pairs.groupBy("income", "margin").agg(counted("income", "o_income").alias("near_poorer"), counted("o_income", "income").alias("near_richer"))
    found = left_join(values.join(decided, "cell"), close, ["income", "margin"], null_safe=False)
    total = lambda kind: F.col(f"far_{kind}") + F.coalesce(f"near_{kind}", F.lit(0))
    found = found.select("income", "margin", "compared", total("poorer").alias("poorer_areas"), total("richer").alias("richer_areas"))

    rows = incomes.withColumn("abs_margin", F.abs("me_pc_inc"))
    out = left_join(rows, found, [("pc_inc", "income"), ("abs_margin", "margin")], null_safe=False)
    unclear = F.col("compared") - 1 - F.col("poorer_areas") - F.col("richer_areas")
    return out.select("muni_id", "muni_name", "pc_inc", "poorer_areas", "richer_areas", unclear.alias("unclear_areas"))


def boxes(lat: Column, lon: Column, width_km: float) -> list[Column]:
    """The box of a grid through the globe in which a place lies; places within ``width_km`` lie in adjoining boxes.

    Boxes in space need no special case at the poles or the date line.
    """
    lat, lon = F.radians(lat), F.radians(lon)
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * (EARTH_RADIUS_KM / width_km)) for axis in axes]


def blocks_in_reach(blocks: DataFrame, reach_km: float) -> DataFrame:
    """(block, tracts): for each block (block, lat, lon) the tracts whose centre is at most ``reach_km`` away."""
    centres = blocks.groupBy(F.substring("block", 1, 11).alias("tract")).agg(F.avg("lat").alias("c_lat"), F.avg("lon").alias("c_lon"))
    around = centres.select("*", *(box.alias(f"c{i}") for i, box in enumerate(boxes(F.col("c_lat"), F.col("c_lon"), reach_km))))
    for i in range(3):
        around = around.withColumn(f"box{i}", F.explode(F.sequence(F.col(f"c{i}") - 1, F.col(f"c{i}") + 1)))
    placed = blocks.select("*", *(box.alias(f"box{i}") for i, box in enumerate(boxes(F.col("lat"), F.col("lon"), reach_km))))
    near = placed.join(around, [f"box{i}" for i in range(3)]).where(great_circle_km(F.col("lat"), F.col("lon"), F.col("c_lat"), F.col("c_lon")) <= reach_km)
    return near.groupBy("block").agg(F.array_sort(F.collect_set("tract")).alias("tracts"))


def choose_sites(workers: DataFrame, blocks: DataFrame, workspace: Workspace, reach_km: float = REACH_KM, sites: int = SITES) -> DataFrame:
    """Tracts for relief sites, one after the other, each reaching the most workers that earlier sites do not reach.

    ``workers`` (block, workers) has one row for each block.  Blocks within
    reach of the same tracts are summed once; each choice is then one
    aggregation of that table, of which only the best tract is fetched.
    """
    total = workers.agg(F.sum("workers")).first()[0]
    demand = workers.where("workers > 0").join(blocks_in_reach(blocks, reach_km), "block")
    demand = workspace.step(demand.groupBy("tracts").agg(F.sum("workers").alias("workers")))
    rows, reached = [], 0
    while len(rows) < sites:
        chosen = F.array(*(F.lit(r[1]) for r in rows)).cast("array<string>")
        left = demand.where(~F.arrays_overlap("tracts", chosen))
        gains = left.select(F.explode("tracts").alias("tract"), "workers").groupBy("tract").agg(F.sum("workers").alias("gain"))
        best = gains.orderBy(F.desc("gain"), "tract").first()
        if best is None:
            break
        reached += best.gain
        rows.append((len(rows) + 1, best.tract, best.gain, reached / total))
    return workers.sparkSession.createDataFrame(rows, "pos int, tract string, new_workers bigint, reached_share double")


def quickest_rides(trips: DataFrame, starts: DataFrame, workspace: Workspace, seconds: float) -> DataFrame:
    """(origin, place): the places that trips (origin, place, s) reach from ``starts`` (origin) within ``seconds``.

    All starts are served at once.  In each round only rides that were found or
    became quicker in the round before go on by one more trip.
    """
    in_time = F.round("s", RIDE_DECIMALS) <= seconds
    quickest = lambda rides: rides.where(in_time & (F.col("origin") != F.col("place"))).groupBy("origin", "place").agg(F.min("s").alias("s"))
    direct = workspace.step(quickest(trips.where("s > 0")))
    onward = direct.select(F.col("origin").alias("via"), F.col("place").alias("next"), F.col("s").alias("more"))
    known = fresh = workspace.step(direct.join(starts, "origin", "left_semi"))
    while True:
        longer = fresh.join(onward, fresh["place"] == onward["via"]).select("origin", F.col("next").alias("place"), (F.col("s") + F.col("more")).alias("s"))
        before = known.withColumnRenamed("s", "known_s")
        fresh = workspace.step(quickest(longer).join(before, ["origin", "place"], "left").where("known_s is null or s < known_s").select("origin", "place", "s"))
        if fresh.isEmpty():
            return known.select("origin", "place")
        known = workspace.step(known.union(fresh).groupBy("origin", "place").agg(F.min("s").alias("s")))


def job_access(names: DataFrame, rides: DataFrame, jobs: DataFrame) -> DataFrame:
    """Jobs that each area of ``names`` (muni_name, place) reaches over ``rides``; ``jobs`` has one row per work area."""
    total = jobs.where("w_muni_name is not null").agg(F.sum("jobs").alias("all_jobs"))  # a single row
    there = names.select(F.col("muni_name").alias("reached"), "place")
    reached = rides.join(names.withColumnRenamed("place", "origin"), "origin").join(there, "place").select("muni_name", "reached")
    reached = reached.union(names.select("muni_name", F.col("muni_name").alias("reached"))).distinct()
    sums = left_join(reached, jobs, [("reached", "w_muni_name")], null_safe=False).groupBy("muni_name").agg(
        F.count("*").alias("areas"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("jobs", "lowinc_jobs")))
    return sums.join(F.broadcast(total)).select("muni_name", "areas", "jobs", "lowinc_jobs", ratio("jobs", "all_jobs").alias("jobs_share"))


# --- queries ---------------------------------------------------------------------------


def income_rank_certainty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which areas are poorer than others beyond the survey's margins of error, before relief is ranked by income."""
    study = Study(spark, source_dir)
    return income_certainty(study.read("percapita_income"), study.workspace)


def relief_site_selection(spark: SparkSession, source_dir: str, reach_km: float = REACH_KM, sites: int = SITES) -> DataFrame:
    """Where to place relief sites so that together they reach the most low-income workers close to home."""
    study = Study(spark, source_dir)
    latest = residence_latest_upsert(spark, source_dir)
    workers = latest.groupBy(F.col("h_geocode").alias("block")).agg(F.sum(F.col("CE01") + F.col("CE02")).alias("workers"))
    blocks = study.read("block_xwalk").select(F.col("tabblk2010").alias("block"), F.col("blklatdd").alias("lat"), F.col("blklondd").alias("lon"))
    return choose_sites(workers, blocks, study.workspace, reach_km, sites)


def transit_job_access(spark: SparkSession, source_dir: str, seconds: float = RIDE_SECONDS) -> DataFrame:
    """The jobs, and the low-income jobs, that people in each area can reach by transit within an hour."""
    study = Study(spark, source_dir)
    names = study.area_dimension().where("muni_name is not null").select("muni_name", place("muni_name").alias("place")).distinct()
    trips = study.read("travel_times").select(F.col("time_or").alias("origin"), F.col("time_de").alias("place"), F.col("time_s").alias("s"))
    rides = quickest_rides(trips, names.select(F.col("place").alias("origin")), study.workspace, seconds)
    jobs = study.flow_area_summary().groupBy("w_muni_name").agg(F.sum("S000").alias("jobs"), F.sum("lowinc_jobs").alias("lowinc_jobs"))
    return job_access(names, rides, jobs)
