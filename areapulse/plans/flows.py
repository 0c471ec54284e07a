"""Block-level jobs: residence counts and home-to-work flows summed to areas.

Blocks are labelled with their area through the cleaned crosswalk, which is
broadcast (after the workspace's size check) so the flow table, the largest input, is never
shuffled for the labelling: both roles (work block, home block) are two
broadcast hash joins inside one scan.  For area-pair sums the flows are first
dealt by block pair, which bounds the pairs that a task adds up at a time and
spreads the one downtown work block that receives a large share of all rows.
Sums are strict: a missing count makes the group's sum missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.functions.nulls import percent_of, ratio, strict_sum
from areapulse.operators.dedup import deal_by_key, latest_issue
from areapulse.operators.joins import broadcast_within, fits_broadcast, left_join
from areapulse.operators.rank import percent_rank, top_k, top_n_per_group
from areapulse.plans.study import Study
from areapulse.sources.keyed import KeyedTable
from areapulse.sources.schemas import FLOW_COUNTS, RESIDENCE_COUNTS

FLOW_KEYS = ["h_muni_id", "h_muni_name", "w_muni_id", "w_muni_name"]
FLOW_PAIR = ["w_geocode", "h_geocode"]
DESTINATIONS = 5
TOP_PAIRS = 100
#: 2 ** 13 registers for each distinct count; a sketch starts small and grows only with its area.
HOME_BLOCK_BITS = 13
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def annotate_flows(flows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every flow row with the area id and name of its work block and of its home block."""
    labels = crosswalk
    work = labels.select(F.col("censusblk_id").alias("__wb"), F.col("muni_id").alias("w_muni_id"),
                         F.col("muni_name").alias("w_muni_name"))
    home = labels.select(F.col("censusblk_id").alias("__hb"), F.col("muni_id").alias("h_muni_id"),
                         F.col("muni_name").alias("h_muni_name"))
    out = flows.join(work, flows["w_geocode"] == work["__wb"], "left")
    out = out.join(home, out["h_geocode"] == home["__hb"], "left")
    return out.select(*flows.columns, "w_muni_id", "w_muni_name", "h_muni_id", "h_muni_name")


def annotate_residence(residence: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every residence row with the area id and name of its home block."""
    labels = crosswalk.select(F.col("censusblk_id").alias("__hb"), "muni_id", "muni_name")
    out = residence.join(labels, residence["h_geocode"] == labels["__hb"], "left")
    return out.select("h_geocode", "muni_id", "muni_name", "createdate", *RESIDENCE_COUNTS)


def summarize_flows(annotated: DataFrame, counts: list[str] | None = None) -> DataFrame:
    """Strict sums of the flow counts per (home area, work area) plus low-income jobs."""
    counts = counts or FLOW_COUNTS
    sums = annotated.groupBy(*FLOW_KEYS).agg(*[strict_sum(c).alias(c) for c in counts])
    return sums.withColumn("lowinc_jobs", F.col("SE01") + F.col("SE02"))


def presummed_pair_sums(flows: DataFrame, crosswalk: DataFrame, counts: list[str] | None = None) -> DataFrame:
    """The same result as ``summarize_flows(annotate_flows(...))`` without broadcasting the crosswalk.

    For a crosswalk too large to broadcast: flows are labelled with their
    home area (a shuffle join on the home block) and pre-summed per
    (home area, work block) before the work blocks are labelled, so the
    downtown work block that receives a large share of all rows reaches the
    second join as one row per home area.  Counts of rows and of non-NULL
    values travel with the partial sums, so the sums stay strict.
    """
    counts = counts or FLOW_COUNTS
    home = crosswalk.select(F.col("censusblk_id").alias("__hb"), F.col("muni_id").alias("h_muni_id"),
                            F.col("muni_name").alias("h_muni_name"))
    work = crosswalk.select(F.col("censusblk_id").alias("__wb"), F.col("muni_id").alias("w_muni_id"),
                            F.col("muni_name").alias("w_muni_name"))
    labelled = flows.join(home, flows["h_geocode"] == home["__hb"], "left")
    partial = labelled.groupBy("h_muni_id", "h_muni_name", "w_geocode").agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(c).alias(f"__n_{c}") for c in counts],
        *[F.sum(c).alias(f"__s_{c}") for c in counts],
    )
    both = partial.join(work, partial["w_geocode"] == work["__wb"], "left")
    sums = both.groupBy(*FLOW_KEYS).agg(
        F.sum("__rows").alias("__rows"),
        *[F.sum(f"__n_{c}").alias(f"__n_{c}") for c in counts],
        *[F.sum(f"__s_{c}").alias(f"__s_{c}") for c in counts],
    )
    out = sums.select(*FLOW_KEYS, *[F.when(F.col("__rows") == F.col(f"__n_{c}"), F.col(f"__s_{c}")).alias(c)
                                    for c in counts])
    return out.withColumn("lowinc_jobs", F.col("SE01") + F.col("SE02"))


def area_pair_sums(flows: DataFrame, crosswalk: DataFrame, counts: list[str] | None = None) -> DataFrame:
    """Strict flow sums per (home area, work area): broadcast labelling when the crosswalk is small, else pre-summed.

    Flows are dealt into partitions of bounded size, in the second case as the join with the home blocks needs them.
    """
    if fits_broadcast(crosswalk):
        return summarize_flows(annotate_flows(deal_by_key(flows, FLOW_PAIR), F.broadcast(crosswalk)), counts)
    return presummed_pair_sums(deal_by_key(flows, ["h_geocode"]), crosswalk, counts)


def summarize_residence(annotated: DataFrame) -> DataFrame:
    """Strict sums of the residence counts per area name and the derived job measures."""
    sums = annotated.groupBy("muni_name").agg(*[strict_sum(c).alias(c) for c in RESIDENCE_COUNTS])
    lowinc = F.col("CE01") + F.col("CE02")
    nonwhite = F.col("CR02") + F.col("CR03") + F.col("CR04") + F.col("CR05") + F.col("CT02")
    return sums.select(
        "muni_name", *RESIDENCE_COUNTS,
        F.col("C000").alias("jobs_tot"),
        F.col("CD02").alias("jobs_nocolg"),
        lowinc.alias("jobs_lowinc"),
        percent_of(lowinc, "C000").alias("jobs_lowinc_pc"),
        nonwhite.alias("jobs_nonwhite"),
        percent_of(nonwhite, "C000").alias("jobs_nonwhite_pc"),
    )


def attach_work_outline(summary: DataFrame, boundary: DataFrame) -> DataFrame:
    """Left-join the work area's population and outline on (id, name), NULL matching NULL.

    The outline table comes from the workspace, broadcast when its rows and
    outline bytes passed the size check; otherwise this is a shuffle join.
    """
    outlines = boundary.select(F.col("muni_id").alias("w_muni_id"), F.col("muni_name").alias("w_muni_name"),
                               "popest_2010", "popest_2019", "geometry")
    return left_join(summary, outlines, ["w_muni_id", "w_muni_name"], null_safe=True)


def destination_order():
    return [("lowinc_jobs", True), ("w_muni_id", False), ("w_muni_name", False)]


# --- queries ---------------------------------------------------------------------------


def flows_annotated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every block-to-block flow labelled with its home and work area."""
    study = Study(spark, source_dir)
    return annotate_flows(study.read("block_flows"), study.crosswalk())


def residence_annotated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every home-block job row labelled with its area."""
    study = Study(spark, source_dir)
    return annotate_residence(study.read("block_residence"), study.crosswalk())


def flow_area_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job flows summed to (home area, work area) pairs, with low-income jobs; written once."""
    return Study(spark, source_dir).flow_area_summary()


def residence_area_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resident job counts summed per area with total, no-degree, low-income and non-white measures."""
    study = Study(spark, source_dir)
    return summarize_residence(annotate_residence(study.read("block_residence"), study.crosswalk()))


def flow_summary_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area-pair flow sums with the work area's population and outline."""
    study = Study(spark, source_dir)
    return attach_work_outline(study.flow_area_summary(), study.boundary_dimension())


def flow_sample_destinations(spark: SparkSession, source_dir: str, home_area: str | None = None) -> DataFrame:
    """The five work areas receiving most low-income jobs from one home area.

    Without ``home_area`` the most populous area of the dimension is taken.
    The top five are chosen on the flow summary first; outlines are attached
    to those five rows only.
    """
    study = Study(spark, source_dir)
    summary = study.flow_area_summary()
    if home_area is not None:
        rows = summary.where(F.col("h_muni_name") == F.lit(home_area))
    else:
        chosen = top_k(study.area_dimension(), 1, [("popest_2019", True), ("muni_name", False)])
        rows = summary.join(F.broadcast(chosen.select(F.col("muni_name").alias("__home"))),
                            F.col("h_muni_name") == F.col("__home"), "left_semi")
    top = top_k(rows, DESTINATIONS, destination_order())
    return attach_work_outline(top, study.boundary_dimension())


def _residence_latest(study: Study) -> DataFrame:
    table = KeyedTable(study.spark, study.keyed_path("residence_current"), ["h_geocode"])
    return table.merge_files(study.sources, "block_residence", lambda df: latest_issue(df, ["h_geocode"], "createdate"))


def _flows_latest(study: Study) -> DataFrame:
    table = KeyedTable(study.spark, study.keyed_path("flows_current"), FLOW_PAIR)
    return table.merge_files(study.sources, "block_flows", lambda df: latest_issue(df, FLOW_PAIR, "createdate"))


def residence_latest_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each home block's most recently issued job counts, kept in a keyed residence table."""
    return _residence_latest(Study(spark, source_dir))


def flows_latest_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each home-work block pair's most recently issued counts, kept in a keyed flows table."""
    return _flows_latest(Study(spark, source_dir))


def residence_area_summary_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residence job measures per area from the current issue of each block."""
    study = Study(spark, source_dir)
    return summarize_residence(annotate_residence(_residence_latest(study), study.crosswalk()))


def flow_area_summary_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area-pair flow sums from the current issue of each block pair."""
    study = Study(spark, source_dir)
    return area_pair_sums(_flows_latest(study), study.crosswalk())


def block_label_counts(crosswalk: DataFrame) -> DataFrame:
    """Per block: how many labelled rows it yields (``__n``) and how many of them carry no area name (``__nn``)."""
    return crosswalk.groupBy("censusblk_id").agg(
        F.count(F.lit(1)).alias("__n"), F.count(F.when(F.col("muni_name").isNull(), 1)).alias("__nn")
    )


def unmatched_counts(raw_flows: DataFrame, raw_residence: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Rows and jobs of the labelled flows/residence rows that carry no area name, per source and role.

    Counted in one scan of each source: every raw row stands for (labelled rows
    of its home block) x (labelled rows of its work block) labelled rows, and
    a block missing from the crosswalk yields one unnamed row, so the labelled
    counts follow from per-block label counts without labelling every row.
    """
    per_block = broadcast_within(block_label_counts(crosswalk), crosswalk)
    w = per_block.select(F.col("censusblk_id").alias("__wb"), F.col("__n").alias("__wn"), F.col("__nn").alias("__wnn"))
    h = per_block.select(F.col("censusblk_id").alias("__hb"), F.col("__n").alias("__hn"), F.col("__nn").alias("__hnn"))
    raw = raw_flows.select("w_geocode", "h_geocode", "S000")
    f = raw.join(w, raw["w_geocode"] == w["__wb"], "left").join(h, F.col("h_geocode") == h["__hb"], "left")
    w_rows = F.coalesce(F.col("__wn"), F.lit(1))
    h_rows = F.coalesce(F.col("__hn"), F.lit(1))
    w_unnamed = F.when(F.col("__wn").isNull(), F.lit(1)).otherwise(F.col("__wnn"))
    h_unnamed = F.when(F.col("__hn").isNull(), F.lit(1)).otherwise(F.col("__hnn"))
    home = w_rows * h_unnamed
    work = h_rows * w_unnamed
    totals = f.agg(
        F.sum(home).cast("bigint").alias("hr"), F.sum(home * F.col("S000")).cast("bigint").alias("hj"),
        F.sum(work).cast("bigint").alias("wr"), F.sum(work * F.col("S000")).cast("bigint").alias("wj"),
        F.sum("S000").alias("tot"),
    )
    flows_rows = totals.select(F.inline(F.array(
        F.struct(F.lit("flows_home").alias("source"), F.coalesce("hr", F.lit(0)).alias("rows"),
                 F.coalesce("hj", F.lit(0)).alias("jobs"), ratio("hj", "tot").alias("share")),
        F.struct(F.lit("flows_work").alias("source"), F.coalesce("wr", F.lit(0)).alias("rows"),
                 F.coalesce("wj", F.lit(0)).alias("jobs"), ratio("wj", "tot").alias("share")),
    )))
    per_home = per_block.select(F.col("censusblk_id").alias("__hb"), F.col("__n").alias("__hn"),
                                F.col("__nn").alias("__hnn"))
    res = raw_residence.select("h_geocode", "C000")
    r = res.join(per_home, res["h_geocode"] == per_home["__hb"], "left")
    unnamed = F.when(F.col("__hn").isNull(), F.lit(1)).otherwise(F.col("__hnn"))
    rt = r.agg(
        F.sum(unnamed).cast("bigint").alias("rows"), F.sum(unnamed * F.col("C000")).cast("bigint").alias("jobs"),
        F.sum("C000").alias("tot"),
    )
    res_rows = rt.select(F.lit("residence").alias("source"), F.coalesce("rows", F.lit(0)).alias("rows"),
                         F.coalesce("jobs", F.lit(0)).alias("jobs"), ratio("jobs", "tot").alias("share"))
    return flows_rows.unionByName(res_rows)


def unmatched_blocks_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and jobs on blocks without a known area, per source and role, with their share of all jobs."""
    study = Study(spark, source_dir)
    return unmatched_counts(study.read("block_flows"), study.read("block_residence"), study.crosswalk())


def block_jobs_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate deciles of resident jobs per home block, statewide and per area (rank error <= 0.1%)."""
    study = Study(spark, source_dir)
    rows = annotate_residence(study.read("block_residence"), study.crosswalk())
    q = F.percentile_approx("C000", DECILES, 1000)
    names = [f"q{int(round(f * 100))}" for f in DECILES]

    def spread(df: DataFrame) -> DataFrame:
        return df.select("scope", "muni_name", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])

    per_area = rows.groupBy("muni_name").agg(q.alias("__q")).withColumn("scope", F.lit("area"))
    state = rows.agg(q.alias("__q")).select(F.lit("state").alias("scope"), F.lit(None).cast("string").alias("muni_name"), "__q")
    return spread(per_area).unionByName(spread(state))


def home_blocks_per_work_area_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct home blocks (HyperLogLog, standard error near 1%) and exact rows per work area."""
    study = Study(spark, source_dir)
    flows = annotate_flows(study.read("block_flows"), study.crosswalk())
    return flows.groupBy("w_muni_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("h_geocode", HOME_BLOCK_BITS)).alias("home_blocks"),
        F.count(F.lit(1)).alias("rows"),
    )


def top5_destinations_all_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every home area, the five work areas receiving most of its low-income jobs, with position."""
    summary = Study(spark, source_dir).flow_area_summary()
    top = top_n_per_group(summary, ["h_muni_id", "h_muni_name"], DESTINATIONS, destination_order(), pos_col="pos")
    return top.select("h_muni_id", "h_muni_name", "pos", "w_muni_id", "w_muni_name", "S000", "lowinc_jobs")


def inflow(summary: DataFrame) -> DataFrame:
    """Per work area, from the area-pair sums: jobs, low-income share, home areas and jobs of its own residents."""
    internal = F.when(F.col("h_muni_id") == F.col("w_muni_id"), F.col("S000")).otherwise(0)
    return summary.groupBy("w_muni_id", "w_muni_name").agg(
        strict_sum("S000").alias("jobs"), strict_sum("lowinc_jobs").alias("lowinc_jobs"),
        ratio(strict_sum("lowinc_jobs"), strict_sum("S000")).alias("lowinc_share"),
        F.count_distinct("h_muni_id").alias("home_areas"), strict_sum(internal).alias("internal_jobs"),
    )


def self_containment(summary: DataFrame) -> DataFrame:
    """Per home area, from the area-pair sums: its workers and the share of them who work where they live."""
    local = lambda jobs: strict_sum(F.when(F.col("w_muni_id") == F.col("h_muni_id"), F.col(jobs)).otherwise(0))
    return summary.where(F.col("h_muni_id").isNotNull()).groupBy("h_muni_id").agg(
        F.max("h_muni_name").alias("h_muni_name"), strict_sum("S000").alias("workers"), local("S000").alias("local"),
        ratio(local("S000"), strict_sum("S000")).alias("local_share"),
        ratio(local("lowinc_jobs"), strict_sum("lowinc_jobs")).alias("lowinc_local_share"),
    )


def work_area_inflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs located in each work area, low-income share, home areas drawn from and internal jobs."""
    return inflow(Study(spark, source_dir).flow_area_summary())


def commute_self_containment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each home area's workers (and low-income workers) who work in their own area."""
    return self_containment(Study(spark, source_dir).flow_area_summary())


def jobs_housing_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs located in each dimension area against workers residing there."""
    study = Study(spark, source_dir)
    jobs = study.flow_area_summary().groupBy("w_muni_id").agg(F.sum("S000").alias("jobs_here"))
    workers = (annotate_residence(study.read("block_residence"), study.crosswalk())
               .groupBy("muni_id").agg(F.sum("C000").alias("workers_here")))
    dim = study.area_dimension().select("muni_id", "muni_name")
    # One row per crosswalk area id (plus NULL): bounded by the crosswalk's size.
    xwalk = study.crosswalk()
    out = left_join(dim, broadcast_within(jobs, xwalk), [("muni_id", "w_muni_id")], null_safe=False)
    out = left_join(out, broadcast_within(workers, xwalk), ["muni_id"], null_safe=False)
    jobs_here = F.coalesce(F.col("jobs_here"), F.lit(0))
    workers_here = F.coalesce(F.col("workers_here"), F.lit(0))
    return out.select("muni_id", "muni_name", jobs_here.alias("jobs_here"), workers_here.alias("workers_here"),
                      ratio(jobs_here, workers_here).alias("balance"))


def block_jobs_percent_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statewide percent rank of every current home block by resident jobs (exact, range-parallel)."""
    latest = _residence_latest(Study(spark, source_dir)).select("h_geocode", "createdate", "C000")
    return percent_rank(latest, "C000", out_col="pct")


def top_area_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 home-work pairs of different areas with the most low-income jobs."""
    summary = Study(spark, source_dir).flow_area_summary()
    between = summary.where(F.col("h_muni_id").isNotNull() & F.col("w_muni_id").isNotNull()
                            & (F.col("h_muni_id") != F.col("w_muni_id")))
    spec = [("lowinc_jobs", True), ("h_muni_id", False), ("w_muni_id", False), ("h_muni_name", False), ("w_muni_name", False)]
    top = top_n_per_group(top_k(between, TOP_PAIRS, spec).withColumn("__all", F.lit(1)), ["__all"], TOP_PAIRS, spec,
                          pos_col="pos")
    return top.select("pos", "h_muni_id", "h_muni_name", "w_muni_id", "w_muni_name", "lowinc_jobs", "S000")


def main_destinations(summary: DataFrame) -> DataFrame:
    """Per home area, from the area-pair sums: its largest low-income destination and that one's share.

    One aggregation per home area: ``min_by`` over an ordering key picks the
    top destination, so no per-area sort or second pass is needed.
    """
    order = F.struct(
        F.col("lowinc_jobs").isNull(), -F.col("lowinc_jobs"),
        F.col("w_muni_id").isNull(), F.col("w_muni_id"),
        F.col("w_muni_name").isNull(), F.col("w_muni_name"),
    )
    best = F.min_by(F.struct("w_muni_id", "w_muni_name", "lowinc_jobs"), order)
    out = summary.where(F.col("h_muni_id").isNotNull()).groupBy("h_muni_id").agg(
        best.alias("__b"), F.sum("lowinc_jobs").alias("total_lowinc")
    )
    return out.select("h_muni_id", F.col("__b.w_muni_id").alias("w_muni_id"), F.col("__b.w_muni_name").alias("w_muni_name"),
                      F.col("__b.lowinc_jobs").alias("lowinc_jobs"), "total_lowinc",
                      ratio("__b.lowinc_jobs", "total_lowinc").alias("share"))


def main_destination_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each home area's largest low-income destination and that destination's share of its low-income jobs."""
    return main_destinations(Study(spark, source_dir).flow_area_summary())
