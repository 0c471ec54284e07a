"""The vulnerability factors of areas against each other: one score from all of them, and how they go together."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.functions.nulls import percent_of, ratio, strict_mean
from areapulse.operators.joins import broadcast_within, left_join
from areapulse.operators.rank import percent_rank
from areapulse.plans.flows import annotate_residence, summarize_residence
from areapulse.plans.index import vital_columns
from areapulse.plans.series import VOLATILITY_START, measure_code, volatility
from areapulse.plans.study import Study
from areapulse.sources.schemas import RESIDENCE_COUNTS

#: Factors and whether more of them means a more vulnerable area.
FACTORS = {
    "emp_vltl": True, "unemp_avg_rate": True, "inc_pcap": False, "jobs_lowinc_pc": True,
    "jobs_nonwhite_pc": True, "hu_crowding": True, "hu_ro_pc": True, "covid_p100k_pv": True,
}
#: Values that differ only beyond these decimals are equal.
DECIMALS = 9
#: Factors whose effects on the unemployment rate are told apart, and the fewest areas that allow it.
EFFECT_FACTORS = ["inc_pcap", "jobs_lowinc_pc", "jobs_nonwhite_pc", "hu_crowding", "hu_ro_pc", "covid_p100k_pv"]
MIN_AREAS = 8
UNEMPLOYED_CODE = "04"
SPAN_END = dt.date(2020, 12, 1)


def known(factor: str) -> Column:
    """The factor's value, NULL where it is not a number."""
    return F.when(~F.isnan(factor), F.col(factor))


def vulnerability_scores(rows: DataFrame) -> DataFrame:
    """``rows`` (with a unique ``row``) and the mean of the percent ranks of their factors, 1 being the most vulnerable.

    The factors are laid out one below the other, so that one ranking with a
    partition for each factor serves them all.
    """
    placed = F.array(*(
        F.struct(F.lit(f).alias("factor"), (F.round(known(f), DECIMALS) * (1 if more else -1)).alias("value")) for f, more in FACTORS.items()
    ))
    long = rows.select("row", F.explode(placed).alias("x")).select("row", "x.factor", "x.value")
    ranked = percent_rank(long.where("value is not null"), "value", ["factor"], "rank")
    scores = ranked.groupBy("row").agg(F.count("rank").cast("int").alias("used"), F.avg("rank").alias("vulnerability"))
    out = left_join(rows, scores, ["row"], null_safe=False)
    return out.select(*rows.columns, F.coalesce("used", F.lit(0)).alias("factors_used"), "vulnerability")


def correlations(rows: DataFrame) -> DataFrame:
    """Pearson's correlation of each two factors over the rows that have both; all pairs from one aggregation."""
    pairs = F.array(*(
        F.struct(F.lit(a).alias("factor_a"), F.lit(b).alias("factor_b"), known(a).alias("x"), known(b).alias("y")) for a, b in combinations(sorted(FACTORS), 2)
    ))
    long = rows.select(F.explode(pairs).alias("p")).select("p.*")
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    given = lambda c: F.when(both, F.col(c))
    varies = lambda c: F.max(F.round(given(c), DECIMALS)) > F.min(F.round(given(c), DECIMALS))
    found = long.groupBy("factor_a", "factor_b").agg(
        F.count(given("x")).alias("areas"),
        F.when(varies("x") & varies("y"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr(given("x"), given("y"))))).alias("correlation"),
    )
    names = rows.sparkSession.createDataFrame(list(combinations(sorted(FACTORS), 2)), "factor_a string, factor_b string")
    out = names.join(found, ["factor_a", "factor_b"], "left")
    return out.select("factor_a", "factor_b", F.coalesce("areas", F.lit(0)).alias("areas"), "correlation")


def effects(rows: DataFrame) -> DataFrame:
    """The least-squares weight of each factor, as the rate's points for one standard deviation of the factor.

    One aggregation gives the covariances of all factors and the rate, from
    which the weights follow by solving six equations.  ``explained`` is the
    share of the rate's sum of squares that the weighted factors account for;
    the rate itself isn't centred.
    """
    names = [*EFFECT_FACTORS, "unemp_avg_rate"]
    full = rows.select(*(known(c).alias(c) for c in names)).dropna()
    varies = [(F.max(F.round(c, DECIMALS)) > F.min(F.round(c, DECIMALS))).alias(f"varies_{c}") for c in names]
    shared = [F.covar_samp(a, b).alias(f"{a}|{b}") for i, a in enumerate(names) for b in names[i:]]
    found = full.agg(F.count("*").alias("areas"), F.sum(F.col("unemp_avg_rate") * F.col("unemp_avg_rate")).alias("squares"), *varies, *shared).first()
    weights, explained = [None] * len(EFFECT_FACTORS), None
    if found.areas >= MIN_AREAS and all(found[f"varies_{c}"] for c in names):
        cov = np.array([[found["|".join(sorted((a, b), key=names.index))] for b in names] for a in names])
        deviation = np.sqrt(np.diag(cov)[:-1])
        among, with_rate = cov[:-1, :-1] / np.outer(deviation, deviation), cov[:-1, -1] / deviation
        if np.linalg.matrix_rank(among, tol=10.0 ** -DECIMALS, hermitian=True) == len(EFFECT_FACTORS):
            solved = np.linalg.solve(among, with_rate)
            weights = solved.tolist()
            explained = float(np.clip((found.areas - 1) * (solved @ with_rate) / found.squares, 0, 1))
    out = [(f, w, found.areas, explained) for f, w in zip(EFFECT_FACTORS, weights)]
    return rows.sparkSession.createDataFrame(out, "factor string, effect double, areas bigint, explained double")


def group_exposure(areas: DataFrame) -> DataFrame:
    """For each worker group, from one row per area with its counts: mean rate and mean score where its workers live."""
    groups = F.array(*(F.struct(F.lit(c).alias("worker_group"), F.col(c).cast("long").alias("n")) for c in RESIDENCE_COUNTS))
    long = areas.select("unemp_avg_rate", "emp_vltl", F.explode(groups).alias("g")).select("unemp_avg_rate", "emp_vltl", "g.*")
    mean = lambda value: ratio(F.sum(F.col(value) * F.col("n")), F.sum(F.when(F.col(value).isNotNull(), F.col("n"))))
    found = long.groupBy("worker_group").agg(F.sum("n").alias("workers"), mean("unemp_avg_rate").alias("avg_unemp_rate"), mean("emp_vltl").alias("avg_emp_vltl"))
    names = areas.sparkSession.createDataFrame([(c,) for c in RESIDENCE_COUNTS], "worker_group string")
    out = names.join(found, "worker_group", "left")
    return out.select("worker_group", F.coalesce("workers", F.lit(0)).alias("workers"), "avg_unemp_rate", "avg_emp_vltl")


#: Worker groups whose share in a tract is compared with their share everywhere.
TRACT_GROUPS = {"black_pc": ["CR02"], "hispanic_pc": ["CT02"], "women_pc": ["CS02"], "nocolg_pc": ["CD02"], "lowinc_pc": ["CE01", "CE02"]}


def tract_sums(residence: DataFrame, scores: DataFrame) -> DataFrame:
    """Sums of the tract groups for each census tract and, with ``overall`` set, for all rows; one scan gives both."""
    scored = left_join(residence, scores.select("muni_name", "emp_vltl").where("muni_name is not null"), ["muni_name"], null_safe=False)
    sums = [F.sum(sum((F.col(c) for c in cols[1:]), F.col(cols[0]))).alias(name) for name, cols in TRACT_GROUPS.items()]
    mean = ratio(F.sum(F.col("emp_vltl") * F.col("C000")), F.sum(F.when(F.col("emp_vltl").isNotNull(), F.col("C000"))))
    return scored.withColumn("tract", F.substring("h_geocode", 1, 11)).rollup("tract").agg(
        (F.grouping("tract") == 1).alias("overall"), F.sum("C000").alias("workers"), *sums, mean.alias("avg_emp_vltl")
    )


def tract_shares(sums: DataFrame) -> DataFrame:
    """Group percentages of each tract and how many of them are above the overall percentage."""
    shares = sums.select("tract", "overall", F.coalesce("workers", F.lit(0)).alias("workers"), *(percent_of(c, "workers").alias(c) for c in TRACT_GROUPS), "avg_emp_vltl")
    overall = shares.where("overall").select(*(F.col(c).alias(f"all_{c}") for c in TRACT_GROUPS))  # a single row
    above = sum((F.coalesce(F.col(c) > F.col(f"all_{c}"), F.lit(False)).cast("int") for c in TRACT_GROUPS), F.lit(0))
    tracts = shares.where("not overall").join(F.broadcast(overall))
    return tracts.select("tract", "workers", *TRACT_GROUPS, above.alias("groups_above"), "avg_emp_vltl")


def excess(clean: DataFrame, start: dt.date, end: dt.date = SPAN_END) -> DataFrame:
    """Mean number of unemployed from ``start`` to ``end`` against the same months a year before, for each area.

    Each area's months are gathered into a map, a dozen or two at most, in which both years are looked up.
    """
    ago = lambda month: F.add_months(month, -12)
    first, last = F.lit(start), F.lit(end)
    month = F.col("year_month")
    rows = clean.where((measure_code(F.col("series_id")) == UNEMPLOYED_CODE) & F.col("muni_name").isNotNull())
    rows = rows.where(month.between(first, last) | month.between(ago(first), ago(last)))
    monthly = rows.groupBy("muni_id", "muni_name", "year_month").agg(strict_mean("value").alias("n"))
    areas = monthly.groupBy("muni_id", "muni_name").agg(
        F.max(month).alias("latest"), F.map_from_entries(F.collect_list(F.struct("year_month", "n"))).alias("by_month")
    ).where(F.col("latest") >= first)
    at = lambda m: F.try_element_at("by_month", m)
    compared = F.filter(F.sequence(first, last, F.expr("interval 1 month")), lambda m: at(m).isNotNull() & at(ago(m)).isNotNull())
    areas = areas.withColumn("compared", compared)
    mean = lambda value: ratio(F.aggregate("compared", F.lit(0.0), lambda total, m: total + value(m)), F.size("compared"))
    out = areas.select("muni_id", "muni_name", F.size("compared").alias("months"), mean(at).alias("ue_2020"), mean(lambda m: at(ago(m))).alias("ue_2019"))
    return out.select("*", (F.col("ue_2020") - F.col("ue_2019")).alias("excess"), (ratio("ue_2020", "ue_2019") - 1).alias("change"))


# --- queries ---------------------------------------------------------------------------


def community_vulnerability_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """One vulnerability score per area from unemployment, income, job, housing and health factors."""
    study = Study(spark, source_dir)
    # Stored with their number, so that it stays the same when the rows are read again.
    rows = study.workspace.table("numbered_vital_stats", lambda: vital_columns(study.demographic_table()).withColumn("row", F.monotonically_increasing_id()))
    return vulnerability_scores(rows).select("muni_name", "popest_2019", "factors_used", "vulnerability")


def vulnerability_factor_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which vulnerability factors rise and fall together across areas."""
    return correlations(vital_columns(Study(spark, source_dir).demographic_table()))


def unemployment_factor_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly each vulnerability factor goes with unemployment when the other factors are held equal."""
    return effects(vital_columns(Study(spark, source_dir).demographic_table()))


def group_unemployment_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which worker groups live where unemployment is highest and most persistent."""
    study = Study(spark, source_dir)
    jobs = summarize_residence(annotate_residence(study.read("block_residence"), study.crosswalk())).where("muni_name is not null")
    scores = volatility(study.series_clean(), areas=study.area_dimension()).select("muni_name", "unemp_avg_rate", "emp_vltl")
    return group_exposure(left_join(jobs, broadcast_within(scores, study.area_dimension()), ["muni_name"], null_safe=False))


def vulnerable_worker_tracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The census tracts where the worker groups most exposed to the crisis live close together."""
    study = Study(spark, source_dir)
    scores = broadcast_within(volatility(study.series_clean(), areas=study.area_dimension()), study.area_dimension())
    residence = annotate_residence(study.read("block_residence"), study.crosswalk())
    return tract_shares(study.workspace.table("tract_sums", lambda: tract_sums(residence, scores)))


def excess_unemployment(spark: SparkSession, source_dir: str, start: dt.date = VOLATILITY_START) -> DataFrame:
    """How many more people were unemployed in each area since ``start`` than in the same months of the year before."""
    return excess(Study(spark, source_dir).series_clean(), start)
