"""How worker groups are spread over census tracts, and how long areas stay in hardship."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.functions.nulls import ratio
from areapulse.plans.flows import residence_latest_upsert
from areapulse.plans.series import build_series_clean, monthly_long
from areapulse.plans.study import Study
from areapulse.sources.schemas import RESIDENCE_COUNTS

GROUPS = [c for c in RESIDENCE_COUNTS if c != "C000"]
#: Rates that differ only beyond these decimals are equal.
DECIMALS = 9
FIRST_MONTH = dt.date(1900, 1, 1)


def segregation(residence: DataFrame) -> DataFrame:
    """For each worker group its share, its dissimilarity from the others of its kind and its isolation over tracts.

    Tracts are summed first.  The sums of a group over all tracts follow from
    the same small table, so the blocks are read once.
    """
    kind = lambda c: re.sub("[0-9]", "", c)
    tracts = residence.groupBy(F.substring("h_geocode", 1, 11).alias("tract")).agg(*(F.sum(c).alias(c) for c in GROUPS))
    others = {c: sum((F.col(o) for o in GROUPS if kind(o) == kind(c) and o != c), F.lit(0)) for c in GROUPS}
    cells = F.array(*(F.struct(F.lit(c).alias("worker_group"), F.col(c).alias("own"), others[c].alias("rest")) for c in GROUPS))
    long = tracts.select("tract", F.explode(cells).alias("c")).select("tract", "c.*")
    sums = long.groupBy("worker_group").agg(F.sum("own").alias("workers"), F.sum("rest").alias("others"))
    apart = F.abs(ratio("own", "workers") - ratio("rest", "others"))
    found = long.join(F.broadcast(sums), "worker_group").groupBy("worker_group", "workers", "others").agg(  # 41 rows
        (F.sum(apart) / 2).alias("dissimilarity"),
        ratio(F.sum(F.coalesce(F.col("own") * ratio("own", F.col("own") + F.col("rest")), F.lit(0.0))), F.first("workers")).alias("isolation"),
    )
    names = residence.sparkSession.createDataFrame([(c,) for c in GROUPS], "worker_group string")
    out = names.join(found, "worker_group", "left")
    return out.select("worker_group", F.coalesce("workers", F.lit(0)).alias("workers"), ratio("workers", F.col("workers") + F.col("others")).alias("share"), "dissimilarity", "isolation")


def spells(monthly: DataFrame) -> DataFrame:
    """Unbroken runs of months in which an area's rate is above the state's, from one row per area and month.

    Within a run, the month less its place among the area's high months stays
    the same, which names the run.
    """
    months = F.year("year_month") * 12 + F.month("year_month")
    both = F.col("ue_count").isNotNull() & F.col("labor_force").isNotNull()
    given = lambda c: F.sum(F.when(both, F.col(c)))
    state = monthly.groupBy(F.col("year_month").alias("month")).agg((ratio(given("ue_count"), given("labor_force")) * 100).alias("state_rate"))
    latest = monthly.agg(F.max("year_month").alias("latest"))
    high = monthly.join(F.broadcast(state), F.col("year_month") == F.col("month"))  # a row for each month
    high = high.where(F.round("ue_rate", DECIMALS) > F.round("state_rate", DECIMALS))
    area = ["muni_id", "muni_name"]
    run = high.withColumn("run", months - F.row_number().over(Window.partitionBy(*area).orderBy("year_month")))
    found = run.groupBy(*area, "run").agg(
        F.min("year_month").alias("start_month"), F.max("year_month").alias("end_month"), F.count("*").cast("int").alias("months"),
        F.avg(F.col("ue_rate") - F.col("state_rate")).alias("avg_excess"), F.max("ue_rate").alias("peak_rate"),
    )
    return found.join(F.broadcast(latest)).select(*area, "start_month", "end_month", "months", "avg_excess", "peak_rate", (F.col("end_month") == F.col("latest")).alias("ongoing"))


# --- queries ---------------------------------------------------------------------------


def worker_group_segregation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each worker group lives apart from others, to see which groups a place-based program can reach."""
    return segregation(residence_latest_upsert(spark, source_dir))


def unemployment_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each area's unbroken periods of unemployment above the state's level, over all years of the series."""
    study = Study(spark, source_dir)
    clean = build_series_clean(study.read("area_series"), study.area_dimension(), start_year=0)
    known = clean.where(F.col("muni_name").isNotNull() & F.col("year_month").isNotNull())
    return spells(study.workspace.table("monthly_all_years", lambda: monthly_long(known, FIRST_MONTH)))
