"""Labour-force series: cleaning, monthly and annual means, volatility score.

Published series ids pack a 5-char survey prefix (LAUCT/LAUCS), the 13-char
area id and a 2-char measure code: 03 unemployment rate, 04 unemployed,
05 employed, 06 labour force.  Cells arrive padded with blanks and a value of
'-' marks an unavailable figure.

All four measures are averaged in one conditional aggregation (one scan, one
shuffle) instead of one filtered aggregation per measure joined back
together.  Means are strict: a missing value makes the group's mean missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.functions.nulls import ratio, strict_mean, to_number
from areapulse.functions.text import remove_first
from areapulse.operators.dedup import deal_by_key
from areapulse.operators.joins import left_join
from areapulse.operators.rank import percent_rank
from areapulse.plans.study import Study

#: Measure code -> column name.
MEASURES = {"03": "ue_rate", "04": "ue_count", "05": "emp_count", "06": "labor_force"}
RATE_CODE = "03"
STUDY_STATE = "25"
START_YEAR = 2018
MONTHLY_START = dt.date(2020, 1, 1)
VOLATILITY_START = dt.date(2020, 4, 1)
WINDOW_END = dt.date(2020, 8, 1)


def measure_code(series_id) -> F.Column:
    """Last two characters of a cleaned series id."""
    return F.substring(series_id, -2, 2)


def build_series_clean(series: DataFrame, dimension: DataFrame, state: str = STUDY_STATE,
                       start_year: int = START_YEAR) -> DataFrame:
    sid = F.trim("series_id")
    period = F.trim("period")
    kept = series.where(
        (sid.contains(f"LAUCT{state}") | sid.contains(f"LAUCS{state}"))
        & (F.col("year") >= start_year)
        & (period != "M13")
    )
    month_text = remove_first(period, "M")
    month = F.when(month_text.rlike("^[0-9]{1,2}$"), month_text.cast("int"))
    year_month = F.when(month.between(1, 12), F.make_date(F.col("year"), month, F.lit(1)))
    short_id = remove_first(sid, "LAUCT", "LAUCS")
    cleaned = kept.select(
        short_id.alias("series_id"),
        F.year(year_month).alias("year"),
        period.alias("period"),
        to_number("value").alias("value"),
        F.trim("footnote_codes").alias("footnote_codes"),
        F.regexp_replace(short_id, "(?:03|04|05|06)$", "").alias("muni_id"),
        year_month.alias("year_month"),
    )
    return left_join(cleaned, dimension, ["muni_id"])


def measure_means(clean: DataFrame, period_col: str) -> DataFrame:
    """Strict means of the four measures per (muni_name, muni_id, period_col)."""
    code = measure_code(F.col("series_id"))
    rows = clean.where(code.isin(list(MEASURES))).withColumn("__m", code)
    means = [strict_mean("value", where=F.col("__m") == c).alias(name) for c, name in MEASURES.items()]
    return rows.groupBy("muni_name", "muni_id", period_col).agg(
        strict_mean("popest_2010").alias("popest_2010"),
        strict_mean("popest_2019").alias("popest_2019"),
        *means,
    )


def annual_long(clean: DataFrame) -> DataFrame:
    return measure_means(clean, "year")


def monthly_long(clean: DataFrame, start: dt.date = MONTHLY_START) -> DataFrame:
    return measure_means(clean.where(F.col("year_month") >= F.lit(start)), "year_month")


def wide_by_period(long: DataFrame, period_col: str) -> DataFrame:
    """One row per area with a ``{measure}_{period}`` column for every measure and present period.

    Measures come first-to-last in code order, periods ascending.  The period
    list is the distinct periods of the (area x period) table, a bounded
    handful of values, fetched once so the wide columns are fixed before the
    single conditional aggregation runs (no separate pivot pass).
    """
    periods = sorted(r[0] for r in long.select(period_col).distinct().collect() if r[0] is not None)
    keys = ["muni_name", "muni_id", "popest_2010", "popest_2019"]
    cols = [
        F.max(F.when(F.col(period_col) == F.lit(p), F.col(name))).alias(f"{name}_{p}")
        for name in MEASURES.values() for p in periods
    ]
    return long.groupBy(*keys).agg(*cols) if cols else long.select(*keys).distinct()


def annual_wide(long: DataFrame) -> DataFrame:
    """Annual measures per area as one wide row plus ue_rateofchange = rate 2020 / rate 2019 - 1."""
    wide = wide_by_period(long, "year")
    names = set(wide.columns)
    r2019 = F.col("ue_rate_2019") if "ue_rate_2019" in names else F.lit(None).cast("double")
    r2020 = F.col("ue_rate_2020") if "ue_rate_2020" in names else F.lit(None).cast("double")
    return wide.withColumn("ue_rateofchange", ratio(r2020, r2019) - F.lit(1.0))


def monthly_rates(clean: DataFrame, start: dt.date = VOLATILITY_START, end: dt.date | None = None) -> DataFrame:
    """Monthly unemployment rate per (muni_name, muni_id, year_month) from ``start`` (to ``end``)."""
    cond = (measure_code(F.col("series_id")) == RATE_CODE) & (F.col("year_month") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("year_month") <= F.lit(end))
    return clean.where(cond).groupBy("muni_name", "muni_id", "year_month").agg(
        strict_mean("value").alias("ue_rate")
    )


#: Relative difference up to which rates count as the same.
SAME_RATE = 1e-12


def score_volatility(rates: DataFrame, areas: DataFrame | None = None) -> DataFrame:
    """Per area name: mean rate, sd of log rate, last-minus-first change and the percent-ranked score.

    The score is mean / sd(ln rate): larger means steadier rates.  sd is NULL
    with fewer than two months or any missing or non-positive rate; rates that
    differ by no more than rounding have sd 0 and an infinite score, which
    ranks above every finite one.  Scores are compared to 12 digits, so that
    the order in which rates are summed cannot part equal ones.  ``areas``
    (the area dimension the rates took their names from) bounds the number of
    scores, which lets the percent rank pick its path without counting them.
    """
    rate = F.col("ue_rate")
    n = F.count(F.lit(1))
    usable = (n >= 2) & (F.count(rate) == n) & (F.min(rate) > 0)
    order = F.struct("muni_id", "year_month")
    constant = F.max(rate) - F.min(rate) <= SAME_RATE * F.max(rate)
    per_area = rates.groupBy("muni_name").agg(
        strict_mean(rate).alias("unemp_avg_rate"),
        F.when(usable & constant, 0.0).when(usable, F.stddev_samp(F.ln(F.when(rate > 0, rate)))).alias("sd_ue_rate"),
        (F.max_by(rate, order) - F.min_by(rate, order)).alias("unemp_rate_change"),
    )
    mean, sd = F.col("unemp_avg_rate"), F.col("sd_ue_rate")
    score = (
        F.when(mean.isNull() | sd.isNull(), F.lit(None).cast("double"))
        .when(sd == 0, F.when(mean > 0, F.lit(float("inf"))))
        .otherwise(F.format_string("%.11e", mean / sd).cast("double"))
    )
    scored = per_area.withColumn("__score", score)
    ranked = percent_rank(scored, "__score", out_col="emp_vltl", bounded_by=areas)
    return ranked.select("muni_name", "unemp_avg_rate", "sd_ue_rate", "unemp_rate_change", "emp_vltl")


def volatility(clean: DataFrame, start: dt.date = VOLATILITY_START, end: dt.date | None = None,
               areas: DataFrame | None = None) -> DataFrame:
    return score_volatility(monthly_rates(clean, start, end), areas)


# --- validation, revisions, coverage ------------------------------------------------------

VALID_PERIODS = [f"M{m:02d}" for m in range(1, 14)]


def quarantine_reasons(series: DataFrame) -> DataFrame:
    """Every series row with its first failed check (NULL reason for rows that pass)."""
    sid, period, value = F.trim("series_id"), F.trim("period"), F.trim("value")
    reason = (
        F.when(~sid.startswith("LA") | (F.length(sid) != 20) | sid.isNull(), F.lit("bad_id"))
        .when(~period.isin(VALID_PERIODS) | period.isNull(), F.lit("bad_period"))
        .when(value.try_cast("double").isNull(), F.lit("bad_value"))
    )
    return series.select(
        sid.alias("series_id"), F.col("year"), period.alias("period"), value.alias("value"),
        F.trim("footnote_codes").alias("footnote_codes"), reason.alias("reason"),
    )


def latest_values(series: DataFrame) -> DataFrame:
    """One value per (series_id, year, period): revised ('R') figures replace earlier ones.

    Distinct values of the counted rows are averaged, so exact repeats count once:
    rows are grouped by value first, then by key, both in the place where the key's rows lie.
    """
    keys = ["series_id", "year", "period"]
    t = deal_by_key(series.select(
        F.trim("series_id").alias("series_id"), "year", F.trim("period").alias("period"),
        to_number("value").alias("v"), F.trim("footnote_codes").alias("fc"),
    ), keys).where(F.col("v").isNotNull())
    marked = lambda code: F.max(F.coalesce(F.col("fc") == code, F.lit(False)))
    values = t.groupBy(*keys, "v").agg(marked("R").alias("__r"), marked("P").alias("__p"))
    agg = values.groupBy(*keys).agg(
        F.max("__r").alias("__has_r"), F.max("__p").alias("__has_p"),
        F.avg(F.when(F.col("__r"), F.col("v"))).alias("__vr"), F.avg("v").alias("__va"),
    )
    return agg.select(
        "series_id", "year", "period",
        F.when(F.col("__has_r"), F.col("__vr")).otherwise(F.col("__va")).alias("value"),
        F.when(F.col("__has_r"), F.lit("R")).when(F.col("__has_p"), F.lit("P")).alias("footnote_codes"),
    )


def coverage_gaps(clean: DataFrame, dimension: DataFrame, start: dt.date = VOLATILITY_START) -> DataFrame:
    """(area, month) pairs of the volatility window whose rate is missing, NULL or not positive."""
    latest = clean.agg(F.max("year_month")).first()[0]
    if latest is None or latest < start:
        return dimension.select("muni_id", "muni_name", F.lit(None).cast("date").alias("year_month"),
                                F.lit(None).cast("string").alias("status")).limit(0)
    areas = dimension.groupBy("muni_id").agg(F.min("muni_name").alias("muni_name"))
    grid = areas.select(
        "muni_id", "muni_name",
        F.explode(F.sequence(F.lit(start), F.lit(latest), F.expr("INTERVAL 1 MONTH"))).alias("year_month"),
    )
    rates = (
        clean.where((measure_code(F.col("series_id")) == RATE_CODE) & (F.col("year_month") >= F.lit(start)))
        .groupBy(F.col("muni_id").alias("__id"), F.col("year_month").alias("__ym"))
        .agg(F.count(F.lit(1)).alias("__n"), F.count("value").alias("__nn"), F.min("value").alias("__min"))
    )
    joined = grid.join(rates, (grid["muni_id"] == rates["__id"]) & (grid["year_month"] == rates["__ym"]), "left")
    status = (
        F.when(F.col("__n").isNull(), F.lit("missing"))
        .when(F.col("__nn") == 0, F.lit("null"))
        .when(F.col("__min") <= 0, F.lit("nonpositive"))
    )
    return joined.select("muni_id", "muni_name", "year_month", status.alias("status")).where(F.col("status").isNotNull())


# --- queries ---------------------------------------------------------------------------


def series_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Study-state series from 2018 with area id, month date, numeric value and area attributes."""
    return Study(spark, source_dir).series_clean()


def series_annual_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual strict means of the four labour measures per area and year."""
    return annual_long(Study(spark, source_dir).series_clean())


def series_annual_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual measures as one wide row per area, plus the 2020 / 2019 rate change."""
    return annual_wide(annual_long(Study(spark, source_dir).series_clean()))


def series_monthly_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly measures from January 2020 as one wide row per area (columns such as ue_rate_2020-04-01)."""
    return wide_by_period(monthly_long(Study(spark, source_dir).series_clean()), "year_month")


def series_monthly_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly strict means of the four labour measures per area from January 2020."""
    return monthly_long(Study(spark, source_dir).series_clean())


def employment_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volatility score of every area's monthly unemployment rate since April 2020, percent-ranked."""
    study = Study(spark, source_dir)
    return volatility(study.series_clean(), areas=study.area_dimension())


def volatility_window(spark: SparkSession, source_dir: str, start: dt.date = VOLATILITY_START,
                      end: dt.date = WINDOW_END) -> DataFrame:
    """Volatility over a closed month window (default April to August 2020)."""
    study = Study(spark, source_dir)
    return volatility(study.series_clean(), start, end, areas=study.area_dimension())


def monthly_rate_percent_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent rank of areas by unemployment rate within each month."""
    monthly = monthly_long(Study(spark, source_dir).series_clean()).where(F.col("muni_id").isNotNull())
    ranked = percent_rank(monthly.select("muni_id", "muni_name", "year_month", "ue_rate"),
                          "ue_rate", partition_cols=["year_month"])
    return ranked


def series_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series rows that fail validation (bad id, bad period, non-numeric value), with the reason.

    The rows are also written to their own table in the workspace.
    """
    study = Study(spark, source_dir)
    failed = study.workspace.table(
        "series_quarantine",
        lambda: quarantine_reasons(study.read("area_series")).where(F.col("reason").isNotNull()),
    )
    return failed.select("series_id", "year", "period", "value", "reason")


def series_latest_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current value per series and month, from a keyed table of all published rows.

    The table keeps the distinct rows of each key, so a revised value stands however late or early a plain one comes.
    """
    from areapulse.sources.keyed import KeyedTable

    study = Study(spark, source_dir)
    table = KeyedTable(spark, study.keyed_path("series_published"), ["series_id", "year", "period"])
    return latest_values(table.merge_files(study.sources, "area_series", DataFrame.distinct))


def series_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension areas whose monthly rate is missing, NULL or non-positive in the volatility window."""
    study = Study(spark, source_dir)
    return coverage_gaps(study.series_clean(), study.area_dimension())



def release_moves(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each area name of the ``new`` release with its rate and score in both; NULL names match."""
    before = old.select("muni_name", F.col("unemp_avg_rate").alias("old_rate"), F.col("emp_vltl").alias("old_score"), F.lit(True).alias("__old"))
    both = left_join(new, before, ["muni_name"])
    return both.select(
        "muni_name", "old_rate", F.col("unemp_avg_rate").alias("new_rate"), "old_score", F.col("emp_vltl").alias("new_score"),
        (F.col("emp_vltl") - F.col("old_score")).alias("score_move"), F.col("__old").isNull().alias("is_new"),
    )


def index_release_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each area's rate and volatility score move when the newest month and revised figures come in.

    Both releases are kept as tables, named after the last month that the new one holds.
    """
    study = Study(spark, source_dir)
    clean, areas = study.series_clean(), study.area_dimension()
    latest = clean.agg(F.max("year_month")).first()[0]
    known = F.coalesce(F.col("footnote_codes") != "R", F.lit(True)) & ~F.col("year_month").eqNullSafe(F.lit(latest).cast("date"))
    old = study.workspace.table(f"release_before_{latest}", lambda: volatility(clean.where(known), areas=areas))
    return release_moves(old, study.workspace.table(f"release_{latest}", lambda: volatility(clean, areas=areas)))
