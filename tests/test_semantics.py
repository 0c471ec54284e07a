"""Missing-value, text and ordering rules, checked on small literal frames."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from areapulse.functions.nulls import ratio, strict_mean, strict_sum, to_number
from areapulse.functions.text import cut_chars, pad_right, remove_first, replace_whole
from areapulse.operators.dedup import latest_issue
from areapulse.operators.joins import fold_full_join, full_join, left_join
from areapulse.operators.rank import percent_rank, percent_rank_window, tail_k, top_k, top_n_per_group
from areapulse.plans.areas import build_area_dimension, clean_area_name, survey_id13
from areapulse.plans.series import annual_wide, build_series_clean, score_volatility


def col_values(df, name, order=None):
    rows = df.orderBy(*(order or [name])).collect() if order else df.collect()
    return [r[name] for r in rows]


def test_null_keys_meet_in_full_join(spark):
    left = spark.createDataFrame([("x", 1), (None, 2)], "k string, a int")
    right = spark.createDataFrame([(None, 3), ("y", 4)], "k string, b int")
    out = full_join(left, right, ["k"]).collect()
    assert sorted((r.k or "", r.a, r.b) for r in out) == sorted([("x", 1, None), ("", 2, 3), ("y", None, 4)])


def test_plain_full_join_keeps_null_keys_apart(spark):
    left = spark.createDataFrame([("x", 1), (None, 2)], "k string, a int")
    right = spark.createDataFrame([(None, 3), ("y", 4)], "k string, b int")
    assert full_join(left, right, ["k"], null_safe=False).count() == 4


def test_fold_multiplies_repeated_names(spark):
    a = spark.createDataFrame([("n", 1)], "k string, a int")
    b = spark.createDataFrame([("n", 2), ("n", 3)], "k string, b int")
    c = spark.createDataFrame([("m", 4)], "k string, c int")
    out = fold_full_join([a, b, c], ["k"]).collect()
    assert sorted((r.k, r.a, r.b, r.c) for r in out) == [("m", None, None, 4), ("n", 1, 2, None), ("n", 1, 3, None)]


def test_left_join_fans_out_on_repeated_right_key(spark):
    left = spark.createDataFrame([("a", 1)], "k string, v int")
    right = spark.createDataFrame([("a", 10), ("a", 11)], "k string, w int")
    assert left_join(left, right, ["k"]).count() == 2


def test_strict_aggregates(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", None), ("h", 2.0)], "g string, v double")
    out = {r.g: (r.m, r.s) for r in df.groupBy("g").agg(strict_mean("v").alias("m"), strict_sum("v").alias("s")).collect()}
    assert out == {"g": (None, None), "h": (2.0, 2.0)}
    skip = {r.g: r.m for r in df.groupBy("g").agg(F.avg("v").alias("m")).collect()}
    assert skip["g"] == 1.0


def test_conditional_strict_mean_ignores_other_rows(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), ("a", 3.0)], "m string, v double")
    out = df.agg(strict_mean("v", where=F.col("m") == "a").alias("a"),
                 strict_mean("v", where=F.col("m") == "b").alias("b"),
                 strict_mean("v", where=F.col("m") == "c").alias("c")).first()
    assert (out.a, out.b, out.c) == (2.0, None, None)


def test_ratio_by_zero_is_null(spark):
    out = spark.range(1).select(ratio(F.lit(1), F.lit(0)).alias("r"), ratio(F.lit(1), F.lit(4)).alias("q")).first()
    assert out.r is None and out.q == 0.25


def test_text_to_number(spark):
    # Made-up margin cells, including survey sentinel codes.
    df = spark.createDataFrame([(" 4.5",), ("**",), ("(X)",), ("-",), (None,), ("12",)], "c string")
    assert col_values(df.select(to_number("c").alias("n")), "n") == [4.5, None, None, None, None, 12.0]


@pytest.mark.parametrize(
    "name, expected",
    [("Watertown Town city", "Watertown"), ("Townsend town", "Townsend"), ("Lowell city", "Lowell"),
     ("Boston", "Boston"), ("A town Town", "A Town"), ("Saint Élan town", "Saint Élan")],
)
def test_area_name_suffixes(spark, name, expected):
    assert spark.createDataFrame([(name,)], "n string").select(clean_area_name(F.col("n")).alias("o")).first().o == expected


def test_first_match_only_and_literal_patterns(spark):
    df = spark.createDataFrame([("a.b.a.b",)], "s string")
    assert df.select(remove_first("s", ".b")).first()[0] == "a.a.b"
    assert df.select(remove_first("s", "x")).first()[0] == "a.b.a.b"


def test_pad_never_cuts_and_cut_positions(spark):
    df = spark.createDataFrame([("12",), ("123456",), (None,)], "s string")
    assert col_values(df.select(pad_right("s", 4).alias("p")), "p") == ["1200", "123456", None]
    cut = spark.createDataFrame([("2501770360",), ("ab",)], "s string").select(cut_chars("s", 3, 5).alias("c"))
    assert col_values(cut, "c") == ["2570360", "ab"]


def test_survey_id_rekey(spark):
    df = spark.createDataFrame([("0600000US2500170360",)], "i string")
    assert df.select(survey_id13(F.col("i"))).first()[0] == "2570360000000"


def test_whole_value_name_fix_is_idempotent(spark):
    df = spark.createDataFrame([("Manchester",), ("Manchester-by-the-Sea",)], "n string")
    once = df.select(replace_whole("n", "Manchester", "Manchester-by-the-Sea").alias("n"))
    twice = once.select(replace_whole("n", "Manchester", "Manchester-by-the-Sea").alias("n"))
    assert col_values(twice, "n") == ["Manchester-by-the-Sea", "Manchester-by-the-Sea"]


def population_rows(spark, rows):
    from areapulse.sources.schemas import SUBCOUNTY_POPULATION

    full = []
    for state, cousub, flag, funcstat, name, p10, p19 in rows:
        base = {f.name: None for f in SUBCOUNTY_POPULATION.fields}
        base.update(SUMLEV="061", STATE=state, COUNTY="001", PLACE="00000", COUSUB=cousub, PRIMGEO_FLAG=flag,
                    FUNCSTAT=funcstat, NAME=name, CENSUS2010POP=p10, POPESTIMATE2010=p10, POPESTIMATE2019=p19)
        full.append(tuple(base[f.name] for f in SUBCOUNTY_POPULATION.fields))
    return spark.createDataFrame(full, SUBCOUNTY_POPULATION)


def test_area_dimension_rules(spark):
    pop = population_rows(spark, [
        ("25", "08130", 1, "A", "Bridge town", 10, 11),
        ("25", "56000", 1, "A", "Rand Town city", 20, None),
        ("25", "00001", 0, "A", "Part city", 30, 31),
        ("25", "00002", 1, "I", "Gone town", 40, 41),
        ("25", "00003", 1, "A", "Same town", 50, 51),
        ("25", "00003", 1, "A", "Same town", 50, 51),
    ])
    out = sorted((r.muni_name, r.muni_id, r.popest_2019) for r in build_area_dimension(pop).collect())
    assert out == [("Bridge", "2508085000000", 11.0), ("Rand", "2555955000000", None),
                   ("Same", "2500003000000", 51.0), ("Same", "2500003000000", 51.0)]


def test_percent_rank_rules(spark):
    df = spark.createDataFrame([(None,), (1.0,), (2.0,), (2.0,), (9.0,), (float("nan"),)], "x double")
    out = percent_rank(df, "x").collect()
    got = sorted(((r.x if r.x is None or not math.isnan(r.x) else -1.0), r.pct) for r in out
                 if r.x is not None and not math.isnan(r.x))
    assert got == [(1.0, 0.0), (2.0, 1 / 3), (2.0, 1 / 3), (9.0, 1.0)]
    assert all(r.pct is None for r in out if r.x is None or math.isnan(r.x))
    one = spark.createDataFrame([(5.0,), (None,)], "x double")
    assert [r.pct for r in percent_rank(one, "x").collect()] == [None, None]


def test_infinite_score_ranks_top(spark):
    df = spark.createDataFrame([(1.0,), (float("inf"),), (3.0,)], "x double")
    out = {r.x: r.pct for r in percent_rank(df, "x").collect()}
    assert out[float("inf")] == 1.0 and out[1.0] == 0.0


@pytest.mark.parametrize("parts", [[], ["g"]])
def test_ranged_percent_rank_equals_window(spark, parts):
    import random

    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None] + list(range(40))) if rng.random() < 0.8
             else rng.random() * 1000) for _ in range(3000)]
    df = spark.createDataFrame([(g, float(v) if v is not None else None) for g, v in rows], "g string, x double")
    df = df.withColumn("id", F.monotonically_increasing_id())
    fast = percent_rank(df, "x", parts, ranges=7, single_range_max=0).select("id", F.col("pct").alias("a"))
    small = percent_rank(df, "x", parts).select("id", F.col("pct").alias("b"))
    # The input itself bounds its distinct values: within the limit it takes the single-range path, above it the ranges.
    bound_small = percent_rank(df, "x", parts, bounded_by=df).select("id", F.col("pct").alias("d"))
    bound_ranged = percent_rank(df, "x", parts, ranges=7, single_range_max=100, bounded_by=df).select(
        "id", F.col("pct").alias("e"))
    ref = percent_rank_window(df, "x", parts).select("id", F.col("pct").alias("c"))
    joined = fast.join(small, "id").join(bound_small, "id").join(bound_ranged, "id").join(ref, "id").collect()
    assert len(joined) == 3000
    for r in joined:
        for v in (r.a, r.b, r.d, r.e):
            assert (v is None and r.c is None) or (v is not None and r.c is not None and abs(v - r.c) < 1e-12)


def rates_frame(spark, rows):
    return spark.createDataFrame(
        [(n, i, dt.date(2020, m, 1), r) for n, i, m, r in rows], "muni_name string, muni_id string, year_month date, ue_rate double"
    )


def test_volatility_edge_cases(spark):
    rates = rates_frame(spark, [
        ("steady", "1", 4, 4.0), ("steady", "1", 5, 4.0), ("steady", "1", 6, 4.0),
        ("zero", "2", 4, 0.0), ("zero", "2", 5, 4.0),
        ("single", "3", 4, 3.0),
        ("gap", "4", 4, 5.0), ("gap", "4", 5, None),
        ("moving", "5", 6, 8.0), ("moving", "5", 4, 2.0), ("moving", "5", 5, 4.0),
        ("other", "6", 4, 3.0), ("other", "6", 5, 6.0),
    ])
    out = {r.muni_name: r for r in score_volatility(rates).collect()}
    assert out["steady"].sd_ue_rate == 0.0 and out["steady"].emp_vltl == 1.0
    assert out["zero"].sd_ue_rate is None and out["zero"].emp_vltl is None
    assert out["single"].sd_ue_rate is None and out["single"].emp_vltl is None
    assert out["gap"].unemp_avg_rate is None and out["gap"].unemp_rate_change is None
    assert out["moving"].unemp_rate_change == 6.0
    assert {out["moving"].emp_vltl, out["other"].emp_vltl} == {0.0, 0.5}


def test_series_cleaning(spark):
    from areapulse.sources.schemas import AREA_SERIES

    # Made-up published rows: padded ids and values, an annual row, another state and a '-' value.
    series = spark.createDataFrame([
        ("LAUCT250808500000003          ", 2020, "M05", "  4.5", None),
        ("LAUCS250000100000004          ", 2020, "M13", "7", None),
        ("LAUCS330000100000003          ", 2020, "M05", "1.0", None),
        ("LAUCS250000100000007          ", 2019, "M01", "-", "P"),
        ("LAUCT250808500000003          ", 2017, "M05", "4.5", None),
    ], AREA_SERIES)
    dim = spark.createDataFrame([("Bridge", "2508085000000", 1.0, 2.0)],
                                "muni_name string, muni_id string, popest_2010 double, popest_2019 double")
    out = sorted(build_series_clean(series, dim).collect(), key=lambda r: r.series_id)
    assert [(r.series_id, r.muni_id, r.value, r.year_month, r.muni_name) for r in out] == [
        ("250000100000007", "250000100000007", None, dt.date(2019, 1, 1), None),
        ("250808500000003", "2508085000000", 4.5, dt.date(2020, 5, 1), "Bridge"),
    ]


def test_annual_wide_columns(spark):
    long = spark.createDataFrame(
        [("a", "1", 2019, 1.0, 1.0, 2.0, 10.0, 100.0, 110.0), ("a", "1", 2020, 1.0, 1.0, 3.0, None, 90.0, 99.0),
         ("b", "2", 2019, None, None, 0.0, 1.0, 1.0, 1.0)],
        "muni_name string, muni_id string, year int, popest_2010 double, popest_2019 double, ue_rate double, "
        "ue_count double, emp_count double, labor_force double",
    )
    wide = annual_wide(long)
    assert wide.columns[:6] == ["muni_name", "muni_id", "popest_2010", "popest_2019", "ue_rate_2019", "ue_rate_2020"]
    out = {r.muni_name: r for r in wide.collect()}
    assert out["a"].ue_rateofchange == pytest.approx(0.5) and out["a"].ue_count_2020 is None
    assert out["b"].ue_rate_2020 is None and out["b"].ue_rateofchange is None


def test_tail_and_ascending_lists_differ_on_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", None)], "n string, s double")
    spec = [("s", True), ("n", False)]
    assert sorted(r.n for r in tail_k(df, 2, spec).collect()) == ["a", "c"]
    assert sorted(r.n for r in top_k(df, 2, [("s", False), ("n", False)]).collect()) == ["a", "b"]
    assert [r.n for r in top_k(df, 3, spec).collect()] == ["b", "a", "c"]


def test_top_n_per_group_versus_head(spark):
    rows = [(h, f"w{i}", 10 - i) for h in ("h1", "h2") for i in range(6)]
    df = spark.createDataFrame(rows, "h string, w string, jobs int")
    per_group = top_n_per_group(df, ["h"], 5, [("jobs", True), ("w", False)], pos_col="pos")
    assert per_group.count() == 10
    assert top_k(df, 5, [("jobs", True), ("w", False)]).count() == 5
    assert sorted(r.pos for r in per_group.where("h = 'h1'").collect()) == [1, 2, 3, 4, 5]


def test_latest_issue(spark):
    df = spark.createDataFrame(
        [("b1", "20190101", 5), ("b1", "20200101", 7), ("b1", "20200101", 7), ("b1", "20200101", 8),
         ("b2", "20190101", 1), ("b2", "20190101", 1)],
        "k string, createdate string, c int",
    )
    out = sorted((r.k, r.createdate, r.c) for r in latest_issue(df, ["k"], "createdate").collect())
    assert out == [("b1", "20200101", 7), ("b1", "20200101", 8), ("b2", "20190101", 1)]


def test_latest_issue_equals_brute_force_with_hot_and_null_keys(spark):
    import random

    rng = random.Random(11)
    rows = []
    for _ in range(3000):
        # A third of the rows share one key; NULL keys, NULL issues and exact copies are mixed in.
        k = "hot" if rng.random() < 0.34 else rng.choice([None, "a", "b", "c", "d"])
        d = rng.choice([None, "20190101", "20200101", "20210101"])
        rows.append((k, d, rng.randint(0, 3)))
    df = spark.createDataFrame(rows, "k string, createdate string, c int")
    got = sorted(((r.k or ""), r.k is None, r.createdate, r.c)
                 for r in latest_issue(df, ["k"], "createdate").collect())
    distinct = set(rows)
    best = {}
    for k, d, _ in distinct:
        if d is not None and (k not in best or d > best[k]):
            best[k] = d
    want = sorted(((k or ""), k is None, d, c) for k, d, c in distinct if d is not None and best.get(k) == d)
    assert got == want


def test_stack_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([("x", 1)], "n string, a int")
    b = spark.createDataFrame([("x", 2.0)], "n string, b double")
    out = a.unionByName(a).unionByName(b, allowMissingColumns=True)
    assert out.count() == 3 and out.where("b IS NULL").count() == 2


@pytest.mark.parametrize("query, long_query, period", [
    ("series_annual_wide", "series_annual_long", "year"),
    ("series_monthly_wide", "series_monthly_long", "year_month"),
])
def test_wide_tables_round_trip_to_long(spark, table_dir, query, long_query, period):
    sf001 = table_dir
    from areapulse.plans import series as jobs
    from areapulse.plans.series import MEASURES

    wide = getattr(jobs, query)(spark, sf001)
    long = getattr(jobs, long_query)(spark, sf001)
    keys = ["muni_name", "muni_id", "popest_2010", "popest_2019"]
    periods = sorted({r[0] for r in long.select(period).collect()})
    cells = {}
    for r in wide.collect():
        for p in periods:
            values = tuple(r[f"{m}_{p}"] for m in MEASURES.values())
            if any(v is not None for v in values):
                cells[tuple(r[k] for k in keys) + (p,)] = values
    expected = {}
    for r in long.collect():
        values = tuple(r[m] for m in MEASURES.values())
        if any(v is not None for v in values):
            expected[tuple(r[k] for k in keys) + (r[period],)] = values
    assert cells == expected
    assert wide.count() == long.select(*keys).distinct().count()


def test_unmatched_counts_follow_label_multiplicity(spark):
    from areapulse.plans.flows import annotate_flows, annotate_residence, unmatched_counts
    from areapulse.sources.schemas import BLOCK_FLOWS, BLOCK_RESIDENCE, FLOW_COUNTS, RESIDENCE_COUNTS

    # Block b2 is listed twice (once without a name); b9 is missing from the crosswalk.
    xwalk = spark.createDataFrame(
        [("b1", "A1", "Alpha"), ("b2", "B2", "Beta"), ("b2", "B2", None), ("b3", None, None)],
        "censusblk_id string, muni_id string, muni_name string",
    )
    flow_rows = [("b1", "b2", 5), ("b2", "b2", 7), ("b9", "b1", 11), ("b3", "b9", 13), ("b1", "b1", 2)]
    flows = spark.createDataFrame(
        [(w, h, s) + (1,) * (len(FLOW_COUNTS) - 1) + ("20190101",) for w, h, s in flow_rows], BLOCK_FLOWS)
    res = spark.createDataFrame(
        [(h, c) + (1,) * (len(RESIDENCE_COUNTS) - 1) + ("20190101",) for h, c in [("b2", 4), ("b9", 6), ("b1", 1)]],
        BLOCK_RESIDENCE,
    )
    got = {r.source: (r.rows, r.jobs, r.share) for r in unmatched_counts(flows, res, xwalk).collect()}
    labelled = annotate_flows(flows, xwalk).collect()
    total = sum(s for _, _, s in flow_rows)
    for source, col in (("flows_home", "h_muni_name"), ("flows_work", "w_muni_name")):
        hits = [r for r in labelled if r[col] is None]
        assert got[source] == (len(hits), sum(r.S000 for r in hits), sum(r.S000 for r in hits) / total)
    res_hits = [r for r in annotate_residence(res, xwalk).collect() if r.muni_name is None]
    assert got["residence"] == (len(res_hits), sum(r.C000 for r in res_hits), sum(r.C000 for r in res_hits) / 11)


def test_presummed_pair_sums_equal_direct_sums(spark, sf001):
    from areapulse.plans.flows import annotate_flows, presummed_pair_sums, summarize_flows
    from areapulse.plans.study import Study
    from tests.compare import rows_of

    study = Study(spark, sf001)
    flows = study.read("block_flows")
    # A crosswalk with one block listed twice, so both paths must multiply its rows alike.
    xwalk = study.crosswalk()
    xwalk = xwalk.unionByName(xwalk.limit(1))
    direct = summarize_flows(annotate_flows(flows, xwalk))
    pre = presummed_pair_sums(flows, xwalk)
    cols = direct.columns
    assert rows_of(cols, [r.asDict() for r in pre.collect()]) == rows_of(cols, [r.asDict() for r in direct.collect()])
