"""Jobs on small made-up sources, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from areapulse.plans import areas, flows, series
from areapulse.sources.schemas import SOURCES

SERIES = "LAUCT2500001000000{}"


def rows_for(name: str, *rows: dict) -> list[tuple]:
    return [tuple(r.get(f.name) for f in SOURCES[name].fields) for r in rows]


def area(code: str, name: str, people: int = 10) -> dict:
    return {"STATE": "25", "COUSUB": code, "PRIMGEO_FLAG": 1, "FUNCSTAT": "A", "NAME": name, "POPESTIMATE2010": people, "POPESTIMATE2019": people}


def rate(period: str, value: str, series_id: str = SERIES.format("03"), **more) -> dict:
    return {"series_id": series_id, "year": 2020, "period": period, "value": value} | more


@pytest.fixture
def folder(spark):
    """Writes the named sources and leaves the others empty."""

    def write(**tables: list[dict]) -> str:
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for name, schema in SOURCES.items():
            spark.createDataFrame(rows_for(name, *tables.get(name, [])), schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
        return path

    return write


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_unusable_series_rows_carry_their_first_reason(spark, folder):
    good = SERIES.format("03")
    path = folder(area_series=[
        rate(" M04 ", " 3.5 "), rate("M14", "-", "XX"), rate("M14", "-"), rate("M13", " - "), rate("M13", " - "), rate("M01", None), rate("M01", "1", None),
    ])
    assert found(series.series_quarantine(spark, path)) == sorted([
        ("XX", 2020, "M14", "-", "bad_id"), (good, 2020, "M14", "-", "bad_period"), (good, 2020, "M13", "-", "bad_value"),
        (good, 2020, "M13", "-", "bad_value"), (good, 2020, "M01", None, "bad_value"), (None, 2020, "M01", "1", "bad_id"),
    ], key=str)


def test_current_series_values(spark, folder):
    key = (SERIES.format("03"), 2020)
    path = folder(area_series=[
        rate("M01", "3.0"), rate("M01", " 3.0 "), rate("M01", "5.0", footnote_codes="P"), rate("M02", "4.0", footnote_codes=" R "), rate("M02", "9.0"),
        rate("M03", "-", footnote_codes="R"), rate("M04", "2.0", footnote_codes="X"),
    ])
    assert found(series.series_latest_upsert(spark, path)) == [(*key, "M01", 4.0, "P"), (*key, "M02", 4.0, "R"), (*key, "M04", 2.0, None)]


def test_months_without_a_usable_rate(spark):
    dimension = spark.createDataFrame([("1", "Ash"), ("2", "Birch")], "muni_id string, muni_name string")
    month = lambda m: dt.date(2020, m, 1)
    clean = [("1", month(4), 3.0, "03"), ("1", month(5), None, "03"), ("1", month(6), 0.0, "03"), ("1", month(6), None, "03"), ("2", month(4), 5.0, "04"), ("2", month(5), 2.0, "03"), ("2", month(6), 2.0, "03")]
    rows = spark.createDataFrame([(SERIES.format(m), i, d, v) for i, d, v, m in clean], "series_id string, muni_id string, year_month date, value double")
    assert found(series.coverage_gaps(rows, dimension)) == [
        ("1", "Ash", month(5), "null"), ("1", "Ash", month(6), "nonpositive"), ("2", "Birch", month(4), "missing"),
    ]


def test_names_that_match_no_area(spark, folder):
    path = folder(
        subcounty_population=[area("00001", "Ash town"), area("00002", "Manchester-by-the-Sea town"), area("00003", "Oak town"), area("00004", "OAK town")],
        area_boundary=[{"municipal": "Manchester"}, {"municipal": "ASH "}, {"municipal": "ASH "}, {"municipal": None}],
        case_counts=[{"muni_name": "Ash"}, {"muni_name": "oak"}], area_crowding=[{"muni_name": "Elm"}],
    )
    assert found(areas.area_name_reconciliation(spark, path)) == sorted([
        ("boundary", "ASH ", 2, "Ash"), ("boundary", None, 1, None), ("cases", "oak", 1, None), ("crowding", "Elm", 1, None),
    ], key=str)


def test_household_figures_take_their_name_from_the_area(spark, folder):
    one, two = "0600000US2500100001", "0600000US2500100009"
    path = folder(
        subcounty_population=[area("00001", "Ash town")],
        housing_tenure=[{"muni_id": one, "muni_name": "Ash town, X", "tot_hu": 9, "me_tot_hu": " 2 ", "oo_hu": 5, "me_oo_hu": "**", "ro_hu": 4, "me_ro_hu": "(X)"}, {"muni_id": two, "muni_name": "Gone"}],
        percapita_income=[{"muni_id": one, "muni_name": "Ash town, X", "pc_inc": 70, "me_pc_inc": 3}, {"muni_id": two, "muni_name": "Other", "pc_inc": 1}],
    )
    assert found(areas.household_characteristics(spark, path)) == [("Ash", 9.0, 2.0, 5.0, None, 4.0, None, 70.0, 3.0), (None,) * 9]


SUMMARY = "h_muni_id string, h_muni_name string, w_muni_id string, w_muni_name string, S000 long, lowinc_jobs long"
PAIRS = [("1", "Ash", "1", "Ash", 10, 4), ("1", "Ash", "2", "Birch", 30, 4), ("2", "Birch", "1", "Ash", 5, 0), (None, None, "1", "Ash", 5, 2), ("1", "Ash", None, None, 20, None)]


def test_inflow_and_self_containment(spark):
    pairs = spark.createDataFrame(PAIRS, SUMMARY)
    assert found(flows.inflow(pairs)) == [("1", "Ash", 20, 6, 0.3, 2, 10), ("2", "Birch", 30, 4, 4 / 30, 1, 0), (None, None, 20, None, None, 1, 0)]
    assert found(flows.self_containment(pairs)) == [("1", "Ash", 60, 10, 1 / 6, None), ("2", "Birch", 5, 0, 0.0, None)]


def test_largest_destination_and_its_share(spark):
    found_ = found(flows.main_destinations(spark.createDataFrame(PAIRS, SUMMARY)))
    assert found_ == [("1", "1", "Ash", 4, 8, 0.5), ("2", "1", "Ash", 0, 0, None)]


AREAS = "muni_id string, muni_name string, popest_2019 double, emp_vltl double, unemp_avg_rate double"
