"""Reading raw text sources with declared schemas."""

from __future__ import annotations

import gzip
import os
import tempfile

from areapulse.plans.areas import build_area_dimension
from areapulse.plans.series import build_series_clean
from areapulse.sources.schemas import AREA_SERIES, SUBCOUNTY_POPULATION
from areapulse.sources.tables import SourceTables, read_source_file


def write(path: str, text: str, compress: bool = False) -> None:
    if compress:
        with gzip.open(path, "wt") as f:
            f.write(text)
    else:
        with open(path, "w") as f:
            f.write(text)


POPULATION_HEADER = ",".join(f.name for f in SUBCOUNTY_POPULATION.fields)
# Made-up population rows; the second carries an outdated subdivision code with a leading zero.
POPULATION_ROWS = [
    "061,25,001,00000,00001,1,A,Alpha city," + ",".join(["100"] * 11),
    "061,25,003,00000,08130,1,A,Beta town," + ",".join(["200"] * 11),
]


def test_csv_keeps_leading_zeros_and_gzip_reads_alike(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    text = "\n".join([POPULATION_HEADER, *POPULATION_ROWS]) + "\n"
    write(os.path.join(folder, "pop.csv"), text)
    write(os.path.join(folder, "pop.csv.gz"), text, compress=True)
    plain = read_source_file(spark, os.path.join(folder, "pop.csv"), SUBCOUNTY_POPULATION)
    zipped = read_source_file(spark, os.path.join(folder, "pop.csv.gz"), SUBCOUNTY_POPULATION)
    assert sorted(r.COUSUB for r in plain.collect()) == ["00001", "08130"]
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, zipped.collect()))
    dim = sorted((r.muni_name, r.muni_id) for r in build_area_dimension(plain).collect())
    assert dim == [("Alpha", "2500001000000"), ("Beta", "2508085000000")]


def test_padded_tab_series_is_trimmed(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up published series lines, padded with blanks as the tab files are.
    lines = [
        "series_id                     \tyear\tperiod\t     value\tfootnote_codes",
        "LAUCT250000100000003          \t2020\tM04\t       4.5\t",
        "LAUCT250000100000003          \t2020\tM05\t         -\tP",
    ]
    write(os.path.join(folder, "area_series.tsv"), "\n".join(lines) + "\n")
    tables = SourceTables(spark, folder, paths={"area_series": os.path.join(folder, "area_series.tsv")})
    series = tables.read("area_series")
    assert series.schema == AREA_SERIES
    rows = series.collect()
    assert [r.series_id for r in rows] == ["LAUCT250000100000003"] * 2
    dim = spark.createDataFrame([("Alpha", "2500001000000", 1.0, 2.0)],
                                "muni_name string, muni_id string, popest_2010 double, popest_2019 double")
    clean = sorted(build_series_clean(series, dim).collect(), key=lambda r: r.period)
    assert [(r.muni_id, r.value, r.muni_name) for r in clean] == [("2500001000000", 4.5, "Alpha"),
                                                                  ("2500001000000", None, "Alpha")]
