"""Zones, distances, medians and published files on rows made for the test."""

from __future__ import annotations

import random
import tempfile
from fractions import Fraction

import pytest

from areapulse.operators.graph import connected_components
from areapulse.operators.quantile import weighted_median
from areapulse.plans import commuting, published
from areapulse.sources.schemas import HOUSING_TENURE
from areapulse.sources.tables import read_delimited, write_delimited
from areapulse.sources.workspace import Workspace


@pytest.fixture
def workspace(spark):
    return Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def walked(nodes, links):
    """The smallest node that a walk over the links reaches from each node."""
    out = {}
    for start in nodes:
        seen, todo = {start}, [start]
        while todo:
            here = todo.pop()
            for a, b in links:
                for x, y in ((a, b), (b, a)):
                    if x == here and y in nodes and y not in seen:
                        seen.add(y)
                        todo.append(y)
        out[start] = min(seen)
    return out


def test_components_match_a_walk(spark, workspace):
    order = random.Random(5)
    chain = order.sample(range(100, 160), 60)
    links = list(zip(chain, chain[1:30])) + list(zip(chain[30:], chain[31:])) + [(7, 7), (8, 9), (9, 8), (9, 999)]
    nodes = [*chain, 7, 8, 9, 10]
    found = connected_components(spark.createDataFrame([(n,) for n in nodes], "node int"), spark.createDataFrame(links, "a int, b int"), workspace)
    assert {r.node: r.component for r in found.collect()} == walked(set(nodes), links)


def test_zones_follow_chains_of_ties(spark, workspace):
    # A fifth of a's workers go to b, a fifth of c's to b, fewer of d's to a; e has no workers; x is no area.
    pairs = [("a", "b", 20), ("a", "a", 70), ("a", None, 10), ("b", "b", 5), ("c", "b", 1), ("c", "x", 4), ("d", "a", 19), ("d", "d", 81), ("x", "d", 50), (None, "d", 9)]
    areas = spark.createDataFrame([(x,) for x in "abcde"], "muni_id string")
    found = commuting.zones(areas, spark.createDataFrame(pairs, "home string, work string, jobs long"), workspace)
    rows = {r.muni_id: (r.zone_id, r.zone_areas, r.zone_workers, r.local_share) for r in found.collect()}
    zone = ("a", 3, 110, pytest.approx(96 / 110))
    assert rows == {"a": zone, "b": zone, "c": zone, "d": ("d", 1, 100, pytest.approx(0.81)), "e": ("e", 1, 0, None)}
    looser = commuting.zones(areas, spark.createDataFrame(pairs, "home string, work string, jobs long"), workspace, Fraction(19, 100))
    assert {r.zone_id for r in looser.collect()} == {"a", "e"}


@pytest.mark.parametrize("width", [0.01, 1.0, 1000.0])
def test_weighted_median_for_any_bin_width(spark, width):
    order = random.Random(2)
    rows = [(order.choice(["a", "b", None]), order.choice([0.0, 0.5, order.uniform(0, 90)]), order.choice([0, 1, 7])) for _ in range(400)]
    rows += [("zero", 1.0, 0), ("tie", 1.0, 2), ("tie", 2.0, 2), ("unknown", None, 3)]
    wanted = {}
    for g in {r[0] for r in rows}:
        own = sorted((v, w) for x, v, w in rows if x == g and v is not None and w)
        total = sum(w for _, w in own)
        if own:
            wanted[g] = next(v for v, _ in own if 2 * sum(w for u, w in own if u <= v) >= total)
    found = weighted_median(spark.createDataFrame(rows, "g string, v double, w long"), "g", "v", "w", width)
    assert {r.g: r["median"] for r in found.collect()} == wanted


CELLS = ['a "b" c', "two\nlines", 'x, "y", z', "one\r\nmore", "back\\slash\\", 'mixed\\"', "  blanks ", "", None, '"', "é\ttab", "#no comment", "007"]


@pytest.mark.parametrize("suffix, sep, compression", [(".csv", ",", "none"), (".csv.gz", ",", "gzip"), (".tsv", "\t", "none")])
def test_text_cells_come_back_unchanged(spark, workspace, suffix, sep, compression):
    table = spark.createDataFrame(list(enumerate(CELLS)), "n int, cell string")
    path = workspace.path("cells" + suffix)
    write_delimited(table, path, sep, compression)
    found = read_delimited(spark, path, table.schema, sep)
    assert {r.n: r.cell for r in found.collect()} == {i: x or None for i, x in enumerate(CELLS)}


def test_published_files_are_read_by_column_name(spark, workspace):
    # Made-up survey rows, with the columns in another order than the schema's and one too many.
    rows = [("x", "(X)", 1, "**", None, None, 5, 'A "town",\nthe first', "0600000US2500100001"), ("x", None, None, None, None, None, None, None, "0600000US2500100002")]
    names = ["unneeded", "me_ro_hu", "ro_hu", "me_oo_hu", "oo_hu", "me_tot_hu", "tot_hu", "muni_name", "muni_id"]
    kinds = {f.name: f.dataType.simpleString() for f in HOUSING_TENURE.fields} | {"unneeded": "string"}
    table = spark.createDataFrame(rows, ", ".join(f"{n} {kinds[n]}" for n in names))
    write_delimited(table, workspace.path("tenure.csv"))
    found = {r.column_name: (r.rows, r.filled, r.distinct_values, r.total, r.longest) for r in published.import_published(spark, {"housing_tenure": workspace.path("tenure.csv")}).collect()}
    assert set(found) == {f.name for f in HOUSING_TENURE.fields}
    assert found["muni_name"] == (2, 1, 1, None, len(rows[0][7])) and found["tot_hu"] == (2, 1, 1, 5.0, None) and found["oo_hu"] == (2, 0, 0, None, None)
    write_delimited(table.drop("ro_hu"), workspace.path("short.csv"))
    with pytest.raises(ValueError, match="ro_hu"):
        published.import_published(spark, {"housing_tenure": workspace.path("short.csv")})
